"""Structured Streaming jobs built from the operators and storage forms."""
