"""Readers and writers for the storage forms the jobs use."""
