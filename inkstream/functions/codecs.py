"""Byte codecs of the message form: 8-byte big-endian keys and UTF-8 values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hex(key: Column) -> Column:
    """A long as 16 upper-case hex digits of its 8-byte two's complement."""
    return F.lpad(F.hex(key.cast("long")), 16, "0")


def long_to_bytes(key: Column) -> Column:
    """A long as 8 big-endian bytes (two's complement); NULL stays NULL."""
    return F.unhex(key_hex(key))


def bytes_to_long(raw: Column) -> Column:
    """8 big-endian bytes read as a signed long; NULL stays NULL."""
    return F.conv(F.hex(raw), 16, -10).cast("long")


def utf8_text(raw: Column) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """A string's UTF-8 bytes."""
    return F.encode(text, "UTF-8")
