"""Encoding typed rows as one-line JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def encode_json_lines(df: DataFrame, name: str = "value") -> DataFrame:
    """Each row as one JSON object on one line, nested fields and explicit nulls kept.

    ``to_json`` escapes newlines inside strings, so a value never spans lines.
    Timestamps without zone are written as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` and
    instants as ISO-8601 text with an offset.
    """
    return df.select(F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS).alias(name))
