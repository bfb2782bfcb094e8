"""The keyed article store as a folder of versioned cells.

The store is a set of Parquet segments of ``(row_key, family, qualifier,
value, version)``.  Writes append a new segment (new versions of cells);
compaction writes the visible cells to a new location and never rewrites a
segment that may be read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.codecs import utf8_bytes
from inkstream.operators.cells import to_cells, visible_cells
from inkstream.schemas import STORE_CELL


def read_cells(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(STORE_CELL).parquet(*paths)


def write_article_versions(articles: DataFrame, path: str, version=None) -> None:
    """Append ``(id, title, text)`` rows as new ``main:Title``/``main:Text`` cell versions."""
    ts = version if version is not None else F.current_timestamp()
    cells = to_cells(articles).select(
        "row_key", "family", "qualifier", utf8_bytes(F.col("value")).alias("value"), ts.alias("version")
    )
    cells.write.mode("append").parquet(path)


def compact(cells: DataFrame, target: str) -> None:
    """Write only the visible version of every cell to ``target`` (a new location)."""
    visible_cells(cells).select("row_key", "family", "qualifier", "value", "version").write.mode(
        "errorifexists"
    ).parquet(target)
