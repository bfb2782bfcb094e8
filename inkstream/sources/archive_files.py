"""Archive files on storage: each file holds one JSON array of articles.

A JSON array cannot be split, so each file is read whole by one task and the
parallelism comes from the number of files.  The result has the columns the
archive operators expect: ``path``, ``content`` and ``modified_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_archive_files(spark: SparkSession, path: str, glob: str = "*.json") -> DataFrame:
    """Every archive file under ``path`` (recursively) as one row."""
    df = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob).text(path, wholetext=True)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    )
