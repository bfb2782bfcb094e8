"""The landing folder: files of delivered feed lines, read as a stream.

Each landing file holds the lines of one delivery batch with their envelope
``(line_id, arrived_at, value)``; files sit under ``source=<name>`` folders so
the ``source`` column comes from the path.  Files are picked up in order of
modification time, and Spark's checkpoint records which files were read, so
each file is processed once across restarts.  Files count whatever their age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from inkstream.schemas import FEED_LINE
from inkstream.session import list_in_few_tasks


#: Without this, a stream passes over files a week older than the newest one.
ANY_AGE = {"maxFileAge": "36500d"}

#: Bytes of landing files in one batch.  Deliveries are small, so a number of files says little about a batch's work.
BATCH_BYTES = 256 << 20


def batch_limit(files_per_batch: int | None = None) -> dict[str, int]:
    """The reader option that caps a batch: by number of files if one is given, else by their size."""
    return {"maxFilesPerTrigger": int(files_per_batch)} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def read_feed(
    spark: SparkSession, landing: str, files_per_batch: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Stream the landing folder as feed lines ``(line_id, arrived_at, source, value)``.

    A batch takes ``files_per_batch`` files, or ``BATCH_BYTES`` of them if that isn't set.
    """
    list_in_few_tasks(spark)
    return spark.readStream.schema(FEED_LINE).format(fmt).options(**ANY_AGE, **batch_limit(files_per_batch)).load(landing)


def read_feed_batch(spark: SparkSession, landing: str, fmt: str = "parquet") -> DataFrame:
    """The landing folder as a batch table of feed lines."""
    return spark.read.schema(FEED_LINE).format(fmt).load(landing)


TEXT_LINE = T.StructType([T.StructField("value", T.StringType())])


def read_text_lines(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream newline-delimited text files as ``(value, source)``; nothing is parsed."""
    from pyspark.sql import functions as F

    reader = spark.readStream.format("text").options(**ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    df = reader.load(folder)
    return df.select("value", F.col("_metadata.file_path").alias("source"))
