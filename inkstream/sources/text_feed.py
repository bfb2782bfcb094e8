"""Archives landed as plain text files, one JSON element per line, and read back as a stream.

Text has no room for an envelope, so a line's place is its order: the file's time
and number stand in the folder names, and the line's number comes from counting.  A large file
is read in several splits; each split counts its own lines, and one row per split says where it
begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.operators.archives import unpack_archives
from inkstream.sources.landing import ANY_AGE

#: The last two name the file that a line is in; ``modified`` is in microseconds since 1970 (UTC).
LANDED = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("modified", T.LongType()),
        T.StructField("file_id", T.LongType()),
    ]
)
LINE_ORDER = ("modified", "file_id", "line")


def land_archives(files: DataFrame, folder: str) -> None:
    """Write every readable archive to ``folder`` as one text file, and the reason for each rejected one.

    ``files`` needs ``file_id``, ``modified_at`` and ``content``.  Archives are read and written in one
    pass.  Landing more archives later adds files.
    """
    rows = unpack_archives(files, keep=("file_id", "modified_at"))
    placed = rows.select(
        F.coalesce("value", "reason").alias("value"),
        F.when(F.col("reason").isNull(), "kept").otherwise("rejected").alias("outcome"),
        F.unix_micros("modified_at").alias("modified"), "file_id", "position",
    )
    # The writer keeps an order that begins with the folders.
    ordered = placed.sortWithinPartitions("outcome", "modified", "file_id", "position").drop("position")
    ordered.write.mode("append").partitionBy("outcome", "modified", "file_id").text(folder)


def rejected_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The archives that were not landed: ``file_id`` and ``reason``."""
    rows = spark.read.schema(LANDED).text(folder).filter("outcome = 'rejected'")
    return rows.select("file_id", F.col("value").alias("reason"))


def read_text_feed(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the landed text: ``value``, ``modified``, ``file_id``, and the split that the line is in."""
    reader = spark.readStream.schema(LANDED).format("text").options(**ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.load(folder).filter("outcome = 'kept'").select(
        "value", "modified", "file_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")
    )


def number_lines(batch: DataFrame) -> DataFrame:
    """Replace ``file`` and ``split`` by ``line``, the row's 0-based place in its file.

    ``batch`` holds whole files in the order they are read, as a micro-batch does.
    """
    rows = batch.withColumn("_row", F.monotonically_increasing_id())
    splits = rows.groupBy("file", "split").agg(F.min("_row").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begins = splits.select("file", "split", (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row per split, and the splits of a batch are what the driver lists to plan it.
    placed = rows.join(F.broadcast(begins), ["file", "split"])
    return placed.withColumn("line", (F.col("_row") + F.col("_shift")).cast("int")).drop("file", "split", "_row", "_shift")
