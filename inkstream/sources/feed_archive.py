"""Roll feed lines into daily archive files, each one JSON array.

Lines are split by range over their order, so a busy day takes several files of even
size, and the files' paths are in the order of their lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inkstream.session import checkpoint_root

#: Characters of one archive file.  It is read whole by one task, so it must not grow with the feed.
FILE_CHARACTERS = 8 << 20


def write_daily_archives(lines: DataFrame, folder: str, order: Sequence[str], day: str = "day", files: int | None = None) -> None:
    """Write ``value``, one-line JSON, of all ``lines`` to ``folder`` as arrays, in ``day=.../slice=...`` folders.

    ``day`` must rise with ``order``.  ``files`` is the number of slices that all lines are cut into; a
    slice that spans days takes a file in each.  By default there are enough for files of ``FILE_CHARACTERS``.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    if not files:
        characters = lines.agg(F.sum(F.length("value"))).first()[0] or 0
        files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-characters // FILE_CHARACTERS))
    # Which slice a line is in must not change while the files are written.
    sliced = lines.select(F.col(day).alias("day"), *order, "value").repartitionByRange(files, *order)
    sliced = sliced.withColumn("slice", F.lpad(F.spark_partition_id().cast("string"), 6, "0")).checkpoint()
    file = Window.partitionBy("day", "slice").orderBy(*order)
    begin = F.when(F.row_number().over(file) == 1, "[").otherwise(",")
    end = F.when(F.lead(F.lit(True)).over(file).isNull(), "]").otherwise("")
    rows = sliced.select("day", "slice", *order, F.concat(begin, "value", end).alias("text")).sortWithinPartitions("day", "slice", *order)
    rows.select("day", "slice", "text").write.partitionBy("day", "slice").text(folder)
