"""Publish the archives into a fresh topic, then stream the headlines back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.codecs import bytes_to_long
from inkstream.plans.queries import publish_archive_table
from inkstream.session import work_path
from inkstream.sources.batch_log import BatchLog
from inkstream.streaming import jobs

NEWS = "news"


def publish_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """(key, title) of every published archive element that has a title, read back from the topic."""
    scratch = work_path(spark, "roundtrip")
    log = publish_archive_table(spark, folder, scratch)
    q = jobs.stream_headlines(spark, log.root, NEWS, f"{scratch}/out", f"{scratch}/checkpoint", emit=lambda _l: None)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    titles = BatchLog(spark, f"{scratch}/out/titles", jobs.TITLE_ROW).read()
    keys = log.read(NEWS).select("partition", "offset", bytes_to_long(F.col("key")).alias("key"))
    return titles.join(keys, ["partition", "offset"]).select("key", "title")
