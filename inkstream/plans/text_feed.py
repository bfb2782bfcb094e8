"""Filter and store archives by way of plain text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from inkstream.plans.queries import DEFAULT_KEYWORDS
from inkstream.plans.tables import table
from inkstream.session import work_path
from inkstream.sources.text_feed import land_archives
from inkstream.streaming.text_jobs import TextFeedStore, filter_and_store_text


def text_feed_filter_store(
    spark: SparkSession, folder: str, keywords: Sequence[str] = DEFAULT_KEYWORDS, files_per_batch: int = 256
) -> DataFrame:
    """Land the archives as text, stream the text and return the last matching line of every id."""
    out = work_path(spark, "text-feed")
    land_archives(table(spark, folder, "article_archives"), f"{out}/landed")
    store = TextFeedStore(spark, out)
    query = filter_and_store_text(spark, f"{out}/landed", store, keywords, files_per_batch, emit=lambda _line: None)
    query.awaitTermination()
    return store.table().select("id", "title", "text", "file_id", "line")
