"""The filter-and-store job on plain text files."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.functions.display import display_line
from inkstream.operators.feed import articles_or_lines, classify_articles
from inkstream.operators.latest import latest_by_key
from inkstream.sources.batch_log import BatchLog
from inkstream.sources.text_feed import LINE_ORDER, number_lines, read_text_feed
from inkstream.streaming.jobs import DEFAULT_KEYWORDS
from inkstream.streaming.preview import PREVIEW_ROWS, print_preview
from inkstream.streaming.runner import start

_PLACE = [T.StructField("modified", T.LongType()), T.StructField("file_id", T.LongType()), T.StructField("line", T.IntegerType())]
_ARTICLE = [T.StructField(name, T.StringType()) for name in ("id", "title", "text")]
#: What a batch leaves behind: keyword matches with their fields, and invalid lines with raw text and reason.
LINE_ROW = T.StructType([*_PLACE, *_ARTICLE, T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
                         T.StructField("outcome", T.StringType())])
TABLE_ROW = T.StructType([*_ARTICLE, *_PLACE])


class TextFeedStore:
    """Where the job writes: ``lines`` and ``table`` under one root, beside the stream's checkpoint."""

    def __init__(self, spark: SparkSession, root: str):
        self.lines = BatchLog(spark, f"{root}/lines", LINE_ROW, partition_by=("outcome",))
        self.batches = BatchLog(spark, f"{root}/table", TABLE_ROW)
        self.checkpoint = f"{root}/checkpoint"

    def table(self) -> DataFrame:
        """One row per id: its last matching line."""
        return latest_by_key(self.batches.read(), ["id"], LINE_ORDER, ["title", "text", "modified", "file_id", "line"])

    def quarantine(self) -> DataFrame:
        """The invalid lines, with their place, raw text and reason."""
        return self.lines.read().filter("outcome = 'rejected'").select(*LINE_ORDER, "value", "reason")


def filter_and_store_text(
    spark: SparkSession,
    folder: str,
    store: TextFeedStore,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    files_per_batch: int | None = None,
    emit: Callable[[str], None] = print,
    trigger: str = "available_now",
    interval: str = "3 seconds",
    label: str = "Article",
):
    """Stream landed text files, keep keyword matches, preview each batch and upsert by id.

    Lines count in order of file time, file number and place in the file, so neither batches nor
    restarts change the table.  A batch is parsed once and its matches and invalid lines are
    stored; preview and table are made from what is stored.  A retried batch replaces what it wrote.
    """
    keywords = list(keywords)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = articles_or_lines(classify_articles(number_lines(batch)), keywords)
        outcome = F.when(F.col("reason").isNull(), "kept").otherwise("rejected")
        store.lines.write_batch(lines.withColumn("outcome", outcome), batch_id)
        matches = store.lines.read_batch(batch_id).filter("outcome = 'kept'")
        shown = matches.orderBy(*LINE_ORDER).select(display_line(F.col("title"), label).alias("line")).limit(PREVIEW_ROWS + 1).collect()
        print_preview([{"line": r["line"], "more": len(shown) > PREVIEW_ROWS} for r in shown[:PREVIEW_ROWS]], batch_id, emit)
        store.batches.write_batch(latest_by_key(matches, ["id"], LINE_ORDER), batch_id)

    stream = read_text_feed(spark, folder, files_per_batch)
    return start(stream, process, store.checkpoint, trigger, interval, name="filter_and_store_text")
