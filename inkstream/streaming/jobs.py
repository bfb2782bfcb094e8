"""The streaming jobs.

Every job is a ``foreachBatch`` query: each micro-batch is parsed once,
persisted while its sinks run, and written with idempotent per-batch
partitions (see :mod:`inkstream.sources.batch_log`), so a retried batch or a
restart on the same checkpoint never duplicates or loses a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.functions.display import display_line
from inkstream.functions.keywords import contains_all
from inkstream.operators.feed import ARRIVAL_ORDER, classify_articles, dedupe_deliveries
from inkstream.operators.keywords import with_rule_matches
from inkstream.operators.latest import latest_by_key
from inkstream.operators.topic import message_articles, message_titles, relay_lines
from inkstream.session import list_dirs
from inkstream.sources.batch_log import BatchLog
from inkstream.sources.keyed_table import KeyedTable
from inkstream.sources.landing import read_feed
from inkstream.sources.topic_log import TopicLog
from inkstream.streaming.preview import batch_preview, preview_rows, print_preview
from inkstream.streaming.runner import start

DEFAULT_KEYWORDS = ("big", "data")

ARTICLE_ROW = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line_id", T.LongType()),
    ]
)
QUARANTINE_ROW = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
PREVIEW_ROW = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("more", T.BooleanType()),
    ]
)


def topic_stream(spark: SparkSession, topic_source, topic: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream ``topic`` from the earliest offset of a topic-log folder or a topic object.

    ``topic_source`` is a folder path (the Parquet topic log) or any object
    with ``read_stream(topic)``, such as a ``KafkaTopic``.
    """
    if isinstance(topic_source, str):
        return TopicLog(spark, topic_source).read_stream(topic, files_per_batch)
    return topic_source.read_stream(topic)


def article_table(spark: SparkSession, root: str) -> KeyedTable:
    """The keyed article table fed from the line feed (last line in arrival order wins)."""
    return KeyedTable(spark, root, ARTICLE_ROW, key=("id",), order=ARRIVAL_ORDER)


def _current(spark: SparkSession, root: str) -> str:
    """The folder of the newest generation under ``root``, or ``root`` itself if nothing was ever reset."""
    generations = [d for d in list_dirs(spark, root) if d.startswith("gen=")]
    return f"{root}/{max(generations, key=lambda d: int(d[4:]))}" if generations else root


def quarantine_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, _current(spark, root), QUARANTINE_ROW)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine, one row per line (a line redelivered in two batches counts once)."""
    return quarantine_log(spark, root).read().drop("batch_id").dropDuplicates(["line_id"])


class FeedSinks:
    """Where the filter-and-store job writes: table, quarantine and preview log."""

    def __init__(self, spark: SparkSession, table_root: str, quarantine_root: str, preview_root: str | None = None):
        self.spark = spark
        self.table = article_table(spark, table_root)
        self.quarantine_root = quarantine_root
        self.preview_root = preview_root

    @property
    def quarantine(self) -> BatchLog:
        return quarantine_log(self.spark, self.quarantine_root)

    @property
    def preview(self) -> BatchLog | None:
        return BatchLog(self.spark, _current(self.spark, self.preview_root), PREVIEW_ROW) if self.preview_root else None

    def reset(self) -> None:
        """Start all three anew, with a new checkpoint; what was there stays in older generations."""
        generation = self.table.reset()
        BatchLog(self.spark, f"{self.quarantine_root}/{generation}", QUARANTINE_ROW).create_empty()
        if self.preview_root:
            BatchLog(self.spark, f"{self.preview_root}/{generation}", PREVIEW_ROW).create_empty()


def filter_and_store(
    spark: SparkSession,
    landing: str,
    sinks: FeedSinks,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    reset: bool = False,
    files_per_batch: int | None = None,
    emit: Callable[[str], None] = print,
    trigger: str = "available_now",
    interval: str = "3 seconds",
    label: str = "Article",
):
    """Stream the landing folder, keep keyword matches, preview each batch and upsert by id.

    Invalid lines go to the quarantine with their raw value and reason.  The
    table, its checkpoint, the quarantine and the preview are reset together, and only
    when ``reset`` is set; otherwise a restart resumes where the checkpoint left off.
    """
    if reset:
        sinks.reset()
    checkpoint, quarantine, preview = sinks.table.checkpoint, sinks.quarantine, sinks.preview
    keywords = list(keywords)

    def process(batch: DataFrame, batch_id: int) -> None:
        # Redelivered copies are dropped where they matter (quarantine, preview);
        # the table keeps the latest row per id, which copies cannot change.
        lines = classify_articles(batch).persist()
        try:
            quarantine.write_batch(dedupe_deliveries(lines.filter(F.col("reason").isNotNull())), batch_id)
            matches = lines.filter(F.col("reason").isNull() & contains_all(F.col("text"), keywords))
            shown = matches.select("source", "arrived_at", "line_id", display_line(F.col("title"), label).alias("line"))
            rows = preview_rows(shown, ARRIVAL_ORDER)
            print_preview(rows, batch_id, emit)
            if preview is not None and rows:
                kept = [(r["source"], r["n"], r["line"], r["more"]) for r in rows]
                preview.write_batch(spark.createDataFrame(kept, PREVIEW_ROW), batch_id)
            sinks.table.write_batch(matches, batch_id)
        finally:
            lines.unpersist()

    stream = read_feed(spark, landing, files_per_batch)
    return start(stream, process, checkpoint, trigger, interval, name="filter_and_store")


def upsert_all_articles(spark: SparkSession, landing: str, table_root: str, quarantine_root: str,
                        files_per_batch: int | None = None, trigger: str = "available_now", interval: str = "3 seconds"):
    """Upsert every valid article line into the keyed table, without a keyword filter."""
    sinks = FeedSinks(spark, table_root, quarantine_root)
    return filter_and_store(spark, landing, sinks, keywords=(), files_per_batch=files_per_batch,
                            emit=lambda _line: None, trigger=trigger, interval=interval)


RULE_ROW = T.StructType([T.StructField("rule_id", T.LongType())] + list(ARTICLE_ROW.fields))


def rule_tables(
    spark: SparkSession,
    landing: str,
    rules: list[tuple[int, list[str]]],
    table_root: str,
    quarantine_root: str,
    files_per_batch: int | None = None,
    trigger: str = "available_now",
    interval: str = "3 seconds",
):
    """Keep, per keyword rule, a keyed table of the latest matching article per id.

    Each line is parsed once and tested against every rule in one projection;
    the tables share one folder partitioned by ``rule_id``.
    """
    table = KeyedTable(spark, table_root, RULE_ROW, key=("rule_id", "id"), order=ARRIVAL_ORDER,
                       partition_by=("rule_id",))
    quarantine = quarantine_log(spark, quarantine_root)
    checkpoint = table.checkpoint

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = classify_articles(batch).persist()
        try:
            quarantine.write_batch(dedupe_deliveries(lines.filter(F.col("reason").isNotNull())), batch_id)
            valid = lines.filter(F.col("reason").isNull())
            table.write_batch(with_rule_matches(valid, rules), batch_id)
        finally:
            lines.unpersist()

    return start(read_feed(spark, landing, files_per_batch), process, checkpoint, trigger, interval, name="rule_tables")


def rule_table(spark: SparkSession, table_root: str) -> KeyedTable:
    return KeyedTable(spark, table_root, RULE_ROW, key=("rule_id", "id"), order=ARRIVAL_ORDER,
                      partition_by=("rule_id",))


def fan_out(
    spark: SparkSession,
    landing: str,
    sinks: dict[str, Callable[[DataFrame, int], None]],
    checkpoint: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    files_per_batch: int | None = None,
    trigger: str = "available_now",
    interval: str = "3 seconds",
):
    """Parse and filter each batch once, then hand the same rows to every sink.

    The batch is persisted while the sinks run; a failed batch is retried as a
    whole, for every sink, so each sink must write idempotently per batch id.
    """
    keywords = list(keywords)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = classify_articles(batch)
        matches = lines.filter(F.col("reason").isNull() & contains_all(F.col("text"), keywords))
        matches = dedupe_deliveries(matches).persist()
        try:
            for sink in sinks.values():
                sink(matches, batch_id)
        finally:
            matches.unpersist()

    return start(read_feed(spark, landing, files_per_batch), process, checkpoint, trigger, interval, name="fan_out")


TITLE_ROW = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("title", T.StringType())]
)
MESSAGE_REJECT = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType())]
)


def stream_headlines(
    spark: SparkSession,
    topic_root: str,
    topic: str,
    out_root: str,
    checkpoint: str,
    emit: Callable[[str], None] = print,
    trigger: str = "available_now",
    interval: str = "3 seconds",
    files_per_batch: int | None = None,
):
    """Emit the headline of every message of ``topic``, from the earliest offset.

    Titles go to ``out_root/titles``, messages without a readable title to
    ``out_root/quarantine``; the first 10 titles of each batch are printed.
    """
    titles = BatchLog(spark, f"{out_root}/titles", TITLE_ROW)
    rejects = BatchLog(spark, f"{out_root}/quarantine", MESSAGE_REJECT)

    def process(batch: DataFrame, batch_id: int) -> None:
        t = message_titles(batch).persist()
        try:
            rejects.write_batch(t.filter(F.col("reason").isNotNull()), batch_id)
            ok = t.filter(F.col("reason").isNull())
            head = batch_preview(ok.select("partition", "offset", F.col("title").alias("line")), ("partition", "offset"))
            print_preview(head.collect(), batch_id, emit)
            titles.write_batch(ok, batch_id)
        finally:
            t.unpersist()

    stream = topic_stream(spark, topic_root, topic, files_per_batch)
    return start(stream, process, checkpoint, trigger, interval, name="headlines")


TOPIC_ARTICLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


def topic_article_table(spark: SparkSession, root: str) -> KeyedTable:
    """Keyed table fed from a topic: the latest message by (timestamp, partition, offset) wins."""
    return KeyedTable(spark, root, TOPIC_ARTICLE, key=("id",), order=("timestamp", "partition", "offset"))


def topic_filter_store(
    spark: SparkSession,
    topic_root: str,
    topic: str,
    table_root: str,
    quarantine_root: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    trigger: str = "available_now",
    interval: str = "3 seconds",
    files_per_batch: int | None = None,
):
    """Read a topic, parse strictly, keep keyword matches and upsert them by id."""
    table = topic_article_table(spark, table_root)
    rejects = BatchLog(spark, quarantine_root, MESSAGE_REJECT)
    keywords = list(keywords)

    def process(batch: DataFrame, batch_id: int) -> None:
        arts = message_articles(batch).persist()
        try:
            rejects.write_batch(arts.filter(F.col("reason").isNotNull()), batch_id)
            matches = arts.filter(F.col("reason").isNull() & contains_all(F.col("text"), keywords))
            table.write_batch(matches, batch_id)
        finally:
            arts.unpersist()

    stream = topic_stream(spark, topic_root, topic, files_per_batch)
    return start(stream, process, table.checkpoint, trigger, interval, name="topic_filter_store")


RELAY_ROW = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("value", T.StringType())]
)


def relay_to_landing(
    spark: SparkSession,
    topic_root: str,
    topic: str,
    landing: str,
    out_root: str,
    checkpoint: str,
    trigger: str = "available_now",
    interval: str = "3 seconds",
):
    """Write each message value of ``topic`` as one line of text into ``landing``.

    Each batch writes its own ``batch=N`` partition (replaced on retry) and a
    record of what it relayed; values holding a line break and tombstones go to
    the quarantine instead.
    """
    relayed = BatchLog(spark, f"{out_root}/relayed", RELAY_ROW)
    rejects = BatchLog(spark, f"{out_root}/quarantine", MESSAGE_REJECT)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = relay_lines(batch).persist()
        try:
            rejects.write_batch(lines.filter(F.col("reason").isNotNull()), batch_id)
            ok = lines.filter(F.col("reason").isNull())
            (
                ok.select("value", F.lit(int(batch_id)).alias("batch"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch")
                .text(landing)
            )
            relayed.write_batch(ok, batch_id)
        finally:
            lines.unpersist()

    stream = topic_stream(spark, topic_root, topic)
    return start(stream, process, checkpoint, trigger, interval, name="relay")


def record_stream(stream: DataFrame, out: str, checkpoint: str, trigger: str = "available_now"):
    """Append a stream to a Parquet folder through Spark's exactly-once file sink.

    The sink's own commit log makes a restarted query skip files it already
    committed, so ``out`` holds every input row exactly once.
    """
    w = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out)
    w = w.trigger(availableNow=True) if trigger == "available_now" else w.trigger(processingTime=trigger)
    return w.start()


def console_preview(
    spark: SparkSession,
    landing: str,
    preview_root: str,
    checkpoint: str,
    keywords: Sequence[str] = DEFAULT_KEYWORDS,
    files_per_batch: int = 1,
    emit: Callable[[str], None] = print,
    label: str = "Article",
    trigger: str = "available_now",
    interval: str = "3 seconds",
):
    """Print the first 10 keyword matches of each batch as ``Article{title='...'}``.

    A batch holds ``files_per_batch`` landing files; a batch with more than 10
    matches is marked as cut.  What was printed is also kept in
    ``preview_root`` as ``(source, n, line, more)``.
    """
    log = BatchLog(spark, preview_root, PREVIEW_ROW)
    keywords = list(keywords)

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = classify_articles(batch)
        matches = lines.filter(F.col("reason").isNull() & contains_all(F.col("text"), keywords))
        shown = matches.select("source", "arrived_at", "line_id", display_line(F.col("title"), label).alias("line"))
        rows = preview_rows(shown, ARRIVAL_ORDER)
        print_preview(rows, batch_id, emit)
        if rows:
            kept = [(r["source"], r["n"], r["line"], r["more"]) for r in rows]
            log.write_batch(spark.createDataFrame(kept, PREVIEW_ROW), batch_id)

    return start(read_feed(spark, landing, files_per_batch), process, checkpoint, trigger, interval, name="console")


INTAKE_ROW = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("lines", T.LongType())]
)


def intake_report(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, files_per_batch: int = 1,
    trigger: str = "available_now",
    interval: str = "3 seconds",
):
    """Read at most ``files_per_batch`` landing files per batch and record what each batch held."""
    log = BatchLog(spark, out_root, INTAKE_ROW)

    def process(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("source").agg(F.count_distinct("line_id").alias("lines"))
        log.write_batch(counts, batch_id)

    return start(read_feed(spark, landing, files_per_batch), process, checkpoint, trigger, interval, name="intake")


WINDOW_ROW = T.StructType(
    [
        T.StructField("batch_start", T.TimestampType()),
        T.StructField("lines", T.LongType()),
        T.StructField("articles", T.LongType()),
    ]
)


def arrival_windows(
    spark: SparkSession, landing: str, out_root: str, checkpoint: str, interval_seconds: int = 3,
    trigger: str = "interval", files_per_batch: int | None = None, copies_within: str | None = None,
):
    """Count lines and valid articles per arrival window, as a streaming aggregation.

    The query triggers every ``interval_seconds``, so live, arrival and processing time agree.  The counts
    so far are in Spark's state store; each batch records the windows that it changed, and
    :func:`window_report` reads the last state of each.  A line counts once, however often it is
    delivered.  For that its id is remembered, for ever or, with ``copies_within`` (such as
    ``"7 days"``), as long as copies are expected; lines that arrive later than that are dropped.
    """
    log = BatchLog(spark, out_root, WINDOW_ROW)
    lines = read_feed(spark, landing, files_per_batch).select("line_id", "arrived_at", "value")
    known = ["line_id"]
    if copies_within:
        # A copy has the arrival time of the first delivery, so that can say when an id is forgotten.
        lines, known = lines.withWatermark("arrived_at", copies_within), ["line_id", "arrived_at"]
    marked = classify_articles(lines).select("line_id", "arrived_at", F.col("reason").isNull().alias("article"))
    counts = marked.dropDuplicates(known).groupBy(F.window("arrived_at", f"{interval_seconds} seconds").alias("window")).agg(
        F.count("*").alias("lines"), F.count_if("article").alias("articles")
    )
    changed = counts.select(F.col("window.start").alias("batch_start"), "lines", "articles")
    return start(changed, log.write_batch, checkpoint, trigger, interval=f"{interval_seconds} seconds",
                 name="arrival_windows", output_mode="update")


def window_report(spark: SparkSession, out_root: str) -> DataFrame:
    """Per arrival window: distinct lines and valid articles, as of the last batch that changed it."""
    return latest_by_key(BatchLog(spark, out_root, WINDOW_ROW).read(), ["batch_start"], ["batch_id"], ["lines", "articles"])
