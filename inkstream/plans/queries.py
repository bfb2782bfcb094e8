"""Named batch queries over a folder of tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet`` (``wire_lines``, ``article_archives``, ``topic_messages``,
``news_articles``, ``store_cells``, ``keyword_rules``), and returns a
DataFrame.  Queries whose job writes a table (a quarantine, a compacted
store, a topic) write it to a fresh folder under ``spark.checkpoint.dir`` and
return what was written, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.codecs import key_hex, utf8_bytes
from inkstream.functions.keywords import contains_all
from inkstream.operators import cells as C
from inkstream.operators import feed as FD
from inkstream.operators import keywords as K
from inkstream.operators import repair as RP
from inkstream.operators import intakes as U
from inkstream.operators.encode import JSON_OPTIONS, encode_json_lines as _encode_json_lines
from inkstream.operators.latest import global_positions, top_n_per_group
from inkstream.operators.latest import latest_by_key as _latest_by_key
from inkstream.plans.tables import table
from inkstream.schemas import ARTICLE
from inkstream.session import work_path
from inkstream.sources.cell_store import compact, read_cells, write_article_versions
from inkstream.sources.feed_archive import write_daily_archives
from inkstream.sources.outcomes import write_apart
from inkstream.sources.split_archives import unpack_archive_files

DEFAULT_KEYWORDS = ("big", "data")
NEWS = "news"


# ---------------------------------------------------------------- feed lines


def dedupe_redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed with redelivered copies removed; one row per line_id."""
    out = work_path(spark, "deduplicated-lines")
    FD.dedupe_deliveries(table(spark, folder, "wire_lines")).write.parquet(out)
    return spark.read.parquet(out).select("line_id", "arrived_at", "source", "value")


def parse_articles(spark: SparkSession, folder: str, on_error: str = "quarantine") -> DataFrame:
    """Write the strictly parsed (line_id, id, title, text) of every valid feed line, and the quarantine.

    Each line is parsed once and written once; with ``on_error="fail"`` the first invalid line
    fails the job instead.
    """
    lines = table(spark, folder, "wire_lines")
    out = work_path(spark, "articles")
    if on_error == "fail":
        FD.dedupe_deliveries(FD.parse_articles(lines, keep=("line_id",), on_error="fail")).write.parquet(f"{out}/articles")
        return spark.read.parquet(f"{out}/articles")
    kept, _ = write_apart(FD.dedupe_deliveries(FD.articles_or_lines(FD.classify_articles(lines))), out)
    return kept.select("line_id", "id", "title", "text")


def quarantine_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the quarantine: every invalid feed line with its reason."""
    lines = table(spark, folder, "wire_lines")
    out = work_path(spark, "quarantine")
    FD.dedupe_deliveries(FD.quarantine_lines(FD.classify_articles(lines))).write.parquet(out)
    return spark.read.parquet(out)


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid feed lines counted by reason."""
    return FD.quarantine_report(table(spark, folder, "wire_lines"))


def parse_full_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Valid feed lines under the full raw article schema, as typed flat columns."""
    return FD.dedupe_deliveries(FD.parse_full_articles(table(spark, folder, "wire_lines")))


def quarantine_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Cure quarantined lines where the cure is clear and merge them into the article table, where they first arrived."""
    out = work_path(spark, "replay")
    lines = FD.articles_or_lines(FD.classify_articles(table(spark, folder, "wire_lines")))
    articles, rejected = write_apart(FD.dedupe_deliveries(lines), f"{out}/lines")
    repaired, _ = write_apart(RP.replay_quarantine(rejected), f"{out}/quarantine")
    RP.merge_repaired(articles, repaired).write.parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def extract_title(spark: SparkSession, folder: str) -> DataFrame:
    """Write each feed line's title as text, whatever its JSON type; lines without one go to quarantine."""
    t = FD.extract_title(table(spark, folder, "wire_lines"), keep=("line_id", "source", "value"))
    # A line with a title isn't kept whole.
    raw = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("source", "value")]
    kept, _ = write_apart(FD.dedupe_deliveries(t.select("line_id", *raw, "reason", "title")), work_path(spark, "titles"))
    return kept.select("line_id", "title")


def revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per article id: revisions, arrival span, distinct titles and last line."""
    return FD.revision_history(table(spark, folder, "wire_lines"))


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct article ids per UTC arrival day."""
    return FD.approx_distinct_ids(table(spark, folder, "wire_lines"))


def batch_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first 10 distinct lines of every landing file in arrival order."""
    lines = table(spark, folder, "wire_lines").select("line_id", "arrived_at", "source").distinct()
    head = top_n_per_group(lines, ["source"], FD.ARRIVAL_ORDER, 10)
    return head.select("source", F.col("n").cast("int").alias("n"), "line_id")


def quarantine_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid feed lines per landing file and reason."""
    return FD.quarantine_by_source(table(spark, folder, "wire_lines"))


def arrival_lag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival day: how long after discovery the articles arrived."""
    return FD.arrival_lag_report(table(spark, folder, "wire_lines"))


def out_of_order_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions that a store ordered by discovery time would get wrong: they arrive after a later-discovered one."""
    return FD.out_of_order_revisions(table(spark, folder, "wire_lines"))


def rule_daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each keyword rule's articles, sites and mean sentiment per day of discovery."""
    return FD.rule_daily_trends(table(spark, folder, "wire_lines"), K.load_rules(table(spark, folder, "keyword_rules")))


def micro_batch_report(spark: SparkSession, folder: str, interval_seconds: int = 3) -> DataFrame:
    """Lines and valid articles per arrival window of ``interval_seconds``."""
    return FD.micro_batch_report(table(spark, folder, "wire_lines"), interval_seconds)


def feed_latest_matches(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Winning (id, title, text) per id among keyword matches, with ``lines``: its matching deliveries.

    One aggregation gives both; redelivered copies change neither the winner
    nor the distinct count, so the feed is not deduplicated first.
    """
    m = FD.matching_articles(lines, keywords)
    best = F.max_by(F.struct("title", "text"), F.struct(*FD.ARRIVAL_ORDER))
    agg = m.groupBy("id").agg(best.alias("_best"), F.count_distinct("line_id").alias("lines"))
    return agg.select("id", "_best.title", "_best.text", "lines")


# ------------------------------------------------------------------ articles


def filter_keywords(spark: SparkSession, folder: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Typed articles whose text contains every keyword."""
    arts = table(spark, folder, "news_articles").select("id", "title", "text")
    return K.filter_keywords(arts, keywords)


def keyword_rule_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (rule_id, id) for every keyword rule and article id it selects."""
    return K.keyword_rule_matches(table(spark, folder, "news_articles"), table(spark, folder, "keyword_rules"))


def keyword_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword rule: matching rows and distinct ids."""
    return K.keyword_match_counts(table(spark, folder, "news_articles"), table(spark, folder, "keyword_rules"))


def encode_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed article as one line of JSON, explicit nulls kept."""
    return _encode_json_lines(table(spark, folder, "news_articles"))


def to_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each writable article as its main:Title and main:Text cells."""
    return C.to_cells(table(spark, folder, "news_articles"))


# ------------------------------------------------------------------- store


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The visible (latest) version of every store cell."""
    return C.visible_cells(table(spark, folder, "store_cells")).select(
        "row_key", "family", "qualifier", "value", "version"
    )


def store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed store read as one row per article."""
    return C.store_rows(table(spark, folder, "store_cells"))


def store_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Every state each stored article has had, and when it held."""
    return C.store_timeline(table(spark, folder, "store_cells"))


def repair_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store without half-written revisions to a new location; return each article's newest whole write."""
    out = work_path(spark, "repaired-store")
    cells = table(spark, folder, "store_cells")
    C.whole_writes(cells).write.parquet(f"{out}/writes")
    writes = spark.read.parquet(f"{out}/writes")
    C.rolled_back_cells(cells, writes).write.parquet(f"{out}/cells")
    writes.filter("version is null").select("id").write.parquet(f"{out}/never_whole")
    return writes.filter("version is not null")


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the store with only visible cell versions to a new location and read it back."""
    out = work_path(spark, "compacted-store")
    compact(table(spark, folder, "store_cells"), out)
    return read_cells(spark, out)


def table_scan_columns(spark: SparkSession, folder: str, columns: Sequence[str] = ("main:Title",)) -> DataFrame:
    """Requested family:qualifier columns of the store, rows in row-key byte order."""
    return C.scan_columns(table(spark, folder, "store_cells"), columns)


def upsert_changes(spark: SparkSession, folder: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """What merging the feed's keyword matches into the store does to each id."""
    latest = feed_latest_matches(table(spark, folder, "wire_lines"), keywords)
    return C.upsert_changes(C.store_rows(table(spark, folder, "store_cells")), latest)


def _merge_feed(spark: SparkSession, folder: str, keywords: Sequence[str]) -> str:
    """Append the feed's winning keyword matches as new cell versions; return the segment path."""
    out = work_path(spark, "merge")
    lines = FD.articles_or_lines(FD.classify_articles(table(spark, folder, "wire_lines")), keywords)
    matches, _ = write_apart(FD.dedupe_deliveries(lines), f"{out}/lines")
    write_article_versions(_latest_by_key(matches, ["id"], list(FD.ARRIVAL_ORDER), ["title", "text"]), f"{out}/segment")
    return f"{out}/segment"


def merge_into_store(spark: SparkSession, folder: str, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Write the feed's keyword matches as new cell versions and read the merged store."""
    segment = _merge_feed(spark, folder, keywords)
    merged = read_cells(spark, f"{folder.rstrip('/')}/store_cells.parquet", segment)
    return C.store_rows(merged).select("id", "title", "text")


def merge_into_store_versions(
    spark: SparkSession, folder: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """The cell versions a merge of the feed's keyword matches appends to the store."""
    return read_cells(spark, _merge_feed(spark, folder, keywords))


# ------------------------------------------------------------------- topic


# ---------------------------------------------------------------- archives


# ----------------------------------------------------------------- all intakes
