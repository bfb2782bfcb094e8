"""Alerts when an article begins or stops matching a keyword rule.

Landing files overlap in time, so a later batch can bring an earlier revision.  The
job therefore remembers every revision in a few thin columns, with the rules it matches, and
changes are read from all revisions in arrival order.  They don't depend on how
the feed was cut into batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.operators.feed import ARRIVAL_ORDER, classify_articles, dedupe_deliveries
from inkstream.operators.keywords import matched_rules
from inkstream.operators.running import with_neighbours
from inkstream.sources.batch_log import BatchLog
from inkstream.sources.landing import read_feed
from inkstream.streaming.runner import start

#: A valid line has id, title and rules; an invalid one has source, value and reason.
REVISION_ROW = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("rules", T.ArrayType(T.LongType())),
        T.StructField("source", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)


def revision_log(spark: SparkSession, root: str) -> BatchLog:
    return BatchLog(spark, root, REVISION_ROW, partition_by=("outcome",))


def record_revisions(
    spark: SparkSession,
    landing: str,
    rules: Sequence[tuple[int, Sequence[str]]],
    root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: str = "available_now",
    interval: str = "3 seconds",
):
    """Stream the landing folder and remember which rules each revision matches; quarantine invalid lines."""
    log = revision_log(spark, root)
    valid = F.col("reason").isNull()

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = classify_articles(batch)
        log.write_batch(
            lines.select(
                "line_id", "arrived_at", F.when(valid, F.col("id")).alias("id"), F.when(valid, F.col("title")).alias("title"),
                F.when(valid, F.array_sort(F.array_distinct(matched_rules(F.col("text"), rules)))).alias("rules"),
                F.when(~valid, F.col("source")).alias("source"), F.when(~valid, F.col("value")).alias("value"), "reason",
                F.when(valid, "kept").otherwise("rejected").alias("outcome"),
            ),
            batch_id,
        )

    return start(read_feed(spark, landing, files_per_batch), process, checkpoint, trigger, interval, name="rule_alerts")


def rule_changes(revisions: DataFrame) -> DataFrame:
    """One row per rule and revision that begins (``start``) or ends (``stop``) the article's matching.

    ``revisions`` has line_id, arrived_at, id, title and ``rules``, the sorted ids of the rules that the
    revision matches.  Before its first revision an article matches nothing.
    """
    known = dedupe_deliveries(revisions.select("line_id", "arrived_at", "id", "title", "rules"))
    seen = with_neighbours(known, ["id"], ARRIVAL_ORDER, before={"previous": F.struct(*ARRIVAL_ORDER, "rules")})
    was = F.coalesce("previous.rules", F.array().cast("array<bigint>"))

    def only_in(rules: Column, others: Column, change: str) -> Column:
        return F.transform(F.array_except(rules, others), lambda rule: F.struct(rule.alias("rule_id"), F.lit(change).alias("change")))

    changes = F.concat(only_in(F.col("rules"), was, "start"), only_in(was, F.col("rules"), "stop"))
    return seen.select("line_id", "id", "title", F.inline(changes)).select("rule_id", "line_id", "id", "title", "change")


def read_rule_changes(spark: SparkSession, root: str) -> DataFrame:
    """The changes among all revisions remembered so far."""
    return rule_changes(revision_log(spark, root).read().filter("outcome = 'kept'"))
