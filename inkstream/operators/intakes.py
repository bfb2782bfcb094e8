"""One article table from every intake: feed lines, archive files and topic messages.

All three bring JSON texts.  They are laid out alike, parsed in one pass, and ordered
by time, so that the newest article of an id wins wherever it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstream.functions.codecs import utf8_text
from inkstream.operators.archives import unpack_archives
from inkstream.operators.feed import articles_or_lines, classify_articles
from inkstream.operators.latest import latest_by_key

#: Where times are equal, the later one here wins, then the greater place.
SOURCES = ("archive", "topic", "feed")
PLACE = ("major", "minor")


def intake_items(lines: DataFrame, archives: DataFrame, messages: DataFrame) -> DataFrame:
    """The texts of all intakes: ``source``, ``updated``, ``major``, ``minor``, ``value`` and ``fault``.

    The place ``(major, minor)`` is the line, the file and position, or the partition and offset.
    ``fault`` says why there is no text: an unreadable file, or a message without a value.
    """
    none = F.lit(None).cast("string")
    rows = [
        lines.select(F.lit("feed").alias("source"), F.col("arrived_at").alias("updated"), F.col("line_id").alias("major"),
                     F.lit(0).alias("minor"), "value", none.alias("fault")),
        unpack_archives(archives, keep=("file_id", "modified_at")).select(
            F.lit("archive").alias("source"), F.col("modified_at").alias("updated"), F.col("file_id").alias("major"),
            F.col("position").alias("minor"), "value", F.col("reason").alias("fault")),
        messages.select(F.lit("topic").alias("source"), F.col("timestamp").alias("updated"), F.col("partition").alias("major"),
                        F.col("offset").alias("minor"), utf8_text(F.col("value")).alias("value"),
                        F.when(F.col("value").isNull(), "tombstone").alias("fault")),
    ]
    out = [r.withColumn("major", F.col("major").cast("long")).withColumn("minor", F.col("minor").cast("long")) for r in rows]
    return out[0].unionByName(out[1]).unionByName(out[2])


def classify_items(items: DataFrame) -> DataFrame:
    """The items with ``reason`` (NULL for an article) and either the article's fields or the raw text."""
    rows = classify_articles(items).withColumn("reason", F.coalesce("fault", "reason")).drop("fault")
    return articles_or_lines(rows)


def quarantined_items(rejected: DataFrame) -> DataFrame:
    """The items that aren't articles, each once, with source, place, raw text and reason."""
    return rejected.select("source", *PLACE, "value", "reason").dropDuplicates(["source", *PLACE])


def current_articles(articles: DataFrame) -> DataFrame:
    """The newest article of every id: id, title, text, source and ``updated``."""
    priority = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    order = ["updated", "priority", *PLACE]
    return latest_by_key(articles.withColumn("priority", priority), ["id"], order, ["title", "text", "source", "updated"])
