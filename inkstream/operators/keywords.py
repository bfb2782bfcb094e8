"""Keyword filtering of articles, for one keyword list or a table of rules."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.functions.keywords import contains_all

# Rules are compiled into one projection; larger rule tables are processed in
# chunks of this many rules, each chunk one pass over the articles.
RULES_PER_PASS = 256
# Rules pass through the driver and into every plan; beyond this many, match by table instead.
MAX_RULES = 10_000


def filter_keywords(df: DataFrame, keywords: Iterable[str], column: str = "text") -> DataFrame:
    """Rows whose ``column`` contains every keyword as a case-sensitive substring."""
    return df.filter(contains_all(F.col(column), list(keywords)))


def load_rules(rules: DataFrame) -> list[tuple[int, list[str]]]:
    """Read the keyword rule table as ``[(rule_id, keywords), ...]``.

    Rules are configuration, not data: the table is read through the driver in
    chunks and compiled into expressions, so that matching needs no join.  More than
    ``MAX_RULES`` rules are refused.
    """
    if rules.limit(MAX_RULES + 1).count() > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} keyword rules")
    out = []
    for row in rules.select("rule_id", "keywords").toLocalIterator():
        out.append((int(row["rule_id"]), list(row["keywords"] or [])))
    return out


def matched_rules(text: Column, rules: Sequence[tuple[int, Sequence[str]]]) -> Column:
    """The ids of all rules that ``text`` matches, in the rules' order."""
    if not rules:
        return F.array().cast("array<bigint>")
    hits = [F.when(contains_all(text, kws), F.lit(rid).cast("long")) for rid, kws in rules]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def with_rule_matches(
    df: DataFrame, rules: Sequence[tuple[int, list[str]]], column: str = "text"
) -> DataFrame:
    """One row per input row and rule it matches, with ``rule_id`` added.

    Each row's text is tested against every rule in one projection (no join,
    no pairing of rows); the article is parsed and read once.
    """
    if not rules:
        return df.withColumn("rule_id", F.lit(None).cast("long")).limit(0)
    parts = []
    for i in range(0, len(rules), RULES_PER_PASS):
        chunk = rules[i : i + RULES_PER_PASS]
        parts.append(
            df.select("*", F.explode(matched_rules(F.col(column), chunk)).alias("rule_id"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rule_id", F.col("rule_id").cast("long"))


def keyword_rule_matches(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``(rule_id, id)`` for every rule and non-empty id it selects."""
    m = with_rule_matches(articles.select("id", "text"), load_rules(rules))
    return m.filter(F.col("id").isNotNull() & (F.col("id") != "")).select("rule_id", "id").distinct()


def keyword_match_counts(articles: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule: matching rows (duplicates counted) and distinct non-empty ids."""
    m = with_rule_matches(articles.select("id", "text"), load_rules(rules))
    valid_id = F.when(F.col("id") != "", F.col("id"))
    counts = m.groupBy("rule_id").agg(
        F.count("*").alias("matched_rows"), F.count_distinct(valid_id).alias("matched_ids")
    )
    # ``rules`` is the small side by construction (one row per rule).
    return (
        rules.select("rule_id", "name")
        .join(counts, "rule_id", "left")
        .select(
            "rule_id",
            "name",
            F.coalesce("matched_rows", F.lit(0)).cast("long").alias("matched_rows"),
            F.coalesce("matched_ids", F.lit(0)).cast("long").alias("matched_ids"),
        )
    )
