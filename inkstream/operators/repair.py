"""Cures for feed lines that break the article rule in a way with one clear remedy.

A producer that wraps its article in an array, sends its id as a number or writes ``Title`` for
``title`` means an article all the same.  Other faults stay in quarantine.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.functions import json_fields as J
from inkstream.operators.feed import ARRIVAL_ORDER, classify_articles
from inkstream.operators.latest import latest_by_key


def _renamed(text: Column, name: str) -> Column:
    """``text`` with the only key that differs from ``name`` in ASCII case renamed to it, if ``name`` is missing."""
    keys = F.json_object_keys(text)
    alike = F.filter(keys, lambda k: F.translate(k, string.ascii_uppercase, string.ascii_lowercase) == name)
    # In one-line JSON a key stands between a quote and a quote with a colon; inside strings quotes are escaped.
    renamed = F.replace(text, F.concat(F.lit('"'), F.get(alike, F.lit(0)), F.lit('":')), F.lit(f'"{name}":'))
    return F.when(~F.array_contains(keys, name) & (F.size(alike) == 1), renamed).otherwise(text)


def cured_line(value: Column) -> Column:
    """The line as one-line JSON with every cure applied, to be judged by the article rule; NULL if it isn't JSON.

    An array of exactly one object gives that object, an id of bare digits becomes text, and a missing
    ``id``, ``title`` or ``text`` takes the value of the only key that differs from it just in case.
    """
    alone = (F.json_array_length(value) == 1) & value.rlike(r"^\s*\[\s*\{")
    text = F.when(J.is_strict(value), F.when(alone, F.get_json_object(value, "$[0]")).otherwise(F.get_json_object(value, "$")))
    for name in J.ARTICLE_FIELDS:
        text = _renamed(text, name)
    return F.regexp_replace(text, r'"id":(\d+)(?=[,}])', '"id":"$1"')


def replay_quarantine(rejected: DataFrame) -> DataFrame:
    """:func:`classify_articles` of the quarantined lines once cured; those without a cure keep their ``reason``."""
    # The cured text sits in a one-element explode so that it is made once.
    lines = rejected.select(*[c for c in rejected.columns if c not in J.ARTICLE_FIELDS])
    cured = lines.withColumnRenamed("reason", "fault").select("*", F.explode(F.array(cured_line(F.col("value")))).alias("cured"))
    judged = classify_articles(cured, "cured")
    return judged.withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("fault"))).drop("cured", "fault")


def merge_repaired(articles: DataFrame, repaired: DataFrame) -> DataFrame:
    """The last line of every id over valid and repaired ones: id, title, text, line_id and ``repaired``."""
    columns = ["id", "title", "text", *ARRIVAL_ORDER]
    rows = articles.select(*columns, F.lit(False).alias("repaired")).unionByName(repaired.select(*columns, F.lit(True).alias("repaired")))
    return latest_by_key(rows, ["id"], ARRIVAL_ORDER, ["title", "text", "line_id", "repaired"])
