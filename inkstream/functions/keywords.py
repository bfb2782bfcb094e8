"""Keyword predicates: every keyword must occur as a case-sensitive substring."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_all(text: Column, keywords: Iterable[str]) -> Column:
    """True when ``text`` is not NULL and contains every keyword.

    Order, adjacency and word boundaries do not matter; case does.  A repeated
    keyword acts once and an empty list keeps every non-NULL text.  Each test is
    a plain ``contains``, which Spark can push into a Parquet scan.
    """
    cond = text.isNotNull()
    for word in dict.fromkeys(keywords):
        cond = cond & text.contains(word)
    return cond


def contains_all_of_array(text: Column, keywords: Column) -> Column:
    """Like :func:`contains_all` for keywords held in an array column."""
    return text.isNotNull() & F.forall(keywords, lambda word: F.contains(text, word))
