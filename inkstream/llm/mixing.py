"""Mix sources of documents to target weights by systematic sampling.

Each source gets a target number of words.  Its documents then stand in a line,
each as long as the copies that the target expects of it, and a copy is emitted for every
integer boundary that a document crosses, after one random offset for the whole
source.  The line is in order of size, so short and long documents are taken in the
same proportion and the words taken stay near the target.

Everything is a column expression.  Only sizes and keys are sorted, over all
tasks alike, so a source that holds a third of all documents is no special case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from inkstream.operators.latest import global_positions
from inkstream.session import checkpoint_root

#: What the sources weigh, in their order by code point, again and again.
WEIGHTS = (5, 2, 1)
#: Words in the mix for each word in the documents.
SHARE = 1.5
#: No source, and no document, is taken more often.
MAX_REPEATS = 2

#: A word is a run of anything but the ASCII white space.
_WORDS = r"[^ \t-\r]++"


def text_size(text: Column) -> Column:
    """The words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORDS)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Add ``weight``: ``weights`` again and again over the sources in code point order, null last."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int")).cast("double"))


def source_targets(sources: DataFrame, share: float = SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Add ``target``: the words to take from each source of ``(source, source_size, weight)``.

    All targets together are ``share`` times all sizes.  They go by weight, except that
    none is above ``max_repeats`` times its source's size: what is too much there goes to the
    others by weight, until no target is above (or all are full).

    Sources are what people give weights to, one row each, so one task orders them.
    """
    # Sources that fill up first come first.  Shared by weight after the first n are full, the rest has the level of the nth row;
    # that rises as long as the next source is full too, so the highest level is where the sharing ends.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    room = F.col("source_size") * F.lit(float(max_repeats))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum(room).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levelled = sources.withColumn("_level", level)
    return levelled.withColumn("target", F.least(F.max("_level").over(everything) * F.col("weight"), room)).drop("_level")


def _with_copies(rows: DataFrame, weights: Sequence[float], share: float, max_repeats: float, seed: int) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``source``, ``size``, ``tie`` and others."""
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    placed = global_positions(rows, ["source", "size", "tie"], name="place")
    sizes = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("place").alias("first_place"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    plan = source_targets(cycled_weights(sizes, weights), share, max_repeats).select(
        F.col("source").alias("of"), "source_size", "target", "first_place", rate.alias("rate"), offset.alias("offset")
    )
    before = F.col("offset") + F.col("rate") * (F.col("place") - F.col("first_place"))
    after = F.col("offset") + F.col("rate") * (F.col("place") - F.col("first_place") + 1)
    return (
        placed.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("copies", (F.floor(after) - F.floor(before)).cast("int"))
        .drop("of", "first_place", "rate", "offset", "place", "tie")
    )


def copies(
    documents: DataFrame, *, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.

    ``documents`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    ``size`` is the text's number of words, ``source_size`` and ``target`` are in words too.
    The same rows and ``seed`` give the same copies.

    Null and empty texts have size 0.  Documents without a source form one of their own.
    A source without words has target 0 and is not taken.  Rows that repeat an id count
    each, and an empty table gives an empty one.
    """
    rows = documents.select("doc_id", "source", text_size(F.col("text")).alias("size"))
    tie = F.struct(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
    return _with_copies(rows.withColumn("tie", tie), weights, share, max_repeats, seed)


def mix(
    documents: DataFrame, *, weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_repeats: float = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """The mixed documents: rows of ``documents`` with all their columns, each as often as :func:`copies` says.

    Rows travel whole here, once; where the counts are enough, :func:`copies` moves only keys and sizes.
    """
    row = F.struct(*documents.columns)
    rows = documents.select(row.alias("row"), "source", text_size(F.col("text")).alias("size"))
    tie = F.struct(F.xxhash64(F.lit(seed), "row.doc_id"), F.xxhash64(F.lit(seed), "row"))
    taken = _with_copies(rows.withColumn("tie", tie), weights, share, max_repeats, seed)
    return taken.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
