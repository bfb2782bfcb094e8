"""Keyed "last write wins" and ordered numbering, distributed.

Both are the shuffles the ingestion jobs cannot avoid, so they are written to
stay balanced when one key is very hot (a live blog rewritten all month):

* :func:`latest_by_key` is a grouped ``max_by``.  Spark aggregates it partially
  on the map side, so a hot key ships one row per map task, not all its rows.
* :func:`top_n_per_group` filters ``row_number() <= n``; Spark plans that as a
  partial ``WindowGroupLimit`` before the exchange, bounding a hot group at
  ``n`` rows per map task.
* :func:`global_positions` numbers rows in a total order without a single-task
  window: a range partitioning splits the order into balanced slices, each slice
  counts itself, and a prefix sum over the per-slice totals (one row per slice)
  gives every slice its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstream.session import checkpoint_root


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    ``order`` must be unique within a key for a deterministic result.  Rows
    whose order columns are all NULL rank lowest.  Output columns are ``keys``
    followed by ``columns`` (default: every other column of ``df``).
    """
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    order_key = F.struct(*[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in columns])
    best = F.max_by(payload, order_key).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], n: int, rank_col: str = "n"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in ``rank_col``."""
    w = Window.partitionBy(*groups).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def global_positions(
    df: DataFrame,
    order: Sequence[str],
    name: str = "position",
    weight: str | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in the total ``order``.

    With ``weight``, the position is the sum of ``weight`` over all rows before
    it (an exclusive prefix sum), e.g. the first element number of each file.
    Rows that tie on ``order`` get adjacent positions in arbitrary order; a
    seeded random tiebreaker spreads a large run of ties (say, a third of the
    rows being identical copies) over many slices instead of one.

    The numbered rows are checkpointed so that a lost executor cannot renumber
    a slice differently on recomputation.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if slices is None:
        slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keys = [*order, "_tie"]
    ordered = df.withColumn("_tie", F.rand(17))
    ordered = ordered.repartitionByRange(slices, *keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumn("_slice", F.spark_partition_id())
    if weight is None:
        local = F.monotonically_increasing_id() - F.shiftleft(F.col("_slice").cast("long"), 33)
        ordered = ordered.withColumn("_local", local).withColumn("_w", F.lit(1).cast("long"))
    else:
        w = Window.partitionBy("_slice").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
        ordered = ordered.withColumn("_w", F.col(weight).cast("long")).withColumn(
            "_local", F.coalesce(F.sum("_w").over(w), F.lit(0)).cast("long")
        )
    numbered = ordered.checkpoint(eager=True)
    # One row per slice: its total and, by a prefix sum, its first position.
    totals = numbered.groupBy("_slice").agg(F.sum("_w").alias("_total"))
    starts = totals.withColumn(
        "_start",
        F.coalesce(
            F.sum("_total").over(
                Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).cast("long"),
    ).select("_slice", "_start")
    # ``starts`` has one row per slice, so its size is bounded by ``slices``.
    out = numbered.join(F.broadcast(starts), "_slice").withColumn(
        name, (F.col("_start") + F.col("_local")).cast("long")
    )
    return out.drop("_slice", "_local", "_w", "_start", "_tie")
