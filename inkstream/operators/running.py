"""Running values along the rows of a key, however many rows one key has.

A window partitioned by key puts a live blog that is rewritten all month into one
task.  Here the rows are split by range over key and order, so a frequent key fills
several slices; each slice runs on its own, and what a slice hands on to the next
is one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkstream.session import checkpoint_root


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    before: Mapping[str, Column] | None = None,
    after: Mapping[str, Column] | None = None,
    slices: int | None = None,
) -> DataFrame:
    """Add, by name, the greatest value among the earlier rows of a key and the least among the later ones.

    The previous row's value is the greatest ``struct(*order, value)``.  ``order`` must be
    unique within a key and ``keys`` not null.  NULL values don't count; where there are no
    others, the result is NULL.  The rows are checkpointed, so a lost executor can't slice
    them differently.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    slices = slices or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    wanted = [(name, value, F.max, F.greatest, False) for name, value in (before or {}).items()]
    wanted += [(name, value, F.min, F.least, True) for name, value in (after or {}).items()]
    sliced = df.select("*", *[value.alias(f"_{name}") for name, value, *_ in wanted])
    sliced = sliced.repartitionByRange(slices, *keys, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()

    def earlier(window_keys: Sequence[str], columns: Sequence[str], backwards: bool):
        ordered = [F.col(c).desc() if backwards else F.col(c).asc() for c in columns]
        return Window.partitionBy(*window_keys).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)

    totals = sliced.groupBy(*keys, "_slice").agg(F.lit(True).alias("_some"), *[best(f"_{name}").alias(f"_{name}") for name, _, best, _, _ in wanted])
    handed = totals.select(
        *keys, "_slice",
        *[F.max("_some").over(earlier(keys, ["_slice"], backwards)).alias(f"_from_{backwards}") for backwards in {w[4] for w in wanted}],
        *[best(f"_{name}").over(earlier(keys, ["_slice"], backwards)).alias(f"_handed_{name}") for name, _, best, _, backwards in wanted],
    )
    received = [c for c in handed.columns if c.startswith("_from_")]
    # Only the first and the last key of a slice can go on elsewhere, so there are at most two rows per slice.
    handed = handed.filter(F.coalesce(*received, F.lit(False))).drop(*received)
    own = sliced.select(
        "*", *[best(f"_{name}").over(earlier(["_slice", *keys], order, backwards)).alias(f"_own_{name}") for name, _, best, _, backwards in wanted]
    )
    return own.join(F.broadcast(handed), [*keys, "_slice"], "left").select(
        *df.columns, *[merge(f"_own_{name}", f"_handed_{name}").alias(name) for name, _, _, merge, _ in wanted]
    )
