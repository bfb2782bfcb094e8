"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from inkstream.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that can be reached, for each node of ``links`` (a, b).

    Nodes that no link names don't appear; links with a null or with twice the same
    node count for nothing.  Each round points every node and its neighbours at
    the smallest of them, so paths shrink geometrically and long chains take a
    logarithmic number of rounds.  A round's links are checkpointed, so a lost
    executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)

    def settled(rows: DataFrame) -> tuple[DataFrame, tuple]:
        rows = rows.where("a > b").distinct().checkpoint()
        return rows, tuple(rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links, mark = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        # Every larger neighbour of a node moves to the smallest node around it ...
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = links.select(F.col("b").alias("a"), F.col("a").alias("v")).join(smallest, "a")
        moved = larger.select(F.col("v").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        # ... and so does every smaller one.
        lowest = moved.groupBy("a").agg(F.min("b").alias("m"))
        smaller = moved.join(lowest, "a")
        links, new = settled(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest))
        if new == mark:
            break
        mark = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
