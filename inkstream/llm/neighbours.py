"""Nearest neighbours by cross-polytope hashing.

Each hash table turns all vectors with a pseudo-rotation (random signs and
Hadamard transforms, three times over) and files them under the signed axis that
they are nearest to.  A query looks into the buckets of its few nearest axes in every
table, and what it finds there is ranked by exact distance on the vectors as given.

The query set is sent to the rows, in blocks of bounded size, so rows aren't
copied per table or shuffled; each task returns a short list per query.  Equal
vectors are searched once: a vector that a third of all rows share is one row
that stands for the smallest of their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from inkstream.session import checkpoint_root

TABLES = 16
PROBES = 8
QUERY_BLOCK = 20_000
_ROWS = 4096
_CELLS = 1 << 22


def hadamard(x: np.ndarray) -> np.ndarray:
    """The orthonormal Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    step = 1
    while step < width:
        x = x.reshape(n, width // (2 * step), 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
    return x.reshape(n, width) / np.sqrt(width)


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """The rows' directions under the table's pseudo-rotation, padded to a power of two."""
    width = 1 << max(0, int(x.shape[1] - 1).bit_length())
    y = np.zeros((len(x), width), dtype=np.float32)
    y[:, : x.shape[1]] = x / np.linalg.norm(x, axis=1, keepdims=True)
    signs = np.random.default_rng([width, table]).choice(np.float32([-1, 1]), (3, width))
    for sign in signs:
        y = hadamard(y * sign).astype(np.float32)
    return y


def nearest_axes(y: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` signed axes nearest to each row, nearest first: 2 * axis, and 1 more for the negative end."""
    ends = np.stack([y, -y], axis=2).reshape(len(y), -1)
    count = min(count, ends.shape[1])
    some = np.argpartition(-ends, count - 1, axis=1)[:, :count]
    return np.take_along_axis(some, np.argsort(-np.take_along_axis(ends, some, 1), axis=1, kind="stable"), 1)


def _search(queries, k: int, tables: int, probes: int):
    """For each query, the k + 1 nearest candidates of the task's rows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list] = {}
        probed: dict[int, list[np.ndarray]] = {}
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            width = np.diff(batch["vector"].offsets.to_numpy())
            for size in np.unique(width).tolist():
                if size not in queries.value:
                    continue
                own = batch.filter(pa.array(width == size))
                rows = own["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)
                keys, wanted = queries.value[size]
                if size not in probed:
                    probed[size] = [nearest_axes(rotated(wanted, t), probes) for t in range(tables)]
                buckets = []
                for t in range(tables):
                    axis = nearest_axes(rotated(rows, t), 1)[:, 0]
                    order = np.argsort(axis, kind="stable")
                    buckets.append((order, np.searchsorted(axis[order], np.arange(2 * 2 ** int(size).bit_length() + 1))))
                ids = own["ids"].to_pylist()
                for q, key in enumerate(keys):
                    near = np.zeros(len(rows), dtype=bool)
                    for (order, begin), axes in zip(buckets, probed[size]):
                        for a in axes[q]:
                            near[order[begin[a] : begin[a + 1]]] = True
                    found = np.flatnonzero(near)
                    if len(found) <= k:
                        found = np.arange(len(rows))
                    distance = np.sqrt(np.square(rows[found] - wanted[q]).sum(axis=1))
                    if len(found) > k + 1:
                        limit = np.partition(distance, k)[k]
                        closest = distance <= limit
                        found, distance = found[closest], distance[closest]
                    own_best = best.setdefault(key, [])
                    own_best.extend((d, ids[i]) for d, i in zip(distance.tolist(), found.tolist()))
                    own_best.sort(key=lambda x: (x[0], x[1][0]))
                    del own_best[k + 1 :]
        rows = [(key, d, ids) for key, own in best.items() for d, ids in own]
        yield pa.RecordBatch.from_pydict(
            {
                "query": pa.array([r[0] for r in rows], pa.int64()),
                "score": pa.array([r[1] for r in rows], pa.float64()),
                "ids": pa.array([r[2] for r in rows], pa.list_(pa.int64())),
            }
        )

    return search


def nearest_neighbours(
    vectors: DataFrame,
    queries: Column,
    *,
    k: int = 10,
    tables: int = TABLES,
    probes: int = PROBES,
    query_block: int = QUERY_BLOCK,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of each query's k nearest rows.

    ``vectors`` needs an integer ``vec_id`` and ``embedding``, an array of numbers;
    ``queries`` is a condition on its rows that says which are queries.  A query
    finds all other rows but not itself; ties go to the smaller id.  If there are
    fewer than k, all are returned.

    Vectors that are null, empty, zero or hold nulls or numbers that aren't finite
    take no part, nor do rows with a null id.  Only vectors of the same length are
    compared.  Of rows that repeat an id and vector, one counts.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    vector = F.transform("embedding", lambda x: x.cast("double"))
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.withColumn("is_query", F.coalesce(queries, F.lit(False))).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    ).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"), "is_query").dropDuplicates(["vec_id", "vector"])
    # Of equal vectors, the k + 1 smallest ids are all that any query can return.
    alike = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        usable.withColumn("nth", F.row_number().over(alike)).where(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint()
    )
    asked = usable.where("is_query").join(distinct.select("vector", F.col("ids")[0].alias("query")), "vector")
    asked = asked.select("query", F.col("vec_id").alias("query_id"), "vector").checkpoint()
    wanted = asked.dropDuplicates(["query"]).select("query", "vector")
    blocks = max(1, -(-wanted.count() // query_block))
    found = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).collect()
        sizes = {len(r["vector"]) for r in rows}
        own = {
            size: ([r["query"] for r in rows if len(r["vector"]) == size], np.array([r["vector"] for r in rows if len(r["vector"]) == size]))
            for size in sizes
        }
        part = distinct.mapInArrow(
            _search(spark.sparkContext.broadcast(own), k, tables, probes), "query long, score double, ids array<long>"
        )
        found = part if found is None else found.union(part)
    nearest = Window.partitionBy("query").orderBy("score", "vec_id")
    found = (
        found.select("query", "score", F.explode("ids").alias("vec_id"))
        .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k + 1).drop("nth")
    )
    own_nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        asked.select("query", "query_id").join(found, "query").where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(own_nearest)).where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
    )
