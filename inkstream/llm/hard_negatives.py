"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

Both steps are threshold joins by inner product.  First each anchor looks for its
highest-scoring rows of the same label, then, below each of these positives, for the highest
rows of other labels within a window of scores.  A join starts with a high threshold and
lowers it until the window is full, or its lower end is reached.

What a threshold rules out is never computed.  Dimensions are in order of weight and
indexed in groups.  A row is left out of the index from the group on where the norms of what
follows are too small to reach the threshold alone.  Scores add up group by group, and a row
is dropped once its sum so far and the remaining norms can't reach any anchor's threshold.

Anchors are sent to the rows in blocks of bounded size; each task returns a short list
per window, however many rows are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from inkstream.session import checkpoint_root

POSITIVES = 5
NEGATIVES = 3
#: A negative scores this many hundredths of its positive's score.
LOWEST = 50
HIGHEST = 95
#: Components are rounded down to steps of one in so many, so scores are whole numbers.
STEPS = 256
ANCHOR_BLOCK = 20_000

_LEVELS = 6
_GROUPS = 4
_ROWS = 2048
_ANCHORS = 256
_ANY = 1 << 62


def reaching(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a row and an anchor whose inner product is at least the anchor's threshold, and that product."""
    order = np.argsort(-np.square(rows).sum(axis=0), kind="stable")
    x, q = rows[:, order], anchors[:, order]
    edges = np.unique(np.linspace(0, x.shape[1], _GROUPS + 1).astype(int))
    # The norm of what a vector has from each edge on.
    x_rest, q_rest = (np.sqrt(np.add.accumulate(np.square(v)[:, ::-1], axis=1)[:, ::-1]) for v in (x, q))
    x_rest, q_rest = (np.pad(v, ((0, 0), (0, 1)))[:, edges] * (1 + 1e-9) + 1e-9 for v in (x_rest, q_rest))
    # From the first group on where the rest can't reach a threshold alone, a row isn't indexed.
    indexed = (x_rest[:, :-1] >= (least[:, None] / q_rest[:, :-1]).min(axis=0)).sum(axis=1)
    own = np.argsort(-indexed, kind="stable")
    own = own[: np.count_nonzero(indexed)]
    score = np.zeros((len(own), len(q)))
    for g, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        n = int(np.searchsorted(-indexed[own], -g, "left"))  # the group's list: rows indexed beyond g groups
        score[:n] += x[own[:n], low:high] @ q[:, low:high].T
        after = np.minimum(indexed[own], g + 1)
        possible = (score + x_rest[own, after][:, None] * q_rest[:, after].T >= least).any(axis=1)
        own, score = own[possible], score[possible]
    after = indexed[own]
    row, anchor = np.nonzero(score + x_rest[own, after][:, None] * q_rest[:, after].T >= least)
    row = own[row]
    exact = np.empty(len(row))
    for i in range(0, len(row), 1 << 16):
        part = slice(i, i + (1 << 16))
        exact[part] = np.einsum("ij,ij->i", rows[row[part]], anchors[anchor[part]])
    enough = exact >= least[anchor]
    return row[enough], anchor[enough], exact[enough].astype(np.int64)


@dataclass
class Windows:
    """Anchors of one length, and the score windows that each of them wants filled."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    first: np.ndarray  # per anchor, and one more: its first window
    key: np.ndarray  # per window
    low: np.ndarray
    high: np.ndarray

    def part(self, begin: int, end: int) -> Windows:
        own = slice(self.first[begin], self.first[end])
        return Windows(
            self.ids[begin:end], self.labels[begin:end], self.vectors[begin:end],
            self.first[begin : end + 1] - self.first[begin], self.key[own], self.low[own], self.high[own],
        )


def highest(found: np.ndarray, count: int) -> np.ndarray:
    """Rows of (window, score, id): each window's ``count`` highest scores, ties by id; repeated rows count once."""
    found = np.unique(found * np.array([1, -1, 1]), axis=0)
    begin = np.searchsorted(found[:, 0], found[:, 0])
    return found[np.arange(len(found)) - begin < count] * np.array([1, -1, 1])


def _last(best: np.ndarray, number: int, count: int) -> np.ndarray:
    """The lowest score of each full window, and minus infinity for the others."""
    held = np.bincount(best[:, 0], minlength=number)
    last = np.full(number, -np.inf)
    last[held == count] = best[np.cumsum(held)[held == count] - 1, 1]
    return last


def _fill(windows: Windows, best: np.ndarray, ids, labels, vectors: np.ndarray, same_label: bool, count: int) -> np.ndarray:
    """The best rows of each window so far, with those of some more rows taken in."""
    number = np.diff(windows.first)
    of = np.repeat(np.arange(len(number)), number)
    reach = np.linalg.norm(windows.vectors, axis=1)[of] * np.linalg.norm(vectors, axis=1).max() + 1
    top, bottom = np.minimum(windows.high, reach), np.maximum(windows.low, -reach)
    last = _last(best, len(of), count)
    wanted = top >= np.maximum(bottom, last)
    for level in range(1, _LEVELS + 1):
        if not wanted.any():
            break
        # A full window takes what is no worse than its last row; any other lowers its threshold.
        threshold = np.where(np.isfinite(last), last, top - (top - bottom) * level / _LEVELS)
        least = np.full(len(number), np.inf)
        np.minimum.at(least, of[wanted], threshold[wanted])
        asked = np.flatnonzero(np.isfinite(least))
        row, anchor, score = reaching(vectors, windows.vectors[asked], least[asked])
        anchor = asked[anchor]
        fits = ((labels[row] == windows.labels[anchor]) == same_label) & (ids[row] != windows.ids[anchor])
        row, anchor, score = row[fits], anchor[fits], score[fits]
        times = number[anchor]
        window = np.arange(times.sum()) + np.repeat(windows.first[anchor] - (np.cumsum(times) - times), times)
        row, score = np.repeat(row, times), np.repeat(score, times)
        inside = (score >= windows.low[window]) & (score <= windows.high[window])
        best = highest(np.concatenate([best, np.stack([window, score, ids[row]], axis=1)[inside]]), count)
        # A window is settled once its last row is at or above the threshold, as all rows from there on are known.
        last = _last(best, len(of), count)
        wanted &= last < threshold
    return best


def _search(shared, same_label: bool, count: int):
    """The highest rows of each window among the task's."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {
            size: [windows.part(i, min(i + _ANCHORS, len(windows.ids))) for i in range(0, len(windows.ids), _ANCHORS)]
            for size, windows in shared.value.items()
        }
        best = {size: [np.zeros((0, 3), np.int64) for _ in own] for size, own in parts.items()}
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            width = np.diff(batch["vector"].offsets.to_numpy())
            for size in set(np.unique(width).tolist()) & set(parts):
                own = batch.filter(pa.array(width == size))
                vectors = own["vector"].flatten().to_numpy().reshape(-1, size)
                ids, labels = (own[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
                for i, windows in enumerate(parts[size]):
                    best[size][i] = _fill(windows, best[size][i], ids, labels, vectors, same_label, count)
        for size, own in parts.items():
            for windows, found in zip(own, best[size]):
                yield pa.RecordBatch.from_pydict(
                    {
                        "window": pa.array(windows.key[found[:, 0]], pa.int64()),
                        "score": pa.array(found[:, 1], pa.int64()),
                        "vec_id": pa.array(found[:, 2], pa.int64()),
                    }
                )

    return search


def _windows(anchors: list, wanted: dict[int, list[tuple[int, int, int]]]) -> dict[int, Windows]:
    """``wanted`` gives, by an anchor's place in the list, its windows as (key, low, high)."""
    out = {}
    for size in {len(a["vector"]) for a in anchors}:
        own = [i for i, a in enumerate(anchors) if len(a["vector"]) == size and wanted.get(i)]
        if own:
            key, low, high = np.array([w for i in own for w in wanted[i]], np.int64).T
            out[size] = Windows(
                np.array([anchors[i]["vec_id"] for i in own]), np.array([anchors[i]["label"] for i in own]),
                np.array([anchors[i]["vector"] for i in own]), np.cumsum([0] + [len(wanted[i]) for i in own]), key, low, high,
            )
    return out


def _join(rows: DataFrame, windows: dict[int, Windows], same_label: bool, count: int) -> DataFrame:
    """``window``, ``nth``, ``vec_id`` and ``score`` of each window's ``count`` highest rows."""
    shared = rows.sparkSession.sparkContext.broadcast(windows)
    found = rows.mapInArrow(_search(shared, same_label, count), "window long, score long, vec_id long").distinct()
    order = Window.partitionBy("window").orderBy(F.desc("score"), "vec_id")
    best = found.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= count).checkpoint()
    shared.destroy()
    return best


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    *,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    steps: int = STEPS,
    anchor_block: int = ANCHOR_BLOCK,
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` needs an integer ``vec_id``, ``embedding``, an array of numbers, and ``label``;
    ``anchors`` is a condition on its rows.  An anchor's positives are the ``positives``
    other rows of its label that score highest.  Each gets the ``negatives`` highest rows of other
    labels whose scores are ``lowest`` to ``highest`` hundredths of its own; if there are
    fewer, all.  A score is the inner product of the vectors in whole ``steps``; ties go
    to the smaller id.  It must stay below 2**53.

    Rows with a null id, label or vector, or with components that are null or not finite, take no
    part.  Only vectors of the same length are compared.  Rows that repeat an id and score the same count once.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), "label", whole.alias("vector"))
    asked = vectors.where(usable & anchors).select(F.col("vec_id").cast("long").alias("vec_id"), "label", whole.alias("vector"))
    asked = asked.distinct()
    blocks = max(1, -(-asked.count() // anchor_block))
    result = spark.createDataFrame([], T.StructType([T.StructField(name, T.IntegerType() if name == "rank" else T.LongType()) for name in (
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")]))
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        near = _join(rows, _windows(own, {i: [(i, -_ANY, _ANY)] for i in range(len(own))}), True, positives).collect()
        pairs = [(w, own[r["window"]]["vec_id"], r["vec_id"], r["score"]) for w, r in enumerate(near)]
        wanted: dict[int, list] = {}
        for (w, _, _, score), r in zip(pairs, near):
            low, high = -(-lowest * score // 100), highest * score // 100
            if low <= high:
                wanted.setdefault(r["window"], []).append((w, low, high))
        found = _join(rows, _windows(own, wanted), False, negatives)
        known = spark.createDataFrame(pairs, "window long, anchor_id long, positive_id long, positive_score long")
        result = result.union(
            found.join(known, "window").select(
                "anchor_id", "positive_id", F.col("nth").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score"),
            )
        )
    return result
