"""Score documents with a logistic regression over hashed word n-grams.

Runs of letters and runs of punctuation both count as words, and words and word
pairs are hashed into a fixed number of weights.  All pairs of twice the same word
share one weight.  A document's features are the
shares that its n-grams have in it, and its score is their dot product with the
weights.  Weights are learned by follow-the-regularised-leader updates: each
partition of the training rows makes its own pass, and the passes are averaged
after every epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from inkstream.llm.words import Words, byte_class, mix, word_pieces
from inkstream.session import checkpoint_root

#: Training uses at most this many labelled documents; more don't change the weights noticeably.
MAX_TRAINING_DOCUMENTS = 10_000
WEIGHT_BITS = 18
EPOCHS = 8
PARTITIONS = 8
THRESHOLD = 0.3

_WORDS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)).astype(np.uint8)
_PUNCTUATION = byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E)).astype(np.uint8)
KIND = _WORDS + 2 * _PUNCTUATION


def _slots(words: Words, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weight slots of all words and word pairs, with their text and their number in it."""
    row = words.row()
    same = row[1:] == row[:-1]
    again = words.code[1:] == words.code[:-1]
    pairs = np.where(again, np.uint64(1), words.code[:-1] * np.uint64(3) + words.code[1:])
    pairs = mix(pairs)[same]
    slots = (np.concatenate([words.code, pairs]) >> np.uint64(64 - bits)).astype(np.int64)
    rows = np.concatenate([row, row[1:][same]])
    return slots, rows, np.bincount(rows, minlength=len(words.first) - 1)


@dataclass
class Weights:
    bias: float
    slots: np.ndarray  # float32, 2 ** bits of them

    def score(self, words: Words) -> np.ndarray:
        slots, rows, size = _slots(words, int(len(self.slots)).bit_length() - 1)
        total = np.bincount(rows, self.slots[slots].astype(np.float64), minlength=len(size))
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.sqrt(np.maximum(size, 1)), -40, 40)))


def _features(bits: int):
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words in word_pieces(batches, KIND, fold=False):
            slots, rows, size = _slots(words, bits)
            out = []
            order = np.argsort(rows, kind="stable")
            for own, n in zip(np.split(slots[order], np.cumsum(size)[:-1]), size):
                slot, count = np.unique(own, return_counts=True)
                out.append((slot.astype(np.int32), (count / np.sqrt(max(n, 1))).astype(np.float32)))
            yield pa.RecordBatch.from_pydict(
                {
                    "label": piece["label"],
                    "slots": pa.array([s for s, _ in out], pa.list_(pa.int32())),
                    "amounts": pa.array([a for _, a in out], pa.list_(pa.float32())),
                }
            )

    return features


def _ftrl(rows: pd.DataFrame, z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> None:
    """One pass of per-coordinate FTRL-proximal updates; the last coordinate is the bias."""
    for label, slots, amounts in zip(rows["label"], rows["slots"], rows["amounts"]):
        at = np.append(slots, len(z) - 1).astype(np.int64)
        x = np.append(amounts, 1.0)
        w = _weights(z[at], n[at], alpha, beta, l1, l2)
        p = 1 / (1 + np.exp(-np.clip(w @ x, -40, 40)))
        g = (p - label) * x
        grown = n[at] + g * g
        z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
        n[at] = grown


def _weights(z: np.ndarray, n: np.ndarray, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))


def train(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    bits: int = WEIGHT_BITS,
    epochs: int = EPOCHS,
    alpha: float = 0.5,
    beta: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.01,
) -> Weights:
    """Learn weights from the documents that ``labels`` marks 0 or 1 in its column ``label``.

    If more than ``max_documents`` are labelled, those with the smallest hashed ids
    are used.  Rows with a null id or label are ignored.  Without any label,
    every document scores one half.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    chosen = (
        labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
        .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    )
    rows = (
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("text", "label").mapInArrow(_features(bits), "label int, slots array<int>, amounts array<float>")
        .repartition(PARTITIONS).checkpoint()
    )
    state = np.zeros((2, (1 << bits) + 1))
    for _ in range(epochs):
        start = spark.sparkContext.broadcast(state)

        def one_pass(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            (z, n), some = start.value.copy(), False
            for part in parts:
                some |= len(part) > 0
                _ftrl(part, z, n, alpha, beta, l1, l2)
            if some:
                yield pd.DataFrame({"state": [np.stack([z, n]).astype(np.float32).tobytes()]})

        passes = rows.mapInPandas(one_pass, "state binary").collect()
        if not passes:
            break
        state = np.mean([np.frombuffer(r["state"], np.float32).reshape(2, -1) for r in passes], axis=0, dtype=np.float64)
    weights = _weights(state[0], state[1], alpha, beta, l1, l2)
    return Weights(float(weights[-1]), weights[:-1].astype(np.float32))


def score(documents: DataFrame, weights: Weights, *columns: str | Column) -> DataFrame:
    """The chosen columns of every document, with ``score``: the probability of label 1.

    Null and empty texts have no features and get the score that the bias alone gives.
    """
    rows = documents.select(*columns, F.col("text").alias("_text"))
    names = rows.columns[:-1]
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words in word_pieces(batches, KIND, "_text", fold=False):
            columns = [piece.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shared.value.score(words))], names=[*names, "score"])

    schema = rows.drop("_text").withColumn("score", F.lit(0.5)).schema
    return rows.mapInArrow(scored, schema)
