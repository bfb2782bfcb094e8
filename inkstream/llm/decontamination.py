"""Find passages of benchmark items in training documents.

The benchmark's windows of consecutive words go to every executor as a set of
hashes.  Each document's word windows are looked up in it during one scan, and
every hit is verified against the item's words, so documents are neither
shuffled nor sorted.  The set's size is checked first: a benchmark larger than
``max_block_bytes`` is taken in blocks, each with a scan of its own, and the
spans found so far are checkpointed in between.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from inkstream.llm.words import mix, roll, split_words, text_bytes, word_pieces, LETTERS_AND_DIGITS
from inkstream.session import checkpoint_root

WINDOW_WORDS = 10
MAX_BLOCK_BYTES = 32 << 20
_FILTER_BITS = 22

SPANS = "array<struct<start:int,end:int>>"


@dataclass
class WindowSet:
    """Windows of one length: their sorted codes, a filter on the codes' low bits, words and items."""

    codes: np.ndarray
    low_bits: np.ndarray
    owners: dict[int, list[tuple[bytes, str | None]]]

    def find(self, codes: np.ndarray) -> np.ndarray:
        maybe = np.flatnonzero(self.low_bits[codes & np.uint64((1 << _FILTER_BITS) - 1)])
        at = np.searchsorted(self.codes, codes[maybe])
        at[at == len(self.codes)] = 0
        return maybe[self.codes[at] == codes[maybe]]


def window_sets(items: list[tuple[str | None, str | None]], size: int) -> dict[int, WindowSet]:
    """The windows of (item id, text) pairs by length; an item of fewer than ``size`` words is one window."""
    words = split_words(*text_bytes(pa.array([text for _, text in items], pa.string())), LETTERS_AND_DIGITS)
    count = np.diff(words.first)
    runs, sets = None, {}
    for length in range(1, size + 1):
        runs = roll(words.code, runs, length)
        owners: dict[int, list[tuple[bytes, str | None]]] = {}
        for row in np.flatnonzero(count >= length if length == size else count == length):
            for i in range(words.first[row], words.first[row + 1] - length + 1):
                window = b" ".join(words.word(j) for j in range(i, i + length))
                own = owners.setdefault(int(mix(runs[i : i + 1])[0]), [])
                if (window, items[row][0]) not in own:
                    own.append((window, items[row][0]))
        if owners:
            codes = np.sort(np.fromiter(owners, np.uint64, len(owners)))
            low_bits = np.zeros(1 << _FILTER_BITS, dtype=bool)
            low_bits[codes & np.uint64((1 << _FILTER_BITS) - 1)] = True
            sets[length] = WindowSet(codes, low_bits, owners)
    return sets


def _scan(sets, size: int):
    """Add the hits of one block of windows to each row's spans and items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words in word_pieces(batches):
            row = words.row()
            cover = np.zeros(len(row) + 1, dtype=np.int64)
            spans, items = piece["spans"].to_pylist(), [set(x) for x in piece["items"].to_pylist()]
            for r in (r for r, own in enumerate(spans) if own):
                for span in spans[r]:
                    cover[words.first[r] + span["start"]] += 1
                    cover[words.first[r] + span["end"]] -= 1
            runs = None
            for length in range(1, max(sets.value, default=0) + 1):
                runs = roll(words.code, runs, length)
                if length not in sets.value or not len(runs):
                    continue
                windows, codes = sets.value[length], mix(runs)
                for i in windows.find(codes).tolist():
                    if row[i] != row[i + length - 1]:
                        continue
                    found = b" ".join(words.word(j) for j in range(i, i + length))
                    own = [item for window, item in windows.owners[int(codes[i])] if window == found]
                    if own:
                        cover[i] += 1
                        cover[i + length] -= 1
                        items[row[i]].update(x for x in own if x is not None)
            hit = np.cumsum(cover[:-1]) > 0
            spans = [[] for _ in spans]
            if hit.any():
                edge = np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8))
                breaks = np.unique(np.concatenate([np.flatnonzero(edge), words.first]))
                for a, b in zip(breaks[:-1].tolist(), breaks[1:].tolist()):
                    if hit[a]:
                        first = int(words.first[row[a]])
                        spans[row[a]].append({"start": a - first, "end": b - first})
            columns = {name: piece[name] for name in piece.schema.names}
            columns["n_words"] = pa.array(np.diff(words.first), pa.int64())
            columns["spans"] = pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            columns["items"] = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
            yield pa.RecordBatch.from_pydict(columns)

    return scan


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """One row per document row with the word spans that occur in benchmark items.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of ASCII digits, letters
    (lower-cased) and all characters beyond ASCII.  Returns ``doc_id``, ``n_words``,
    ``spans`` (word positions, end exclusive, merged where they overlap or touch)
    and ``items`` (sorted ids as strings).

    Null and empty texts have no words, so no spans; an item without words has no
    windows.  Repeated rows each get their own result.  An item without an id
    still marks words but isn't named in ``items``.
    """
    return _found(documents.select("doc_id", "text"), benchmark, window_words, max_block_bytes).drop("text")


def keep_uncontaminated(
    documents: DataFrame, benchmark: DataFrame, *, window_words: int = WINDOW_WORDS, max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """The rows of ``documents``, with all their columns, that hold no window of a benchmark item."""
    own = documents.select(F.struct(*documents.columns).alias("row"), "text")
    return _found(own, benchmark, window_words, max_block_bytes).where(F.size("spans") == 0).select("row.*")


def _found(documents: DataFrame, benchmark: DataFrame, window_words: int, max_block_bytes: int) -> DataFrame:
    """``documents`` with the columns n_words, spans and items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // max_block_bytes))
    rows = documents.select(
        "*", F.lit(0).cast("long").alias("n_words"),
        F.array().cast(SPANS).alias("spans"), F.array().cast("array<string>").alias("items"),
    )
    schema = rows.schema
    if blocks > 1:
        checkpoint_root(documents.sparkSession)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        sets = window_sets([(r["item_id"], r["text"]) for r in own.collect()], window_words)
        shared = documents.sparkSession.sparkContext.broadcast(sets)
        rows = rows.mapInArrow(_scan(shared, window_words), schema)
        if blocks > 1:
            rows = rows.checkpoint()
    return rows
