"""Words of whole texts as numpy arrays, shared by the operators that hash words.

Texts reach Python as Arrow batches.  ``word_pieces`` walks the UTF-8 bytes of a
batch in pieces of a few megabytes, so memory stays bounded whatever the batch
holds, and gives every word's place and a 64-bit code that depends only on the
word's bytes.  No Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
HASH_BLOCK = 1 << 18

_STEP = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


LOWER = _lower_table()


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Flags for the 256 byte values: true within any of the inclusive ranges."""
    flags = np.zeros(256, dtype=bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


#: Digits, letters and everything beyond ASCII; punctuation and white space separate.
LETTERS_AND_DIGITS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
#: Everything but the ASCII white space.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number modulo 2**64 and of its inverse, at least n of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, HASH_BLOCK)
        _powers.clear()
        for base in (_STEP, pow(_STEP, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers[0], _powers[1]


def code_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray, byte_codes: np.ndarray = _BYTE_CODES) -> np.ndarray:
    """64-bit codes of the ascending runs data[start:end], which don't overlap."""
    code = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(start):
        j = max(i + 1, int(np.searchsorted(end, start[i] + HASH_BLOCK, "right")))
        low, high = int(start[i]), int(end[j - 1])
        power, inverse = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(byte_codes[data[low:high]] * power[: high - low], out=sums[1:])
        s, e = start[i:j] - low, end[i:j] - low
        code[i:j] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(np.uint64))
        i = j
    return code


@dataclass
class Words:
    """The words of consecutive texts: where each starts and ends, and its code."""

    data: np.ndarray  # the texts' UTF-8 bytes
    start: np.ndarray  # per word
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray  # per text, and one more: the index of its first word

    def row(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, i: int) -> bytes:
        return LOWER[self.data[self.start[i] : self.end[i]]].tobytes()


def split_words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray, fold: bool = True) -> Words:
    """Find the maximal runs of bytes of one ``kind``; a text's end also ends a word.

    ``kind`` maps the 256 byte values to 0 (separator) or to a class; a word holds
    bytes of one class.  With ``fold``, A-Z count as a-z in the codes.
    """
    n = len(data)
    classes = kind.astype(np.uint8)[data]
    edge = np.ones(n + 1, dtype=bool)
    np.not_equal(classes[1:], classes[:-1], out=edge[1:n])
    edge[offsets] = True
    begins = edge[:n] & (classes > 0)
    ends = edge[1:] & (classes > 0)
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    code = code_runs(data, start, end, _BYTE_CODES[LOWER] if fold else _BYTE_CODES)
    return Words(data, start, end, code, np.searchsorted(start, offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array and each text's offset; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def batch_pieces(
    batches: Iterator[pa.RecordBatch], text: str = "text", size: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with ``size`` bytes of text each, or one text beyond that."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        total, low = np.cumsum(lengths), 0
        while low < len(total):
            before = total[low - 1] if low else 0
            high = max(low + 1, int(np.searchsorted(total, before + size, "right")))
            yield batch.slice(low, high - low)
            low = high


def word_pieces(
    batches: Iterator[pa.RecordBatch], kind: np.ndarray = LETTERS_AND_DIGITS, text: str = "text", fold: bool = True
) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for piece in batch_pieces(batches, text):
        yield piece, split_words(*text_bytes(piece[text]), kind, fold)


def roll(code: np.ndarray, so_far: np.ndarray | None, length: int) -> np.ndarray:
    """Codes of all runs of ``length`` words, from those of one word less."""
    if so_far is None:
        return code
    return so_far[: max(0, len(code) - length + 1)] * np.uint64(_STEP) + code[length - 1 :]


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``length`` words within one text, and the texts' first shingles.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    count = np.diff(words.first)
    runs = None
    for n in range(1, length + 1):
        runs = roll(words.code, runs, n)
    number = np.where(count >= length, count - length + 1, (count > 0).astype(count.dtype))
    first = np.concatenate([[0], np.cumsum(number)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], number)
    code = np.zeros(first[-1], dtype=np.uint64)
    fits = at < len(runs)
    code[fits] = runs[at[fits]]
    for i in np.flatnonzero((count > 0) & (count < length)):
        short = None
        own = words.code[words.first[i] : words.first[i + 1]]
        for n in range(1, len(own) + 1):
            short = roll(own, short, n)
        code[first[i]] = short[0] + np.uint64(len(own))
    return mix(code), first
