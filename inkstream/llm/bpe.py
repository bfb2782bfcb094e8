"""Byte-level BPE encoding and decoding of whole texts.

The ids of the corpus's frequent words are compiled into a lexicon, a
shared-suffix automaton that every executor maps into memory.  All other words
are merged exactly by the tokenizer's rules, many words at once.  The lexicon only
saves time: ids are the same with any lexicon or none.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, functions as F

from inkstream.llm import lexicon
from inkstream.llm.words import batch_pieces, code_runs, text_bytes

LEXICON_WORDS = 1 << 16
#: Words that repeat within a piece are looked up once, so larger pieces save time.
PIECE_BYTES = 4 << 20
#: How byte-level BPE splits texts into words before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_KIND = np.full(256, _OTHER, dtype=np.uint8)
_KIND[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KIND[0x30:0x3A] = _DIGIT
_KIND[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = _LETTER
#: Bytes of characters other than ASCII and the letters U+00C0 to U+023F, and those where × and ÷ may end.
_RARE = np.zeros(256, dtype=bool)
_RARE[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, *range(0xC9, 0x100)]] = True


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizer:
    """A byte-level BPE vocabulary: the bytes of every id, the merges in order, and special tokens."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]  # left id, right id, merged id
    special: dict[bytes, int]
    byte_ids: np.ndarray = field(repr=False)

    @classmethod
    def read(cls, path: str) -> Tokenizer:
        """Read a ``tokenizers`` JSON file; raises ValueError if it isn't plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        unusual = [model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix")]
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or any(unusual) or spec["normalizer"]:
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError(f"{path} has added tokens that take in their surroundings")
        letters, ids = byte_letters(), model["vocab"]
        special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in ids.items():
            tokens[i] = bytes(letters[c] for c in token)
        for token, i in special.items():
            tokens[i] = token
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        byte_ids = np.zeros(256, dtype=np.int64)
        for letter, byte in letters.items():
            byte_ids[byte] = ids[letter]
        return cls(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special, byte_ids)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right, merged = np.array(self.merges, dtype=np.int64).reshape(-1, 3).T
        key = left << 32 | right
        order = np.argsort(key, kind="stable")
        return key[order], order, merged

    def merge(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words data[start:end] in one array, and how many each has.

        In every round each word merges all places of its earliest mergeable pair.
        """
        keys, rank, merged = self._pairs
        size = end - start
        word = np.repeat(np.arange(len(start)), size)
        ids = self.byte_ids[data[np.arange(len(word)) + np.repeat(start - np.cumsum(size) + size, size)]]
        done_ids, done_words = [], []
        never = len(rank)
        while len(ids):
            key = ids[:-1] << 32 | ids[1:]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            own = np.where((keys[at] == key) & (word[1:] == word[:-1]), rank[at], never)
            own = np.append(own, never)
            begin = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            count = np.diff(np.append(begin, len(ids)))
            best = np.repeat(np.minimum.reduceat(own, begin), count)
            over = best == never
            done_ids.append(ids[over])
            done_words.append(word[over])
            hit = (own == best) & ~over
            # Of places that overlap, as in "aaa", every other one from the left merges.
            touching = np.flatnonzero(hit[1:] & hit[:-1]) + 1
            if len(touching):
                first = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1]]))
                run = first[np.searchsorted(first, touching, "right") - 1]
                hit[touching[(touching - run) % 2 == 1]] = False
            ids = np.where(hit, merged[np.minimum(best, never - 1)], ids)
            keep = ~over & ~np.concatenate([[False], hit[:-1]])
            ids, word = ids[keep], word[keep]
        ids, word = np.concatenate([*done_ids, ids]), np.concatenate([*done_words, word])
        order = np.argsort(word, kind="stable")
        return ids[order], np.bincount(word, minlength=len(start))


def word_starts(data: np.ndarray, offsets: np.ndarray, special: dict[bytes, int]) -> tuple[np.ndarray, dict[int, int]]:
    """Where the words of all texts start, and the ids of those that are special tokens, by start."""
    n, found = len(data), {}
    if special and n:
        pattern = re.compile(b"|".join(re.escape(t) for t in sorted(special, key=len, reverse=True)))
        raw = data.tobytes()
        for match in pattern.finditer(raw):
            if np.searchsorted(offsets, match.start(), "right") == np.searchsorted(offsets, match.end(), "left"):
                found[match.start()] = match
    bounds = np.unique(np.concatenate([offsets, *([[m.start(), m.end()] for m in found.values()] or [[]])]).astype(np.int64))
    bound = np.zeros(n + 1, dtype=bool)
    bound[bounds] = True
    kind = _KIND[data]
    space, inner = kind == _SPACE, ~bound[1:n]
    starts = np.ones(n, dtype=bool)
    after_blank = data[:-1] == 0x20
    word = np.where(space[:-1], ~after_blank, kind[1:] != kind[:-1])
    last_blank = np.append(~space[2:] & ~bound[2:n], False) if n > 1 else np.zeros(0, dtype=bool)
    starts[1:] = ~inner | np.where(space[1:], ~space[:-1] | last_blank, word)
    for at in np.flatnonzero((data == 0x27) & starts).tolist():
        stop = int(bounds[np.searchsorted(bounds, at, "right")])
        tail = data[at + 1 : min(at + 3, stop)].tobytes()
        length = 1 if tail[:1] in (b"s", b"t", b"m", b"d") else 2 if tail in (b"re", b"ve", b"ll") else 0
        if length:
            starts[at + 1 : at + 1 + length] = False
            if at + 1 + length < n:
                starts[at + 1 + length] = True
    # Segments with characters whose kind a byte can't tell are split by the pattern itself.
    odd = _RARE[data]
    odd[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
    for i in np.unique(np.searchsorted(bounds, np.flatnonzero(odd), "right")).tolist():
        low, high = int(bounds[i - 1]), int(bounds[i])
        starts[low:high] = False
        for part in SPLIT.findall(data[low:high].tobytes().decode("utf-8", "surrogatepass")):
            starts[low] = True
            low += len(part.encode("utf-8", "surrogatepass"))
    for at, match in found.items():
        starts[at + 1 : match.end()] = False
    return np.flatnonzero(starts), {at: special[m.group()] for at, m in found.items()}


def _distinct(data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words that differ, as starts and ends of one of each, and which of them every word is."""
    end = np.append(start[1:], len(data))
    _, one, which = np.unique(code_runs(data, start, end), return_index=True, return_inverse=True)
    return start[one], end[one], which


def _frequent(special: dict[bytes, int]):
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in batch_pieces(batches, size=PIECE_BYTES):
            data, offsets = text_bytes(piece["text"])
            start, _ = word_starts(data, offsets, special)
            low, high, which = _distinct(data, start)
            count = np.bincount(which, minlength=len(low))
            some = np.flatnonzero((count > 2) & (high - low <= 64))
            yield pa.RecordBatch.from_pydict(
                {
                    "word": pa.array([data[a:b].tobytes() for a, b in zip(low[some].tolist(), high[some].tolist())], pa.binary()),
                    "count": count[some],
                }
            )

    return frequent


def frequent_words(texts: DataFrame, tokenizer: Tokenizer, size: int = LEXICON_WORDS) -> list[bytes]:
    """About the ``size`` most frequent words of all texts; words rare within a few megabytes aren't counted there."""
    rows = texts.select("text").mapInArrow(_frequent(tokenizer.special), "word binary, count long")
    top = rows.groupBy("word").agg(F.sum("count").alias("count")).orderBy(F.desc("count"), "word").limit(size)
    return sorted(bytes(r["word"]) for r in top.select("word").collect())


def share_lexicon(spark: SparkSession, words: list[bytes], tokenizer: Tokenizer) -> str:
    """Compile the words and their ids into one file that Spark brings to every executor; returns its name."""
    data = np.frombuffer(b"".join(words), np.uint8)
    end = np.cumsum([len(w) for w in words], dtype=np.int64)
    start = end - np.array([len(w) for w in words], dtype=np.int64)
    ids, count = tokenizer.merge(data, start, end)
    arrays = [*lexicon.build(words), ids, np.concatenate([[0], np.cumsum(count)])]
    handle, path = tempfile.mkstemp(prefix="lexicon-", suffix=".npy")
    with os.fdopen(handle, "wb") as file:
        np.save(file, np.concatenate([[len(a) for a in arrays], *arrays]).astype(np.int64))
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


@lru_cache(maxsize=4)
def _mapped(name: str) -> list[np.ndarray]:
    whole = np.load(SparkFiles.get(name), mmap_mode="r")
    ends = 6 + np.cumsum(whole[:6])
    return [whole[e - n : e] for e, n in zip(ends, whole[:6])]


def gather(values: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """values[begin:begin + size] for all pairs, one after the other."""
    total = np.cumsum(size)
    return values[np.arange(total[-1] if len(total) else 0) + np.repeat(begin - total + size, size)]


def _encode(shared, name: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, (*automaton, word_ids, word_begin) = shared.value, _mapped(name)
        for piece in batch_pieces(batches, size=PIECE_BYTES):
            data, offsets = text_bytes(piece["text"])
            start, special = word_starts(data, offsets, tokenizer.special)
            low, high, which = _distinct(data, start)
            place = lexicon.find(automaton, data, low, high)
            new = np.flatnonzero(place < 0)
            ids, count = tokenizer.merge(data, low[new], high[new])
            # Ids of the lexicon and of this piece's other words in one pool.
            begin, size = np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
            known = place >= 0
            begin[known] = word_begin[place[known]]
            size[known] = word_begin[place[known] + 1] - begin[known]
            begin[new] = len(word_ids) + np.cumsum(count) - count
            size[new] = count
            pool = np.concatenate([word_ids, ids, list(special.values())]).astype(np.int32)
            begin, size = begin[which], size[which]
            at = np.searchsorted(start, list(special))
            begin[at] = len(word_ids) + len(ids) + np.arange(len(special))
            size[at] = 1
            ends = np.concatenate([[0], np.cumsum(size)])[np.searchsorted(start, offsets)]
            columns = [c for n, c in zip(piece.schema.names, piece.columns) if n != "text"]
            names = [n for n in piece.schema.names if n != "text"]
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(gather(pool, begin, size)))
            yield pa.RecordBatch.from_arrays([*columns, tokens], names=[*names, "token_ids"])

    return encode


def encode(texts: DataFrame, tokenizer: Tokenizer, *, lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``texts`` with the column ``text`` replaced by ``token_ids``, without truncation or added tokens.

    Null and empty texts have no ids.  Special tokens written out in a text get
    their own id.  All other columns and all rows are kept; a column named
    ``token_ids`` is replaced.
    """
    spark = texts.sparkSession
    name = share_lexicon(spark, frequent_words(texts, tokenizer, lexicon_words), tokenizer)
    rest = [c for c in texts.columns if c not in ("text", "token_ids")]
    schema = texts.select(*rest).withColumn("token_ids", F.array().cast("array<int>")).schema
    return texts.select(*rest, "text").mapInArrow(_encode(spark.sparkContext.broadcast(tokenizer), name), schema)


def _decode(shared):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = np.array([len(t) for t in shared.value], dtype=np.int64)
        letters, begin = np.frombuffer(b"".join(shared.value), np.uint8), np.cumsum(size) - size
        for batch in (b.slice(at, 512) for b in batches for at in range(0, b.num_rows, 512)):
            lists = batch["token_ids"]
            ids, ends = lists.flatten().to_numpy(), np.cumsum(np.append(0, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            data = gather(letters, begin[ids], size[ids]).tobytes()
            ends = np.append(0, np.cumsum(size[ids]))[ends].tolist()
            text = [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(text, pa.string())], names=[*batch.schema.names, "text"])

    return decode


def decode(tokens: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """``tokens`` with the column ``text`` that its ``token_ids`` spell; null ids spell an empty text.

    Ids that end within a character give U+FFFD there.  A column named ``text`` is replaced.
    """
    rows = tokens.drop("text")
    schema = rows.withColumn("text", F.lit("")).schema
    return rows.mapInArrow(_decode(tokens.sparkSession.sparkContext.broadcast(tokenizer.tokens)), schema)
