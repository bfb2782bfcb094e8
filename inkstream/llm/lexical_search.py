"""Rank documents for query texts by the words they share, without an index of the documents.

All words of the queries go into one Aho-Corasick automaton, each guarded by a space on
both sides, and every document runs through it once.  What the automaton puts out are the
queries' words with their counts, read straight from the text; that, the documents'
lengths and the words' document counts give the scores.

Queries are taken in blocks whose automaton has a bounded size.  A task scores its
documents against a block and passes on the best few of each query, so neither a word that
all documents hold nor a large group of copies makes more rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from inkstream.llm.words import LETTERS_AND_DIGITS, LOWER, batch_pieces, text_bytes
from inkstream.session import checkpoint_root

TOP = 20
#: A block of queries ends when its distinct words, or its queries' word lists, are longer than this.
MAX_BLOCK_CHARS = 1 << 20
MAX_BLOCK_WORDS = 1 << 18

#: How steeply a repeated word counts, and how much of the length norm comes from the document's length, in hundredths.
SATURATION = 12
LENGTH_SHARE = 25

_SPACE = 0x20
#: Words keep their bytes, A-Z lower-cased; everything else becomes a space.
_PLAIN = np.where(LETTERS_AND_DIGITS, LOWER, _SPACE).astype(np.uint8)
_CELLS = 1 << 21
_ADDED = 1 << 22


def words_of(text: str) -> list[str]:
    """The words of a text as the automaton sees them: one character per UTF-8 byte."""
    return text.encode().translate(_PLAIN.tobytes()).decode("latin-1").split()


@dataclass
class Queries:
    """A block of queries: their ids, and per word the queries that hold it and how often."""

    ids: list
    words: list[str]
    first: np.ndarray  # per word, and one more: where its queries begin
    query: np.ndarray
    repeats: np.ndarray

    @staticmethod
    def of(counted: list[tuple[object, Counter]]) -> Queries:
        words = sorted({word for _, counts in counted for word in counts})
        place = {word: i for i, word in enumerate(words)}
        held = np.array([(place[w], q, n) for q, (_, counts) in enumerate(counted) for w, n in counts.items()], np.int64).reshape(-1, 3)
        held = held[np.argsort(held[:, 0], kind="stable")]
        first = np.searchsorted(held[:, 0], np.arange(len(words) + 1))
        return Queries([i for i, _ in counted], words, first, held[:, 1], held[:, 2])

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, word in enumerate(self.words):
            found.add_word(f" {word} ", i)
        found.make_automaton()
        return found


def query_blocks(items: DataFrame, max_chars: int, max_words: int) -> Iterator[Queries]:
    """The items (``item_id``, ``texts``) in blocks; an item beyond the limits is a block of its own."""
    block: list[tuple[object, Counter]] = []
    distinct: set[str] = set()
    chars = held = 0
    for row in items.toLocalIterator():
        counts = Counter(word for text in row["texts"] for word in words_of(text))
        if not counts:
            continue
        new = sum(len(w) for w in counts if w not in distinct)
        if block and (chars + new > max_chars or held + len(counts) > max_words):
            yield Queries.of(block)
            block, distinct, chars, held = [], set(), 0, 0
            new = sum(map(len, counts))
        block.append((row["item_id"], counts))
        distinct.update(counts)
        chars, held = chars + new, held + len(counts)
    if block:
        yield Queries.of(block)


def _count(shared):
    """Each document's number of words, and which of the queries' words it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = None
        for piece in batch_pieces(batches):
            automaton = automaton or shared.value.automaton()
            data, offsets = text_bytes(piece["text"])
            plain = _PLAIN[data]
            begins = plain != _SPACE
            inner = np.ones(len(data) + 1, dtype=bool)
            inner[offsets] = False
            begins[1:] &= ~(inner[1:-1] & (plain[:-1] != _SPACE))
            n_words = np.diff(np.concatenate([[0], np.cumsum(begins)])[offsets])
            letters = plain.tobytes().decode("latin-1")
            found = [Counter(map(itemgetter(1), automaton.iter(f" {letters[a:b]} "))) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": piece["doc_id"],
                    "n_words": pa.array(n_words, pa.int64()),
                    "words": pa.array([list(f) for f in found], pa.list_(pa.int32())),
                    "counts": pa.array([list(f.values()) for f in found], pa.list_(pa.int32())),
                }
            )

    return count


_COUNTED = "doc_id long, n_words long, words array<int>, counts array<int>"


def word_weight(documents: int, holding: int) -> int:
    """What a word is worth that ``holding`` of all documents hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _best(found: list[np.ndarray], top: int) -> np.ndarray:
    """Rows of (query, score, document): each query's ``top`` highest scores, ties by document."""
    rows = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    begin = np.searchsorted(rows[:, 0], rows[:, 0])
    return rows[np.arange(len(rows)) - begin < top]


def _score(shared, documents: int, all_words: int, top: int):
    """The best documents of each query among the task's."""

    def scores(batch: pa.RecordBatch, queries: Queries, weight: np.ndarray) -> Iterator[np.ndarray]:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        norm = 100 - LENGTH_SHARE + (LENGTH_SHARE * batch["n_words"].to_numpy() * documents) // all_words
        word = batch["words"].flatten().to_numpy()
        count = batch["counts"].flatten().to_numpy().astype(np.int64)
        held = np.diff(batch["words"].offsets.to_numpy())
        row = np.repeat(np.arange(len(ids)), held)
        value = weight[word] * ((1_000_000_000 * count) // (1000 * count + SATURATION * norm[row]))
        times = queries.first[word + 1] - queries.first[word]
        added = np.concatenate([[0], np.cumsum(times)])
        begin = np.concatenate([[0], np.cumsum(held)])
        low = 0
        while low < len(ids):
            # As many documents as fit a table of scores, and whose words don't meet too many queries.
            high = min(len(ids), low + max(1, _CELLS // len(queries.ids)))
            high = max(low + 1, min(high, int(np.searchsorted(added[begin], added[begin[low]] + _ADDED, "right")) - 1))
            own = slice(begin[low], begin[high])
            reps = times[own]
            at = np.arange(reps.sum()) + np.repeat(queries.first[word[own]] - (added[begin[low]:begin[high]] - added[begin[low]]), reps)
            table = np.zeros((high - low) * len(queries.ids), dtype=np.int64)
            cell = np.repeat(row[own] - low, reps) * len(queries.ids) + queries.query[at]
            np.add.at(table, cell, np.repeat(value[own], reps) * queries.repeats[at])
            table = table.reshape(high - low, -1)
            least = np.partition(table, -top, axis=0)[-top] if len(table) > top else 0
            r, q = np.nonzero((table >= least) & (table > 0))
            yield _best([np.stack([q, table[r, q], ids[low + r]], axis=1)], top)
            low = high

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        best = _best([], top)
        for batch in batches:
            if batch.num_rows:
                best = _best([best, *scores(batch, queries, weight)], top)
        yield pa.RecordBatch.from_pydict({name: pa.array(best[:, i], pa.int64()) for i, name in enumerate(("query", "score", "doc_id"))})

    return score


def search(
    documents: DataFrame,
    items: DataFrame,
    *,
    top: int = TOP,
    max_block_chars: int = MAX_BLOCK_CHARS,
    max_block_words: int = MAX_BLOCK_WORDS,
) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``top`` best documents.

    ``documents`` needs an integer ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Words are runs of ASCII digits, letters
    (lower-cased) and all characters beyond ASCII.  A document scores for each word of the item,
    repeats included: more for rare words and for repeated ones, less if it is long.
    Documents that share no word with the item aren't listed; equal scores go by ``doc_id``.

    Null and empty texts have no words.  Rows of documents that repeat an id count each;
    one without an id counts but isn't listed.  Items of one id are one item with the words of
    all their different texts, and one without words has no rows.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = items.select("item_id", "text").distinct().groupBy("item_id").agg(F.sort_array(F.collect_list("text")).alias("texts"))
    result = spark.createDataFrame([], T.StructType([
        T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("rank", T.IntegerType()),
        T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType()),
    ]))
    for queries in query_blocks(texts, max_block_chars, max_block_words):
        shared = spark.sparkContext.broadcast(queries)
        counted = rows.mapInArrow(_count(shared), _COUNTED).checkpoint()
        all_documents, all_words = counted.where("n_words > 0").agg(F.count("*"), F.sum("n_words")).first()
        if not all_documents:
            return result
        weight = np.zeros(len(queries.words), dtype=np.int64)
        for word, holding in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
            weight[word] = word_weight(all_documents, holding)
        weighted = spark.sparkContext.broadcast((queries, weight))
        found = counted.where("doc_id is not null and size(words) > 0").mapInArrow(
            _score(weighted, all_documents, all_words, top), "query long, score long, doc_id long"
        )
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).checkpoint()
        shared.destroy()
        weighted.destroy()
        names = spark.createDataFrame(list(enumerate(queries.ids)), T.StructType([T.StructField("query", T.LongType()), result.schema["item_id"]]))
        result = result.union(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return result
