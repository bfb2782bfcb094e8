"""Group near-duplicate documents by dart-throwing weighted min-hash.

A document is the multiset of its five-word shingles, and the similarity of two
is their weighted Jaccard similarity.  Every shingle owns a strip of the plane
for each time it occurs; darts fall on the strips at random places that only a
hash of the shingle decides, each with a rank and a coordinate of the signature.
A document keeps the dart of lowest rank at each coordinate, so two documents
agree at a coordinate with a probability equal to their similarity.  Few darts
are needed: ranks are only followed up to where all coordinates are filled,
which long documents reach with less than one dart per shingle.

Coordinates are joined in bands.  All documents of a bucket are compared with its most central one, which is
likely to be what the others were copied from.  So a bucket of n copies takes n comparisons at most, and
buckets that share their central document take no more than one.

This leaves pairs out in buckets that still hold several groups.  Their documents are joined once more, by
their rarest shingles: two documents that are similar enough must have one of these in common, so no pair
is lost, while documents that only share frequent phrases don't meet.  Similarities are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from inkstream.llm.components import connected_components
from inkstream.llm.words import mix, shingles, word_pieces
from inkstream.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_COORDINATES = 5

_RANK_BITS = 40


def _elements(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes for the occurrences of each shingle (sorted within texts), and their texts."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((codes, row))
    codes, row = codes[order], row[order]
    new = np.ones(len(codes), dtype=bool)
    new[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    nth = np.arange(len(codes)) - np.repeat(begin, np.diff(np.append(begin, len(codes))))
    return np.where(nth > 0, mix(codes + nth.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), codes), row


def signatures(elements: np.ndarray, row: np.ndarray, texts: int, coordinates: int) -> np.ndarray:
    """The code of the earliest dart at each coordinate, per text; texts without elements keep zeros.

    Darts of an element come at exponential gaps in rank, so their number up to
    any rank is Poisson, as if thrown at random.
    """
    size = np.bincount(row, minlength=texts)
    best = np.full(texts * coordinates, np.iinfo(np.uint64).max, dtype=np.uint64)
    limit = coordinates * (np.log(coordinates) + 2) / np.maximum(size, 1)
    waiting = size > 0
    scale = float(1 << _RANK_BITS) / (coordinates * 64.0 * max(1.0, np.log(coordinates)))

    def gap(state: np.ndarray) -> np.ndarray:
        return -np.log1p(-(state >> np.uint64(11)).astype(np.float64) / (1 << 53))

    state = mix(elements ^ np.uint64(0xA0761D6478BD642F))
    rank = gap(state)
    while waiting.any():
        active = np.flatnonzero(rank <= limit[row])
        while len(active):
            dart = mix(state[active] + np.uint64(0x9E3779B97F4A7C15))
            slot = row[active] * coordinates + (dart % np.uint64(coordinates)).astype(np.int64)
            # Rank in the high bits, the dart's own code in the low ones: the minimum names the dart.
            height = np.minimum(rank[active] * scale, (1 << _RANK_BITS) - 2).astype(np.uint64)
            np.minimum.at(best, slot, height << np.uint64(64 - _RANK_BITS) | dart >> np.uint64(_RANK_BITS))
            state[active] = dart
            rank[active] += gap(dart)
            active = active[rank[active] <= limit[row[active]]]
        empty = (best.reshape(texts, coordinates) == np.iinfo(np.uint64).max).any(axis=1)
        waiting &= empty
        limit[waiting] *= 2
        limit[~waiting] = -1
    best[best == np.iinfo(np.uint64).max] = 0
    return best.reshape(texts, coordinates)


def _sketch(bands: int, width: int, shingle_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mix(np.arange(1, bands + 1, dtype=np.uint64))
        for piece, words in word_pieces(batches):
            elements, row = _elements(*shingles(words, shingle_words))
            texts = len(words.first) - 1
            table = signatures(elements, row, texts, bands * width).reshape(texts, bands, width)
            code = np.broadcast_to(salt, (texts, bands)).copy()
            for i in range(width):
                code = mix(code * np.uint64(0x9E3779B97F4A7C15) + table[:, :, i])
            # Two independent codes of the sequence of words tell equal texts.
            step = (np.arange(len(words.code)) - words.first[words.row()]).astype(np.uint64)
            whole = [
                np.add.reduceat(np.append(mix(words.code + mix(step + np.uint64(s))), np.uint64(0)), np.minimum(words.first[:-1], len(words.code)))
                for s in (1, 1 << 40)
            ]
            some = np.diff(words.first) > 0
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": piece["doc_id"],
                    "whole_a": pa.array(whole[0].view(np.int64), mask=~some),
                    "whole_b": pa.array(whole[1].view(np.int64), mask=~some),
                    "buckets": pa.ListArray.from_arrays(
                        pa.array(np.arange(0, texts * bands + 1, bands), pa.int32()), pa.array(code.ravel().view(np.int64))
                    ),
                }
            )

    return sketch


def _element_sets(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, words in word_pieces(batches):
            elements, row = _elements(*shingles(words, shingle_words))
            elements = elements[np.lexsort((elements, row))]
            ends = np.cumsum(np.bincount(row, minlength=len(words.first) - 1))
            own = [x.tobytes() for x in np.split(elements, ends[:-1])]
            yield pa.RecordBatch.from_pydict({"doc_id": piece["doc_id"], "elements": pa.array(own, pa.binary())})

    return sets


def _similar(least: float):
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["a_elements"], batch["b_elements"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = 0
                if min(len(a), len(b)) >= least * max(len(a), len(b)):
                    both = np.sort(np.concatenate([a, b]), kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= least * (len(a) + len(b) - common) - 1e-9)
            yield pa.RecordBatch.from_pydict({"a": batch["a"], "b": batch["b"]}).filter(pa.array(keep, pa.bool_()))

    return similar


def _single_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = [np.frombuffer(x.as_buffer(), np.int64) for x in batch["elements"]]
        size = np.array([len(x) for x in own], dtype=np.int64)
        ids = batch["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
        element = np.concatenate([np.zeros(0, np.int64), *own])
        yield pa.RecordBatch.from_pydict({"doc_id": np.repeat(ids, size), "size": np.repeat(size, size), "element": element})


def _central_pairs(candidates: DataFrame) -> DataFrame:
    """Pairs (a, b), where b is the most central document of a bucket that a is in."""
    members = candidates.select("doc_id", "centrality", F.explode("buckets").alias("bucket"))
    central = members.groupBy("bucket").agg(F.max(F.struct("centrality", -F.col("doc_id"), "doc_id")).alias("central"), F.count("*").alias("n")).where("n > 1")
    return (
        members.join(central.select("bucket", F.col("central.doc_id").alias("b")), "bucket")
        .select(F.col("doc_id").alias("a"), "b").where("a != b").distinct()
    )


def _remaining_pairs(candidates: DataFrame, connected: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of different groups that can be similar, among documents of buckets with pairs not compared yet."""
    members = candidates.join(connected.toDF("doc_id", "root"), "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("group"), F.explode("buckets").alias("bucket")
    )
    # Where a bucket has two documents, they have been compared.
    unsettled = members.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n")).where("low < high and n > 2")
    groups = members.join(unsettled.select("bucket"), "bucket", "left_semi").select("doc_id", "group").distinct()
    held = elements.join(groups, "doc_id", "left_semi").mapInArrow(_single_elements, "doc_id long, size long, element long")
    held = held.withColumn("holders", F.count("*").over(Window.partitionBy("element"))).where("holders > 1")
    # Similar documents have ``least`` elements in common, so one of them is left when each lacks its ``least - 1`` most frequent ones.
    least = F.ceil(F.col("size") * similarity - 1e-9)
    rarest = (
        held.groupBy("doc_id", "size").agg(F.sort_array(F.collect_list(F.struct("holders", "element"))).alias("shared"))
        .where(F.size("shared") >= least)
        .select("doc_id", "size", F.size("shared").alias("n"), F.posexplode(F.slice("shared", F.lit(1), (F.size("shared") - least + 1).cast("int"))["element"]))
        .select("doc_id", "size", (F.col("n") - F.col("pos")).alias("ahead"), F.col("col").alias("element")).join(groups, "doc_id").checkpoint()
    )
    # Only documents outside of an element's largest group look for partners, so members of one large group never meet.
    largest = (
        rarest.groupBy("element", "group").agg(F.count("*").alias("n"))
        .groupBy("element").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    )
    rarest = rarest.join(largest.drop("groups"), "element")
    seeking = rarest.where("group != largest").select("element", *(F.col(c).alias(f"a_{c}") for c in ("doc_id", "group", "size", "ahead")))
    # From the first element that two documents share, both must have enough left to be similar.
    enough = F.least("ahead", "a_ahead") >= similarity / (1 + similarity) * (F.col("size") + F.col("a_size")) - 1e-9
    return (
        seeking.join(rarest, "element").where("group != a_group and (group = largest or a_doc_id < doc_id)").where(enough)
        .select(F.col("a_doc_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    )


def _links(pairs: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) that are similar."""
    return (
        pairs.join(elements.toDF("a", "a_elements"), "a").join(elements.toDF("b", "b_elements"), "b")
        .mapInArrow(_similar(similarity), "a long, b long").checkpoint()
    )


def near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    bands: int = BANDS,
    band_coordinates: int = BAND_COORDINATES,
) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id of the document's group, one row per document row.

    ``documents`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored.  Documents belong to one group if a chain of pairs with at least
    ``similarity`` connects them.  Words are lower-cased runs of letters and digits;
    a text of fewer than ``shingle_words`` words is one shingle.  Null, empty and
    wordless texts are like no other and have a group of their own.  Rows that
    repeat an id with one text get one class; rows with a null id keep a null class.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = texts.mapInArrow(
        _sketch(bands, band_coordinates, shingle_words), "doc_id long, whole_a long, whole_b long, buckets array<long>"
    ).checkpoint()
    known = sketches.where("whole_a is not null and doc_id is not null")
    # Equal texts: the one of the smallest id stands for all.
    equal = known.groupBy("whole_a", "whole_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    rows = sketches.select("doc_id", "whole_a", "whole_b").join(equal, ["whole_a", "whole_b"], "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("first")
    ).checkpoint()
    single = known.join(rows.where("doc_id != first").select("doc_id").distinct(), "doc_id", "left_anti")
    single = single.select("doc_id", "buckets")
    buckets = single.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # The document that shares most buckets with most others is the likeliest origin of its group.
    central = buckets.join(shared, "bucket").groupBy("doc_id").agg(F.sum("n").alias("centrality")).checkpoint()
    elements = (
        texts.join(central, "doc_id", "left_semi")
        .mapInArrow(_element_sets(shingle_words), "doc_id long, elements binary").dropDuplicates(["doc_id"]).checkpoint()
    )
    candidates = single.join(central, "doc_id").checkpoint()
    connected = connected_components(_links(_central_pairs(candidates), elements, similarity)).toDF("a", "b").checkpoint()
    links = _links(_remaining_pairs(candidates, connected, elements, similarity), elements, similarity)
    connected = connected_components(connected.union(links))
    return rows.join(connected.toDF("first", "root"), "first", "left").select("doc_id", F.coalesce("root", "first").alias("class_id"))
