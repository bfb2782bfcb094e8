"""Ranked search, hard negatives and mixing against plain-Python versions; all rows are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkstream.llm import hard_negatives as hard
from inkstream.llm import lexical_search, mixing, queries

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ODD = [None, "", " \n", "?!", "é", "É", "the", "the", "The the THE", "the-end the_end", "a" * 40_000, "the ox " * 9_000]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(text or "")]


def ranked(documents, items, top):
    """The ranking by a full comparison of every document with every item."""
    counts = [(d, Counter(terms(t))) for d, t in documents]
    lengths = [sum(c.values()) for _, c in counts]
    some, total = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(w for _, c in counts for w in c)
    out = []
    for item, text in items:
        scored = []
        for (d, c), n in zip(counts, lengths):
            norm = 75 + (25 * n * some) // total if total else 0
            score = sum(
                times * math.floor(1000 * math.log((2 * some + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * norm))
                for w, times in Counter(terms(text)).items() if w in c
            )
            if score > 0 and d is not None:
                scored.append((-score, d))
        out += [(item, n, d, -s) for n, (s, d) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def word_rows():
    rng = random.Random(3)
    words = ["the", "ox", "é", "end"] + ["".join(rng.choice("abcd") for _ in range(rng.randint(1, 5))) for _ in range(80)]
    weights = [1 / (i + 1) for i in range(len(words))]
    prose = [" ".join(rng.choices(words, weights, k=rng.randint(1, 60))) for _ in range(150)]
    documents = list(enumerate(ODD + prose + [prose[0]] * 40)) + [(3, prose[1]), (3, prose[1]), (None, prose[2])]
    items = [(i, " ".join(rng.choices(words, k=12))) for i in range(9)] + [(20, None), (21, ""), (22, "nowhere"), (None, "the end")]
    return documents, items


@pytest.mark.parametrize("limits", [{}, {"max_block_words": 20}, {"max_block_chars": 30, "top": 3}])
def test_search_ranks_as_a_full_comparison(spark, word_rows, limits):
    documents, items = word_rows
    rows = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, score int, words string").repartition(5)
    asked = spark.createDataFrame([(*i, 1) for i in items + items[:2]], "item_id long, text string, rank int")
    got = [tuple(r) for r in lexical_search.search(rows, asked, **limits).collect()]
    assert sorted(got, key=repr) == ranked(documents, items, limits.get("top", 20))


def test_search_of_empty_tables(spark, word_rows):
    rows = spark.createDataFrame(word_rows[0], "doc_id long, text string")
    items = spark.createDataFrame(word_rows[1], "item_id long, text string")
    found = lexical_search.search(rows.limit(0), items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
    assert lexical_search.search(rows, items.limit(0)).count() == 0
    assert lexical_search.search(rows.where("doc_id in (0, 1, 2)"), items).count() == 0


def test_texts_of_one_item_are_one_query(spark):
    rows = spark.createDataFrame([(1, "red"), (2, "blue"), (3, "red blue")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "red"), ("i", "blue"), ("i", "red")], "item_id string, text string")
    found = lexical_search.search(rows, items).orderBy("item_id", "rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in found] == [("i", 1, 3), ("i", 2, 1), ("i", 3, 2)]


def mined(rows, is_anchor, positives=5, negatives=3):
    """Hard negatives by sorting all rows for every anchor."""
    ok = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in dict.fromkeys((i, tuple(v) if v else None, x) for i, v, x in rows)
          if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in ok:
        if not is_anchor(a):
            continue
        scored = sorted((-int(v @ w), i, other) for i, other, w in ok if len(w) == len(v) and i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            near = [r for r in scored if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:negatives]
            out += [(a, p, n, i, -s, -t) for n, (t, i, _) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_are_those_of_a_full_comparison(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 12))
    vectors = [(i, (centres[i % 6] + 0.7 * rng.normal(size=12)).tolist(), int(rng.integers(4))) for i in range(900)]
    for i in range(300, 380):  # a vector that many rows share, under two labels
        vectors[i] = (i, vectors[300][1], i % 2)
    odd = [(900, None, 1), (901, [], 1), (902, [float("nan")] * 12, 1), (903, [None] * 12, 1), (904, vectors[0][1], None), (None, vectors[0][1], 1),
           (910, [0.0] * 12, 1), (920, [1.0, 2.0], 1), (921, [1.0, 2.5], 1), (922, [1.0, 1.0], 2), (930, [-5.0] * 12, 9)]
    rows = vectors + odd + vectors[:30]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, score int").repartition(3)
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "70")
    try:
        want = mined(rows, lambda i: i % 10 == 0)
        assert len(want) > 500
        assert sorted(tuple(r) for r in hard.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()) == want
        blocks = hard.hard_negatives(table, F.col("vec_id") % 10 == 0, anchor_block=30)
        assert sorted(tuple(r) for r in blocks.collect()) == want
    finally:
        spark.conf.set(batch, before)
    assert hard.hard_negatives(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("least", [-50.0, 0.0, 9.0, 30.0, 1e6])
def test_threshold_join_finds_every_pair(least):
    rng = np.random.default_rng(2)
    rows, anchors = np.floor(rng.normal(size=(200, 9)) * 3 ** -np.arange(9.0) * 9), np.floor(rng.normal(size=(30, 9)) * 4)
    row, anchor, score = hard.reaching(rows, anchors, np.full(30, least))
    product = rows @ anchors.T
    assert sorted(zip(row.tolist(), anchor.tolist())) == [(r, a) for r, a in np.argwhere(product >= least).tolist()]
    assert (product[row, anchor] == score).all()


def shared_out(sizes, weights, share, repeats):
    """Targets by sharing again and again what is too much for a source."""
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    open_sources = set(sizes)
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / total > repeats * sizes[s]}
        if not full:
            return target | {s: left * weights[s] / total for s in open_sources}
        for s in full:
            target[s] = repeats * sizes[s]
            left -= target[s]
        open_sources -= full
    return target


def test_mix_comes_near_its_targets_with_whole_documents(spark):
    rng = random.Random(6)
    sources = ["b", "a", "é", "Z", None, "", "c"]
    rows = [(i, rng.choices(sources, (30, 5, 5, 4, 3, 2, 1))[0], "w w " * int(rng.paretovariate(1.2) * 5)) for i in range(3000)]
    rows += [(5000 + i, "c", t) for i, t in enumerate([None, "", " \t\n"])] + [(7000, "empty", None)] + rows[:5]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, size int, copies int").repartition(4)
    found = mixing.copies(table)
    got = found.collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in got) == Counter((i, s, words(t)) for i, s, t in rows)
    sizes = Counter()
    for _, s, t in rows:
        sizes[s] += words(t)
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    targets = shared_out(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5, 2)
    for s in sizes:
        own = [r for r in got if r["source"] == s]
        assert {r["source_size"] for r in own} == {sizes[s]} and all(abs(r["target"] - targets[s]) < 1e-6 * sizes[s] + 1e-9 for r in own)
        assert all(r["copies"] in (math.floor(r["target"] / max(1, sizes[s])), math.ceil(r["target"] / max(1, sizes[s]))) for r in own)
        assert abs(sum(r["copies"] * r["size"] for r in own) - targets[s]) <= max(r["size"] for r in own)
    assert Counter(map(tuple, mixing.copies(table.repartition(7)).collect())) == Counter(map(tuple, got))
    mixed = mixing.mix(table)
    assert mixed.columns == table.columns
    assert Counter(mixed.groupBy("source").count().collect()) == Counter(found.groupBy("source").agg(F.sum("copies").alias("count")).where("count > 0").collect())
    assert mixing.mix(table.limit(0)).count() == mixing.copies(table.limit(0)).count() == 0


def test_queries_over_a_folder(spark, tables):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    mixed = queries.mixed_documents(spark, tables)
    assert mixed.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert mixed.count() == documents.count() and mixed.where("taken > 2 * size").count() == 0
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    got = sorted((tuple(r) for r in queries.best_documents(spark, tables).collect()), key=repr)
    assert got == ranked([tuple(r) for r in documents.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()], 20)
