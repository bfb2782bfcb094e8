"""Plain text feeds and rule alerts: line places, batches and restarts; all articles are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from inkstream.plans.text_feed import text_feed_filter_store
from inkstream.sources import text_feed
from inkstream.streaming import rule_alerts
from inkstream.streaming.text_jobs import TextFeedStore, filter_and_store_text
from tests import rules as R
from tests.streams_util import article_line, land


def _article(i, text, **more):
    return {"id": i, "title": f"{i}: {text[:5]}", "text": text} | more


def _archives(spark, files):
    rows = [(i, dt.datetime(2026, 3, 1, 0, minute), content if isinstance(content, str) else json.dumps(content, indent=2)) for i, minute, content in files]
    return spark.createDataFrame(rows, "file_id long, modified_at timestamp, content string")


FIRST = [
    (5, 1, [_article("a", "big data 1"), 7, _article("a", "big data 2"), _article("b", "big data\nin two lines")]),
    (2, 9, [_article("a", "big data, newest file")]),
    (3, 1, "{}"), (4, 1, "[1,"), (6, 1, []),
]
SECOND = [(7, 5, [_article("a", "big data, older file"), _article("b", "no match"), _article("c", "big é data"), _article("", "big data")])]


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_text_files_are_stored_the_same_across_batches_and_restarts(spark, scratch, files_per_batch):
    printed = []
    for files in (FIRST, [], SECOND):
        if files:
            text_feed.land_archives(_archives(spark, files), f"{scratch}/landed")
        store = TextFeedStore(spark, f"{scratch}/store")
        filter_and_store_text(spark, f"{scratch}/landed", store, files_per_batch=files_per_batch, emit=printed.append).awaitTermination()
    got = {r["id"]: (r["text"], r["file_id"], r["line"]) for r in store.table().collect()}
    assert got == {"a": ("big data, newest file", 2, 0), "b": ("big data\nin two lines", 5, 3), "c": ("big é data", 7, 2)}
    assert sorted((r["file_id"], r["line"], r["value"], r["reason"]) for r in store.quarantine().collect()) == [
        (5, 1, "7", "not_object"), (7, 3, json.dumps(_article("", "big data"), separators=(",", ":")), "empty_id")]
    assert {tuple(r) for r in text_feed.rejected_archives(spark, f"{scratch}/landed").collect()} == {(3, "not_array"), (4, "invalid")}
    assert sum(line.startswith("Article{") for line in printed) == 6


def test_lines_of_a_file_read_in_many_splits_are_numbered(spark, scratch):
    files = [(i, i % 3, [_article(f"{i}-{n}", "x" * (n % 40)) for n in range(200 + i)]) for i in range(4)]
    text_feed.land_archives(_archives(spark, files), f"{scratch}/landed")
    name = "spark.sql.files.maxPartitionBytes"
    before, seen = spark.conf.get(name), []
    spark.conf.set(name, "3000")
    try:
        def process(batch, _batch_id):
            assert batch.select("split").distinct().count() > 4
            seen.extend((r["file_id"], r["line"], json.loads(r["value"])["id"]) for r in text_feed.number_lines(batch).collect())

        stream = text_feed.read_text_feed(spark, f"{scratch}/landed")
        stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(name, before)
    assert sorted(seen) == [(i, n, f"{i}-{n}") for i in range(4) for n in range(200 + i)]


def test_text_feed_query(spark, tables):
    want = {}
    for f in sorted(R.read(tables, "article_archives"), key=lambda f: (f["modified_at"], f["file_id"])):
        try:
            elements = json.loads(f["content"].removeprefix("﻿"))
        except ValueError:
            continue
        for n, e in enumerate(elements if isinstance(elements, list) else []):
            if R.article_reason(json.dumps(e)) is None and "big" in e["text"] and "data" in e["text"]:
                want[e["id"]] = (e["title"], e["text"], f["file_id"], n)
    got = text_feed_filter_store(spark, tables, files_per_batch=40)
    assert got.columns == ["id", "title", "text", "file_id", "line"]
    assert {r["id"]: tuple(r)[1:] for r in got.collect()} == want


RULES = [(1, ["big", "data"]), (2, []), (3, ["data", "data"])]


def test_rule_changes_alternate_across_batches_and_restarts(spark, scratch):
    texts = ["big data", "data", "data", "nothing", "big data", "big data"]
    lines = [(i, article_line("a", t)) for i, t in enumerate(texts)] + [(10, "broken"), (11, article_line("b", "big"))]
    files = [lines[:2] + lines[1:2], lines[2:4], lines[4:]]
    want = {(2, 0, "start"), (1, 0, "start"), (3, 0, "start"), (1, 1, "stop"), (3, 3, "stop"), (1, 4, "start"), (3, 4, "start"), (2, 11, "start")}
    land(spark, f"{scratch}/landing", files[:2])
    for more in (files[2:], []):
        rule_alerts.record_revisions(spark, f"{scratch}/landing", RULES, f"{scratch}/log", f"{scratch}/ck", files_per_batch=1).awaitTermination()
        land(spark, f"{scratch}/landing", more, start=2)
    got = rule_alerts.read_rule_changes(spark, f"{scratch}/log").collect()
    assert {(r["rule_id"], r["line_id"], r["change"]) for r in got} == want and len(got) == len(want)
    assert [r["reason"] for r in rule_alerts.revision_log(spark, f"{scratch}/log").read().filter("outcome = 'rejected'").collect()] == ["not_json"]


def test_rule_changes_of_late_revisions(spark):
    """A revision that arrives in a later batch but counts earlier moves the change to where it belongs."""
    rows = [(3, 3, "a", [1]), (1, 1, "a", [1]), (2, 2, "a", []), (2, 2, "a", [])]
    df = spark.createDataFrame(rows, "line_id long, s long, id string, rules array<bigint>")
    got = rule_alerts.rule_changes(df.select("line_id", F.timestamp_seconds("s").alias("arrived_at"), "id", F.lit("t").alias("title"), "rules"))
    assert sorted((r["line_id"], r["change"]) for r in got.collect()) == [(1, "start"), (2, "stop"), (3, "start")]
