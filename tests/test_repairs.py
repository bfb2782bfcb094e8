"""Repairs of quarantined lines and half-written articles, and the feed's daily archives; see also the cases made up here."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from inkstream.operators import cells as C
from inkstream.operators.repair import cured_line, replay_quarantine
from inkstream.plans import queries as Q
from inkstream.schemas import STORE_CELL
from tests import rules as R


def cured(value):
    """The article that a line means, by plain Python; None without a clear cure."""
    ok, doc = R.decode(value)
    if ok and isinstance(doc, list) and len(doc) == 1:
        doc = doc[0]
    if not ok or not isinstance(doc, dict) or doc.duplicate:
        return None
    doc = dict(doc)
    for name in ("id", "title", "text"):
        alike = [k for k in doc if k != name and k.isascii() and k.lower() == name]
        if name not in doc and len(alike) == 1:
            doc[name] = doc[alike[0]]
    if isinstance(doc.get("id"), int) and not isinstance(doc["id"], bool) and doc["id"] >= 0:
        doc["id"] = str(doc["id"])
    return doc if R.article_reason(json.dumps(doc)) is None else None


# Broken lines made up for the test.
BROKEN = [
    '[{"id":"a","title":"t","text":"x"}] tail', '[{"id":"a","title":"t","text":"x"},1]', '["{\\"id\\":1}"]', '{"id":12345678901234567890,"title":"t","text":"x"}',
    '{"id":7.0,"title":"t","text":"x"}', '{"id":-7,"title":"t","text":"x"}', '{"id":true,"title":"t","text":"x"}', ' [ {"ID":7,"Title":"t \\"Text\\": 1","TEXT":"é","m":{"Title":2}} ]',
    '{"id":"a","Title":"t","TITLE":"u","text":"x"}', '{"id":"a","title":null,"Title":"t","text":"x"}', '{"id":"a","\\u0054itle":"t","text":"x"}',
    '{"id":1,"id":2,"title":"t","text":"x"}', "{'id':1,'title':'t','text':'x'}", '{"id":"","title":"t","text":"x"}', "", "[]", "[[]]", "7", None,
    '{"Id":"a","title":"t","text":"x","m":{"a":1,"a":2}}', '{"id":3}', '{"id":"a","title":"t","text":{"id":5}}',
]


def test_cures(spark):
    rows = [(i, v, "broken") for i, v in enumerate(BROKEN)]
    got = {r["n"]: r for r in replay_quarantine(spark.createDataFrame(rows, "n int, value string, reason string")).collect()}
    for i, value in enumerate(BROKEN):
        want = cured(value or "")
        found = (got[i]["id"], got[i]["title"], got[i]["text"]) if got[i]["reason"] is None else None
        assert found == (want and (want["id"], want["title"], want["text"])), value
    assert spark.range(1).select(cured_line(F.lit("no"))).first()[0] is None


def test_quarantine_replay(spark, tables):
    want = {}
    for r in sorted(R.distinct_lines(tables), key=R.arrival_key):
        broken = R.article_reason(r["value"]) is not None
        doc = cured(r["value"]) if broken else R.article(r["value"])
        if doc:
            want[doc["id"]] = (doc["title"], doc["text"], r["line_id"], broken)
    got = Q.quarantine_replay(spark, tables).collect()
    assert {r["id"]: tuple(r)[1:] for r in got} == want and any(r["repaired"] for r in got)


def test_repair_store(spark, tables):
    writes = defaultdict(lambda: defaultdict(dict))
    for c in R.read(tables, "store_cells"):
        if c["family"] == "main" and c["qualifier"] in ("Title", "Text"):
            writes[c["row_key"]][c["version"].replace(tzinfo=None)][c["qualifier"]] = c["value"]
    want = {}
    for key, versions in writes.items():
        for version in sorted(versions):
            try:
                title, text = (versions[version][q].decode() for q in ("Title", "Text"))
            except (KeyError, UnicodeDecodeError):
                continue
            want[key] = (title, text, version, max(versions) > version)
    got = Q.repair_store(spark, tables).collect()
    assert {r["id"]: tuple(r)[1:] for r in got} == want and any(r["rolled_back"] for r in got)


@pytest.mark.parametrize("bad", [None, b"\xff"])
def test_a_repaired_store_shows_whole_writes_and_needs_no_repair(spark, bad):
    at = lambda minute: dt.datetime(2026, 3, 1, 0, minute)
    rows = [("a", "main", "Title", b"one", at(1)), ("a", "main", "Text", b"", at(1)), ("a", "main", "Title", b"two", at(2)),
            ("a", "meta", "Url", b"u", at(3)), ("b", "main", "Text", b"alone", at(1))]
    rows += [("a", "main", "Title", b"three", at(4)), ("a", "main", "Text", bad, at(4))] if bad else []
    cells = spark.createDataFrame(rows, STORE_CELL)
    repaired = C.rolled_back_cells(cells, C.whole_writes(cells))
    assert {(r["id"], r["title"], r["text"]) for r in C.store_rows(repaired).collect()} == {("a", "one", ""), ("b", None, "alone")}
    assert repaired.filter("family = 'meta'").count() == 1
    again = {r["id"]: tuple(r)[1:] for r in C.whole_writes(repaired).collect()}
    assert again == {"a": ("one", "", at(1), False), "b": (None, None, None, None)}


def test_archive_files_do_not_grow_with_the_feed(spark, scratch, monkeypatch):
    from inkstream.sources import feed_archive

    monkeypatch.setattr(feed_archive, "FILE_CHARACTERS", 100)
    lines = spark.range(200).selectExpr("id as line_id", "date'2026-03-01' as day", "concat('{\"n\":', id, '}') as value")
    feed_archive.write_daily_archives(lines, f"{scratch}/archives", ["line_id"])
    files = spark.read.text(f"{scratch}/archives", wholetext=True).selectExpr("value", "_metadata.file_path as path").orderBy("path").collect()
    assert max(len(r["value"]) for r in files) < 500
    assert [x["n"] for r in files for x in json.loads(r["value"])] == list(range(200))
