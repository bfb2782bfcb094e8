"""The command-line jobs, end to end on files the test writes."""

import json
import os

from inkstream import cli
from inkstream.sources.batch_log import BatchLog
from inkstream.streaming import jobs
from tests.streams_util import article_line, land


def _write_archives(folder):
    os.makedirs(f"{folder}/2026/03", exist_ok=True)
    # Archive files made up for the test; the second starts with a byte-order mark.
    with open(f"{folder}/2026/03/a.json", "w", encoding="utf-8") as f:
        json.dump([{"id": "x1", "title": "first", "text": "big data"}, {"id": "x2", "title": 7, "text": "t"}], f, indent=2)
    with open(f"{folder}/2026/03/b.json", "w", encoding="utf-8") as f:
        f.write("﻿" + json.dumps([{"id": "x3", "title": "third", "text": "é"}]))
    with open(f"{folder}/2026/03/c.json", "w", encoding="utf-8") as f:
        f.write('[{"id": "cut"')


def test_publish_then_headlines(spark, scratch):
    _write_archives(f"{scratch}/archives")
    cli.main(["publish", "--archives", f"{scratch}/archives", "--topic-log", f"{scratch}/topic",
              "--receipts", f"{scratch}/receipts"], spark)
    receipts = spark.read.parquet(f"{scratch}/receipts/receipts").collect()
    assert sorted(r["key"] for r in receipts) == [0, 1, 2]
    rejected = [os.path.basename(r["path"]) for r in spark.read.parquet(f"{scratch}/receipts/rejected").collect()]
    assert rejected == ["c.json"]
    cli.main(["headlines", "--topic-log", f"{scratch}/topic", "--out", f"{scratch}/out",
              "--checkpoint", f"{scratch}/ck"], spark)
    titles = sorted(r["title"] for r in BatchLog(spark, f"{scratch}/out/titles", jobs.TITLE_ROW).read().collect())
    assert titles == ["7", "first", "third"]


def test_filter_and_store_command(spark, scratch):
    land(spark, f"{scratch}/landing", [[(1, article_line("a", "big data")), (2, article_line("b", "small"))]])
    cli.main(["filter-and-store", "--landing", f"{scratch}/landing", "--table", f"{scratch}/table",
              "--quarantine", f"{scratch}/q", "--reset"], spark)
    rows = jobs.article_table(spark, f"{scratch}/table").read().collect()
    assert [(r["id"], r["text"]) for r in rows] == [("a", "big data")]


def test_compaction_commands(spark, scratch):
    import datetime as dt

    from inkstream.schemas import STORE_CELL
    from inkstream.sources.cell_store import read_cells

    land(spark, f"{scratch}/landing", [[(1, article_line("a", "big data one"))], [(2, article_line("a", "big data two"))]])
    cli.main(["filter-and-store", "--landing", f"{scratch}/landing", "--table", f"{scratch}/table",
              "--quarantine", f"{scratch}/q", "--files-per-batch", "1", "--reset"], spark)
    cli.main(["compact-table", "--table", f"{scratch}/table"], spark)
    rows = jobs.article_table(spark, f"{scratch}/table").read().collect()
    assert [(r["id"], r["text"]) for r in rows] == [("a", "big data two")]
    # Cells made up for the test: two versions of one cell.
    t = dt.datetime(2026, 3, 1)
    cells = [("a", "main", "Title", b"old", t), ("a", "main", "Title", b"new", t + dt.timedelta(seconds=1))]
    spark.createDataFrame(cells, STORE_CELL).write.parquet(f"{scratch}/cells")
    cli.main(["compact-store", "--cells", f"{scratch}/cells", "--out", f"{scratch}/compacted"], spark)
    assert [bytes(r["value"]) for r in read_cells(spark, f"{scratch}/compacted").collect()] == [b"new"]
