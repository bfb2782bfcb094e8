"""The cell store: visible versions, row view, column scans and compaction."""

import datetime as dt



from inkstream.operators import cells as C
from inkstream.sources.cell_store import compact, read_cells
from inkstream.schemas import STORE_CELL


def _ts(m):
    return dt.datetime(2026, 3, 1, 0, m)


# Cells made up for the test, including an invalid UTF-8 value.
CELLS = [
    ("a", "main", "Title", b"old", _ts(1)),
    ("a", "main", "Title", b"new", _ts(5)),
    ("a", "main", "Text", b"body", _ts(2)),
    ("a", "main", "title", b"lower", _ts(9)),
    ("b", "main", "Title", b"only title \xff", _ts(3)),
    ("c", "meta", "Url", b"u", _ts(4)),
]


def _cells(spark):
    return spark.createDataFrame(CELLS, STORE_CELL)


def test_store_rows(spark):
    got = {r["id"]: (r["title"], r["text"], r["updated"]) for r in C.store_rows(_cells(spark)).collect()}
    assert got == {"a": ("new", "body", _ts(5)), "b": ("only title �", None, _ts(3))}


def test_scan_order_is_byte_order(spark):
    keys = ["é", "a", "_", "B", "9", "10"]
    rows = [(k, "main", "Title", k.encode(), _ts(1)) for k in keys]
    df = spark.createDataFrame(rows, STORE_CELL)
    assert [r["row_key"] for r in C.scan_columns(df).collect()] == ["10", "9", "B", "_", "a", "é"]


def test_compaction_keeps_visible_values(spark, scratch):
    cells = _cells(spark)
    compact(cells, f"{scratch}/compacted")
    after = read_cells(spark, f"{scratch}/compacted")
    assert after.count() == 5
    before = {tuple(r) for r in C.visible_cells(cells).select("row_key", "family", "qualifier", "value").collect()}
    assert {tuple(r) for r in after.select("row_key", "family", "qualifier", "value").collect()} == before


def test_to_cells_skips_unwritable_rows(spark):
    df = spark.createDataFrame(
        [("x", "T", "B"), ("", "T", "B"), (None, "T", "B"), ("y", None, "B"), ("x", "T2", "B2")],
        "id string, title string, text string",
    )
    got = sorted(tuple(r) for r in C.to_cells(df).collect())
    assert got == sorted(
        [("x", "main", "Title", "T"), ("x", "main", "Text", "B"), ("x", "main", "Title", "T2"), ("x", "main", "Text", "B2")]
    )


def test_upsert_changes(spark):
    store = spark.createDataFrame([("a", "t", "x"), ("b", "t", None)], "id string, title string, text string")
    latest = spark.createDataFrame(
        [("a", "t", "x", 1), ("b", "t", "y", 2), ("c", "t", "z", 3)], "id string, title string, text string, lines long"
    )
    got = {r["id"]: r["change"] for r in C.upsert_changes(store, latest).collect()}
    assert got == {"a": "unchanged", "b": "update", "c": "insert"}
