"""Physical plans: work stays in the JVM, filters reach the scan, shuffles stay bounded."""

import os

import pytest

from inkstream.plans import queries as Q

BATCH_QUERIES = [
    "quarantine_report",
    "revision_history",
    "approx_distinct_ids",
    "batch_head",
    "micro_batch_report",
    "upsert_changes",
    "filter_keywords",
    "keyword_rule_matches",
    "keyword_match_counts",
    "encode_json_lines",
    "to_cells",
    "latest_by_key",
    "store_rows",
    "table_scan_columns",
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_in_plan(spark, folder, name):
    p = plan(getattr(Q, name)(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in p


def test_keywords_reach_the_scan(spark, folder):
    df = Q.filter_keywords(spark, folder)
    scan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(text,big)" in scan and "StringContains(text,data)" in scan


def test_only_needed_columns_are_read(spark, folder):
    p = plan(Q.quarantine_report(spark, folder))
    assert "struct<line_id:bigint,value:string>" in p


def test_per_file_head_limits_before_the_shuffle(spark, folder):
    p = plan(Q.batch_head(spark, folder))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_feed_is_scanned_once_for_winners_and_counts(spark, folder):
    p = plan(Q.upsert_changes(spark, folder))
    assert p.count("wire_lines.parquet") == 1
    assert p.count("parseJson") == 1
