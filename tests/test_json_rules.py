"""Edge cases of the strict article rule and of headline extraction."""

import pytest
from pyspark.sql import functions as F

from inkstream.functions import json_fields as J
from inkstream.operators import feed as FD

# Hand-written feed lines; made up for the test.
CASES = [
    ('{"id":"a","title":"t","text":"big data"}', None),
    ('  {"id":"a","title":"t","text":"x"}  trailing words', None),
    ('{"id":"a","id":"b","title":"t","text":"x"}', "duplicate_key"),
    ("[1,2]", "not_object"),
    ('[{"a":1,"a":2}]', "not_object"),
    (' [{"a":1,"a":2}] tail', "not_object"),
    ('[{"a":1,"a":2}', "not_json"),
    ('"just a string"', "not_object"),
    ("", "not_json"),
    ("   ", "not_json"),
    ('{"id":', "not_json"),
    ('{"id":7,"title":"t","text":"x"}', "wrong_type"),
    ('{"id":"a","Title":"t","text":"x"}', "missing_field"),
    ('{"id":"a","title":null,"text":"x"}', "wrong_type"),
    ('{"id":"a","title":"t","text":{"b":1}}', "wrong_type"),
    ('{"id":"a","title":"t"}', "missing_field"),
    ('{"id":"","title":"t","text":"x"}', "empty_id"),
    ('{"id":"a","title":"t","text":"x","meta":{"k":1,"k":2}}', None),
    ('{"id":"a","title":"t","text":{"k":1,"k":2}}', "wrong_type"),
    ('{"id":"a","m":{"k":1,"k":2}}', "missing_field"),
    ('{"id":"","title":"t","text":"x","m":[{"k":1,"k":2}]}', "empty_id"),
    ('{"id":"a","title":"t","text":"\\u0062ig data"}', None),
]


@pytest.fixture(scope="module")
def classified(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "line_id long, value string")
    return {r["line_id"]: r for r in FD.classify_articles(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reason(classified, i):
    assert classified[i]["reason"] == CASES[i][1]


def test_escapes_are_decoded(classified):
    assert classified[len(CASES) - 1]["text"] == "big data"


def test_fail_mode_raises(spark):
    df = spark.createDataFrame([(1, "[1]")], "line_id long, value string")
    with pytest.raises(Exception, match="invalid article line"):
        FD.parse_articles(df, on_error="fail").collect()


def test_parse_is_done_once(spark):
    df = spark.createDataFrame([(1, CASES[0][0])], "line_id long, value string")
    out = FD.parse_articles(df).filter(F.col("text").contains("big"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


TITLES = [
    ('{"title":"kept","m":{"k":1,"k":2}}', None, "kept"),
    ('{"x":{"k":1,"k":2}}', "missing_title", None),
    ('{"title":"  Mixed Case  ","x":1}', None, "  Mixed Case  "),
    ('{"title":7}', None, "7"),
    ('{"title":true}', None, "true"),
    ('{"title":null}', None, "null"),
    ('{"title":[1,"a"]}', None, '[1,"a"]'),
    ('{"Title":"x"}', "missing_title", None),
    ("[]", "not_object", None),
    ("{", "not_json", None),
    ('{"title":"a","title":"b"}', "duplicate_key", None),
]


def test_titles(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(TITLES)], "line_id long, value string")
    got = {r["line_id"]: (r["reason"], r["title"] if r["reason"] is None else None) for r in FD.extract_title(df).collect()}
    assert got == {i: (reason, title) for i, (_, reason, title) in enumerate(TITLES)}


def test_other_fields_and_fail_mode(spark):
    df = spark.createDataFrame([(1, '{"url": 5, "title": "t"}'), (2, '{"title": "t"}')], "line_id long, value string")
    got = {r["line_id"]: (r["reason"], r["url"]) for r in FD.extract_title(df, field="url").collect()}
    assert got[1] == (None, "5") and got[2][0] == "missing_url"
    with pytest.raises(Exception, match="unreadable line"):
        FD.extract_title(df, field="url", on_error="fail").collect()


def test_text_that_only_lenient_readers_take(spark):
    """Lines made up for the test: single quotes, a raw tab, and a cut-off value aren't JSON."""
    lines = ["{'id':'a','title':'t','text':'big data'}", '{"id":"a","title":"t","text":"big\tdata"}', '{"id":"a","title":"t"']
    raw = F.col("raw")
    rows = spark.createDataFrame([(x,) for x in lines], "raw string").select(
        J.article_reason(raw, J.parse_json(raw)), J.title_reason(raw, J.parse_json(raw))
    )
    assert {x for r in rows.collect() for x in r} == {"not_json"}
