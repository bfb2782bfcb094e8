"""Keyword filtering: substring, case-sensitive, every keyword, text only."""

from hypothesis import given, settings
from hypothesis import strategies as st

from inkstream.operators.keywords import filter_keywords, with_rule_matches

# Articles made up for the test.
ROWS = [
    ("1", "t", "big data"),
    ("2", "t", "data sets grow big"),
    ("3", "t", "an ambiguous database"),
    ("4", "t", "Big Data"),
    ("5", "t", "a big win"),
    ("6", "big data", ""),
    ("7", "t", None),
]


def _ids(df):
    return sorted(r["id"] for r in df.collect())


def test_substring_cases(spark):
    df = spark.createDataFrame(ROWS, "id string, title string, text string")
    assert _ids(filter_keywords(df, ["big", "data"])) == ["1", "2", "3"]


def test_empty_list_keeps_non_null_text(spark):
    df = spark.createDataFrame(ROWS, "id string, title string, text string")
    assert _ids(filter_keywords(df, [])) == ["1", "2", "3", "4", "5", "6"]


def test_rules_in_one_projection(spark):
    df = spark.createDataFrame(ROWS, "id string, title string, text string")
    rules = [(1, ["big", "data"]), (2, []), (3, [""]), (4, ["data", "data"]), (5, ["Big"])]
    got = sorted((r["rule_id"], r["id"]) for r in with_rule_matches(df, rules).collect())
    want = sorted(
        (rid, i) for rid, kws in rules for i, _, text in ROWS if text is not None and all(k in text for k in kws)
    )
    assert got == want


WORDS = st.sampled_from(["big", "data", "with", "ig", "Big", " ", "é", ""])


@settings(max_examples=15, deadline=None)
@given(st.lists(WORDS, max_size=3), WORDS)
def test_adding_a_keyword_never_adds_rows(spark, keywords, extra):
    df = spark.createDataFrame(ROWS, "id string, title string, text string")
    base = set(_ids(filter_keywords(df, keywords)))
    more = set(_ids(filter_keywords(df, keywords + [extra])))
    assert more <= base
    assert set(_ids(filter_keywords(df, list(reversed(keywords))))) == base


def test_array_keywords_match_like_a_list(spark):
    from pyspark.sql import functions as F

    from inkstream.functions.keywords import contains_all, contains_all_of_array

    df = spark.createDataFrame(ROWS, "id string, title string, text string")
    for kws in (["big", "data"], [], [""], ["data", "data"], ["Big"]):
        arr = F.array(*[F.lit(k) for k in kws]).cast("array<string>")
        a = sorted(r["id"] for r in df.filter(contains_all(F.col("text"), kws)).collect())
        b = sorted(r["id"] for r in df.filter(contains_all_of_array(F.col("text"), arr)).collect())
        assert a == b, kws
