"""The feed jobs agree with a plain-Python statement of the article rules."""

from collections import Counter

from inkstream.plans import queries as Q
from tests import rules as R


def test_parse_articles_matches_plain_rules(spark, tables):
    got = {r["line_id"]: (r["id"], r["title"], r["text"]) for r in Q.parse_articles(spark, tables).collect()}
    want = {}
    for r in R.distinct_lines(tables):
        if R.article_reason(r["value"]) is None:
            d = R.article(r["value"])
            want[r["line_id"]] = (d["id"], d["title"], d["text"])
    assert got == want


def test_quarantine_rows_match_plain_rules(spark, tables):
    got = {r["line_id"]: (r["reason"], r["value"], r["source"]) for r in Q.quarantine_rows(spark, tables).collect()}
    want = {}
    for r in R.distinct_lines(tables):
        reason = R.article_reason(r["value"])
        if reason is not None:
            want[r["line_id"]] = (reason, r["value"], r["source"])
    assert got == want


def test_quarantine_report_matches_plain_rules(spark, tables):
    got = {r["reason"]: r["lines"] for r in Q.quarantine_report(spark, tables).collect()}
    want = Counter(R.article_reason(r["value"]) for r in R.distinct_lines(tables))
    want.pop(None, None)
    assert got == dict(want)


def test_extract_title_matches_plain_rules(spark, tables):
    got = {r["line_id"]: r["title"] for r in Q.extract_title(spark, tables).collect()}
    want = {}
    for r in R.distinct_lines(tables):
        reason, title = R.title_text(r["value"])
        if reason is None:
            want[r["line_id"]] = title
    assert got == want


def test_revision_history_matches_plain_rules(spark, tables):
    got = {r["id"]: (r["revisions"], r["titles"], r["last_line_id"]) for r in Q.revision_history(spark, tables).collect()}
    by_id = {}
    for r in sorted(R.distinct_lines(tables), key=R.arrival_key):
        if R.article_reason(r["value"]) is None:
            d = R.article(r["value"])
            by_id.setdefault(d["id"], []).append((d["title"], r["line_id"]))
    want = {k: (len(v), len({t for t, _ in v}), v[-1][1]) for k, v in by_id.items()}
    assert got == want


def test_upsert_changes_counts_match_plain_rules(spark, tables):
    got = {r["id"]: r["lines"] for r in Q.upsert_changes(spark, tables).collect()}
    counts = Counter()
    for r in R.distinct_lines(tables):
        if R.article_reason(r["value"]) is None:
            d = R.article(r["value"])
            if "big" in d["text"] and "data" in d["text"]:
                counts[d["id"]] += 1
    assert got == dict(counts)


def test_quarantine_by_source_matches_reference(spark, tables):
    got = {(r["source"], r["reason"]): r["lines"] for r in Q.quarantine_by_source(spark, tables).collect()}
    want = Counter()
    for r in R.distinct_lines(tables):
        reason = R.article_reason(r["value"])
        if reason is not None:
            want[(r["source"], reason)] += 1
    assert got == dict(want)


def test_arrival_lag_report(spark, tables):
    import datetime as dt

    lags = {}
    for r in R.distinct_lines(tables):
        if R.article_reason(r["value"]) is not None:
            continue
        d = R.article(r["value"]).get("discoverDate")
        if not isinstance(d, str) or len(d) != 28:
            continue
        try:
            disc = dt.datetime.strptime(d, "%Y-%m-%dT%H:%M:%S.%f%z")
        except ValueError:
            continue
        day = r["arrived_at"].astimezone(dt.timezone.utc).date()
        lags.setdefault(day, []).append((r["arrived_at"] - disc).total_seconds())
    got = {r["day"]: r for r in Q.arrival_lag_report(spark, tables).collect()}
    assert set(got) == set(lags)
    for day, xs in lags.items():
        xs.sort()
        row = got[day]
        assert row["articles"] == len(xs)
        assert abs(row["max_lag_seconds"] - xs[-1]) < 1e-6
        assert xs[0] <= row["median_lag_seconds"] <= xs[-1]
