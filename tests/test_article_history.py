"""Histories, trends and the unified table against plain-Python statements of their results."""

import datetime as dt
import json
import re
from collections import defaultdict

from pyspark.sql import functions as F

from inkstream.operators import feed
from inkstream.operators.running import with_neighbours
from inkstream.plans import queries as Q
from tests import rules as R
from tests.streams_util import article_line

UTC = dt.timezone.utc


def naive(t):
    return t.astimezone(UTC).replace(tzinfo=None) if t is not None and t.tzinfo else t


def discovered(doc):
    m = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3})\+0000", doc.get("discoverDate") if isinstance(doc.get("discoverDate"), str) else "")
    return dt.datetime.fromisoformat(m[1]) if m else None


def valid_lines(folder):
    """(line, article) of every valid delivery in arrival order."""
    lines = sorted(R.distinct_lines(folder), key=R.arrival_key)
    return [(r, R.article(r["value"])) for r in lines if R.article_reason(r["value"]) is None]


def test_neighbours_of_keys_that_fill_many_slices(spark):
    rows = [("hot", i, (i * 7919) % 101) for i in range(400)] + [(f"k{i % 30}", i, i % 5) for i in range(90)] + [("one", 1, None)]
    df = spark.createDataFrame(rows, "id string, n int, v int").repartition(5)
    got = with_neighbours(
        df, ["id"], ["n"], before={"most": F.col("v"), "previous": F.struct("n", "v")}, after={"next": F.col("n")}, slices=7
    ).collect()
    assert len(got) == len(rows)
    by_id = defaultdict(list)
    for r in rows:
        by_id[r[0]].append(r)
    for r in got:
        earlier = [x for x in by_id[r["id"]] if x[1] < r["n"]]
        later = [x[1] for x in by_id[r["id"]] if x[1] > r["n"]]
        assert r["most"] == max((x[2] for x in earlier), default=None)
        assert r["next"] == min(later, default=None)
        assert (tuple(r["previous"]) if r["previous"] else None) == (max(earlier, key=lambda x: x[1])[1:] if earlier else None)


def test_out_of_order_revisions(spark, tables):
    want, newest = {}, {}
    for r, doc in valid_lines(tables):
        at = discovered(doc)
        if at is None:
            continue
        if doc["id"] in newest and newest[doc["id"]] > at:
            want[r["line_id"]] = (doc["id"], naive(r["arrived_at"]), at, newest[doc["id"]])
        newest[doc["id"]] = max(at, newest.get(doc["id"], at))
    got = Q.out_of_order_revisions(spark, tables).collect()
    assert want and {r["line_id"]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_an_id_with_a_third_of_the_feed_is_in_order_across_slices(spark):
    """A feed made up for the test: one live blog whose tenth revisions were discovered late."""
    start = dt.datetime(2026, 3, 1)
    lines = []
    for i in range(300):
        found = start + dt.timedelta(minutes=i - (30 if i % 10 == 9 else 0))
        value = json.loads(article_line("live" if i % 3 == 0 or i % 10 == 9 else f"a{i}", "text")) | {"discoverDate": found.isoformat(timespec="milliseconds") + "+0000"}
        lines.append((i, start + dt.timedelta(minutes=i), json.dumps(value)))
    df = spark.createDataFrame(lines + lines[:20], "line_id long, arrived_at timestamp, value string")
    assert sorted(r["line_id"] for r in feed.out_of_order_revisions(df).collect()) == list(range(9, 300, 10))


def test_rule_daily_trends(spark, tables):
    keywords = {r["rule_id"]: r["keywords"] for r in R.read(tables, "keyword_rules")}
    last = {}
    for r, doc in valid_lines(tables):
        at = discovered(doc)
        for rule, words in keywords.items():
            if all(w in doc["text"] for w in words or []):
                last[rule, at and at.date(), doc["id"]] = doc
    groups = defaultdict(list)
    for (rule, day, _), doc in last.items():
        groups[rule, day].append(doc)
    got = {(r["rule_id"], r["day"]): r for r in Q.rule_daily_trends(spark, tables).collect()}
    assert set(got) == set(groups)
    for key, docs in groups.items():
        get = lambda d, *path: get(d.get(path[0]), *path[1:]) if path and isinstance(d, dict) else (None if path else d)
        hosts = {h for d in docs if isinstance(h := get(d, "website", "hostName"), str)}
        moods = [m for d in docs if isinstance(m := get(d, "metadata", "finSentiment", "sentiment"), (int, float)) and not isinstance(m, bool)]
        assert (got[key]["articles"], got[key]["sites"]) == (len(docs), len(hosts))
        assert (got[key]["sentiment"] is None) == (not moods)
        assert not moods or abs(got[key]["sentiment"] - sum(moods) / len(moods)) < 1e-9


def test_store_timeline(spark, tables):
    cells = defaultdict(dict)
    for c in R.read(tables, "store_cells"):
        if c["family"] == "main" and c["qualifier"] in ("Title", "Text"):
            cells[c["row_key"]].setdefault(naive(c["version"]), {})[c["qualifier"]] = c["value"].decode(errors="replace")
    want = {}
    for key, versions in cells.items():
        state, times = {}, sorted(versions)
        for at, until in zip(times, [*times[1:], None]):
            state |= versions[at]
            want[key, at] = (until, state.get("Title"), state.get("Text"))
    got = Q.store_timeline(spark, tables).collect()
    assert {(r["id"], r["valid_from"]): tuple(r)[2:] for r in got} == want and len(got) == len(want)
