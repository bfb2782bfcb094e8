"""Streaming jobs: batching, retries, restarts and resets do not change the table."""

import pytest
from inkstream.streaming import jobs
from tests.streams_util import article_line, land

# Revisions made up for the test: a is rewritten, b's last revision does not match.
REVISIONS = [
    [(0, article_line("a", "big data one")), (1, article_line("b", "big data two"))],
    [(2, article_line("a", "big data three")), (3, article_line("a", "big data four")), (3, article_line("a", "big data four"))],
    [(4, article_line("b", "unrelated")), (5, "not json"), (6, article_line("", "big data"))],
]


def _run(spark, scratch, files_per_batch, name, reset=True, emit=None):
    sinks = jobs.FeedSinks(spark, f"{scratch}/{name}-table", f"{scratch}/{name}-quarantine", f"{scratch}/{name}-preview")
    q = jobs.filter_and_store(spark, f"{scratch}/landing", sinks, reset=reset, files_per_batch=files_per_batch,
                              emit=emit or (lambda _l: None))
    q.awaitTermination()
    return sinks


def _table(sinks):
    return {r["id"]: r["text"] for r in sinks.table.read().collect()}


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_revisions_and_batching(spark, scratch, files_per_batch):
    land(spark, f"{scratch}/landing", REVISIONS)
    sinks = _run(spark, scratch, files_per_batch, "t")
    assert _table(sinks) == {"a": "big data four", "b": "big data two"}
    reasons = sorted((r["line_id"], r["reason"]) for r in jobs.read_quarantine(spark, f"{scratch}/t-quarantine").collect())
    assert reasons == [(5, "not_json"), (6, "empty_id")]


def test_retried_batch_is_idempotent(spark, scratch):
    from pyspark.sql import functions as F

    land(spark, f"{scratch}/landing", REVISIONS)
    sinks = _run(spark, scratch, 1, "t")
    before = _table(sinks)
    batch = sinks.table.history().filter(F.col("batch_id") == 1).drop("batch_id")
    rows = batch.collect()
    sinks.table.write_batch(spark.createDataFrame(rows, batch.schema), 1)
    assert _table(sinks) == before
    assert sinks.table.history().filter(F.col("batch_id") == 1).count() == len(rows)


def test_restart_resumes_without_repeats(spark, scratch):
    land(spark, f"{scratch}/landing", REVISIONS[:2])
    sinks = _run(spark, scratch, 1, "t")
    land(spark, f"{scratch}/landing", REVISIONS[2:], start=2)
    sinks = _run(spark, scratch, 1, "t", reset=False)
    assert _table(sinks) == {"a": "big data four", "b": "big data two"}
    assert jobs.quarantine_log(spark, f"{scratch}/t-quarantine").read().count() == 2


def test_reset_forgets_old_rows_and_checkpoint(spark, scratch):
    land(spark, f"{scratch}/landing", REVISIONS[:1])
    sinks = _run(spark, scratch, 1, "t")
    assert set(_table(sinks)) == {"a", "b"}
    sinks.table.reset()
    assert sinks.table.read().count() == 0
    assert sinks.table.read().columns == ["id", "title", "text", "arrived_at", "line_id"]
    sinks = _run(spark, scratch, 1, "t", reset=False)
    assert set(_table(sinks)) == {"a", "b"}


def test_preview_is_cut_at_ten(spark, scratch):
    lines = [(i, article_line(f"id{i}", "big data", title=f"T{i}")) for i in range(12)]
    land(spark, f"{scratch}/landing", [lines])
    printed = []
    sinks = _run(spark, scratch, 1, "t", emit=printed.append)
    assert printed[3:13] == [f"Article{{title='T{i}'}}" for i in range(10)]
    assert printed[-1] == "..."
    assert sinks.preview.read().count() == 10
    assert len(_table(sinks)) == 12


def test_fan_out_feeds_every_sink_once(spark, scratch):
    land(spark, f"{scratch}/landing", REVISIONS)
    got = {"a": [], "b": []}

    def sink(name):
        return lambda df, _bid: got[name].extend(r["line_id"] for r in df.collect())

    q = jobs.fan_out(spark, f"{scratch}/landing", {n: sink(n) for n in got}, f"{scratch}/ck", files_per_batch=1)
    q.awaitTermination()
    assert sorted(got["a"]) == sorted(got["b"]) == [0, 1, 2, 3]


def test_rule_tables(spark, scratch):
    land(spark, f"{scratch}/landing", REVISIONS)
    q = jobs.rule_tables(spark, f"{scratch}/landing", [(1, ["big", "data"]), (2, ["un"])], f"{scratch}/rt",
                         f"{scratch}/rq", files_per_batch=1)
    q.awaitTermination()
    got = {(r["rule_id"], r["id"]): r["text"] for r in jobs.rule_table(spark, f"{scratch}/rt").read().collect()}
    assert got == {(1, "a"): "big data four", (1, "b"): "big data two", (2, "b"): "unrelated"}


def test_arrival_windows_with_interval_trigger(spark, scratch):
    import datetime as dt

    land(spark, f"{scratch}/landing", REVISIONS)
    q = jobs.arrival_windows(spark, f"{scratch}/landing", f"{scratch}/w", f"{scratch}/ck", interval_seconds=3,
                             trigger="interval", files_per_batch=1)
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    got = {(r["batch_start"], r["lines"], r["articles"]) for r in jobs.window_report(spark, f"{scratch}/w").collect()}
    base = dt.datetime(2026, 3, 1)
    # File k arrives at minute k, its lines one second apart; a redelivered copy counts once.
    assert got == {
        (base, 2, 2),
        (base + dt.timedelta(minutes=1), 2, 2),
        (base + dt.timedelta(minutes=2), 3, 1),
    }


def test_restarted_line_stream_reads_each_file_once(spark, scratch):
    from inkstream.sources.landing import read_feed

    land(spark, f"{scratch}/landing", REVISIONS[:2])
    for files in (REVISIONS[2:], []):
        q = jobs.record_stream(read_feed(spark, f"{scratch}/landing", 1).select("line_id", "source", "value"),
                               f"{scratch}/out", f"{scratch}/ck")
        q.awaitTermination()
        if files:
            land(spark, f"{scratch}/landing", files, start=2)
    got = sorted(r["line_id"] for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted(lid for f in REVISIONS for lid, _ in f)


def test_batches_follow_the_size_of_files_not_their_number(spark, scratch, monkeypatch):
    from inkstream.sources import landing

    land(spark, f"{scratch}/landing", REVISIONS)
    for limit, batches in ((1 << 20, 1), (1, 3)):
        monkeypatch.setattr(landing, "BATCH_BYTES", limit)
        q = jobs.record_stream(landing.read_feed(spark, f"{scratch}/landing").select("line_id"), f"{scratch}/out-{limit}", f"{scratch}/ck-{limit}")
        q.awaitTermination()
        assert len([p for p in q.recentProgress if p.numInputRows]) == batches
        got = sorted(r["line_id"] for r in spark.read.parquet(f"{scratch}/out-{limit}").collect())
        assert got == sorted(lid for f in REVISIONS for lid, _ in f)


def test_a_feed_is_listed_in_few_tasks(spark, scratch):
    from inkstream.session import LISTING_CONF
    from inkstream.sources.landing import read_feed

    land(spark, f"{scratch}/landing", REVISIONS[:1])
    before = spark.conf.get(LISTING_CONF)
    try:
        for own, tasks in (("10000", max(32, 4 * spark.sparkContext.defaultParallelism)), ("5", 5)):
            spark.conf.set(LISTING_CONF, own)
            read_feed(spark, f"{scratch}/landing")
            assert int(spark.conf.get(LISTING_CONF)) == tasks
    finally:
        spark.conf.set(LISTING_CONF, before)


def test_failed_batch_is_retried_for_every_sink(spark, scratch):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from inkstream.sources.batch_log import BatchLog

    land(spark, f"{scratch}/landing", REVISIONS)
    schema = T.StructType([T.StructField("sink", T.StringType()), T.StructField("line_id", T.LongType())])
    logs = {n: BatchLog(spark, f"{scratch}/sink-{n}", schema) for n in ("a", "b")}
    failures = {"left": 1}

    def sink(name):
        def write(df, batch_id):
            logs[name].write_batch(df.select(F.lit(name).alias("sink"), "line_id"), batch_id)
            if name == "b" and batch_id == 1 and failures["left"]:
                failures["left"] -= 1
                raise RuntimeError("sink b failed after writing")

        return write

    sinks = {n: sink(n) for n in logs}
    q = jobs.fan_out(spark, f"{scratch}/landing", sinks, f"{scratch}/ck", files_per_batch=1)
    with pytest.raises(Exception):
        q.awaitTermination()
    q = jobs.fan_out(spark, f"{scratch}/landing", sinks, f"{scratch}/ck", files_per_batch=1)
    q.awaitTermination()
    for name, log in logs.items():
        assert sorted(r["line_id"] for r in log.read().collect()) == [0, 1, 2, 3], name


def test_landing_folder_reads_as_a_table(spark, scratch):
    from inkstream.sources.landing import read_feed_batch

    land(spark, f"{scratch}/landing", REVISIONS)
    rows = read_feed_batch(spark, f"{scratch}/landing").collect()
    assert sorted(r["line_id"] for r in rows) == [0, 1, 2, 3, 3, 4, 5, 6]
    assert {r["source"] for r in rows} == {"feed/file-000.jsonl", "feed/file-001.jsonl", "feed/file-002.jsonl"}


def test_logs_read_empty_before_any_batch(spark, scratch):
    from inkstream.sources.batch_log import BatchLog

    log = BatchLog(spark, f"{scratch}/never-written", jobs.PREVIEW_ROW)
    assert log.read().count() == 0
    assert log.read().columns == ["source", "n", "line", "more", "batch_id"]


def test_no_matches_leaves_empty_preview_and_table(spark, scratch):
    land(spark, f"{scratch}/landing", [[(1, article_line("a", "nothing here"))]])
    sinks = _run(spark, scratch, 1, "t")
    assert sinks.table.read().count() == 0
    assert sinks.preview.read().count() == 0


def test_reset_starts_a_new_quarantine_and_preview(spark, scratch):
    land(spark, f"{scratch}/landing", REVISIONS)
    _run(spark, scratch, 1, "t")
    sinks = _run(spark, scratch, 3, "t")
    assert sinks.quarantine.read().filter("batch_id >= 0").select("batch_id").distinct().count() == 1
    assert sorted(r["line_id"] for r in sinks.quarantine.read().collect()) == [5, 6]
    assert {r["batch_id"] for r in sinks.preview.read().collect()} == {0}
    sinks.reset()
    assert sinks.quarantine.read().count() == sinks.preview.read().count() == sinks.table.read().count() == 0
