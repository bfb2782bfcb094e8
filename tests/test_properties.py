"""Properties: batching never changes the keyed table; codecs round-trip."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.functions.codecs import bytes_to_long, long_to_bytes, utf8_bytes, utf8_text

SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("text", T.StringType()), T.StructField("seq", T.LongType())]
)

# Revisions generated for the test: ids from a small alphabet so that keys collide.
rows = st.lists(st.tuples(st.sampled_from("abcd"), st.text(max_size=5)), min_size=1, max_size=12)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.text()), min_size=1, max_size=20))
def test_message_codecs_round_trip(spark, pairs):
    df = spark.createDataFrame(pairs, "k long, v string")
    enc = df.select(long_to_bytes(F.col("k")).alias("k"), utf8_bytes(F.col("v")).alias("v"))
    back = enc.select(bytes_to_long(F.col("k")).alias("k"), utf8_text(F.col("v")).alias("v"))
    assert [tuple(r) for r in back.collect()] == pairs


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "é", "10", "9"]), st.integers(0, 5)), min_size=1, max_size=40),
       st.integers(1, 6))
def test_global_positions_are_prefix_sums(spark, rows, slices):
    from inkstream.operators.latest import global_positions

    # Rows generated for the test: (path, weight) with many ties on path.
    df = spark.createDataFrame([(p, w, i) for i, (p, w) in enumerate(rows)], "path string, n long, i long")
    counted = global_positions(df, ["path"], name="pos", slices=slices).collect()
    assert sorted(r["pos"] for r in counted) == list(range(len(rows)))
    by_pos = sorted(counted, key=lambda r: r["pos"])
    assert [r["path"].encode() for r in by_pos] == sorted(r["path"].encode() for r in by_pos)
    weighted = sorted(global_positions(df, ["path"], name="start", weight="n", slices=slices).collect(),
                      key=lambda r: (r["start"], r["path"].encode()))
    total = 0
    for path in sorted({p for p, _ in rows}, key=str.encode):
        group = [r for r in weighted if r["path"] == path]
        starts = sorted(r["start"] for r in group)
        assert starts[0] == total
        total += sum(r["n"] for r in group)
