"""Message codecs: 8-byte big-endian keys and UTF-8 values."""

from pyspark.sql import functions as F

from inkstream.functions.codecs import bytes_to_long, key_hex, long_to_bytes, utf8_bytes, utf8_text


def test_key_hex_examples(spark):
    df = spark.createDataFrame([(0,), (258,), (-1,)], "k long")
    assert [r[0] for r in df.select(key_hex(F.col("k"))).collect()] == [
        "0000000000000000",
        "0000000000000102",
        "FFFFFFFFFFFFFFFF",
    ]


def test_round_trip(spark):
    keys = [0, 1, 258, -1, 2**63 - 1, -(2**63), None]
    df = spark.createDataFrame([(k, "héllo 数据" if k else None) for k in keys], "k long, v string")
    back = df.select(bytes_to_long(long_to_bytes(F.col("k"))).alias("k"), utf8_text(utf8_bytes(F.col("v"))).alias("v"))
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in df.collect()]


def test_invalid_utf8_becomes_replacement(spark):
    # Bytes made up for the test: a cut-off two-byte sequence.
    df = spark.createDataFrame([(bytearray(b"ok \xc3"),)], "b binary")
    assert df.select(utf8_text(F.col("b"))).first()[0] == "ok �"
