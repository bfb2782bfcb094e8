"""Schemas of the article data model and of the storage forms."""

from __future__ import annotations

from pyspark.sql import types as T

# One delivered line of the feed, as it sits in the landing folder.
FEED_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The three fields every stored article carries.
ARTICLE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# A message of the partitioned topic log (the Kafka record layout).
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# A versioned cell of the keyed article store.
STORE_CELL = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("version", T.TimestampType()),
    ]
)
