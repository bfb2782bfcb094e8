"""The topic on a Kafka cluster, with the same interface as :class:`TopicLog`.

Only the reader and writer options differ from the Parquet topic log: Spark's
Kafka source yields the same record columns, and Kafka assigns partitions and
offsets itself.  This form needs the Spark Kafka connector on the classpath
and a reachable broker; neither exists in the test environment, so it is not
exercised by the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstream.functions.codecs import long_to_bytes, utf8_bytes
from inkstream.schemas import TOPIC_MESSAGE


class KafkaTopic:
    def __init__(self, spark: SparkSession, bootstrap_servers: str, options: dict[str, str] | None = None):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def _records(self, df: DataFrame) -> DataFrame:
        return df.select(*[F.col(f.name).cast(f.dataType) for f in TOPIC_MESSAGE.fields])

    def read(self, topic: str) -> DataFrame:
        """Every message of ``topic`` from the earliest offset, as a batch."""
        reader = self.spark.read.format("kafka").options(**self.options)
        reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
        return self._records(reader.load())

    def read_stream(self, topic: str, max_offsets_per_trigger: int | None = None) -> DataFrame:
        """Stream ``topic`` from the earliest offset; progress lives only in the query checkpoint."""
        reader = self.spark.readStream.format("kafka").options(**self.options)
        reader = reader.option("subscribe", topic).option("startingOffsets", "earliest")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        return self._records(reader.load())

    def publish(self, records: DataFrame, topic: str) -> None:
        """Append ``(key BIGINT, value STRING)`` records; a failed send fails the job."""
        out = records.select(long_to_bytes(F.col("key")).alias("key"), utf8_bytes(F.col("value")).alias("value"))
        out.write.format("kafka").options(**self.options).option("topic", topic).save()
