"""Append-only tables written one micro-batch at a time, idempotently.

Every micro-batch writes its own ``batch_id=N`` folder.  A retried batch replaces exactly what its first attempt
wrote, so a sink built on this is exactly-once together with the stream
checkpoint, and a write costs only the size of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkstream.session import path_exists


class BatchLog:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)

    @property
    def full_schema(self) -> T.StructType:
        fields = list(self.schema.fields) + [T.StructField("batch_id", T.LongType())]
        return T.StructType(fields)

    def create_empty(self) -> None:
        """Write an empty partition holding the schema, so reads work before any batch."""
        empty = self.spark.createDataFrame([], self.schema)
        marker = f"{self.path}/batch_id=-1"
        for c in self.partition_by:
            # Spark reads this folder name as a NULL partition value.
            empty = empty.drop(c)
            marker += f"/{c}=__HIVE_DEFAULT_PARTITION__"
        empty.write.mode("overwrite").parquet(marker)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        cols = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        # The batch's own folder is replaced as a whole, so a retry without rows leaves none.
        out = df.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "static")
        (out.partitionBy(*self.partition_by) if self.partition_by else out).parquet(f"{self.path}/batch_id={int(batch_id)}")

    def read(self) -> DataFrame:
        """Every row written so far; empty, with the schema, before the first batch."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.full_schema)
        return self.spark.read.schema(self.full_schema).parquet(self.path)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one batch that has been written."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={int(batch_id)}")
