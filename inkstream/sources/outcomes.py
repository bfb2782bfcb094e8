"""Tables of rows that pass a check and rows that don't, written in one go.

A job that reads its input once can't write two tables from it without holding the
whole input in between.  It writes one instead, with a folder per outcome, and
reads back the half it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_apart(rows: DataFrame, path: str, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` to ``path`` and return those without a ``reason`` and those with one, read back."""
    outcome = F.when(F.col(reason).isNull(), "kept").otherwise("rejected")
    rows.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(path)
    schema = T.StructType([*rows.schema.fields, T.StructField("outcome", T.StringType())])
    # With the schema given, a table without rows can be read too.
    stored = rows.sparkSession.read.schema(schema).parquet(path)
    return (
        stored.filter(F.col("outcome") == "kept").drop("outcome", reason),
        stored.filter(F.col("outcome") == "rejected").drop("outcome"),
    )
