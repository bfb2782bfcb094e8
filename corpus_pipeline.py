"""Turn raw documents into a training corpus: stages that each work on what the one before kept.

Every stage is a function of the session, the documents so far and the folder of
tables, and returns the documents that it keeps, with the columns they came
with.  The last one adds the token ids.  ``run`` writes each stage's result
as Parquet and reads it back, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from inkstream.llm import bpe, decontamination, line_templates, near_duplicates, quality
from inkstream.llm.queries import tokenizer_file
from inkstream.plans.tables import table
from inkstream.session import work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the table ``labels``, rejects.

    Null and empty texts get the score of the bias alone; rows that repeat an id are judged each by its text.
    """
    weights = quality.train(docs, table(spark, sf_dir, "labels"))
    # The row travels as one column, so that none of its own columns can clash with the score.
    scored = quality.score(docs, weights, F.struct(*docs.columns).alias("row"))
    return scored.where(F.col("score") >= quality.THRESHOLD).select("row.*")


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts; every document stays."""
    rows = line_templates.drop_recurring_lines(docs)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return rows.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of every group of near duplicates.

    Documents with a null id stay; rows that repeat an id stay or go together.
    """
    repeats = near_duplicates.near_duplicates(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(repeats, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of an item of the table ``benchmark``."""
    return decontamination.keep_uncontaminated(docs, table(spark, sf_dir, "benchmark")).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``; the text is what the ids decode to."""
    tokenizer = bpe.Tokenizer.read(tokenizer_file())
    rows = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    rest = [c for c in docs.columns if c not in ("token_ids", "n_tokens")]
    return rows.select(*rest, F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good_documents),
    ("recurring_lines", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
