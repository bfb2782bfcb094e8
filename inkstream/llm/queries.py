"""The operators applied to the tables of a folder, with the settings used in production.

Every function takes a session and the folder, and returns its result over all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from inkstream.llm import (
    bpe, decontamination, lexical_search, line_templates, mixing, near_duplicates as near, neighbours, pseudonyms, quality,
)
from inkstream.plans.tables import table

#: One document in five is never trained on, so that the classifier's accuracy can be measured.
LABEL_FOLDS = 5
TEXT_FOLDS = 7


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near.near_duplicates(table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text that they decode to."""
    tokenizer = bpe.Tokenizer.read(tokenizer_file())
    encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    weights = quality.train(documents, labels.where(_fold(LABEL_FOLDS) != 0))
    return quality.score(documents, weights, "doc_id").select(
        "doc_id", (_fold(LABEL_FOLDS) == 0).alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document occur in benchmark items, and in which."""
    found = decontamination.find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms; the key is for demonstration."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, os.environ.get("PSEUDONYM_KEY", "demonstration"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines whose templates recur."""
    return line_templates.drop_recurring_lines(table(spark, folder, "documents").select("doc_id", "text"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that share the most telling words with each benchmark item."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, and what it wants from its source."""
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixing.copies(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", taken, "source", "copies")
