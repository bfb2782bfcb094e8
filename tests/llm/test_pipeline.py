"""The pipeline's stages on tables with clashing columns, and the model without training texts."""

import functools

import corpus_pipeline
from pyspark.sql import functions as F

from inkstream.llm import near_duplicates


def test_quality_stage_keeps_clashing_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit("own"))
    kept = corpus_pipeline.keep_good_documents(spark, documents, folder)
    assert kept.columns == documents.columns
    assert 0 < kept.where("score = 'own'").count() < documents.count()


def test_near_duplicates_in_a_crowded_bucket_are_dropped(spark, monkeypatch):
    """Made-up texts: with a single coordinate, all are in one bucket, but only two of each pair are alike."""
    crowded = functools.partial(near_duplicates.near_duplicates, bands=1, band_coordinates=1)
    monkeypatch.setattr(near_duplicates, "near_duplicates", crowded)
    shared = [f"w{i}" for i in range(300)]
    texts = [" ".join(shared + [f"own{pair}x{i}" for i in range(90)] + more) for pair in range(12) for more in ([], ["more"])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(0, 24, 2))
