"""The corpus pipeline over a small folder of tables."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from ridewatch.llm.contamination import find_passages


def test_stages_hand_on_documents_and_their_decisions_hold(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    # Further columns, named as results of the stages are.
    own = {c: F.concat(F.lit(c), "doc_id") for c in ("lines", "lines_removed", "found", "kept", "row", "stats")}
    documents = documents.withColumns(own)
    docs, before = documents, documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert docs.schema.simpleString() == documents.schema.simpleString(), name
        for c, value in own.items():
            assert docs.where(F.col(c) != value).count() == 0
        assert 0 < docs.count() <= before
        before = docs.count()
    items = spark.read.parquet(f"{base}/benchmark.parquet")
    assert find_passages(docs, items).where(F.size("found.hits") > 0).count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, base)
    assert packed.select("doc_id").distinct().count() == before


def test_stages_take_an_empty_table(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, base)
        assert docs.count() == 0
