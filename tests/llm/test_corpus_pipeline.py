"""The stages end to end on small tables: what each removes or changes, and what stays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before, columns = docs.count(), docs.columns
    counts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert before > counts[0] > counts[1] >= counts[2] == counts[3] > before / 3
    assert docs.filter(F.col("text").rlike('token = "[0-9a-f]{40}"')).count() == 0


def test_run_returns_the_mix(spark, data_dir):
    mixed = corpus_pipeline.run(spark, os.path.join(data_dir, "odd"))
    assert {"doc_id", "text", "mix_copy"} <= set(mixed.columns)
    assert 0 < mixed.count() and mixed.agg(F.max("mix_copy")).first()[0] <= 2
