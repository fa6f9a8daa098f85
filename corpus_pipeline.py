"""From raw documents to a training mix, stage by stage.

Each stage reads what the one before kept, as a stored Parquet table, so a run
that loses executors repeats only the stage under way. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeflow.llm import contamination, mixing, quality_rules, secrets, simhash
from gradeflow.plans.storage import fresh_dir
from gradeflow.sources.tables import read_table


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the base check or a learned rule rejects."""
    return quality_rules.keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    return simhash.keep_one_each(docs, shingle_words=3, max_bits=3)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark's test items."""
    return contamination.without_test_items(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with credentials in their texts replaced."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that sources have their shares, some of them more than once."""
    return mixing.mix(docs, weights=(1, 2, 3))


STAGES = [
    ("quality_rules", reject_low_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the session's shared folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
