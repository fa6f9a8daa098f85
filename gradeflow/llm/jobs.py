"""Corpus jobs over the stored tables: one (spark, source_dir) function per query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.llm import (contamination, mixing, ngram_model, pieces, quality_rules, secrets, simhash,
                           token_counts, toxicity, warc)
from gradeflow.plans.storage import fresh_dir, utc_now
from gradeflow.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, source_dir, "documents"), shingle_words=3, max_bits=3)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources at weights 1, 2, 3, ... takes."""
    taken = mixing.allot(read_table(spark, source_dir, "documents"), weights=(1, 2, 3))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies", "finish")


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether the base check and the learned rules keep it."""
    return quality_rules.judge(read_table(spark, source_dir, "documents"),
                               read_table(spark, source_dir, "labels"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark's test items, with the items and how much of each is there."""
    return contamination.find_test_items(read_table(spark, source_dir, "documents"),
                                         read_table(spark, source_dir, "benchmark"))


def secret_findings(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every candidate for a credential in the documents, masked, with the forest's verdict."""
    found = secrets.scan(read_table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "nth", F.substring("candidate", 1, 4).alias("starts_with"),
                        F.sha2("candidate", 256).alias("candidate_sha256"), F.col("length").cast("int").alias("length"),
                        "probability", (F.col("probability") >= threshold).alias("is_secret"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages with repeated payloads stored once; what reading the archives back gives per page."""
    pages = read_table(spark, source_dir, "pages").select(
        F.col("page_id").alias("id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"))
    folder = fresh_dir(spark, "archives")
    warc.write_archives(warc.deduplicate(pages), folder, date=f"{utc_now():%Y-%m-%dT%H:%M:%SZ}")
    found = warc.resolve_revisits(warc.read_archives(spark, folder))
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "target_uri")


def toxic_documents(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, with its toxic spans; a third of the ids is held out of training."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    tagger = toxicity.fit(docs, labels.filter(~held_out))
    return (toxicity.score_documents(docs, tagger)
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted"), "spans"))


def line_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every line of every document, as they fall when the whole document is encoded."""
    return token_counts.count_tokens(read_table(spark, source_dir, "documents"))


def document_fluency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document's words are under an n-gram model of all other documents."""
    return ngram_model.score_documents(read_table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and hash of every document's SentencePiece ids, and a hash of the text they decode to."""
    encoded = pieces.encode(read_table(spark, source_dir, "documents"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
