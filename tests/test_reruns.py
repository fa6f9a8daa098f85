"""Loads and builds that are repeated, broken off or run side by side."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gradeflow.domain import ENTITIES
from gradeflow.operators import quality
from gradeflow.operators.star import build_star
from gradeflow.plans import incremental, layers, stages, storage
from gradeflow.sources.tables import read_entities, read_entity, read_table
from gradeflow.sources.workbooks import bronze_rows
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="gradeflow-rerun-")


class Stop(Exception):
    """Stands for a lost driver."""


def test_bronze_load_repeated_under_one_run_id_keeps_other_workbooks(spark, small):
    rows = read_table(spark, small, "sheet_rows")
    names = [r[0] for r in rows.select("source_file").distinct().orderBy("source_file").limit(3).collect()]
    rows = rows.filter(F.col("source_file").isin(names)).checkpoint()
    folders = stages.Folders(scratch())
    audit = storage.AuditLog(spark, folders.audit)
    stages.bronze_stage(spark, rows, folders, "run-1", audit)
    # One workbook changes (made up: its texts get a mark); the same run id loads again.
    changed = rows.withColumn("cells", F.when(F.col("source_file") == names[0], F.transform(
        "cells", lambda c: F.concat(c, F.lit("!")))).otherwise(F.col("cells")))
    summary = stages.bronze_stage(spark, changed, folders, "run-1", audit)
    assert {r["source_file"] for r in summary.collect()} == {names[0]}
    current = stages.current_bronze(spark, folders)
    assert as_bag(current.collect()) == as_bag(bronze_rows(changed).select(*current.columns).collect())


def test_listed_workbooks_are_not_hashed(spark, small):
    rows = read_table(spark, small, "sheet_rows")
    listing = rows.select("source_file").distinct().selectExpr(
        "source_file", "10L AS size_bytes", "timestamp_ntz'2024-01-01' AS modified_at",
        "timestamp_ntz'2024-01-02' AS listed_at")
    folders = stages.Folders(scratch())
    audit = storage.AuditLog(spark, folders.audit)
    for run in ("run-1", "run-2"):
        stages.bronze_stage(spark, rows, folders, run, audit, listing)
    touched = listing.withColumn("size_bytes", F.lit(11))
    stages.bronze_stage(spark, rows, folders, "run-3", audit, touched)
    assert {r["run_id"]: r["status"] for r in audit.runs().collect()} == {
        "run-1": "SUCCESS", "run-2": "SKIPPED", "run-3": "SUCCESS"}


@pytest.mark.parametrize("stop_after", ["arrivals", "silver", "log"])
def test_append_that_stops_midway(spark, small, monkeypatch, stop_after):
    tests = read_entity(spark, small, "tests").limit(500).checkpoint()
    whole = incremental.TestsAppender(spark, scratch())
    whole.load(tests)
    broken = incremental.TestsAppender(spark, scratch())
    write, append = broken._write, storage.append_rows

    def stopping_write(df, part, load_id):
        out = write(df, part, load_id)
        if part == stop_after:
            raise Stop
        return out

    def stopping_append(*args):
        append(*args)
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(broken, "_write", stopping_write)
        if stop_after == "log":
            patch.setattr(storage, "append_rows", stopping_append)
        broken.load(tests)
    broken.load(tests)
    assert as_bag(broken.table().collect()) == as_bag(whole.table().collect())


def test_stored_layers_see_changes_that_keep_size_and_time(spark, small):
    source = scratch()
    for entity in ENTITIES:
        read_entity(spark, small, entity).coalesce(1).write.parquet(f"{source}/{entity}.parquet")
    path = f"{source}/schools.parquet"
    first = layers.gold_layers(spark, source)
    names = as_bag(first.silver["schools"].select("school_name").collect())
    before = {f: os.stat(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("part-")}
    # The same values in other places: every name changes its school, and the file keeps its length and time.
    rows = spark.read.parquet(path).collect()
    moved = [tuple(rows[i - 1]["school_name"] if c == "school_name" else r[c] for c in r.__fields__)
             for i, r in enumerate(rows)]
    spark.createDataFrame(moved, spark.read.parquet(path).schema).coalesce(1).write.mode("overwrite").parquet(path)
    (old,), name = before.values(), next(f for f in os.listdir(path) if f.startswith("part-"))
    os.utime(os.path.join(path, name), ns=(old.st_atime_ns, old.st_mtime_ns))
    second = layers.gold_layers(spark, source)
    assert second.version != first.version
    assert as_bag(second.silver["schools"].collect()) != as_bag(first.silver["schools"].collect())
    assert layers.gold_layers(spark, source).silver_root == second.silver_root and names


def test_input_version(spark, small, monkeypatch):
    source = scratch()
    for entity in ENTITIES:
        read_entity(spark, small, entity).limit(20).write.parquet(f"{source}/{entity}.parquet")
    read, opened = layers.read_entity, []
    monkeypatch.setattr(layers, "read_entity", lambda *a: opened.append(a[2]) or read(*a))
    monkeypatch.setattr(layers, "HASHED_FILE_BYTES", 0)  # so that files are hashed by row, if at all
    first = layers.input_version(spark, source)
    assert layers.input_version(spark, source) == first and not opened
    folder = f"{source}/schools.parquet"
    part, = (os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-"))
    os.utime(part, (0, 0))  # as in a store without times
    untimed = layers.input_version(spark, source)
    assert untimed != first and opened == ["schools"]
    monkeypatch.undo()
    assert layers.input_version(spark, source) == layers.input_version(spark, source) != untimed


def test_builds_at_once_and_broken_builds(spark):
    name, built = f"test/{os.path.basename(scratch())}", []

    def build(root):
        spark.range(3).write.parquet(root)
        built.append(root)

    def build_while_another_finishes(root):
        layers.build_once(spark, name, build)
        build(root)

    def build_and_stop(root):
        build(root)
        raise Stop

    with pytest.raises(Stop):
        layers.build_once(spark, name, build_and_stop)
    assert layers.build_once(spark, name, build_while_another_finishes) == built[1]
    assert layers.build_once(spark, name, build) == built[1] and len(built) == 3


def test_absent_columns_skip_their_rules(spark, small):
    silver = read_entities(spark, small, ENTITIES)
    silver["tests"] = silver["tests"].drop("assessment_date")
    star = build_star(silver)
    report = {(r.dataset, r.check_type): (r.status, r.failed_records) for r in quality.check_report(
        quality.check_all(silver, star.fact_results_lineage)).collect()}
    assert report["tests", "valid_date"] == ("SKIPPED", None)
    assert report["fact_test_results", "score_range"][0] == "FAILED"
    silver["tests"] = silver["tests"].drop("standard_score")
    report = {(r.dataset, r.check_type): (r.status, r.failed_records) for r in quality.check_report(
        quality.check_all(silver, build_star(silver).fact_results_lineage)).collect()}
    assert report["fact_test_results", "score_range"] == ("SKIPPED", None)


def test_restart_repeats_only_what_failed(spark, small, monkeypatch):
    root = scratch()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(stages, "write_star", lambda *a, **k: (_ for _ in ()).throw(Stop()))
        stages.run_pipeline(spark, small, root, "run-1")
    stages.run_pipeline(spark, small, root, "run-1")
    outcomes = [(r.stage, r.status) for r in stages.run_audit(spark, root, "run-1").collect()]
    assert outcomes == [("bronze_ingestion", "SUCCESS"), ("silver_transform", "SUCCESS"), ("data_quality", "FAILED"),
                        ("data_quality", "SUCCESS"), ("gold_materialization", "SUCCESS")]
