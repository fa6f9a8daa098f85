"""Sinks, reruns, incremental loads, streams and the whole run."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gradeflow.plans import incremental, stages, storage
from gradeflow.sources.tables import read_entity, read_table
from gradeflow.sources.workbooks import bronze_rows
from tests.conftest import as_bag


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def scratch() -> str:
    return tempfile.mkdtemp(prefix="gradeflow-run-")


def test_write_if_absent_detects_half_written_target(spark, small):
    target = os.path.join(scratch(), "copy")
    rows = read_table(spark, small, "sheet_rows")
    storage.overwrite(rows.limit(5), target)  # data without its completion marker
    assert storage.write_if_absent(rows, target) == "written"
    assert storage.write_if_absent(rows, target) == "skipped"
    assert spark.read.parquet(target).count() == rows.count()


def test_quarantine_rerun_replaces_even_when_empty(spark):
    root = scratch()
    df = spark.createDataFrame([("a",), ("b",)], "x string")
    assert storage.write_run_output(df, root, "run/1", "invalid_records") == 2
    assert storage.write_run_output(df.limit(0), root, "run/1", "invalid_records") == 0
    assert spark.read.parquet(f"{storage.run_dir(root, 'run/1')}/invalid_records").count() == 0
    assert storage.path_segment("run/1") != storage.path_segment("run_1")


def test_full_run_and_resume(spark, small):
    root = scratch()
    run_id = stages.run_pipeline(spark, small, root, "run-1")
    audit = stages.run_audit(spark, root, run_id).collect()
    assert [(r["stage"], r["status"]) for r in audit] == [
        ("bronze_ingestion", "SUCCESS"), ("silver_transform", "SUCCESS"),
        ("data_quality", "SUCCESS"), ("gold_materialization", "SUCCESS")]
    spark.sql("REFRESH TABLE audit.audit_pipeline_runs")
    assert spark.table("audit.audit_pipeline_runs").filter(F.col("run_id") == run_id).count() == 4
    gold = {t: spark.table(f"gold.{t}").count() for t in ("dim_student", "fact_tests")}
    # A second run of unchanged workbooks skips Bronze; publishing again does not double rows.
    stages.run_pipeline(spark, small, root, "run-2")
    again = stages.run_audit(spark, root, "run-2").collect()
    assert again[0]["status"] == "SKIPPED"
    assert {t: spark.table(f"gold.{t}").count() for t in gold} == gold
    # Restarting at Gold repeats only that stage.
    stages.run_pipeline(spark, small, root, "run-3", start_stage="gold_materialization")
    assert [r["stage"] for r in stages.run_audit(spark, root, "run-3").collect()] == [
        "gold_materialization"]


def test_failing_stage_is_audited_and_stops(spark, small):
    root = scratch()
    folders = stages.Folders(root)
    audit = storage.AuditLog(spark, folders.audit)
    broken = {e: read_entity(spark, small, e) for e in ("students",)}
    with pytest.raises(Exception):
        stages.silver_stage(spark, broken, folders, "run-x", audit)
    rows = audit.runs().collect()
    assert [(r["stage"], r["status"]) for r in rows] == [("silver_transform", "FAILED")]
    assert rows[0]["error_message"]


def test_student_upsert_in_batches_equals_one_batch(spark, small):
    students = read_entity(spark, small, "students")
    one = incremental.upsert_students(spark, students, scratch())
    root = scratch()
    cut1, cut2 = dt.datetime(2021, 1, 1), dt.datetime(2023, 1, 1)
    incremental.upsert_students(spark, students.filter(F.col("loaded_at") < cut1), root)
    incremental.upsert_students(spark, students.filter(F.col("loaded_at") >= cut1), root)
    replay = students.filter((F.col("loaded_at") >= cut1) & (F.col("loaded_at") < cut2))
    batched = incremental.upsert_students(spark, replay, root)
    assert as_bag(batched.collect()) == as_bag(one.collect())


def test_tests_append_in_batches(spark, small):
    tests = read_entity(spark, small, "tests")
    whole = incremental.TestsAppender(spark, scratch())
    whole.load(tests)
    root = scratch()
    parts = incremental.TestsAppender(spark, root)
    for year in (2020, 2021, 2022, 2023):
        parts.load(tests, until=dt.datetime(year, 1, 1))
    parts.load(tests)
    assert parts.load(tests) == 0
    assert as_bag(parts.table().collect()) == as_bag(whole.table().collect())


def test_no_python_evaluation_in_gold_plans(spark, small):
    from gradeflow.plans.layers import layers
    plan = layers(spark, small).fact._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_bronze_reloads_only_changed_workbooks(spark, small):
    rows = read_table(spark, small, "sheet_rows")
    first_file = rows.agg(F.min("source_file")).first()[0]
    folders = stages.Folders(scratch())
    audit = storage.AuditLog(spark, folders.audit)
    stages.bronze_stage(spark, rows, folders, "load-1", audit)
    # The same rows again: nothing to load.
    stages.bronze_stage(spark, rows, folders, "load-2", audit)
    # One workbook loses its last row (a made-up change); only it is reloaded.
    last = rows.filter(F.col("source_file") == first_file).agg(F.max("row_index")).first()[0]
    changed = rows.filter(~((F.col("source_file") == first_file) & (F.col("row_index") == last)))
    summary = stages.bronze_stage(spark, changed, folders, "load-3", audit)
    assert {r["source_file"] for r in summary.collect()} == {first_file}
    status = {r["run_id"]: r["status"] for r in audit.runs().collect()}
    assert status == {"load-1": "SUCCESS", "load-2": "SKIPPED", "load-3": "SUCCESS"}
    current = stages.current_bronze(spark, folders)
    assert current.count() == bronze_rows(changed).count()
