"""Streams over files that arrive out of order, restarts, and the exam-day allowance."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from gradeflow.domain import LINEAGE
from gradeflow.sources.tables import read_entity
from gradeflow.streaming import fail_alerts, tests_stream
from tests.conftest import as_bag


def scratch() -> str:
    return tempfile.mkdtemp(prefix="gradeflow-stream-")


@pytest.fixture(scope="module")
def split(spark, data_dir):
    """Two folders with the same tests: in one file, and in two of which the second has the older rows.

    A tenth of the newer rows is delivered again with the older ones.
    """
    folder = os.path.join(data_dir, "sf0.001")
    tests = read_entity(spark, folder, "tests")
    middle = dt.datetime(2022, 6, 1)
    newer, older = tests.filter(F.col("loaded_at") >= middle), tests.filter(F.col("loaded_at") < middle)
    again = newer.filter("row_number % 10 = 3")
    root = scratch()
    for name in ("whole", "parts"):
        spark.read.parquet(f"{folder}/grading_groups.parquet").write.parquet(f"{root}/{name}/grading_groups.parquet")
    tests.coalesce(1).write.parquet(f"{root}/whole/tests.parquet")
    newer.coalesce(1).write.parquet(f"{root}/parts/tests.parquet")
    return root, older.unionByName(again)


def test_rows_count_once_however_late(spark, split):
    root, late = split
    results = {}
    for name in ("whole", "parts"):
        source, out = f"{root}/{name}", scratch()
        for rerun in range(2):
            tests_stream.running_school_totals(spark, source, f"{out}/totals", max_files_per_trigger=1)
            tests_stream.ingest_tests(spark, source, f"{out}/ingest", max_files_per_trigger=1)
            if name == "parts" and rerun == 0:  # stop, let the older rows arrive, and start again
                time.sleep(1.1)
                late.coalesce(1).write.mode("append").parquet(f"{source}/tests.parquet")
        results[name] = (as_bag(tests_stream.current_totals(spark, f"{out}/totals").collect()),
                         as_bag(tests_stream.ingested_flags(spark, f"{out}/ingest").collect()))
    assert results["whole"] == results["parts"]
    rows = spark.read.parquet(f"{root}/whole/tests.parquet").dropDuplicates(list(LINEAGE)).count()
    assert len(results["parts"][1]) == rows == sum(int(r[1]) for r in results["parts"][0])


def test_single_file_table(spark, data_dir):
    source, out = os.path.join(data_dir, "sf0.001"), scratch()
    tests_stream.running_school_totals(spark, source, out)
    total = tests_stream.current_totals(spark, out).agg(F.sum("rows")).first()[0]
    assert total == read_entity(spark, source, "tests").dropDuplicates(list(LINEAGE)).count()


def exam_days(spark, files):
    """Results per exam day when files of (exam day, arrival) rows arrive one after another."""
    source, out = scratch(), scratch()
    cols = ("student_id string, teacher_id string, school_id string, assessment_type string, "
            "assessement_level_id string, assessment_date string, standard_score double, "
            "source_file string, sheet_name string, row_number long, loaded_at timestamp_ntz")
    for file, rows in enumerate(files):
        rows = [("s", "t", "k", "A", "1", day, 60.0, f"{file}.xlsx", "tests", n, at) for n, (day, at) in enumerate(rows)]
        spark.createDataFrame(rows, cols).coalesce(1).write.mode("append").parquet(f"{source}/tests.parquet")
        time.sleep(1.1)
    tests_stream.exam_day_counts(spark, source, out, max_files_per_trigger=1)
    tests_stream.exam_day_counts(spark, source, out, max_files_per_trigger=1)
    return {r["exam_date"]: r["results"] for r in tests_stream.current_day_counts(spark, out).collect()}


def test_exam_day_allowance(spark):
    # Made-up arrivals. The second file arrives a day later, with one row 70 days
    # older than the newest exam day seen; the third holds rows that arrived first.
    files = [[(f"{d}/3/2024", dt.datetime(2024, 3, 6, 9)) for d in range(1, 6)],
             [(day, dt.datetime(2024, 3, 11, 9))
              for day in ["10/3/2024", "20/2/2024", "1/1/2024", "1/1/2099", "TBC", None]],
             [(day, dt.datetime(2024, 1, 5, 9)) for day in ["1/1/2024", "2/11/2023"]]]
    expected = [dt.date(2024, 3, d) for d in (1, 2, 3, 4, 5, 10)] + [dt.date(2024, 2, 20), dt.date(2024, 1, 1),
                                                                     dt.date(2023, 11, 2)]
    assert exam_days(spark, files) == {day: 1 for day in expected}


def test_exam_day_after_its_arrival_makes_no_others_late(spark):
    # Made-up arrivals; the second row's month is mistyped.
    files = [[("5/3/2024", dt.datetime(2024, 3, 6, 9)), ("5/6/2024", dt.datetime(2024, 3, 6, 9))],
             [("10/3/2024", dt.datetime(2024, 3, 11, 9)), ("1/1/2024", dt.datetime(2024, 3, 11, 9))]]
    assert exam_days(spark, files) == {dt.date(2024, 3, 5): 1, dt.date(2024, 6, 5): 1, dt.date(2024, 3, 10): 1}


def test_fail_alerts_keep_state_by_group_of_students(spark, monkeypatch):
    monkeypatch.setattr(fail_alerts, "GROUPS", 2)
    source, out = scratch(), scratch()
    cols = "student_id string, standard_score double, source_file string, sheet_name string, row_number long, loaded_at timestamp_ntz"
    # Made-up results: the first ten students fail a third time in the second file, which also sends one result again.
    first = [(f"s{n}", 40.0 + k, "a.xlsx", "tests", 2 * n + k, dt.datetime(2024, 1, 1 + k)) for n in range(20) for k in range(2)]
    second = [(f"s{n}", 42.0, "b.xlsx", "tests", n, dt.datetime(2024, 2, 1)) for n in range(10)]
    for rows in (first, [*second, ("s15", 40.0, "b.xlsx", "tests", 99, dt.datetime(2024, 2, 1))]):
        spark.createDataFrame(rows, cols).coalesce(1).write.mode("append").parquet(f"{source}/tests.parquet")
        fail_alerts.raise_fail_alerts(spark, source, out)
    alerts = fail_alerts.raised_alerts(spark, out).collect()
    assert sorted(r["student_id"] for r in alerts) == [f"s{n}" for n in range(10)]
    assert {(r["alert_no"], r["first_failed_at"], r["alerted_at"], r["avg_score"]) for r in alerts} == {
        (1, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), 41.0)}
    assert spark.read.format("statestore").load(f"{out}/_checkpoint").count() == 2
