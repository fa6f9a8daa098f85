"""Silver from raw sheets, name history and reconciliation, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from gradeflow.operators import history
from gradeflow.domain import STACKED_COLUMNS
from gradeflow.plans import incremental, jobs, stages, storage
from tests.conftest import as_bag

SHEETS = "source_file string, sheet_name string, sheet_index int, row_index long, cells array<string>"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="gradeflow-silver-")


def test_entities_from_sheets(spark):
    # A made-up pair of workbooks: odd headers, null markers, blank and repeated rows, no id column.
    sheets = {
        ("a.xlsx", " STUDENTS ", 0): [["Student Name ", " student id"], ["Ann", "s1"], ["Bo", "NA"], ["", None],
                                      ["Ann", "s1"], ["", ""]],
        ("a.xlsx", "test", 1): [["Student ID", "Standard Score", "Assessment Level ID", "other"], ["s1", "80.0", "1", "x"],
                                ["s2", "80d", "2", "y"], ["s3", "0x1p3", "2", ""], ["s4", "Infinity", "2", ""], ["s5", "7e1", None, "z"]],
        ("a.xlsx", "Notes", 2): [["student_id"], ["s9"]],
        ("b.xlsx", "schools", 0): [["School Name"], ["North"]],
        ("b.xlsx", "grading group", 1): [["assessement_level_id", "score_min", "score max"], ["1", "0", "1,5"]],
        ("b.xlsx", "students", 2): [["student_id", "student_name"], ["s1", "Ann"], ["s1", "Anne"]],
    }
    rows = [(f, n, i, r, cells) for (f, n, i), sheet in sheets.items() for r, cells in enumerate(sheet)]
    source = scratch()
    spark.createDataFrame(rows, SHEETS).write.parquet(f"{source}/sheet_rows.parquet")
    got = jobs.workbook_silver(spark, source)
    assert got.columns == ["entity", *STACKED_COLUMNS]
    found = {tuple((k, v) for k, v in r.asDict().items() if v is not None) for r in got.collect()}
    test = lambda student, score=None, level=None: tuple(
        (k, v) for k, v in (("entity", "tests"), ("student_id", student), ("assessement_level_id", level),
                            ("standard_score", score)) if v is not None)
    assert got.count() == len(found) and found == {
        (("entity", "students"), ("student_id", "s1"), ("student_name", "Ann")),
        (("entity", "students"), ("student_id", "s1"), ("student_name", "Anne")),
        (("entity", "schools"), ("school_name", "North")),
        (("entity", "grading_groups"), ("assessement_level_id", "1"), ("score_min", 0.0)),
        test("s1", 80.0, "1"), test("s2", None, "2"), test("s3", None, "2"), test("s4", None, "2"), test("s5", 70.0)}


    # Every row of the used sheets counts: repeated ones, the one without an id and the blank one between others.
    folders = stages.Folders(scratch())
    audit = storage.AuditLog(spark, folders.audit)
    stages.bronze_stage(spark, spark.read.parquet(f"{source}/sheet_rows.parquet"), folders, "run-1", audit)
    stages.workbook_silver_stage(spark, folders, "run-1", audit)
    count, = audit.runs().filter("stage = 'silver_transform'").select("row_count", "valid_count", "invalid_count").collect()
    assert tuple(count) == (13, 11, 2)


def test_name_history_in_any_batches(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [("s", "Ann", "a", "x", 2, at(1)), ("s", "Ann", "b", "x", 2, at(2)), ("s", "Bea", "b", "x", 9, at(3)),
            ("s", "Cat", "b", "x", 10, at(3)), ("s", None, "c", "x", 1, at(4)), ("s", None, "c", "x", 1, at(5)),
            ("s", "Ann", "d", "x", 1, at(6)), (None, "Dan", "d", "x", 2, at(6)), ("t", None, "d", "x", 3, at(6))]
    students = spark.createDataFrame(rows, "student_id string, student_name string, source_file string, "
                                           "sheet_name string, row_number long, loaded_at timestamp_ntz")
    expected = [("s", 1, "Ann", at(1), at(3), False), ("s", 2, "Cat", at(3), at(4), False),
                ("s", 3, None, at(4), at(6), False), ("s", 4, "Ann", at(6), None, True), ("t", 1, None, at(6), None, True)]
    root = scratch()
    for part in ("day(loaded_at) = 3", "day(loaded_at) > 3", "day(loaded_at) < 3", "true"):
        out = incremental.update_name_history(spark, students.filter(part), root)
    assert sorted(map(tuple, out.collect()), key=lambda r: r[:2]) == expected
    assert history.name_versions(history.name_arrivals(students)).count() == len(expected)


def test_reconciliation_adds_up(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    counts = jobs.workbook_reconciliation(spark, folder).checkpoint()
    assert counts.filter("least(input_rows, rejected_rows, repeated_rows, silver_rows, failed_rows) < 0 "
                         "OR failed_rows > silver_rows").count() == 0
    totals = counts.groupBy("entity").agg(*[F.sum(c).alias(c) for c in ("input_rows", "rejected_rows", "silver_rows")])
    silver = jobs.silver_transform(spark, folder)
    assert as_bag(totals.collect()) == as_bag(silver.select(*totals.columns).collect())
    failed = {r.entity: r.n for r in counts.groupBy("entity").agg(F.sum("failed_rows").alias("n")).collect()}
    verdicts = {r.dataset: r.failed_records for r in jobs.quality_checks(spark, folder).collect()}
    assert failed == {e: verdicts[e] for e in failed}
