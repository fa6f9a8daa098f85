"""A small hand-made workbook through Silver, quality, Gold and every report.

All rows are made up for this test; expected results were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gradeflow.operators import cleaning, history, quality, reports
from gradeflow.plans.layers import Layers

AT = dt.datetime(2024, 3, 1, 12, 0, 0)


def lineage(sheet, rows):
    return [tuple(r) + ("golden.xlsx", sheet, i + 2, AT) for i, r in enumerate(rows)]


LIN = "source_file string, sheet_name string, row_number long, loaded_at timestamp_ntz"


@pytest.fixture(scope="module")
def golden(spark):
    def make(sheet, schema, rows):
        return spark.createDataFrame(lineage(sheet, rows), schema + ", " + LIN)

    raw = {
        "students": make("Students", "student_id string, student_name string", [
            ("s1", "Ada"), ("s1", "Ada"), ("s2", "Bo"), ("s3", "Cy"), ("s3", "Cyd"),
            (None, "Nobody"), (None, "Nobody")]),
        "schools": make("school", "school_id string, school_name string, municipality string", [
            ("k1", "North", "M1"), ("k2", "South", "M2"), (None, "Ghost", "M3")]),
        "teachers": make("Teachers", "teacher_id string, teacher_name string, school_id string, "
                         "school_year string, course_name string, course_no string", [
            ("t1", "Ng", "k1", "2024", "Math", "1"), ("t1", "Ng", "k1", "2024", "Art", "2"),
            ("t2", "Oz", "k2", "2024", "Math", "1"), ("t2", "Ozz", "k2", "2024", "Math", "1"),
            ("t3", "Pi", "k2", "2024", None, "3")]),
        "test_details": make("Test Details", "assessment_type string, test_name string, subject string", [
            ("A", "Algebra", "Math"), ("B", "Biology", "Science"), ("C", "Chemistry", "Science")]),
        "grading_groups": make("Grading Groups", "assessement_level_id string, grading_group string, "
                               "score_min double, score_max double", [
            ("1", "low", 0.0, 54.0), ("2", "high", 55.0, 100.0)]),
        "tests": make("tests", "student_id string, teacher_id string, school_id string, "
                      "assessment_type string, assessement_level_id string, assessment_date string, "
                      "standard_score double", [
            ("s1", "t1", "k1", "A", "2", "15/01/2024", 80.0),
            ("s1", "t1", "k1", "B", "2", "1/2/2024", 55.0),
            ("s2", "t1", "k1", "A", "1", "31/02/2024", 60.0),
            ("s2", "t2", "k2", "B", "1", "20/01/2024", None),
            ("s3", "t2", "k2", "Z", "9", "01/01/2099", 40.0),
            ("s1", "t1", "k1", "A", "2", "15/01/2024", 80.0),
            ("s3", "t3", "k2", "C", "2", "30/06/2024", 100.0)]),
    }
    return Layers(spark, raw)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_silver_counts(golden):
    counts = {e: (df.count(), cleaning.split_valid_invalid(df, cleaning.REQUIRED_COLUMN[e])[1].count(),
                  golden.silver[e].count()) for e, df in golden.raw.items()}
    assert counts == {"students": (7, 2, 4), "schools": (3, 1, 2), "teachers": (5, 0, 5),
                      "test_details": (3, 0, 3), "grading_groups": (2, 0, 2), "tests": (7, 0, 6)}


def test_quality_failures(golden):
    checked = quality.check_all(golden.silver, golden.star.fact_results_lineage)
    failed = {r["dataset"]: r["failed_records"] for r in quality.verdicts(checked).collect()}
    assert failed == {"students": 2, "schools": 0, "grading_groups": 0, "test_details": 0,
                      "teachers": 3, "tests": 2, "fact_test_results": 2}


def test_both_facts_have_six_rows(golden):
    assert golden.star.fact_tests.count() == 6
    assert golden.fact.count() == 6


def test_reports_in_order(golden):
    fact, dims = golden.fact, golden.star.dims
    assert rows(reports.avg_score_by_school(fact, dims["dim_school"])) == [("South", 70.0), ("North", 65.0)]
    assert rows(reports.grade_distribution(fact)) == [("high", 3), ("low", 2), (None, 1)]
    assert rows(reports.top_students(fact, dims["dim_student"])) == [
        ("s3", "Cy", 70.0), ("s3", "Cyd", 70.0), ("s1", "Ada", 67.5), ("s2", "Bo", 60.0)]
    assert rows(reports.teacher_effectiveness(fact, dims["dim_teacher"])) == [
        ("Pi", 100.0), ("Ng", 65.0), ("Oz", 40.0), ("Ozz", 40.0)]
    assert rows(reports.school_pass_rate(fact, dims["dim_school"])) == [("North", 100.0), ("South", 33.33)]
    assert rows(reports.test_difficulty(fact, dims["dim_test"])) == [
        ("Biology", 55.0, None), ("Algebra", 70.0, 14.14), ("Chemistry", 100.0, None)]
    assert rows(reports.monthly_trend(fact)) == [
        (dt.date(2024, 1, 1), 80.0), (dt.date(2024, 2, 1), 55.0), (dt.date(2024, 6, 1), 100.0),
        (dt.date(2099, 1, 1), 40.0), (None, 60.0)]


def test_fact_keys_are_least_dimension_keys(golden):
    dims = golden.star.dims
    least = {}
    for table, id_col, key in (("dim_student", "student_id", "student_key"),
                               ("dim_teacher", "teacher_id", "teacher_key"),
                               ("dim_school", "school_id", "school_key"),
                               ("dim_test", "test_id", "test_key")):
        for r in dims[table].collect():
            cur = least.get((key, r[id_col]))
            least[(key, r[id_col])] = r[key] if cur is None else min(cur, r[key])
    for r in golden.fact.collect():
        for id_col, key in (("student_id", "student_key"), ("teacher_id", "teacher_key"),
                            ("school_id", "school_key"), ("test_id", "test_key")):
            assert r[key] == least.get((key, r[id_col]))


def bag(df):
    return sorted(rows(df), key=str)


def test_reports_per_school_and_teacher(golden):
    fact, dims, day = golden.fact, golden.star.dims, dt.date
    assert bag(reports.school_report_card(fact, dims["dim_school"])) == [
        ("k1", "North", 3, 2, 65.0, 100.0), ("k2", "South", 3, 2, 70.0, 33.33)]
    assert bag(reports.school_monthly_trend(fact)) == [
        ("k1", day(2024, 1, 1), 1, 80.0), ("k1", day(2024, 2, 1), 1, 55.0), ("k2", day(2024, 1, 1), 1, None),
        ("k2", day(2024, 6, 1), 1, 100.0), ("k2", day(2099, 1, 1), 1, 40.0)]
    assert bag(reports.teacher_pass_rate(fact)) == [
        ("t1", 3, 65.0, 100.0), ("t2", 2, 40.0, 0.0), ("t3", 1, 100.0, 100.0)]
    assert bag(reports.teacher_load(golden.silver["teachers"], fact)) == [
        ("t1", 2, 1, 3, 2), ("t2", 2, 1, 2, 2), ("t3", 1, 1, 1, 1)]
    assert bag(reports.municipality_rollup(fact, dims["dim_school"])) == [
        ("municipality", "M1", None, 3, 65.0), ("municipality", "M2", None, 3, 70.0),
        ("school", "M1", "North", 3, 65.0), ("school", "M2", "South", 3, 70.0), ("total", None, None, 6, 67.0)]


def test_reports_per_student_and_test(golden):
    fact = golden.fact
    assert bag(reports.top_students_per_school(fact)) == [
        ("k1", "s1", 67.5, 1), ("k1", "s2", 60.0, 2), ("k2", "s3", 70.0, 1)]
    assert bag(reports.score_percentile_by_test(fact)) == [
        ("A", 2, 60.0, 80.0), ("B", 1, 55.0, 55.0), ("C", 1, 100.0, 100.0), ("Z", 1, 40.0, 40.0)]
    assert bag(reports.student_progress(fact, dt.date(2024, 6, 30))) == [
        ("s1", dt.date(2024, 1, 15), dt.date(2024, 2, 1), 80.0, 55.0, -25.0)]
    assert bag(reports.subject_pass_matrix(golden.star.fact_tests)) == [
        ("k1", "Math", 2, 100.0), ("k1", "Science", 1, 100.0), ("k2", "Science", 2, 50.0), ("k2", None, 1, 0.0)]
    assert bag(quality.level_disagreement(fact, golden.silver["grading_groups"])) == [("1", "2", 1)]


def test_outliers(spark):
    scores = [50.0] * 20 + [100.0, None]
    results = spark.createDataFrame([("A", f"s{i}", None, s) for i, s in enumerate(scores)],
                                    "test_id string, student_id string, exam_date date, score double")
    (found,) = reports.score_outliers(results).collect()
    # Mean 1100/21, squared deviations 20 * 2.38095^2 + 47.61905^2, divided by 20: z = 4.36436.
    assert (found.student_id, round(found.z, 4)) == ("s20", 4.3644)


def test_orphans_and_resent_results(golden, spark):
    silver = golden.silver
    orphans = quality.orphan_ids(silver["tests"], [("assessment_type", silver["test_details"], "assessment_type"),
                                                   ("school_id", silver["schools"], "school_id")])
    assert rows(orphans) == [("assessment_type", "Z", 1)]
    again = golden.raw["tests"].filter("student_id = 's2'").withColumn("source_file", F.lit("later.xlsx")).withColumn(
        "loaded_at", F.lit(AT + dt.timedelta(days=3)))
    resent = history.resent_rows(golden.raw["tests"].unionByName(again))
    assert bag(resent.select("student_id", "files", "copies", "first_loaded_at", "last_loaded_at")) == [
        ("s2", 2, 2, AT, AT + dt.timedelta(days=3))] * 2


def test_where_runs_resume(spark):
    at = lambda minute: AT + dt.timedelta(minutes=minute)
    log = [("r1", "bronze_ingestion", "SUCCESS", 5, None, at(0)), ("r1", "silver_transform", "FAILED", 0, "disk", at(1)),
           ("r2", "bronze_ingestion", "SKIPPED", 0, None, at(0)), ("r2", "silver_transform", "FAILED", 0, "x", at(1)),
           ("r2", "silver_transform", "SUCCESS", 4, None, at(2)), ("r2", "data_quality", "SUCCESS", 1, None, at(3)),
           ("r2", "gold_materialization", "SUCCESS", 9, None, at(4)), ("r3", "bronze_ingestion", "FAILED", 0, "y", at(0))]
    runs = history.resume_points(spark.createDataFrame(
        log, "run_id string, stage string, status string, row_count long, error_message string, created_at timestamp_ntz"))
    assert bag(runs) == [("r1", "bronze_ingestion", "silver_transform", 1), ("r2", "gold_materialization", None, 1),
                         ("r3", None, "bronze_ingestion", 1)]


def test_quality_reports(golden):
    silver, dims = dict(golden.silver), golden.star.dims
    silver["tests"] = silver["tests"].withColumn("assessment_date", F.expr("if(student_id = 's3', null, assessment_date)"))
    assert {(r.dataset, r.column_name): r.null_rows for r in quality.null_counts(silver).collect()} == {
        ("schools", "school_id"): 0, ("students", "student_id"): 0, ("grading_groups", "assessement_level_id"): 0,
        ("test_details", "assessment_type"): 0, ("tests", "assessment_date"): 2}
    assert rows(quality.repeated_ids(silver)) == [("students", "s3", 2)]
    assert bag(quality.composite_key_failures(silver["teachers"])) == [
        ("t2", "k2", "2024", "Math", "1", "repeated", 2), ("t3", "k2", "2024", None, "3", "null_part", 1)]
    assert bag(quality.invalid_dates(golden.silver["tests"], as_of=dt.date(2024, 6, 29))) == [
        ("01/01/2099", "future", 1), ("30/06/2024", "future", 1), ("31/02/2024", "unparseable", 1)]
    doubled = golden.fact.withColumn("standard_score", F.col("standard_score") * 2)
    assert rows(quality.global_range(doubled, silver["grading_groups"])) == [(0.0, 100.0, 4)]
    assert bag(quality.foreign_key_report(golden.fact, [
        ("student_id", dims["dim_student"], "student_id"), ("test_id", dims["dim_test"], "test_id"),
        ("assessement_level_id", dims["dim_grading_group"], "assessement_level_id")])) == [
        ("assessement_level_id", 1, 1), ("student_id", 0, 0), ("test_id", 1, 1)]


def test_primary_keys(golden, spark):
    keys = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    assert rows(quality.primary_key_report({"t": (keys, "k"), "dim_student": (golden.star.dims["dim_student"], "student_key")})) == [
        ("t", "k", 1, 2), ("dim_student", "student_key", 0, 0)]


def test_needed_columns(golden):
    tables = dict(golden.raw)
    tables["grading_groups"] = tables["grading_groups"].drop("score_max").withColumnRenamed(
        "assessement_level_id", "assessment_level_id")
    tables["tests"] = tables["tests"].drop("assessement_level_id")
    del tables["schools"]
    absent = {(e, c) for e, c, present in cleaning.schema_guard(tables) if not present}
    assert absent == {("grading_groups", "score_max"), ("tests", "assessement_level_id"), ("schools", "school_id")}
    assert len(cleaning.schema_guard(tables)) == 15


def test_id_variants(spark):
    tests = spark.createDataFrame([("s1",), (" S1",), (" S1",), ("s1 ",), ("s2",), (None,)], "student_id string")
    students = spark.createDataFrame([("s1",), ("s1",), (None,)], "student_id string")
    assert bag(quality.id_variants(tests, students)) == [(" S1", "s1", 2), ("s1 ", "s1", 1)]


def test_run_history(spark):
    at = lambda minute: AT + dt.timedelta(minutes=minute)
    log = [("r1", "bronze_ingestion", "SUCCESS", None, at(0)), ("r1", "silver_transform", "FAILED", "disk", at(1)),
           ("r2", "bronze_ingestion", "SKIPPED", None, at(0)), ("r2", "silver_transform", "FAILED", "full", at(2)),
           ("r2", "silver_transform", "SUCCESS", None, at(3)), ("r2", "silver_transform", "SUCCESS", None, at(3))]
    found = history.run_history(spark.createDataFrame(
        log, "run_id string, stage string, status string, error_message string, created_at timestamp_ntz"))
    assert bag(found) == [("bronze_ingestion", 2, 1, 0, 1, 0, None), ("silver_transform", 2, 1, 2, 0, 1, "full")]


def test_changed_workbooks(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    listings = [("a", 10, day(1), day(2)), ("a", 10, day(1), day(3)), ("a", 11, day(4), day(5)), ("a", 11, day(6), day(7)),
                ("b", 10, day(1), day(3)), ("b", 10, day(1), day(3))]
    found = history.changed_files(spark.createDataFrame(
        listings, "source_file string, size_bytes long, modified_at timestamp_ntz, listed_at timestamp_ntz"))
    assert bag(found.select("source_file", F.dayofmonth("listed_at"), "change")) == [
        ("a", 2, "new"), ("a", 5, "changed"), ("a", 7, "changed"), ("b", 3, "new")]


def test_late_arrivals(spark):
    arrivals = [("k1", "1/1/2024", dt.datetime(2024, 1, 31)), ("k1", "1/1/2024", dt.datetime(2024, 1, 31, 0, 1)),
                ("k1", "TBC", dt.datetime(2024, 1, 5)), (None, None, dt.datetime(2024, 2, 5))]
    tests = spark.createDataFrame([(*a, "w.xlsx", "tests", n) for n, a in enumerate(arrivals)] * 2,
                                  "school_id string, assessment_date string, loaded_at timestamp_ntz, source_file string, "
                                  "sheet_name string, row_number long")
    assert bag(history.late_arrivals(tests)) == [("k1", dt.date(2024, 1, 1), 3, 1, 30), (None, dt.date(2024, 2, 1), 1, 0, None)]
