"""Jobs over many rows use many tasks, and shuffle rows no more often than they must."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from gradeflow.operators import dealing, insights, reports, star
from gradeflow.operators.asof import as_of_join
from gradeflow.plans import incremental
from gradeflow.streaming import fail_alerts, tests_stream

AT = dt.datetime(2024, 1, 1)
TESTS = ("student_id string, teacher_id string, school_id string, assessment_type string, assessement_level_id string, "
         "assessment_date string, standard_score double, source_file string, sheet_name string, row_number long, "
         "loaded_at timestamp_ntz")


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(dealing, "TASK_ROWS", 1)


@pytest.fixture(scope="module")
def results(spark):
    """Made-up results of 20 students."""
    return spark.createDataFrame([(f"s{n}", "t1", "c1", "ART", "1", "1/12/2023", 50.0 + n, "a.xlsx", "Tests", n, AT)
                                  for n in range(20)], TESTS)


def test_as_of_join_of_many_rows(spark, small_tasks):
    rows = spark.createDataFrame([(f"k{n}", n) for n in range(20)], "k string, at int")
    versions = spark.createDataFrame([("k3", 1, "v")], "k string, since int, value string")
    joined = as_of_join(rows, versions, "k", "at", "since")
    assert joined.rdd.getNumPartitions() >= 20
    assert [r["k"] for r in joined.filter("value = 'v'").collect()] == ["k3"]


def test_keys_are_looked_up_by_many_tasks(spark, small_tasks):
    fact = spark.createDataFrame([(f"s{n}" if n else None, n) for n in range(20)], "student_id string, place int")
    dim = spark.createDataFrame([("s3", 7), ("s3", 5)], "student_id string, student_key int")
    # As with students too many for a broadcast.
    keyed = star.lookup_key(fact, dim, "student_id", "student_key", "place", 20)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        assert keyed.rdd.getNumPartitions() >= 20
        assert {r["place"]: r["student_key"] for r in keyed.collect()} == {n: 5 if n == 3 else None for n in range(20)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_appended_tests_are_grouped_by_many_tasks(spark, small_tasks, results, tmp_path):
    appender = incremental.TestsAppender(spark, str(tmp_path))
    assert appender.load(results) == 20
    table = appender.table()
    assert table.rdd.getNumPartitions() >= 20
    assert [r["copies"] for r in table.collect()] == [1] * 20


def test_progress_shuffles_results_by_student_only(spark):
    fact = spark.createDataFrame([("s1", dt.date(2024, 1, d), float(d)) for d in (1, 2, 2)],
                                 "student_id string, exam_date date, score double")
    progress = reports.student_progress(fact, dt.date(2024, 6, 30))
    assert "hashpartitioning(student_id#" in (plan := progress._jdf.queryExecution().executedPlan().toString())
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "exam_date" in line]
    assert [r["score_change"] for r in progress.collect()] == [1.0]


def test_accepted_rows_are_stored_whole(spark, results, tmp_path):
    rows = tests_stream.new_rows(results.union(results), 0, str(tmp_path))
    assert rows.count() == 20 and rows.columns == results.columns
    assert rows.inputFiles()  # read back, not worked out again
    assert tests_stream.new_rows(results, 1, str(tmp_path)).count() == 0


def test_best_abilities_leave_no_slope():
    student, difficulty = np.array([0, 0, 1, 2]), np.array([-1.0, 2.0, 0.5, 0.0])
    n, k = np.array([3, 2, 5, 400]), np.array([2, 1, 5, 1])
    theta = insights.best_abilities(student, difficulty, n, k, 3, 0.25)
    p = 1 / (1 + np.exp(difficulty - theta[student]))
    assert np.abs(np.bincount(student, k - n * p) - 0.25 * theta).max() < 1e-4


def test_students_without_alerts_cost_no_frame():
    class State:
        exists = False

        def update(self, value):
            self.value = value

    import pandas as pd
    rows = pd.DataFrame([("2024", "a", "Tests", n, f"m{n}", 40.0) for n in (2, 1)], columns=[*fail_alerts.ARRIVAL, "mark", "score"])
    state = State()
    assert list(fail_alerts.follow_student(("s1",), iter([rows]), state)) == []
    assert state.value[2] == 2
