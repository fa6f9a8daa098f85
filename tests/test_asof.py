"""As-of join against a plain lookup, and names of past exam days worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from gradeflow.operators.asof import as_of_join, results_with_past_names
from tests.conftest import as_bag


@pytest.mark.parametrize("slot_rows", [1_000_000, 20])
def test_against_a_plain_lookup(spark, slot_rows):
    rng = random.Random(slot_rows)
    rows = [(rng.choice(["a", "a", "a", "b", "c", "A", None]), rng.choice([None, *range(12)]), n) for n in range(300)]
    rows += rows[:20]
    versions = [("a", t, f"a{t}") for t in (3, 5, 8)] + [("b", None, "first"), ("b", 6, None), ("d", 1, "d"), (None, None, "x")]
    expected = []
    for key, at, n in rows:
        valid = [(-1 if t is None else t, v) for k, t, v in versions if k == key is not None and at is not None
                 and (t is None or t < at)]
        expected.append((key, at, n, max(valid, key=lambda x: x[0])[1] if valid else None))
    got = as_of_join(spark.createDataFrame(rows, "k string, at int, n int").repartition(4),
                     spark.createDataFrame(versions, "k string, since int, value string"), "k", "at", "since", slot_rows)
    assert got.columns == ["k", "at", "n", "value"]
    assert as_bag(got.collect()) == as_bag(expected)


def test_clashing_columns_are_refused(spark):
    rows = spark.createDataFrame([(1, 1, 1)], "k int, at int, value int")
    with pytest.raises(ValueError, match="value"):
        as_of_join(rows, spark.createDataFrame([(1, 1, 1)], "k int, since int, value int"), "k", "at", "since")


def test_names_of_past_exam_days(spark):
    day, midnight = dt.date(2023, 5, 2), dt.datetime(2023, 5, 3)
    before = dt.datetime(2023, 5, 2, 23, 59, 59)
    names = spark.createDataFrame([
        ("s1", 1, "Ann", dt.datetime(2023, 1, 1)), ("s1", 2, "Anne", before), ("s1", 3, "Anna", midnight),
        ("s2", 1, "Bo", dt.datetime(2024, 1, 1)), ("s2", 2, None, dt.datetime(2024, 2, 1))],
        "student_id string, version long, student_name string, valid_from timestamp_ntz")
    results = spark.createDataFrame([
        ("s1", "A", day, 80.0), ("s1", "A", day, 80.0), ("s1", "A", dt.date(2023, 5, 1), 70.0), ("s1", "B", dt.date(2023, 5, 3), None),
        ("s1", "B", None, 1.0), ("s2", "A", day, 60.0), ("s2", None, dt.date(2024, 2, 1), 50.0), ("S1", "A", day, 5.0), (None, "A", day, 6.0)],
        "student_id string, test_id string, exam_date date, score double")
    found = [(r.student_id, r.exam_date and r.exam_date.isoformat(), r.score, r.version, r.student_name)
             for r in results_with_past_names(results, names).collect()]
    assert as_bag(found) == as_bag([
        ("s1", "2023-05-02", 80.0, 2, "Anne"), ("s1", "2023-05-02", 80.0, 2, "Anne"), ("s1", "2023-05-01", 70.0, 1, "Ann"),
        ("s1", "2023-05-03", None, 3, "Anna"), ("s1", None, 1.0, None, None), ("s2", "2023-05-02", 60.0, 1, "Bo"),
        ("s2", "2024-02-01", 50.0, 2, None), ("S1", "2023-05-02", 5.0, None, None), (None, "2023-05-02", 6.0, None, None)])
