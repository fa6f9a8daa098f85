"""The fact kept load by load against one built from all rows at once."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gradeflow.plans import fact_store, storage
from gradeflow.plans.layers import layers
from gradeflow.sources.tables import read_entities
from tests.conftest import as_bag

ENTITIES = ("tests", "test_details", "grading_groups")


def store(spark) -> fact_store.FactStore:
    return fact_store.FactStore(spark, tempfile.mkdtemp(prefix="gradeflow-fact-"))


def rows_of(df):
    return as_bag(df.select(*fact_store.STORED_COLUMNS).collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_any_split_ends_with_the_full_build(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    tables = read_entities(spark, folder, ENTITIES)
    tables["tests"] = tables["tests"].filter(F.col("row_number") % 10 == 3).checkpoint()
    whole = layers(spark, folder)
    whole.raw["tests"] = tables["tests"]
    expected = rows_of(whole.fact)
    # Tests arrive first, newest ones before older ones; half of the details and bands last.
    odd = F.col("row_number") % 2 == 1
    loads = [{"tests": tables["tests"].filter("loaded_at >= '2022-01-01'"), "test_details": tables["test_details"].filter(odd),
              "grading_groups": tables["grading_groups"].filter(odd)},
             {"tests": tables["tests"]},
             {"tests": tables["tests"].limit(0), "test_details": tables["test_details"],
              "grading_groups": tables["grading_groups"].filter(~odd)}]
    kept, before = store(spark), []
    for batch in loads:
        changes = kept.load(batch)
        now = rows_of(kept.read())
        assert len(now) - len(before) == sum(c.added_rows - c.removed_rows for c in changes)
        before = now
    assert before == expected and any(c.removed_rows for c in changes)
    assert kept.load(loads[1]) == [] and rows_of(kept.read()) == expected


def batch_of(spark, tests, details=(), bands=()):
    """Made-up rows that arrived together."""
    make = lambda rows, columns: spark.createDataFrame(
        [(*r, "w.xlsx", "s", n) for n, r in enumerate(rows)], f"{columns}, source_file string, sheet_name string, row_number long"
    ).withColumn("loaded_at", F.lit("2024-01-01").cast("timestamp_ntz"))
    return {"tests": make(tests, "student_id string, teacher_id string, school_id string, assessment_type string, "
                                 "assessement_level_id string, assessment_date string, standard_score double"),
            "test_details": make(details, "assessment_type string, test_name string"),
            "grading_groups": make(bands, "assessement_level_id string, grading_group string")}


def test_only_changed_months_are_written(spark):
    kept = store(spark)
    test = lambda student, day, level="1", kind="A": (student, "t", "k", kind, level, day, 50.0)
    first = [test("s1", "3/4/2023"), test("s1", "3/4/2023"), test("s2", "9/5/2023", "2"), test("s3", "TBC")]
    months = lambda changes: sorted((str(c.exam_month)[:7], *c[1:]) for c in changes)
    assert months(kept.load(batch_of(spark, first, [("A", "Algebra")], [("1", "low")]))) == [
        ("2023-04", 1, 0, 1), ("2023-05", 1, 0, 1), ("None", 1, 0, 1)]
    may = kept._month_folders("fact", [r[0] for r in spark.sql("SELECT date'2023-05-01'").collect()])
    assert months(kept.load(batch_of(spark, [test("s1", "03/04/2023"), test("s2", "9/5/2023", "2")]))) == [("2023-04", 1, 0, 2)]
    assert may[0] in kept._month_folders("fact")
    # A band for level 2 comes late, and one more for level 1: two rows change, two are repeated under another name.
    assert months(kept.load(batch_of(spark, [], [], [("2", "high"), ("1", "lowest")]))) == [
        ("2023-04", 2, 0, 4), ("2023-05", 1, 1, 1), ("None", 1, 0, 2)]
    april = kept.read([r[0] for r in spark.sql("SELECT date'2023-04-01'").collect()])
    assert april.count() == 4 and all("exam_month=2023-04-01" in f for f in april.inputFiles())


def test_new_tests_leave_a_months_known_files(spark):
    kept = store(spark)
    test = lambda student: (student, "t", "k", "A", "1", "3/4/2023", 50.0)
    kept.load(batch_of(spark, [test("s1")], [("A", "Algebra")], [("1", "low")]))
    first = set(kept.read().inputFiles())
    assert [c[1:] for c in kept.load(batch_of(spark, [test("s1"), test("s2"), test("s2")]))] == [(1, 0, 2)]
    assert first < set(kept.read().inputFiles())
    assert sorted(r["student_id"] for r in kept.read().collect()) == ["s1", "s2"]


class Stop(Exception):
    """Stands for a lost driver."""


def test_broken_load_leaves_nothing(spark, monkeypatch):
    kept, rows = store(spark), batch_of(spark, [("s", "t", "k", "A", "1", "1/2/2023", 5.0)], [("A", "x")], [("1", "low")])
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(storage, "append_rows", lambda *a: (_ for _ in ()).throw(Stop()))
        kept.load(rows)
    assert kept.read() is None
    assert len(kept.load(rows)) == 1 and kept.read().count() == 1
