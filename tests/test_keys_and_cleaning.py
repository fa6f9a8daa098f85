"""Dense keys, required-id split and deduplication laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gradeflow.operators import cleaning, history
from gradeflow.operators.dealing import TASK_ROWS
from gradeflow.operators.keys import with_dense_key, with_stored_place

AT = dt.datetime(2024, 1, 1)
SCHEMA = ("student_id string, student_name string, source_file string, sheet_name string, "
          "row_number long, loaded_at timestamp_ntz")

ids = st.one_of(st.none(), st.sampled_from(["s1", "S1", " s1", "s2", "", "sé", "sé"]))
names = st.one_of(st.none(), st.sampled_from(["Ada", "ada", "Bo", "Bo "]))
rows = st.lists(st.tuples(ids, names, st.sampled_from(["a.xlsx", "b.xlsx"]),
                          st.integers(min_value=2, max_value=5)), max_size=25)


def frame(spark, data):
    return spark.createDataFrame([(i, n, f, "Students", r, AT) for i, n, f, r in data], SCHEMA)


def test_dense_keys_ignore_partitioning(spark):
    df = spark.range(0, 5000).selectExpr("CAST(id % 997 AS STRING) AS a", "id % 13 AS b", "id")
    one = {tuple(r[:3]): r[3] for r in with_dense_key(df.repartition(7), "k").collect()}
    two = {tuple(r[:3]): r[3] for r in with_dense_key(df.repartition(3, "b"), "k").collect()}
    assert one == two
    assert sorted(one.values()) == list(range(1, 5001))


def test_dense_keys_with_buckets_smaller_than_rows(spark):
    df = spark.range(0, 300).selectExpr("CAST(id AS STRING) AS a")
    keys = sorted(r["k"] for r in with_dense_key(df, "k", buckets=4).collect())
    assert keys == list(range(1, 301))


def test_stored_rows_are_numbered_across_files(spark, tmp_path):
    spark.range(0, 300, numPartitions=5).selectExpr("id % 7 AS a").filter("a <> 3").write.parquet(f"{tmp_path}/rows")
    numbered = with_stored_place(spark.read.parquet(f"{tmp_path}/rows"), "k")
    assert numbered.columns == ["a", "k"]
    assert sorted(r["k"] for r in numbered.collect()) == list(range(1, 258))
    assert "hashpartitioning(a" not in numbered._jdf.queryExecution().toString()


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_valid_plus_rejected_is_input(spark, data):
    df = frame(spark, data)
    valid, bad = cleaning.split_valid_invalid(df, "student_id")
    assert valid.count() + bad.count() == len(data)
    assert bad.count() == sum(1 for r in data if r[0] is None)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_dedupe_is_idempotent_and_keeps_earliest(spark, data):
    once = cleaning.dedupe(frame(spark, data), copies="copies")
    twice = cleaning.dedupe(once.drop("copies"), copies="copies")
    a = sorted((tuple(r)[:-1] for r in once.collect()), key=str)
    b = sorted((tuple(r)[:-1] for r in twice.collect()), key=str)
    assert a == b
    expected = {}
    for i, n, f, r in data:
        cur = expected.get((i, n))
        if cur is None or (f, r) < cur:
            expected[(i, n)] = (f, r)
    got = {(r["student_id"], r["student_name"]): (r["source_file"], r["row_number"])
           for r in once.collect()}
    assert got == expected
    assert sum(r["copies"] for r in once.collect()) == len(data)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scored(spark):
    rows = [("s1", 0.0, "a.xlsx", "Tests", 2, AT), ("s1", -0.0, "b.xlsx", "Tests", 2, AT), ("s1", 1.0, "a.xlsx", "Tests", 3, AT)]
    return spark.createDataFrame(rows, SCHEMA.replace("student_name string", "standard_score double"))


def test_dedupe_shuffles_once_and_sorts_nothing_before(spark):
    once = cleaning.dedupe(scored(spark), copies="copies")
    plan = plan_of(once)
    assert plan.count("Exchange ") == 1 and "Sort" not in plan[plan.index("Exchange "):]
    assert sorted((r["standard_score"], r["source_file"], r["copies"]) for r in once.collect()) == [
        (0.0, "a.xlsx", 2), (1.0, "a.xlsx", 1)]


def test_resent_rows_shuffle_once(spark):
    resent = history.resent_rows(scored(spark))
    assert plan_of(resent).count("Exchange ") == 1
    assert [(r["standard_score"], r["files"], r["copies"]) for r in resent.collect()] == [(0.0, 2, 2)]


def test_quarantine_union_casts_conflicting_types(spark):
    # Made-up rejected rows: score_min is numeric in one table and text in another.
    a = spark.createDataFrame([(None, 1.0, "f", "s", 2, AT)],
                              "assessement_level_id string, score_min double, " + SCHEMA.split(", ", 2)[2])
    b = spark.createDataFrame([(None, "x", "f", "s", 3, AT)],
                              "student_id string, score_min string, " + SCHEMA.split(", ", 2)[2])
    out = cleaning.quarantine_union({"grading_groups": a, "students": b},
                                    entities=("grading_groups", "students"))
    assert dict(out.dtypes)["score_min"] == "string"
    assert out.count() == 2


def test_many_rows_are_deduplicated_by_many_tasks(spark):
    df = frame(spark, [("s1", "Ada", "a.xlsx", 2), ("s1", "Ada", "b.xlsx", 3), ("s2", "Bo", "a.xlsx", 4)])
    once = cleaning.dedupe(df, rows=30 * TASK_ROWS)
    assert once.rdd.getNumPartitions() == 30
    assert sorted((r["student_id"], r["source_file"]) for r in once.collect()) == [("s1", "a.xlsx"), ("s2", "a.xlsx")]
