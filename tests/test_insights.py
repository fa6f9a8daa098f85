"""Estimates within their stated error, graph components and fitted models."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from gradeflow.operators import insights
from gradeflow.plans.layers import gold_layers


@pytest.fixture(scope="module")
def fact(spark, data_dir):
    return gold_layers(spark, os.path.join(data_dir, "sf0.01")).fact


def test_distinct_students_within_five_percent(fact):
    est = {r["school_id"]: r["approx_students"] for r in insights.approx_distinct_students(fact).collect()}
    exact = {r["school_id"]: r["n"] for r in fact.filter("school_id IS NOT NULL").groupBy("school_id")
             .agg(F.count_distinct("student_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_quartiles_within_rank_error(fact):
    est = {r["test_id"]: r for r in insights.approx_score_quartiles(fact).collect()}
    scores = {}
    for r in fact.filter("test_id IS NOT NULL AND score IS NOT NULL").select("test_id", "score").collect():
        scores.setdefault(r["test_id"], []).append(r["score"])
    for t, vals in scores.items():
        vals.sort()
        n = len(vals)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            target = math.ceil(p * n)
            got = est[t][name]
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            exact = vals[target - 1]
            assert ranks and (min(abs(r - target) for r in ranks) <= 0.01 * n
                              or abs(got - exact) <= 0.05 * abs(exact))


def test_heavy_schools(fact):
    rows = fact.filter("school_id IS NOT NULL")
    total = rows.count()
    exact = {r["school_id"]: r["count"] / total for r in rows.groupBy("school_id").count().collect()}
    got = {r["school_id"]: r["share"] for r in insights.heavy_schools(fact).collect()}
    assert {k for k, s in exact.items() if s >= 0.05} <= got.keys()
    assert all(exact[k] >= 0.04 and abs(s - exact[k]) <= 0.1 * exact[k] for k, s in got.items())


def test_components_match_union_find(spark):
    random.seed(7)
    # Made-up assignments: 60 teachers at 1 or 2 of 40 schools.
    data = []
    for t in range(60):
        for _ in range(random.choice([1, 1, 2])):
            data.append((f"t{t}", f"k{random.randrange(40):02d}"))
    df = spark.createDataFrame(data, "teacher_id string, school_id string")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_teacher = {}
    for t, k in data:
        find(k)
        by_teacher.setdefault(t, []).append(k)
    for ks in by_teacher.values():
        for k in ks[1:]:
            a, b = find(ks[0]), find(k)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for k in parent:
        members.setdefault(find(k), []).append(k)
    expected = {k: (min(m), len(m)) for m in members.values() for k in m}
    got = {r["school_id"]: (r["component_id"], r["size"]) for r in insights.school_components(df).collect()}
    assert got == expected


def test_pass_risk_auc(spark, fact):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    pred = insights.pass_risk(fact)
    target = (fact.filter("student_id IS NOT NULL AND score IS NOT NULL AND exam_date >= DATE'2024-01-01' "
                          "AND exam_date <= DATE'2024-06-30'")
              .groupBy("student_id").agg((F.avg("score") >= 55).cast("double").alias("label")))
    joined = pred.join(target, "student_id")
    assert joined.count() == pred.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="pass_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(joined)
    assert auc >= 0.75


def test_rasch_difficulty_follows_pass_rate(fact):
    tests, students = insights.rasch_fit(fact)
    rows = tests.collect()
    assert abs(sum(r["difficulty"] for r in rows)) < 1e-6 * len(rows) + 1e-6
    corr = tests.select(F.corr("difficulty", "pass_rate")).first()[0]
    assert corr < -0.5
    assert students.filter(F.col("ability").isNull() | F.isnan("ability")).count() == 0
