"""Estimates, graph components and fitted models over the result fact.

Sketch-based estimates keep a bounded summary per group, so a school holding a
tenth of all rows costs no more memory than a small one. Iterative jobs keep
their per-iteration state small (one row per node, student or test), cut its
lineage with ``DataFrame.checkpoint()`` into the session's shared checkpoint
folder, and iterate until convergence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.domain import PASS_MARK
from gradeflow.operators.components import connected_components
from gradeflow.operators.dealing import dealt


# Sketches --------------------------------------------------------------------

def approx_distinct_students(fact: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per school: exact result rows and a HyperLogLog++ estimate of distinct students."""
    return (fact.filter(F.col("school_id").isNotNull()).groupBy("school_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.approx_count_distinct("student_id", relative_sd).cast("double").alias("approx_students")))


def approx_score_quartiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per test: quartiles from a Greenwald-Khanna summary (rank error about 1/accuracy)."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (fact.filter(F.col("test_id").isNotNull() & F.col("score").isNotNull())
            .groupBy("test_id").agg(q.alias("_q"))
            .select("test_id", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def heavy_schools(fact: DataFrame, min_share: float = 0.05, floor_share: float = 0.04) -> DataFrame:
    """Schools holding at least ``min_share`` of all results.

    A one-pass frequent-items summary (at most 1/support counters) names the
    candidates; only those few are then counted, against the total. Schools
    between ``floor_share`` and ``min_share`` may appear; none below the floor.
    """
    rows = fact.filter(F.col("school_id").isNotNull()).select("school_id")
    candidates = (rows.stat.freqItems(["school_id"], support=floor_share)
                  .select(F.explode("school_id_freqItems").alias("school_id")))
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    # At most 1/floor_share candidates and one total row: both are tiny.
    counts = rows.join(F.broadcast(candidates), "school_id", "left_semi").groupBy("school_id").agg(
        F.count(F.lit(1)).alias("_n"))
    cut = (min_share + floor_share) / 2
    return (counts.crossJoin(F.broadcast(total))
            .select("school_id", (F.col("_n") / F.col("_total")).alias("share"))
            .filter(F.col("share") >= cut))


# Graph components ------------------------------------------------------------

def school_components(teachers: DataFrame) -> DataFrame:
    """Connected components of schools linked by shared teachers.

    Each school is linked to the least school of each of its teachers, which
    connects a teacher's schools without listing all their pairs. The component
    id is the least school id in it; a school without links is its own.
    """
    places = (teachers.filter(F.col("teacher_id").isNotNull() & F.col("school_id").isNotNull())
              .select("teacher_id", "school_id").distinct())
    least = places.groupBy("teacher_id").agg(F.min("school_id").alias("least"))
    groups = connected_components(places.join(least, "teacher_id"), "school_id", "least")
    schools = teachers.filter(F.col("school_id").isNotNull()).select("school_id").distinct()
    labelled = (schools.join(groups.withColumnRenamed("node", "school_id"), "school_id", "left")
                .select("school_id", F.coalesce("component", "school_id").alias("component_id")))
    sizes = labelled.groupBy("component_id").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component_id").select("school_id", "component_id", "size")


# Item response ---------------------------------------------------------------

def best_abilities(student: np.ndarray, difficulty: np.ndarray, n: np.ndarray, k: np.ndarray, students: int,
                   precision: float) -> np.ndarray:
    """The ability of each student that fits ``k`` passes in ``n`` attempts best, by Newton steps of at most two units."""
    theta = np.zeros(students)
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(difficulty - theta[student]))
        slope = np.bincount(student, k - n * p, students) - theta * precision
        step = np.clip(slope / (np.bincount(student, n * p * (1.0 - p), students) + precision), -2.0, 2.0)
        theta += step
        if np.abs(step).max(initial=0.0) < 1e-6:
            break
    return theta


def _responses(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Of each response in a batch of students: the student's place, the test, attempts and passes."""
    lists = [batch.column(c) for c in ("tests", "n", "k")]
    student = np.repeat(np.arange(batch.num_rows), np.diff(lists[0].offsets.to_numpy()))
    return student, *[a.flatten().to_numpy() for a in lists]


def rasch_fit(fact: DataFrame, prior_sd: float = 2.0, tolerance: float = 1e-3,
              pass_mark: float = PASS_MARK, max_rounds: int = 100) -> tuple[DataFrame, DataFrame]:
    """Jointly estimate test difficulty and student ability from pass/fail results.

    Rasch model P(pass) = 1 / (1 + exp(b_test - theta_student)), fitted by
    alternating Newton steps. A normal prior (sd ``prior_sd``) keeps all-pass
    and all-fail students and tests finite, and difficulties are centred on
    zero after every round, which fixes the scale's origin and removes the
    slowly converging common shift. Responses are first reduced to
    (student, test, attempts, passes) and stored with one row per student, so a
    round reads them once and shuffles only sums per test. Steps are held to two
    units, so that an estimate cannot overshoot, and repeated until no difficulty
    moves by more than ``tolerance``; an error says if that takes over
    ``max_rounds`` rounds. There are few tests: their difficulties are held as one
    vector, like a model's coefficients. Returns (tests, students).
    """
    passed = F.count_if(F.col("score") >= F.lit(pass_mark)).cast("int").alias("k")
    attempts = F.count(F.lit(1)).cast("int").alias("n")
    known = fact.filter(F.col("student_id").isNotNull() & F.col("test_id").isNotNull() & F.col("score").isNotNull())
    tests = known.groupBy("test_id").agg(attempts, passed).orderBy("test_id").collect()
    session = fact.sparkSession
    places = session.createDataFrame([(r["test_id"], i) for i, r in enumerate(tests)], "test_id string, test int")
    rows = known.join(F.broadcast(places), "test_id").select("student_id", "test", "score")
    people = (dealt(rows, "student_id", rows=fact.count()).groupBy("student_id", "test").agg(attempts, passed)
              .groupBy("student_id").agg(F.collect_list("test").alias("tests"), F.collect_list("n").alias("n"),
                                         F.collect_list("k").alias("k")).checkpoint())
    precision = 1.0 / (prior_sd * prior_sd)

    def slopes(b: np.ndarray) -> DataFrame:
        def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            g, h = np.zeros(len(b)), np.zeros(len(b))
            for batch in batches:
                student, test, n, k = _responses(batch)
                theta = best_abilities(student, b[test], n, k, batch.num_rows, precision)
                p = 1.0 / (1.0 + np.exp(b[test] - theta[student]))
                g += np.bincount(test, k - n * p, len(b))
                h += np.bincount(test, n * p * (1.0 - p), len(b))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(b), dtype="int32")), pa.array(g), pa.array(h)],
                                             ["test", "g", "h"])
        sums = people.select("tests", "n", "k").mapInArrow(of_task, "test int, g double, h double")
        return sums.groupBy("test").agg(F.sum("g").alias("g"), F.sum("h").alias("h")).orderBy("test")

    b, shift = np.zeros(len(tests)), 0.0
    for _ in range(max_rounds if tests else 0):
        g, h = np.array([(r["g"], r["h"]) for r in slopes(b).collect()]).T
        new = b + np.clip((-g - b * precision) / (h + precision), -2.0, 2.0)
        shift = new.mean()
        moved, b = np.abs(new - shift - b).max(), new - shift
        if moved < tolerance:
            break
    else:
        if tests:
            raise RuntimeError(f"no convergence in {max_rounds} rounds: an estimate still moves by {moved:.3g}")

    def abilities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            student, test, n, k = _responses(batch)
            theta = best_abilities(student, b[test], n, k, batch.num_rows, precision) - shift
            yield pa.RecordBatch.from_arrays([batch.column("student_id"), pa.array(theta)], ["student_id", "ability"])

    difficulties = session.createDataFrame(
        [(r["test_id"], float(d), r["n"], r["k"] / r["n"]) for r, d in zip(tests, b, strict=True)],
        "test_id string, difficulty double, results long, pass_rate double")
    return difficulties, people.mapInArrow(abilities, "student_id string, ability double")


# Pass-risk model -------------------------------------------------------------

def _student_features(rows: DataFrame, recent_from: str) -> DataFrame:
    """History features per student: mean, spread, pass rate, volume and recent mean."""
    recent = F.col("exam_date") >= F.lit(recent_from).cast("date")
    return rows.groupBy("student_id").agg(
        F.avg("score").alias("mean_score"),
        F.coalesce(F.stddev_samp("score"), F.lit(0.0)).alias("sd_score"),
        F.avg(F.when(F.col("score") >= F.lit(PASS_MARK), 1.0).otherwise(0.0)).alias("pass_rate"),
        F.log1p(F.count(F.lit(1))).alias("log_results"),
        F.avg(F.when(recent, F.col("score"))).alias("recent_mean"))


FEATURES = ("mean_score", "sd_score", "pass_rate", "log_results", "recent_mean")


def _with_defaults(features: DataFrame) -> DataFrame:
    return features.withColumn("recent_mean", F.coalesce("recent_mean", "mean_score"))


def pass_risk(fact: DataFrame, target_from: str = "2024-01-01", as_of: str = "2024-06-30",
              train_target_from: str = "2023-01-01") -> DataFrame:
    """Probability that each student's mean score from ``target_from`` passes.

    Only history (before ``target_from``) is used: a logistic regression learns
    from features before ``train_target_from`` and the following period's
    outcome, then scores features over the whole history. Students with rows in
    both the history and the target period are scored.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rows = fact.filter(F.col("student_id").isNotNull() & F.col("score").isNotNull()
                       & F.col("exam_date").isNotNull()
                       & (F.col("exam_date") <= F.lit(as_of).cast("date")))
    date = F.col("exam_date")
    history = rows.filter(date < F.lit(target_from).cast("date"))
    train_hist = history.filter(date < F.lit(train_target_from).cast("date"))
    train_next = history.filter(date >= F.lit(train_target_from).cast("date"))
    labels = train_next.groupBy("student_id").agg(
        (F.avg("score") >= F.lit(PASS_MARK)).cast("double").alias("label"))
    year_before = F.date_sub(F.lit(train_target_from).cast("date"), 365).cast("string")
    train = _with_defaults(_student_features(train_hist, year_before)).join(labels, "student_id")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    train_vec = assembler.transform(train)
    scaler_model = scaler.fit(train_vec)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(
        scaler_model.transform(train_vec))
    target_students = rows.filter(date >= F.lit(target_from).cast("date")).select("student_id").distinct()
    recent_from = F.date_sub(F.lit(target_from).cast("date"), 365).cast("string")
    features = _with_defaults(_student_features(history, recent_from)).join(
        target_students, "student_id", "left_semi")
    scored = model.transform(scaler_model.transform(assembler.transform(features)))
    from pyspark.ml.functions import vector_to_array
    return scored.select("student_id", vector_to_array("probability")[1].alias("pass_probability"))
