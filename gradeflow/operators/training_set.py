"""Training rows for finding at-risk students early, with what was known at each cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.domain import PASS_MARK
from gradeflow.functions.columns import parse_day_first

FIRST_CUTOFF, LAST_CUTOFF = dt.date(2020, 1, 1), dt.date(2024, 1, 1)


def half_year(day: Column) -> Column:
    """1 January or 1 July on or before a day."""
    return F.add_months(F.trunc(day, "year"), F.when(F.month(day) > 6, 6).otherwise(0))


def at_risk_training_set(tests: DataFrame, first: dt.date = FIRST_CUTOFF, last: dt.date = LAST_CUTOFF,
                         pass_mark: float = PASS_MARK) -> DataFrame:
    """One row per half-yearly cutoff and student with results before it and in the six months after.

    ``tests`` are distinct test rows with their first arrival. ``results``,
    ``avg_score``, ``pass_rate_percent`` and ``last_exam_date`` use only rows whose
    exam and arrival lie before the cutoff, so nothing that came later leaks into
    them. ``at_risk`` is whether the mean score of the following six months fails.
    Exam days after their own arrival are mistyped and left out.

    A row is counted where it becomes known and where it is an outcome; sums over
    a student's few half-years then give every cutoff, so rows are never repeated
    per cutoff.
    """
    exam, arrived, score = parse_day_first("assessment_date"), F.to_date("loaded_at"), F.col("standard_score")
    rows = (tests.filter(F.col("student_id").isNotNull() & score.isNotNull() & (exam <= arrived))
            .select("student_id", score.alias("score"), exam.alias("exam_date"),
                    F.greatest(F.add_months(half_year(arrived), 6), F.lit(first)).alias("known_from")))
    uses = F.array(F.struct(F.col("known_from").alias("cutoff"), F.lit(True).alias("known")),
                   F.struct(half_year(F.col("exam_date")).alias("cutoff"), F.lit(False).alias("known")))
    known = F.col("known")
    halves = (rows.select("student_id", "score", "exam_date", F.explode(uses).alias("u")).select("*", "u.*")
              .filter(F.col("cutoff").between(first, last))
              .groupBy("student_id", "cutoff").agg(
                  F.count_if(known).alias("results"), F.sum(F.when(known, F.col("score"))).alias("total"),
                  F.count_if(known & (F.col("score") >= pass_mark)).alias("passes"),
                  F.max(F.when(known, F.col("exam_date"))).alias("last_exam_date"),
                  F.avg(F.when(~known, F.col("score"))).alias("outcome")))
    so_far = Window.partitionBy("student_id").orderBy("cutoff")
    return (halves.select("cutoff", "student_id", "outcome", F.max("last_exam_date").over(so_far).alias("last_exam_date"),
                          *[F.sum(c).over(so_far).alias(c) for c in ("results", "total", "passes")])
            .filter((F.col("results") > 0) & F.col("outcome").isNotNull())
            .select("cutoff", "student_id", "results", (F.col("total") / F.col("results")).alias("avg_score"),
                    (100.0 * F.col("passes") / F.col("results")).alias("pass_rate_percent"), "last_exam_date",
                    (F.col("outcome") < pass_mark).alias("at_risk")))
