"""Reporting queries over the Gold fact.

Reports that group by a dimension attribute first aggregate the fact by the
natural id (a map-side combine that shrinks even the largest school to one row
per task), then join the small per-id result to the dimension and merge. A fact
row that matches several dimension rows counts once per match, exactly as a
join-then-aggregate would count it, but no hot id ever crosses a shuffle as
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.domain import PASS_MARK
from gradeflow.functions.columns import flag, pass_rate, round2
from gradeflow.operators.dealing import dealt


def _partials(fact: DataFrame, key: str) -> DataFrame:
    """Per natural id: score sum, scored rows, all rows and passing rows."""
    return (fact.groupBy(key).agg(
        F.sum("score").alias("_sum"),
        F.count("score").alias("_scored"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(flag(F.col("score") >= F.lit(PASS_MARK))).alias("_passed")))


def _merged_mean() -> F.Column:
    return round2(F.try_divide(F.sum("_sum"), F.sum("_scored")))


def _by_dimension(fact: DataFrame, dim: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    """Partials joined to every matching dimension row (inner; null ids never match)."""
    return _partials(fact.filter(F.col(key).isNotNull()), key).join(
        dim.select(key, *attrs), key, "inner")


def avg_score_by_school(fact: DataFrame, dim_school: DataFrame) -> DataFrame:
    return (_by_dimension(fact, dim_school, "school_id", ["school_name"])
            .groupBy("school_name").agg(_merged_mean().alias("avg_score"))
            .orderBy(F.col("avg_score").desc_nulls_last(), F.col("school_name").asc_nulls_last()))


def grade_distribution(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("grading_group").agg(F.count(F.lit(1)).alias("student_count"))
            .orderBy(F.col("grading_group").asc_nulls_last()))


def top_students(fact: DataFrame, dim_student: DataFrame, k: int = 10) -> DataFrame:
    return (_by_dimension(fact, dim_student, "student_id", ["student_name"])
            .groupBy("student_id", "student_name").agg(_merged_mean().alias("avg_score"))
            .orderBy(F.col("avg_score").desc_nulls_last(), F.col("student_id").asc_nulls_last(),
                     F.col("student_name").asc_nulls_last())
            .limit(k))


def teacher_effectiveness(fact: DataFrame, dim_teacher: DataFrame) -> DataFrame:
    return (_by_dimension(fact, dim_teacher, "teacher_id", ["teacher_name"])
            .groupBy("teacher_name").agg(_merged_mean().alias("avg_student_score"))
            .orderBy(F.col("avg_student_score").desc_nulls_last(),
                     F.col("teacher_name").asc_nulls_last()))


def school_pass_rate(fact: DataFrame, dim_school: DataFrame) -> DataFrame:
    rate = round2(F.lit(100.0) * F.sum("_passed") / F.sum("_rows"))
    return (_by_dimension(fact, dim_school, "school_id", ["school_name"])
            .groupBy("school_name").agg(rate.alias("pass_rate_percent"))
            .orderBy(F.col("pass_rate_percent").desc_nulls_last(),
                     F.col("school_name").asc_nulls_last()))


def test_difficulty(fact: DataFrame, dim_test: DataFrame) -> DataFrame:
    """Mean and sample deviation per test name; the dimension is small and is joined directly."""
    joined = fact.filter(F.col("test_id").isNotNull()).select("test_id", "score").join(
        dim_test.select("test_id", "test_name"), "test_id", "inner")
    return (joined.groupBy("test_name").agg(round2(F.avg("score")).alias("avg_score"),
                                            round2(F.stddev_samp("score")).alias("score_stddev"))
            .orderBy(F.col("avg_score").asc_nulls_last(), F.col("test_name").asc_nulls_last()))


def monthly_trend(fact: DataFrame) -> DataFrame:
    return (fact.groupBy(F.trunc("exam_date", "month").alias("exam_month"))
            .agg(round2(F.avg("score")).alias("avg_score"))
            .orderBy(F.col("exam_month").asc_nulls_last()))


def school_report_card(fact: DataFrame, dim_school: DataFrame) -> DataFrame:
    """Per school id, no dimension fan-out; the name is the least name of that id."""
    stats = (fact.filter(F.col("school_id").isNotNull()).groupBy("school_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_distinct("student_id").alias("students"),
        round2(F.avg("score")).alias("avg_score"),
        pass_rate("score").alias("pass_rate_percent")))
    names = dim_school.groupBy("school_id").agg(F.min("school_name").alias("school_name"))
    return (stats.join(names, "school_id", "left")
            .select("school_id", "school_name", "results", "students", "avg_score",
                    "pass_rate_percent")
            .orderBy("school_id"))


def school_monthly_trend(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("school_id").isNotNull() & F.col("exam_date").isNotNull())
            .groupBy("school_id", F.trunc("exam_date", "month").alias("exam_month"))
            .agg(F.count(F.lit(1)).alias("results"), round2(F.avg("score")).alias("avg_score"))
            .orderBy("school_id", "exam_month"))


def teacher_pass_rate(fact: DataFrame) -> DataFrame:
    return (fact.filter(F.col("teacher_id").isNotNull()).groupBy("teacher_id").agg(
        F.count(F.lit(1)).alias("results"),
        round2(F.avg("score")).alias("avg_score"),
        pass_rate("score").alias("pass_rate_percent"))
            .orderBy("teacher_id"))


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, rank: str = "rank",
                    salt_buckets: int = 64, salt_col: str | None = None) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` (a total order).

    A hot group would put all its rows in one window task, so rows are first
    ranked inside (group, salt) slices and only each slice's first ``k`` rows
    meet in the final per-group ranking.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets)) if salt_col else F.lit(0)
    sliced = df.withColumn("_salt", salt)
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    candidates = sliced.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= k)
    final = Window.partitionBy(group).orderBy(*order)
    return (candidates.withColumn(rank, F.row_number().over(final).cast("long"))
            .filter(F.col(rank) <= k).drop("_salt", "_r"))


def top_students_per_school(fact: DataFrame, k: int = 3) -> DataFrame:
    means = (fact.filter(F.col("school_id").isNotNull() & F.col("student_id").isNotNull())
             .groupBy("school_id", "student_id").agg(round2(F.avg("score")).alias("avg_score"))
             .filter(F.col("avg_score").isNotNull()))
    ranked = top_k_per_group(means, "school_id",
                             [F.col("avg_score").desc(), F.col("student_id").asc()], k,
                             salt_col="student_id")
    return ranked.select("school_id", "student_id", "avg_score", "rank").orderBy("school_id", "rank")


def nearest_rank_quantiles(df: DataFrame, group: str, value: str,
                           quantiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank quantiles per group: the value at position ceil(p x n).

    ``quantiles`` maps an output name to p as a fraction (numerator,
    denominator) so the position is integer arithmetic. Values are first
    counted per (group, value); only those counts are sorted, so a group of
    any size costs as many rows as it has distinct values.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    cum = (counts.withColumn("_cum", F.sum("_c").over(upto))
           .withColumn("_n", F.sum("_c").over(whole)))
    aggs = [F.first("_n").alias("results")]
    for name, (num, den) in quantiles.items():
        position = F.floor((F.col("_n") * num + (den - 1)) / den)
        aggs.append(F.min(F.when(F.col("_cum") >= position, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def score_percentile_by_test(fact: DataFrame) -> DataFrame:
    rows = fact.filter(F.col("test_id").isNotNull() & F.col("score").isNotNull())
    out = nearest_rank_quantiles(rows, "test_id", "score",
                                 {"median_score": (1, 2), "p90_score": (9, 10)})
    return out.select("test_id", F.col("results").cast("long"), "median_score",
                      "p90_score").orderBy("test_id")


def student_progress(fact: DataFrame, as_of) -> DataFrame:
    """Change in mean score between each student's first and last exam day."""
    rows = fact.filter(F.col("student_id").isNotNull() & F.col("score").isNotNull()
                       & F.col("exam_date").isNotNull()
                       & (F.col("exam_date") <= F.lit(str(as_of)).cast("date")))
    # Few students have two results on a day: averaging before the shuffle would save nothing.
    by_student = dealt(rows.select("student_id", "exam_date", "score"), "student_id", rows=fact.count())
    daily = by_student.groupBy("student_id", "exam_date").agg(F.avg("score").alias("_mean"))
    per = daily.groupBy("student_id").agg(
        F.min("exam_date").alias("first_date"), F.max("exam_date").alias("last_date"),
        F.min_by("_mean", "exam_date").alias("_first"), F.max_by("_mean", "exam_date").alias("_last"),
        F.count(F.lit(1)).alias("_days"))
    return (per.filter(F.col("_days") >= 2).select(
        "student_id", "first_date", "last_date", round2("_first").alias("first_score"),
        round2("_last").alias("last_score"),
        round2(F.col("_last") - F.col("_first")).alias("score_change")).orderBy("student_id"))


def municipality_rollup(fact: DataFrame, dim_school: DataFrame) -> DataFrame:
    """School, municipality and grand-total rows from one ROLLUP over per-school partials."""
    joined = _by_dimension(fact, dim_school, "school_id", ["municipality", "school_name"])
    level = (F.when(F.grouping_id() == 0, F.lit("school"))
             .when(F.grouping_id() == 1, F.lit("municipality")).otherwise(F.lit("total")))
    return (joined.rollup("municipality", "school_name").agg(
        level.alias("level"), F.sum("_rows").alias("results"), _merged_mean().alias("avg_score"))
            .select("level", "municipality", "school_name", "results", "avg_score")
            .orderBy("level", "municipality", "school_name"))


def subject_pass_matrix(fact_tests: DataFrame) -> DataFrame:
    rows = fact_tests.filter(F.col("school_id").isNotNull())
    return (rows.groupBy("school_id", "subject").agg(
        F.count(F.lit(1)).alias("results"), pass_rate("standard_score").alias("pass_rate_percent"))
            .orderBy("school_id", "subject"))


def score_outliers(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Results more than ``threshold`` sample deviations from their test's mean.

    Per-test statistics are one row per test, joined back to the rows.
    """
    rows = fact.filter(F.col("test_id").isNotNull() & F.col("score").isNotNull())
    stats = rows.groupBy("test_id").agg(F.avg("score").alias("_mean"),
                                        F.stddev_samp("score").alias("_sd"))
    z = F.try_divide(F.col("score") - F.col("_mean"), F.col("_sd"))
    return (rows.join(stats, "test_id")
            .filter(F.col("_sd").isNotNull() & (F.col("_sd") > 0))
            .withColumn("z", z).filter(flag(F.abs(F.col("z")) > F.lit(threshold)))
            .select("test_id", "student_id", "exam_date", "score", "z"))


def teacher_load(teachers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per teacher of Silver teachers: assignments, schools, results and distinct students."""
    assignments = teachers.groupBy("teacher_id").agg(
        F.count(F.lit(1)).alias("assignments"), F.count_distinct("school_id").alias("schools"))
    results = (fact.filter(F.col("teacher_id").isNotNull()).groupBy("teacher_id")
               .agg(F.count(F.lit(1)).alias("results"),
                    F.count_distinct("student_id").alias("students")))
    return (assignments.join(results, "teacher_id", "left").select(
        "teacher_id", "assignments", "schools",
        F.coalesce("results", F.lit(0)).alias("results"),
        F.coalesce("students", F.lit(0)).alias("students")))
