"""Gold star schema: dimensions with dense keys, fact_tests and fact_test_results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.domain import DIMENSIONS, LEVEL_ID, LINEAGE
from gradeflow.functions.columns import parse_day_first
from gradeflow.operators.cleaning import data_columns, entity_columns
from gradeflow.operators.dealing import dealt, needs_more_tasks
from gradeflow.operators.keys import with_dense_key

FACT_RESULT_COLUMNS = (
    "test_result_key", "student_key", "teacher_key", "school_key", "test_key", "exam_date",
    "score", "student_id", "teacher_id", "school_id", "test_id", "grading_group", LEVEL_ID,
    "standard_score",
)
# What reports read: the fact without its surrogate keys.
RESULT_COLUMNS = tuple(c for c in FACT_RESULT_COLUMNS if not c.endswith("_key"))


def dimension(silver: DataFrame, entity: str, key: str) -> DataFrame:
    """Every Silver row's data columns with a dense surrogate key, rebuilt in full."""
    cols = [c for c in entity_columns(entity, silver) if c not in LINEAGE]
    return with_dense_key(silver.select(*cols), key)


def dim_test(silver_details: DataFrame) -> DataFrame:
    """Test dimension: test_id is the assessment type unchanged."""
    cols = [c for c in entity_columns("test_details", silver_details) if c not in LINEAGE]
    renamed = silver_details.select(
        *[F.col(c).alias("test_id") if c == "assessment_type" else F.col(c) for c in cols])
    return with_dense_key(renamed, "test_key")


def enrich_with_details(tests: DataFrame, details: DataFrame, key: str = "assessment_type") -> DataFrame:
    """Left join on the test type; repeated detail rows multiply, shared names get _x/_y."""
    right_cols = [c for c in data_columns(details) if c != key]
    if LEVEL_ID in right_cols and LEVEL_ID in tests.columns:
        raise ValueError(f"both tests and test_details carry {LEVEL_ID}; cannot look up its band")
    overlap = set(right_cols) & set(tests.columns)
    left = tests
    for c in overlap:
        left = left.withColumnRenamed(c, c + "_x")
    right = details.select(key, *[F.col(c).alias(c + "_y" if c in overlap else c) for c in right_cols])
    return left.join(right, key, "left").select(
        *left.columns, *[c + "_y" if c in overlap else c for c in right_cols])


def enriched_tests(silver_tests: DataFrame, silver_details: DataFrame,
                   dim_grading_group: DataFrame) -> DataFrame:
    """Silver tests with their details and grading-group key, not yet numbered."""
    if LEVEL_ID not in silver_tests.columns:
        raise ValueError(f"tests lack the level column {LEVEL_ID}; available: {silver_tests.columns}")
    tests = silver_tests.select(*entity_columns("tests", silver_tests))
    enriched = enrich_with_details(tests, silver_details)
    bands = dim_grading_group.select(LEVEL_ID, "grading_group_key")
    return enriched.join(bands, LEVEL_ID, "left").select(*enriched.columns, "grading_group_key")


def fact_tests(silver_tests: DataFrame, silver_details: DataFrame,
               dim_grading_group: DataFrame) -> DataFrame:
    """Silver tests with their details and grading-group key, numbered 1..N."""
    return with_dense_key(enriched_tests(silver_tests, silver_details, dim_grading_group),
                          "fact_test_key")


def least_key(dim: DataFrame, id_col: str, key: str, alias: str | None = None) -> DataFrame:
    """One row per natural id with the least surrogate key; lookups add no rows."""
    return dim.groupBy(id_col).agg(F.min(key).alias(key)).withColumnRenamed(id_col, alias or id_col)


def lookup_key(fact: DataFrame, dim: DataFrame, id_col: str, key: str, spread: str, rows: int = 0) -> DataFrame:
    """Add ``key``, the least surrogate key of the dimension rows with the row's id.

    The join key is (id is null, id or the row's own ``spread`` value): a null
    id can never equal a dimension key, whose flag is false, and null-id rows
    spread evenly over the shuffle instead of all hashing to one task. ``rows`` is
    how many rows ``fact`` has, if known: where it must be shuffled, it follows the
    keys, which are dealt to as many tasks as the fact needs.
    """
    keys = least_key(dim, id_col, key).filter(F.col(id_col).isNotNull()).select(
        F.struct(F.lit(False).alias("n"), F.col(id_col).alias("v")).alias("_jk"), key)
    if needs_more_tasks(keys, rows):
        keys = dealt(keys, "_jk", rows=rows)
    left_key = F.struct(F.col(id_col).isNull().alias("n"),
                        F.coalesce(F.col(id_col), F.col(spread).cast("string")).alias("v"))
    return fact.withColumn("_jk", left_key).join(keys, "_jk", "left").drop("_jk")


def result_rows(tests: DataFrame, details: DataFrame, bands: DataFrame) -> DataFrame:
    """Silver tests as result rows: one per matching detail and band, at least one, without surrogate keys.

    Details and bands are small, so no test row is shuffled. A workbook layout
    without exam dates or scores gives null ones.
    """
    rows = with_dates_and_scores(tests)
    return (rows.join(details.select("assessment_type"), "assessment_type", "left")
            .join(bands.select(LEVEL_ID, "grading_group"), LEVEL_ID, "left"))


def with_dates_and_scores(tests: DataFrame) -> DataFrame:
    absent = {c: F.lit(None).cast(kind) for c, kind in (("assessment_date", "string"), ("standard_score", "double"))
              if c not in tests.columns}
    return (tests.withColumns(absent).withColumn("test_id", F.col("assessment_type"))
            .withColumn("exam_date", parse_day_first("assessment_date"))
            .withColumn("score", F.col("standard_score")))


def fact_results_with_lineage(fact: DataFrame, dims: dict[str, DataFrame], also: tuple[str, ...] = (),
                              rows: int = 0) -> DataFrame:
    """fact_test_results columns plus the tests row's lineage, for quality rules, and other columns of ``fact``.

    ``rows`` is how many rows ``fact`` has, if known.
    """
    f = with_dates_and_scores(fact)
    spread = "fact_test_key"
    f = lookup_key(f, dims["dim_student"], "student_id", "student_key", spread, rows)
    f = lookup_key(f, dims["dim_teacher"], "teacher_id", "teacher_key", spread, rows)
    f = lookup_key(f, dims["dim_school"], "school_id", "school_key", spread, rows)
    f = lookup_key(f, dims["dim_test"], "test_id", "test_key", spread)
    groups = dims["dim_grading_group"].select("grading_group_key", "grading_group")
    f = f.join(groups, "grading_group_key", "left")
    return f.select(F.col("fact_test_key").alias("test_result_key"),
                    *FACT_RESULT_COLUMNS[1:], *LINEAGE, *also)


def fact_test_results(fact: DataFrame, dims: dict[str, DataFrame], rows: int = 0) -> DataFrame:
    return fact_results_with_lineage(fact, dims, rows=rows).select(*FACT_RESULT_COLUMNS)


@dataclass
class Star:
    """The Gold tables, lazily planned from Silver."""

    dims: dict[str, DataFrame]
    fact_tests: DataFrame
    fact_results_lineage: DataFrame

    @property
    def fact_test_results(self) -> DataFrame:
        return self.fact_results_lineage.select(*FACT_RESULT_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        return {**self.dims, "fact_tests": self.fact_tests,
                "fact_test_results": self.fact_test_results}


def build_star(silver: dict[str, DataFrame]) -> Star:
    dims = {table: dimension(silver[entity], entity, key) for entity, table, key in DIMENSIONS}
    dims["dim_test"] = dim_test(silver["test_details"])
    facts = fact_tests(silver["tests"], silver["test_details"], dims["dim_grading_group"])
    return Star(dims, facts, fact_results_with_lineage(facts, dims))
