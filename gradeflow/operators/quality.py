"""Non-blocking data-quality rules.

Every rule is a boolean column that is never null, added next to the row it
judges. Failing rows are copied, never removed; verdicts and violation counts
come from one aggregate per dataset. Uniqueness is computed by counting keys
(map-side combined) and joining the repeated ones back, so a very common key
never lands in a single window task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.domain import (DEFAULT_AS_OF, ID_RULE_COLUMNS, LEVEL_ID, REQUIRED_COLUMN,
                              TEACHER_COMPOSITE_KEY)
from gradeflow.functions.columns import as_of_date, flag, parse_day_first

RULE_PREFIX = "_rule_"
FAILED_RULES = "_failed_rules"


@dataclass
class Rule:
    """A named check of some columns; ``column_label`` names it in violation reports."""

    name: str
    columns: tuple[str, ...]
    column_label: str


@dataclass
class Checked:
    """A dataset with one flag column per applicable rule, and the rules it had to skip.

    ``complete`` adds to failing rows the columns that no rule needs.
    """

    dataset: str
    frame: DataFrame
    rules: list[Rule]
    skipped: list[Rule] = field(default_factory=list)
    complete: Callable[[DataFrame], DataFrame] | None = None

    def flag_col(self, rule: Rule) -> F.Column:
        return F.col(RULE_PREFIX + rule.name)

    def any_failed(self) -> F.Column:
        if not self.rules:
            return F.lit(False)
        return reduce(lambda a, b: a | b, [self.flag_col(r) for r in self.rules])

    def failed_rules(self) -> F.Column:
        """Sorted names of the rules a row fails."""
        names = [F.when(self.flag_col(r), F.lit(r.name)) for r in self.rules]
        return F.array_sort(F.array_compact(F.array(*names)))

    def data(self) -> DataFrame:
        """The dataset's own columns, flags removed."""
        return self.frame.select(*[c for c in self.frame.columns if not c.startswith(RULE_PREFIX)])


def _repeated(df: DataFrame, cols: list[str], name: str) -> DataFrame:
    """Flag every row whose (null-equal) key tuple occurs more than once."""
    repeated = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
                .select(*[F.col(c).alias("_k_" + c) for c in cols], F.lit(True).alias(name)))
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("_k_" + c)) for c in cols])
    joined = df.join(repeated, cond, "left")
    return joined.withColumn(name, flag(F.col(name))).drop(*["_k_" + c for c in cols])


def check_ids(dataset: str, df: DataFrame, id_col: str) -> Checked:
    """not_null and unique on an entity id."""
    rules = [Rule("not_null", (id_col,), id_col), Rule("unique", (id_col,), id_col)]
    if id_col not in df.columns:
        return Checked(dataset, df, [], rules)
    flagged = df.withColumn(RULE_PREFIX + "not_null", F.col(id_col).isNull())
    flagged = _repeated(flagged, [id_col], RULE_PREFIX + "unique")
    return Checked(dataset, flagged, rules)


def check_composite(dataset: str, df: DataFrame, cols=TEACHER_COMPOSITE_KEY) -> Checked:
    """A null in any key part, or a repeated key tuple."""
    rule = Rule("composite_key", tuple(cols), ",".join(cols))
    if any(c not in df.columns for c in cols):
        return Checked(dataset, df, [], [rule])
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    flagged = _repeated(df.withColumn("_null_part", any_null), list(cols), "_repeat")
    flagged = (flagged.withColumn(RULE_PREFIX + rule.name, F.col("_null_part") | F.col("_repeat"))
               .drop("_null_part", "_repeat"))
    return Checked(dataset, flagged, [rule])


def date_failure(c: str, as_of=DEFAULT_AS_OF) -> F.Column:
    """'null', 'unparseable', 'future' or null when the date text passes."""
    parsed = parse_day_first(c)
    return (F.when(F.col(c).isNull(), F.lit("null"))
            .when(parsed.isNull(), F.lit("unparseable"))
            .when(parsed > as_of_date(as_of), F.lit("future")))


def check_date(dataset: str, df: DataFrame, col: str = "assessment_date",
               as_of=DEFAULT_AS_OF) -> Checked:
    rule = Rule("valid_date", (col,), col)
    if col not in df.columns:
        return Checked(dataset, df, [], [rule])
    return Checked(dataset, df.withColumn(RULE_PREFIX + rule.name, date_failure(col, as_of).isNotNull()),
                   [rule])


def level_bands(grading_groups: DataFrame) -> DataFrame:
    """One band per level: the tightest bounds; a side with only nulls stays open."""
    return grading_groups.filter(F.col(LEVEL_ID).isNotNull()).groupBy(LEVEL_ID).agg(
        F.max("score_min").alias("_low"), F.min("score_max").alias("_high"))


def score_failure(score: str = "standard_score") -> F.Column:
    """'null_score', 'below', 'above' or null; needs the _low/_high band columns."""
    s = F.col(score)
    return (F.when(s.isNull() | F.isnan(s), F.lit("null_score"))
            .when(flag(s < F.col("_low")), F.lit("below"))
            .when(flag(s > F.col("_high")), F.lit("above")))


def with_band(df: DataFrame, grading_groups: DataFrame) -> DataFrame:
    """Left lookup of each row's band by level id; bands are one row per level."""
    return df.join(level_bands(grading_groups), LEVEL_ID, "left")


def check_score_range(dataset: str, fact: DataFrame, grading_groups: DataFrame,
                      score: str = "standard_score") -> Checked:
    rule = Rule("score_range", (score,), score)
    needed = {LEVEL_ID, "score_min", "score_max"}
    if score not in fact.columns or LEVEL_ID not in fact.columns or \
            not needed <= set(grading_groups.columns):
        return Checked(dataset, fact, [], [rule])
    banded = with_band(fact, grading_groups)
    flagged = (banded.withColumn(RULE_PREFIX + rule.name, score_failure(score).isNotNull())
               .drop("_low", "_high"))
    return Checked(dataset, flagged, [rule])


def check_silver(silver: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> list[Checked]:
    """The Silver datasets with their rules, in check order."""
    out = [check_ids(d, silver[d], c) for d, c in ID_RULE_COLUMNS.items()]
    out.append(check_composite("teachers", silver["teachers"]))
    out.append(check_date("tests", silver["tests"], as_of=as_of))
    return out


def check_fact(silver: dict[str, DataFrame], fact_results: DataFrame,
               complete: Callable[[DataFrame], DataFrame] | None = None) -> Checked:
    """The result fact with its rule, which needs the scores that Silver tests have."""
    if "standard_score" not in silver["tests"].columns:
        fact_results = fact_results.drop("standard_score")
    return replace(check_score_range("fact_test_results", fact_results, silver["grading_groups"]), complete=complete)


def check_all(silver: dict[str, DataFrame], fact_results: DataFrame, as_of=DEFAULT_AS_OF,
              complete: Callable[[DataFrame], DataFrame] | None = None) -> list[Checked]:
    """All datasets in check order: Silver first, the fact after it."""
    return [*check_silver(silver, as_of), check_fact(silver, fact_results, complete)]


def verdicts(checked: list[Checked]) -> DataFrame:
    """Per dataset: total rows, rows failing any rule (each once), PASSED or FAILED."""
    parts = []
    for c in checked:
        parts.append(c.frame.agg(F.count(F.lit(1)).alias("total_records"),
                                 F.count_if(c.any_failed()).alias("failed_records"))
                     .select(F.lit(c.dataset).alias("dataset"), "total_records", "failed_records"))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failed_records") > 0, "FAILED").otherwise("PASSED"))


def check_report(checked: list[Checked]) -> DataFrame:
    """Per dataset and check: failed rows, status; SKIPPED with a null count when columns miss."""
    parts = []
    for c in checked:
        if c.rules:
            counts = c.frame.agg(*[F.count_if(c.flag_col(r)).alias(r.name) for r in c.rules])
            stack = ", ".join(f"'{r.name}', `{r.name}`" for r in c.rules)
            parts.append(counts.selectExpr(
                f"'{c.dataset}' AS dataset",
                f"stack({len(c.rules)}, {stack}) AS (check_type, failed_records)"))
        for r in c.skipped:
            parts.append(c.frame.sparkSession.range(1).select(
                F.lit(c.dataset).alias("dataset"), F.lit(r.name).alias("check_type"),
                F.lit(None).cast("long").alias("failed_records")))
    out = reduce(DataFrame.unionByName, parts)
    status = (F.when(F.col("failed_records").isNull(), "SKIPPED")
              .when(F.col("failed_records") > 0, "FAILED").otherwise("PASSED"))
    return out.select("dataset", "check_type", status.alias("status"), "failed_records")


VIOLATION_SCHEMA = ("stage string, entity string, rule_type string, column_name string, "
                    "violation_count long")


def required_violations(rejected: dict[str, DataFrame]) -> DataFrame:
    """Silver's required-id rejects per entity, as violations of rule 'required'."""
    parts = []
    for entity, df in rejected.items():
        col = REQUIRED_COLUMN[entity]
        if col is None:
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("violation_count")).select(
            F.lit("silver_transform").alias("stage"), F.lit(entity).alias("entity"),
            F.lit("required").alias("rule_type"), F.lit(col).alias("column_name"),
            "violation_count"))
    return reduce(DataFrame.unionByName, parts).filter(F.col("violation_count") > 0)


def violations(checked: list[Checked], rejected: dict[str, DataFrame] | None = None) -> DataFrame:
    """Violation counts per stage, entity, rule and column; only counts above zero.

    With ``rejected`` the Silver stage's required-id rejects are included.
    """
    spark = checked[0].frame.sparkSession
    labels = {(c.dataset, r.name): r.column_label for c in checked for r in c.rules}
    report = check_report(checked).filter(F.col("status") != "SKIPPED")
    mapping = spark.createDataFrame([(d, n, lbl) for (d, n), lbl in labels.items()],
                                    "dataset string, check_type string, column_name string")
    out = report.join(F.broadcast(mapping), ["dataset", "check_type"]).select(
        F.lit("data_quality").alias("stage"), F.col("dataset").alias("entity"),
        F.col("check_type").alias("rule_type"), "column_name",
        F.col("failed_records").alias("violation_count")).filter(F.col("violation_count") > 0)
    if rejected is not None:
        out = required_violations(rejected).unionByName(out)
    return out


# Single-rule reports -------------------------------------------------------

def null_counts(silver: dict[str, DataFrame]) -> DataFrame:
    """Nulls in each column the completeness rule checks."""
    checked = [("schools", "school_id"), ("students", "student_id"), ("grading_groups", LEVEL_ID),
               ("test_details", "assessment_type"), ("tests", "assessment_date")]
    parts = [silver[d].agg(F.count_if(F.col(c).isNull()).alias("null_rows")).select(
        F.lit(d).alias("dataset"), F.lit(c).alias("column_name"), "null_rows")
        for d, c in checked if c in silver[d].columns]
    return reduce(DataFrame.unionByName, parts)


def repeated_ids(silver: dict[str, DataFrame]) -> DataFrame:
    """Id values held by two or more Silver rows, per dataset."""
    parts = [silver[d].groupBy(F.col(c).alias("id_value")).agg(F.count(F.lit(1)).alias("row_count"))
             .filter(F.col("row_count") > 1).select(F.lit(d).alias("dataset"), "id_value", "row_count")
             for d, c in ID_RULE_COLUMNS.items()]
    return reduce(DataFrame.unionByName, parts)


def composite_key_failures(teachers: DataFrame, cols=TEACHER_COMPOSITE_KEY) -> DataFrame:
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    tuples = teachers.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    reason = F.when(any_null, F.lit("null_part")).when(F.col("row_count") > 1, F.lit("repeated"))
    return (tuples.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(*cols, "reason", "row_count"))


def invalid_dates(tests: DataFrame, col: str = "assessment_date", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failing date texts with their reason and row count; the check runs once per text."""
    texts = tests.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    return (texts.withColumn("reason", date_failure(col, as_of)).filter(F.col("reason").isNotNull())
            .select(col, "reason", "rows"))


def score_range_failures(fact: DataFrame, grading_groups: DataFrame) -> DataFrame:
    banded = with_band(fact, grading_groups).withColumn("reason", score_failure())
    return (banded.filter(F.col("reason").isNotNull())
            .groupBy(LEVEL_ID, "reason").agg(F.count(F.lit(1)).alias("rows")))


def global_range(fact: DataFrame, grading_groups: DataFrame) -> DataFrame:
    """Scores outside [least score_min, greatest score_max] of the bands the fact uses."""
    used_levels = fact.select(LEVEL_ID).filter(F.col(LEVEL_ID).isNotNull()).distinct()
    bounds = (grading_groups.join(used_levels, LEVEL_ID, "left_semi")
              .agg(F.min("score_min").alias("lo"), F.max("score_max").alias("hi")))
    s = F.col("standard_score")
    outside = flag(s.isNotNull() & ~F.isnan(s) & ((s < F.col("lo")) | (s > F.col("hi"))))
    # `bounds` is exactly one row.
    counted = fact.select("standard_score").crossJoin(F.broadcast(bounds)).agg(
        F.count_if(outside).alias("outside"))
    return bounds.crossJoin(counted).select("lo", "hi", "outside")


def primary_key_report(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    parts = []
    for name, (df, key) in tables.items():
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(counts.agg(
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("_n") > 1), F.col("_n"))),
                       F.lit(0)).alias("repeated_keys"))
            .select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                    F.col("null_keys").cast("long"), F.col("repeated_keys").cast("long")))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_report(fact: DataFrame, checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Fact rows whose non-null natural id is missing from the dimension."""
    parts = []
    for fact_col, dim, dim_col in checks:
        ids = dim.select(F.col(dim_col).alias(fact_col)).distinct()
        per_id = (fact.filter(F.col(fact_col).isNotNull()).groupBy(fact_col)
                  .agg(F.count(F.lit(1)).alias("_n")).join(ids, fact_col, "left_anti"))
        parts.append(per_id.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("orphan_rows"),
                                F.count(F.lit(1)).alias("orphan_ids"))
                     .select(F.lit(fact_col).alias("column_name"), "orphan_rows", "orphan_ids"))
    return reduce(DataFrame.unionByName, parts)


def orphan_ids(tests: DataFrame, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Ids used by test rows that match no row of their reference entity, with row counts.

    Test rows are first counted per id (map-side combined), so only distinct ids
    meet the reference ids in the anti join.
    """
    parts = []
    for col, ref, ref_col in references:
        used = (tests.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("id_value"))
                .agg(F.count(F.lit(1)).alias("rows")))
        known = ref.select(F.col(ref_col).alias("id_value")).filter(F.col("id_value").isNotNull())
        parts.append(used.join(known, "id_value", "left_anti")
                     .select(F.lit(col).alias("column_name"), "id_value", "rows"))
    return reduce(DataFrame.unionByName, parts)


def id_variants(tests: DataFrame, students: DataFrame, col: str = "student_id") -> DataFrame:
    """Test-row ids that miss an exact match only through case or surrounding white space."""
    from gradeflow.functions.columns import strip

    known = students.select(col).filter(F.col(col).isNotNull()).distinct()
    candidates = (tests.filter(F.col(col).isNotNull()).groupBy(col)
                  .agg(F.count(F.lit(1)).alias("rows")).join(known, col, "left_anti"))
    folded = known.select(F.col(col).alias("student_id_match"), F.lower(strip(col)).alias("_fold"))
    return (candidates.withColumn("_fold", F.lower(strip(col))).join(folded, "_fold")
            .select(F.col(col).alias("test_student_id"), F.col("student_id_match").alias("student_id"),
                    "rows"))


def level_disagreement(fact: DataFrame, grading_groups: DataFrame) -> DataFrame:
    """Results scored outside their filed level's band, by the level whose band fits the score.

    Bands are the tightest per level (as the score-range rule uses them). Results
    are first counted per level and score, so only distinct pairs are matched
    with the bands; a score no band contains keeps a null fitting level.
    """
    bands = level_bands(grading_groups)
    s = F.col("standard_score")
    scored = (fact.filter(s.isNotNull() & ~F.isnan(s) & F.col(LEVEL_ID).isNotNull())
              .groupBy(LEVEL_ID, "standard_score").agg(F.count(F.lit(1)).alias("rows")))
    outside = with_band(scored, grading_groups).filter(flag((s < F.col("_low")) | (s > F.col("_high"))))
    fits = bands.select(F.col(LEVEL_ID).alias("fitting_level_id"), F.col("_low").alias("_fl"),
                        F.col("_high").alias("_fh"))
    inside = (F.col("_fl").isNull() | (s >= F.col("_fl"))) & (F.col("_fh").isNull() | (s <= F.col("_fh")))
    return (outside.select(LEVEL_ID, "standard_score", "rows").join(fits, inside, "left")
            .groupBy(LEVEL_ID, "fitting_level_id").agg(F.sum("rows").alias("rows")))
