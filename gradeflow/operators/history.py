"""Operational history: run log, upload-folder listings and arrivals of test rows.

These jobs read what restarts and incremental loads need: which stage a run
should resume from, which workbooks changed, which rows arrived late or more
than once, and how a current table is kept by merging batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.domain import LINEAGE, RESUMABLE_STAGES
from gradeflow.functions.columns import flag, parse_day_first
from gradeflow.operators.cleaning import data_columns, dealt_by_data, normalise_values

_DONE = ("SUCCESS", "SKIPPED")


def resume_points(run_log: DataFrame, stages=RESUMABLE_STAGES) -> DataFrame:
    """Per run: the last stage done and the first stage to restart from."""
    considered = F.col("stage").isin(*stages)
    done = [F.max(flag(considered & (F.col("stage") == s) & F.col("status").isin(*_DONE)))
            .alias(f"_d{i}") for i, s in enumerate(stages)]
    per_run = run_log.groupBy("run_id").agg(
        *done, F.count_if(considered & (F.col("status") == "FAILED")).alias("failures"))
    last_done = F.lit(None).cast("string")
    for i, s in enumerate(stages):
        last_done = F.when(F.col(f"_d{i}"), F.lit(s)).otherwise(last_done)
    resume = F.lit(None).cast("string")
    for i, s in reversed(list(enumerate(stages))):
        resume = F.when(~F.col(f"_d{i}"), F.lit(s)).otherwise(resume)
    return per_run.select("run_id", last_done.alias("last_done_stage"),
                          resume.alias("resume_stage"), "failures")


def run_history(run_log: DataFrame) -> DataFrame:
    """Per stage: runs that reached it, succeeded, failed, were retried or skipped."""
    status = F.col("status")
    per_run = run_log.groupBy("stage", "run_id").agg(
        F.max(status == "SUCCESS").alias("_ok"),
        F.max(status == "FAILED").alias("_failed"),
        F.max(status == "SKIPPED").alias("_skipped"),
        F.min(F.when(status == "FAILED", F.col("created_at"))).alias("_first_fail"),
        F.max(F.when(status == "SUCCESS", F.col("created_at"))).alias("_last_ok"),
        F.max(F.when(status == "FAILED", F.struct("created_at", "error_message"))).alias("_err_at"))
    retried = flag(F.col("_last_ok") > F.col("_first_fail"))
    return per_run.groupBy("stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("_ok")).alias("succeeded"),
        F.count_if(F.col("_failed")).alias("failed"),
        F.count_if(F.col("_skipped")).alias("skipped"),
        F.count_if(retried).alias("retried"),
        F.max("_err_at").alias("_latest")).select(
        "stage", "runs", "succeeded", "failed", "skipped", "retried",
        F.col("_latest.error_message").alias("last_error"))


def changed_files(manifest: DataFrame) -> DataFrame:
    """Listing rows where a workbook is new or its size or modification time changed."""
    listed = manifest.select("source_file", "listed_at", "modified_at", "size_bytes").distinct()
    w = Window.partitionBy("source_file").orderBy("listed_at", "modified_at", "size_bytes")
    prev_size = F.lag("size_bytes").over(w)
    prev_mod = F.lag("modified_at").over(w)
    first = F.row_number().over(w) == 1
    change = (F.when(first, F.lit("new"))
              .when(~prev_size.eqNullSafe(F.col("size_bytes")) | ~prev_mod.eqNullSafe(F.col("modified_at")),
                    F.lit("changed")))
    return (listed.withColumn("change", change).filter(F.col("change").isNotNull())
            .select("source_file", "listed_at", "modified_at", "size_bytes", "change"))


def distinct_arrivals(tests: DataFrame) -> DataFrame:
    """Rows equal in their lineage are copies of one delivered row: keep one."""
    return tests.dropDuplicates(list(LINEAGE))


def late_arrivals(tests: DataFrame, lateness_days: int = 30) -> DataFrame:
    """Per school and arrival month: rows, rows later than the allowance, largest delay."""
    rows = distinct_arrivals(tests.select("school_id", "assessment_date", *LINEAGE))
    exam = parse_day_first("assessment_date")
    deadline = F.to_timestamp_ntz(F.date_add(exam, lateness_days))
    late = flag(exam.isNotNull() & (F.col("loaded_at") > deadline))
    delay = F.datediff(F.to_date("loaded_at"), exam)
    return (rows.groupBy("school_id", F.trunc(F.to_date("loaded_at"), "month").alias("arrival_month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows"),
                 F.max(delay).cast("long").alias("max_delay_days")))


def resent_rows(tests: DataFrame) -> DataFrame:
    """Data tuples delivered in two or more workbooks, with their copies and arrival span."""
    rows = dealt_by_data(normalise_values(tests), rows=tests.count())
    keys = data_columns(rows)
    per_file = (rows.groupBy(*keys, "source_file").agg(
        F.count_distinct(*[F.col(c) for c in LINEAGE if c != "source_file"]).alias("_copies"),
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last")))
    return (per_file.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("files"), F.sum("_copies").alias("copies"),
        F.min("_first").alias("first_loaded_at"), F.max("_last").alias("last_loaded_at"))
            .filter(F.col("files") >= 2))


# Merging batches -------------------------------------------------------------

STUDENT_STATE = ("student_id", "student_name", "_win", "first_loaded_at", "last_loaded_at")


def student_batch_state(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A batch of roster rows as merge state: per id the winning row, and its names."""
    rows = batch.filter(F.col("student_id").isNotNull())
    win = F.struct("loaded_at", "source_file", "row_number")
    state = rows.groupBy("student_id").agg(
        F.max_by("student_name", win).alias("student_name"), F.max(win).alias("_win"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    names = rows.filter(F.col("student_name").isNotNull()).select("student_id", "student_name").distinct()
    return state, names


def merge_student_state(current: tuple[DataFrame, DataFrame] | None,
                        batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch into the current state: new ids are inserted, later arrivals win.

    The merge is associative and idempotent, so replaying a merged batch or
    splitting the rows differently gives the same table.
    """
    state, names = student_batch_state(batch)
    if current is None:
        return state, names
    cur_state, cur_names = current
    both = cur_state.unionByName(state)
    merged = both.groupBy("student_id").agg(
        F.max_by("student_name", "_win").alias("student_name"), F.max("_win").alias("_win"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"))
    return merged, cur_names.unionByName(names).distinct()


def student_table(state: tuple[DataFrame, DataFrame]) -> DataFrame:
    current, names = state
    versions = names.groupBy("student_id").agg(F.count(F.lit(1)).alias("name_versions"))
    return (current.join(versions, "student_id", "left").select(
        "student_id", "student_name", "first_loaded_at", "last_loaded_at",
        F.coalesce("name_versions", F.lit(0)).cast("long").alias("name_versions")))


def tests_batch_state(batch: DataFrame, rows: int = 0) -> DataFrame:
    """A batch of test rows as per-tuple arrival counts. ``rows``: how many there are, if known."""
    dealt = dealt_by_data(normalise_values(batch), rows=rows)
    return dealt.groupBy(*data_columns(dealt)).agg(F.min("loaded_at").alias("first_loaded_at"),
                                   F.max("loaded_at").alias("last_loaded_at"),
                                   F.count(F.lit(1)).alias("copies"))


def combine_arrivals(states: DataFrame) -> DataFrame:
    """Merge per-batch arrival counts of test tuples into one row per tuple; null counts add nothing."""
    keys = [c for c in states.columns if c not in ("first_loaded_at", "last_loaded_at", "copies")]
    return dealt_by_data(states, keys, states.count()).groupBy(*keys).agg(
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"), F.sum("copies").alias("copies"))


# Name history ----------------------------------------------------------------

def name_arrivals(rows: DataFrame) -> DataFrame:
    """The name each student had at each arrival time; of rows that arrived together the last one's.

    Taking the last again over several batches' results gives the same, so
    batches may come in any order and more than once.
    """
    order = F.struct("source_file", "row_number", "sheet_name")
    return (rows.filter(F.col("student_id").isNotNull()).groupBy("student_id", "loaded_at")
            .agg(F.max(F.struct(order.alias("o"), "student_name")).alias("_m"))
            .select("student_id", "loaded_at", "_m.o.*", "_m.student_name"))


def name_versions(arrivals: DataFrame) -> DataFrame:
    """One row per version of a student's name with the time it was valid."""
    by_time = Window.partitionBy("student_id").orderBy("loaded_at")
    changed = F.lag("loaded_at").over(by_time).isNull() | ~F.col("student_name").eqNullSafe(
        F.lag("student_name").over(by_time))
    starts = arrivals.withColumn("_changed", changed).filter("_changed")
    following = F.lead("loaded_at").over(by_time)
    return starts.select("student_id", F.row_number().over(by_time).cast("long").alias("version"), "student_name",
                         F.col("loaded_at").alias("valid_from"), following.alias("valid_to"),
                         following.isNull().alias("is_current"))


# Reconciliation --------------------------------------------------------------

def reconcile(raw: DataFrame, rejected: F.Column, silver: DataFrame, failing: DataFrame | None,
              entity: str) -> DataFrame:
    """Per workbook of one entity: rows delivered, rejected, repeated, kept in Silver, and failing a rule.

    A Silver row carries the lineage of the delivered row it is credited to.
    """
    delivered = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("input_rows"),
                                               F.count_if(rejected).alias("rejected_rows"))
    kept = silver.groupBy("source_file").agg(F.count(F.lit(1)).alias("silver_rows"))
    out = delivered.join(kept, "source_file", "left")
    if failing is None:
        out = out.withColumn("failed_rows", F.lit(0))
    else:
        out = out.join(failing.groupBy("source_file").agg(F.count(F.lit(1)).alias("failed_rows")),
                       "source_file", "left")
    out = out.fillna(0, ["silver_rows", "failed_rows"])
    return out.select("source_file", F.lit(entity).alias("entity"), "input_rows", "rejected_rows",
                      (F.col("input_rows") - F.col("rejected_rows") - F.col("silver_rows")).alias("repeated_rows"),
                      "silver_rows", F.col("failed_rows").cast("long").alias("failed_rows"))
