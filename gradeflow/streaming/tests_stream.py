"""Test rows read as a stream.

Rows are identified by their lineage (workbook, sheet, row, arrival time); a row
delivered twice counts once, however long after the first time. Accepted rows
are stored by arrival month, and each micro-batch is compared with
the months its own rows arrived in, so what a batch reads does not grow with the
stream's age. Everything is written into folders named by the micro-batch and
overwritten on replay, so a restart from the checkpoint neither loses nor repeats
rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradeflow.domain import DEFAULT_AS_OF, LEVEL_ID, LINEAGE
from gradeflow.functions.columns import as_of_date, flag, parse_day_first, round2
from gradeflow.operators.cleaning import silver_entity
from gradeflow.operators.dealing import dealt
from gradeflow.operators.quality import level_bands, score_failure
from gradeflow.sources.tables import read_entity, read_optional, table_path


def read_tests_stream(spark: SparkSession, source_dir: str, name: str = "tests",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``<name>.parquet`` of the folder as a stream with the batch table's schema.

    The table may be one file or a folder of part files; new files arriving in
    it are picked up, oldest first, ``max_files_per_trigger`` per micro-batch.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def new_rows(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The batch's rows that no earlier batch had, each once; stores them and reads them back."""
    session, path = batch.sparkSession, f"{root}/accepted"
    month = F.trunc(F.to_date("loaded_at"), "month").alias("arrival_month")
    rows = dealt(batch, *LINEAGE, rows=batch.count()).dropDuplicates(list(LINEAGE))
    accepted = read_optional(session, path)
    if accepted is not None:
        months = batch.select(month).distinct()
        known = accepted.filter(F.col("batch_id") < batch_id).join(months, "arrival_month", "left_semi")
        rows = rows.join(known.select(*LINEAGE), list(LINEAGE), "left_anti")
    # Small months share a task, large ones are split.
    (rows.select("*", month).hint("rebalance", "arrival_month").write.mode("overwrite")
     .partitionBy("arrival_month").parquet(_batch_dir(path, batch_id)))
    return session.read.schema(rows.schema).parquet(_batch_dir(path, batch_id)).select(*rows.columns)


def _run(stream: DataFrame, root: str, write: Callable[[DataFrame, int], None]) -> None:
    """Hand each micro-batch's new rows to ``write`` until the stream has caught up."""
    (stream.writeStream.foreachBatch(lambda batch, n: write(new_rows(batch, n, root), n))
     .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
     .start().awaitTermination())


# Ingest ----------------------------------------------------------------------

def checked_rows(rows: DataFrame, grading_groups: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each row with its parsed exam date and date, score and overall validity."""
    exam = parse_day_first("assessment_date")
    date_ok = flag(exam.isNotNull() & (exam <= as_of_date(as_of)))
    score_ok = flag(score_failure("standard_score").isNull())
    return (rows.join(level_bands(grading_groups), LEVEL_ID, "left")
            .select("*", exam.alias("exam_date"), date_ok.alias("date_ok"), score_ok.alias("score_ok"))
            .withColumn("is_valid", F.col("date_ok") & F.col("score_ok")).drop("_low", "_high"))


def ingest_tests(spark: SparkSession, source_dir: str, root: str, as_of=DEFAULT_AS_OF,
                 max_files_per_trigger: int | None = None) -> None:
    """Stream tests into Silver (valid rows) and quarantine (invalid rows) until caught up."""
    grading_groups = silver_entity(read_entity(spark, source_dir, "grading_groups"), "grading_groups")

    def write(rows: DataFrame, batch_id: int) -> None:
        checked = _batch_dir(f"{root}/checked", batch_id)
        checked_rows(rows, grading_groups, as_of).write.mode("overwrite").parquet(checked)
        written = rows.sparkSession.read.parquet(checked)
        cols = [c for c in written.columns if c not in ("date_ok", "score_ok", "is_valid")]
        written.filter("is_valid").select(*cols).write.mode("overwrite").parquet(
            _batch_dir(f"{root}/silver_tests", batch_id))
        written.filter("NOT is_valid").write.mode("overwrite").parquet(
            _batch_dir(f"{root}/quarantine_tests", batch_id))

    _run(read_tests_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), root, write)


def ingested_flags(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/checked").select(
        *LINEAGE, "exam_date", "date_ok", "score_ok", "is_valid")


# Totals ----------------------------------------------------------------------

def running_school_totals(spark: SparkSession, source_dir: str, root: str,
                          max_files_per_trigger: int | None = None) -> None:
    """Add up arriving rows per school; every row counts, however late it arrives.

    Each micro-batch writes what it adds, one row per school.
    """
    score = F.col("standard_score")
    scored = score.isNotNull() & ~F.isnan(score)

    def write(rows: DataFrame, batch_id: int) -> None:
        (rows.groupBy("school_id").agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(scored).alias("scored_rows"),
            F.sum(F.when(scored, score)).alias("score_sum"))
         .write.mode("overwrite").parquet(_batch_dir(f"{root}/totals", batch_id)))

    _run(read_tests_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), root, write)


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    totals = spark.read.parquet(f"{root}/totals").groupBy("school_id").agg(
        *[F.sum(c).alias(c) for c in ("rows", "scored_rows", "score_sum")])
    return totals.select("school_id", "rows", "scored_rows",
                         round2(F.try_divide(F.col("score_sum"), F.col("scored_rows"))).alias("avg_score"))


# Exam days -------------------------------------------------------------------

def exam_day_counts(spark: SparkSession, source_dir: str, root: str, lateness_days: int = 30,
                    as_of=DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> None:
    """Count arriving results per exam day, dropping late ones.

    A result is late when its exam day is more than ``lateness_days`` before the
    newest exam day among results that arrived on earlier days, in this
    micro-batch or before. Only rows with a valid, non-future exam date take part.
    An exam day after its row's own arrival is mistyped: it is counted but does not
    move the newest exam day. The newest exam day per arrival day is kept, a table
    with a row per calendar day and micro-batch.
    """
    arrived = F.to_date("loaded_at").alias("arrival_day")

    def write(rows: DataFrame, batch_id: int) -> None:
        session = rows.sparkSession
        dated = (rows.select(parse_day_first("assessment_date").alias("exam_date"), arrived)
                 .filter(F.col("exam_date") <= as_of_date(as_of)))
        possible = F.when(F.col("exam_date") <= F.col("arrival_day"), F.col("exam_date"))
        (dated.groupBy("arrival_day").agg(F.max(possible).alias("newest"))
         .write.mode("overwrite").parquet(_batch_dir(f"{root}/newest", batch_id)))
        earlier = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
        allowance = (session.read.parquet(f"{root}/newest").filter(F.col("batch_id") <= batch_id)
                     .groupBy("arrival_day").agg(F.max("newest").alias("newest"))
                     .select("arrival_day", F.date_sub(F.max("newest").over(earlier), lateness_days).alias("oldest")))
        (dated.join(allowance, "arrival_day")
         .filter(F.col("oldest").isNull() | (F.col("exam_date") >= F.col("oldest")))
         .groupBy("exam_date").agg(F.count(F.lit(1)).alias("results"))
         .write.mode("overwrite").parquet(_batch_dir(f"{root}/day_counts", batch_id)))

    _run(read_tests_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger), root, write)


def current_day_counts(spark: SparkSession, root: str) -> DataFrame:
    return (spark.read.parquet(f"{root}/day_counts").groupBy("exam_date")
            .agg(F.sum("results").alias("results")).orderBy("exam_date"))
