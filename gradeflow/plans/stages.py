"""The four pipeline stages and the job that runs them under one run id.

Every stage writes its outputs, then appends its audit row; a failing stage
appends a FAILED row with the error text and stops the run. Stages read their
inputs from the previous stage's written outputs, which also cuts the lineage
between them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.domain import DEFAULT_AS_OF, ENTITIES, GOLD_TABLES, STAGES
from gradeflow.operators import cleaning, quality
from gradeflow.plans import storage
from gradeflow.plans.layers import failing_results, stored_dimensions, write_star
from gradeflow.sources import workbooks
from gradeflow.sources.tables import read_entities, read_optional, read_table, table_path


@dataclass
class Folders:
    """Where one deployment keeps its layers; every path derives from one root."""

    root: str

    def __post_init__(self):
        self.root = self.root.rstrip("/")

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/sheet_rows"

    @property
    def bronze_loads(self) -> str:
        return f"{self.root}/bronze/_loads"

    def silver(self, entity: str) -> str:
        return f"{self.root}/silver/{entity}"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"


    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def audit(self) -> str:
        return f"{self.root}/audit"


def audited(audit: storage.AuditLog, run_id: str, stage: str, body):
    """Run a stage body; on error append a FAILED row with the message and re-raise."""
    try:
        return body()
    except Exception as exc:
        audit.record(run_id, stage, "FAILED", 0, error_message=f"{type(exc).__name__}: {exc}")
        raise


# Bronze --------------------------------------------------------------------

def workbook_versions(rows: DataFrame) -> DataFrame:
    """A fingerprint of each workbook's decoded content, whatever the order of its rows."""
    return rows.groupBy("source_file").agg(
        F.bit_xor(F.xxhash64("sheet_index", "sheet_name", "row_index", "cells")).alias("fingerprint"))


def _versions(sheet_rows: DataFrame, manifest: DataFrame | None) -> DataFrame:
    """Each workbook with its size and time in the newest listing, or else with a hash of its content."""
    if manifest is None:
        return workbook_versions(sheet_rows).select(
            "source_file", "fingerprint", F.lit(None).cast("long").alias("size_bytes"),
            F.lit(None).cast("timestamp_ntz").alias("modified_at"))
    latest = (manifest.groupBy("source_file")
              .agg(F.max_by(F.struct("size_bytes", "modified_at"), "listed_at").alias("_m"))
              .select("source_file", "_m.size_bytes", "_m.modified_at"))
    listed = sheet_rows.select("source_file").distinct().join(latest, "source_file")
    unlisted = sheet_rows.join(latest, "source_file", "left_anti")
    return (listed.withColumn("fingerprint", F.lit(None).cast("long"))
            .unionByName(workbook_versions(unlisted), allowMissingColumns=True))


def bronze_stage(spark: SparkSession, sheet_rows: DataFrame, folders: Folders, run_id: str,
                 audit: storage.AuditLog, manifest: DataFrame | None = None) -> DataFrame:
    """Load every new or changed workbook's sheet rows into Bronze; skip unchanged ones.

    A workbook is unchanged when its size and modification time in the upload
    listing match its last load; workbooks that no listing names are compared by
    content. Every load writes into a folder of its own and counts once the log
    of loads names it, so a repeated or broken-off load never touches rows that
    are already there. A workbook's current rows are those of its latest load
    (``current_bronze``). Returns per-sheet row counts of the loaded workbooks.
    """
    stage = "bronze_ingestion"
    version = ("fingerprint", "size_bytes", "modified_at")

    def body():
        todo = _versions(sheet_rows, manifest)
        loaded = read_optional(spark, folders.bronze_loads)
        if loaded is not None:
            last = (loaded.groupBy("source_file").agg(F.max_by(F.struct(*version), "loaded_at").alias("_l"))
                    .select("source_file", F.col("_l").alias("_last")))
            todo = (todo.join(last, "source_file", "left")
                    .filter(F.col("_last").isNull() | ~F.struct(*version).eqNullSafe(F.col("_last"))).drop("_last"))
        # One row per workbook: small next to the rows it selects.
        todo = todo.checkpoint()
        chosen = sheet_rows.join(todo.select("source_file"), "source_file", "left_semi")
        summary = workbooks.sheet_summary(chosen)
        if todo.isEmpty():
            audit.record(run_id, stage, "SKIPPED", 0)
            return summary
        load_id = uuid.uuid4().hex
        load_dir = f"{folders.bronze}/load_id={load_id}"
        workbooks.bronze_rows(chosen).write.parquet(load_dir)
        written = spark.read.parquet(load_dir).filter("row_index > 0").count()
        (todo.select("source_file", *version, F.lit(run_id).alias("run_id"), F.lit(load_id).alias("load_id"),
                     F.lit(storage.utc_now().isoformat(sep=" ")).cast("timestamp_ntz").alias("loaded_at"))
         .write.mode("append").parquet(folders.bronze_loads))
        audit.record(run_id, stage, "SUCCESS", written)
        return summary

    return audited(audit, run_id, stage, body)


def current_bronze(spark: SparkSession, folders: Folders) -> DataFrame:
    """Each workbook's rows from its latest load."""
    loads = spark.read.parquet(folders.bronze_loads)
    latest = loads.groupBy("source_file").agg(F.max_by("load_id", "loaded_at").alias("load_id"))
    return spark.read.parquet(folders.bronze).join(latest, ["source_file", "load_id"], "left_semi").drop("load_id")


# Silver --------------------------------------------------------------------

def silver_stage(spark: SparkSession, raw: dict[str, DataFrame], folders: Folders, run_id: str,
                 audit: storage.AuditLog) -> DataFrame:
    """Reject rows missing the required id, drop repeats, quarantine rejects, write Silver.

    Input and rejected counts of all six entities come from one aggregate.
    """
    stage = "silver_transform"

    def body():
        stats_parts = [raw[e].agg(F.count(F.lit(1)).alias("input_rows"),
                                  F.count_if(cleaning.invalid_flag(raw[e], cleaning.REQUIRED_COLUMN[e]))
                                  .alias("rejected_rows")).select(F.lit(e).alias("entity"), "*")
                       for e in ENTITIES]
        stats_df = stats_parts[0]
        for part in stats_parts[1:]:
            stats_df = stats_df.unionByName(part)
        stats = {r["entity"]: (r["input_rows"], r["rejected_rows"]) for r in stats_df.collect()}
        for entity in ENTITIES:
            df = raw[entity]
            silver = cleaning.silver_entity(df, entity, stats[entity][0])
            storage.overwrite(silver.select(*cleaning.entity_columns(entity, silver)),
                              folders.silver(entity))
        kept_parts = [spark.read.parquet(folders.silver(e)).select(F.lit(e).alias("entity"))
                      for e in ENTITIES]
        kept_df = kept_parts[0]
        for part in kept_parts[1:]:
            kept_df = kept_df.unionByName(part)
        kept = {r["entity"]: r["count"] for r in kept_df.groupBy("entity").count().collect()}
        counts = [(e, stats[e][0], stats[e][1], kept.get(e, 0)) for e in ENTITIES]
        storage.write_run_output(cleaning.quarantine_union(raw), folders.quarantine, run_id, "invalid_records")
        required = [("silver_transform", e, "required", cleaning.REQUIRED_COLUMN[e], n)
                    for e, _, n, _ in counts if cleaning.REQUIRED_COLUMN[e] is not None and n > 0]
        if required:
            audit.record_frame(spark.createDataFrame(required, quality.VIOLATION_SCHEMA), run_id,
                               audit.violations_path)
        audit.record(run_id, stage, "SUCCESS", sum(c[1] for c in counts),
                     valid_count=sum(c[1] - c[2] for c in counts),
                     invalid_count=sum(c[2] for c in counts))
        return spark.createDataFrame(counts, "entity string, input_rows long, rejected_rows long, "
                                             "silver_rows long")

    return audited(audit, run_id, stage, body)


def workbook_silver_stage(spark: SparkSession, folders: Folders, run_id: str,
                          audit: storage.AuditLog) -> dict[str, DataFrame]:
    """Build the six Silver entities from the workbooks' current Bronze rows.

    Rows without their required id go to quarantine with their entity; of rows
    equal in all columns one stays. Lineage is the sheet row, and the time of the
    load for its arrival. The audit counts all rows delivered, repeated ones too.
    """
    stage = "silver_transform"

    def body():
        bronze = current_bronze(spark, folders)
        loads = spark.read.parquet(folders.bronze_loads).groupBy("source_file").agg(
            F.max("loaded_at").alias("loaded_at"))
        silver, rejected, delivered = {}, None, []
        for entity in ENTITIES:
            rows = (workbooks.entity_sheet_rows(bronze, entity).join(loads, "source_file")
                    .withColumn("row_number", F.col("row_index") + 1).drop("sheet_index", "row_index"))
            storage.overwrite(cleaning.dedupe(rows.filter("NOT rejected").drop("rejected")), folders.silver(entity))
            silver[entity] = spark.read.parquet(folders.silver(entity))
            bad = rows.filter("rejected").drop("rejected").withColumn("source_entity", F.lit(entity))
            rejected = bad if rejected is None else rejected.unionByName(bad, allowMissingColumns=True)
            delivered.append(rows.select("rejected"))
        refused = storage.write_run_output(rejected, folders.quarantine, run_id, "invalid_records")
        total = reduce(DataFrame.union, delivered).count()
        audit.record(run_id, stage, "SUCCESS", total, valid_count=total - refused, invalid_count=refused)
        return silver

    return audited(audit, run_id, stage, body)


def read_silver(spark: SparkSession, folders: Folders) -> dict[str, DataFrame]:
    return {e: spark.read.parquet(folders.silver(e)) for e in ENTITIES}


# Quality -------------------------------------------------------------------

def failing_rows(checked: quality.Checked) -> DataFrame:
    """A dataset's failing rows with the names of the rules they fail, computed once and stored."""
    failing = (checked.frame.filter(checked.any_failed())
               .select(*checked.data().columns, checked.failed_rules().alias(quality.FAILED_RULES)))
    return (checked.complete(failing) if checked.complete else failing).checkpoint()


def quarantine_failing(checked: quality.Checked, folders: Folders, run_id: str) -> tuple[DataFrame, int]:
    """Copy a dataset's failing rows to the run's quarantine; the rows, and how many were read back."""
    failing = failing_rows(checked)
    return failing, storage.write_run_output(failing.drop(quality.FAILED_RULES), folders.quarantine, run_id,
                                             f"{checked.dataset}_dq_failed")


def quality_stage(spark: SparkSession, silver: dict[str, DataFrame], fact_results: Callable[[], DataFrame],
                  folders: Folders, run_id: str, audit: storage.AuditLog, as_of=DEFAULT_AS_OF,
                  complete: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Check Silver, then the result fact; copy failing rows to quarantine; store verdicts.

    ``fact_results`` gives the result fact with its tests rows' lineage. It is
    called after Silver was checked, so a run builds Gold only then. It may leave
    out columns that ``complete`` adds to the failing rows. All counts come from
    each dataset's failing rows, which are found once.
    """
    stage = "data_quality"

    def body():
        report, violations, verdicts = [], [], []

        def check(c: quality.Checked, data: DataFrame) -> None:
            failed, counts = 0, {}
            if c.rules:
                failing, failed = quarantine_failing(c, folders, run_id)
                counts = {r["rule"]: r["n"] for r in failing.select(F.explode(quality.FAILED_RULES).alias("rule"))
                          .groupBy("rule").agg(F.count(F.lit(1)).alias("n")).collect()}
            for r in c.rules:
                n = counts.get(r.name, 0)
                report.append((c.dataset, r.name, "FAILED" if n > 0 else "PASSED", n))
                if n > 0:
                    violations.append(("data_quality", c.dataset, r.name, r.column_label, n))
            for r in c.skipped:
                report.append((c.dataset, r.name, "SKIPPED", None))
            verdicts.append((c.dataset, data.count(), failed, "FAILED" if failed > 0 else "PASSED"))

        for c in quality.check_silver(silver, as_of):
            check(c, silver[c.dataset])
        fact = fact_results()
        check(quality.check_fact(silver, fact, complete), fact)
        audit.record_frame(spark.createDataFrame(report, "dataset string, check_type string, "
                                                         "status string, failed_records long"),
                           run_id, audit.quality_path)
        if violations:
            audit.record_frame(spark.createDataFrame(violations, quality.VIOLATION_SCHEMA), run_id,
                               audit.violations_path)
        audit.record(run_id, stage, "SUCCESS", sum(v[2] for v in verdicts))
        return spark.createDataFrame(verdicts, "dataset string, total_records long, "
                                               "failed_records long, status string")

    return audited(audit, run_id, stage, body)


# Gold ----------------------------------------------------------------------

def gold_stage(spark: SparkSession, silver: dict[str, DataFrame] | None, folders: Folders,
               run_id: str, audit: storage.AuditLog, schema: str = "gold") -> DataFrame:
    """Publish the star schema in the catalog; its Parquet files live under the Gold folder.

    With ``silver`` the tables are written first; without it they were already
    written by an earlier step of the run. Publishing registers the written
    files as external tables, dimensions first, and the SUCCESS row is
    appended last.
    """
    stage = "gold_materialization"

    def body():
        if silver is not None:
            write_star(spark, silver, folders.root)
        for t in GOLD_TABLES:
            storage.register_table(spark, t, folders.gold(t), schema)
        counts = [(t, spark.table(f"{schema}.{t}").count()) for t in GOLD_TABLES]
        audited = sum(n for t, n in counts if t not in ("dim_test", "fact_test_results"))
        audit.record(run_id, stage, "SUCCESS", audited)
        return spark.createDataFrame(counts, "table_name string, row_count long")

    return audited(audit, run_id, stage, body)


# Whole run -----------------------------------------------------------------

def finished_stages(audit: storage.AuditLog, run_id: str) -> set[str]:
    """Stages whose latest outcome in this run was a success, or nothing left to do."""
    runs = audit.runs()
    if runs is None:
        return set()
    last = (runs.filter(F.col("run_id") == run_id).groupBy("stage")
            .agg(F.max_by("status", "created_at").alias("status")))
    return {r["stage"] for r in last.collect() if r["status"] in ("SUCCESS", "SKIPPED")}


def run_pipeline(spark: SparkSession, source_dir: str, root: str, run_id: str | None = None,
                 as_of=DEFAULT_AS_OF, start_stage: str = STAGES[0], schema: str = "gold") -> str:
    """Run the stages in order under one run id, starting at ``start_stage``.

    Stages that the run's audit shows as done are not repeated: calling this
    again with the id of a run that broke off goes on at the stage that failed.
    Returns the run id.
    """
    run_id = run_id or str(uuid.uuid4())
    folders = Folders(root)
    audit = storage.AuditLog(spark, folders.audit)
    audit.register()
    done = finished_stages(audit, run_id)
    todo = [stage for stage in STAGES[STAGES.index(start_stage):] if stage not in done]
    if "bronze_ingestion" in todo:
        manifest = read_optional(spark, table_path(source_dir, "file_manifest"))
        bronze_stage(spark, read_table(spark, source_dir, "sheet_rows"), folders, run_id, audit,
                     manifest)
    if "silver_transform" in todo:
        silver_stage(spark, read_entities(spark, source_dir, ENTITIES), folders, run_id, audit)
    silver = read_silver(spark, folders)

    def build_gold() -> DataFrame:
        write_star(spark, silver, folders.root)
        return spark.read.parquet(folders.gold("fact_tests"))

    if "data_quality" in todo:
        # Gold's files are written once, between the checks of Silver and of the fact.
        quality_stage(spark, silver, build_gold, folders, run_id, audit, as_of,
                      lambda failing: failing_results(failing, stored_dimensions(spark, folders.root)))
    if "gold_materialization" in todo:
        written = "data_quality" in todo or "data_quality" in done
        gold_stage(spark, None if written else silver, folders, run_id, audit, schema)
    return run_id


def run_audit(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """The audit rows of one run, in stage order."""
    runs = spark.read.parquet(storage.AuditLog(spark, Folders(root).audit).runs_path)
    order = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    return (runs.filter(F.col("run_id") == run_id)
            .select("stage", "status", "row_count", "error_message", order.alias("_o"), "created_at")
            .orderBy("_o", "created_at").drop("_o", "created_at"))
