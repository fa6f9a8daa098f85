"""Sinks: Parquet datasets, completion markers, per-run quarantine, catalog tables, audit log.

All paths come from the caller. A job that needs scratch space takes a fresh
folder under the session's ``spark.checkpoint.dir``, the shared folder the
cluster names for lineage cuts, never a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.sources.tables import read_optional

AUDIT_RUNS_SCHEMA = ("run_id string, stage string, status string, record_count long, row_count long, "
                     "valid_count long, invalid_count long, error_message string, "
                     "created_at timestamp_ntz")
AUDIT_QUALITY_SCHEMA = ("run_id string, dataset string, check_type string, status string, "
                        "failed_records long, created_at timestamp_ntz")
AUDIT_VIOLATIONS_SCHEMA = ("run_id string, stage string, entity string, rule_type string, "
                           "column_name string, violation_count long, created_at timestamp_ntz")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one job's outputs under the shared folder."""
    return f"{shared_dir(spark)}/gradeflow/{purpose}-{uuid.uuid4().hex}"


def path_segment(text: str) -> str:
    """Escape any text (a run id) into one safe, reversible path segment."""
    return re.sub(r"[^A-Za-z0-9.-]", lambda m: "_%02x" % ord(m.group(0)) if ord(m.group(0)) < 256
                  else "_u%04x" % ord(m.group(0)), text)


def utc_now() -> _dt.datetime:
    """Audit time: UTC, taken once on the driver, stored without a zone."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def marker_path(path: str) -> str:
    return path.rstrip("/") + ".complete"


def is_complete(spark: SparkSession, path: str) -> bool:
    """A target is complete only when its marker, written after the data, exists."""
    return read_optional(spark, marker_path(path)) is not None


def mark_complete(spark: SparkSession, path: str, rows: int | None = None) -> None:
    """Write the completion marker of ``path``; call it after the data is written."""
    spark.createDataFrame([(rows, utc_now())], "rows long, written_at timestamp_ntz") \
        .coalesce(1).write.mode("overwrite").parquet(marker_path(path))


def write_complete(df: DataFrame, path: str) -> int:
    """Write the data, then the marker with the row count read back from the data."""
    spark = df.sparkSession
    overwrite(df, path)
    rows = spark.read.parquet(path).count()
    mark_complete(spark, path, rows)
    return rows


def write_if_absent(df: DataFrame, path: str) -> str:
    """Write unless the target is already complete; a half-written target is rewritten."""
    if is_complete(df.sparkSession, path):
        return "skipped"
    write_complete(df, path)
    return "written"


def run_dir(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/run_id={path_segment(run_id)}"


def write_run_output(df: DataFrame, root: str, run_id: str, name: str) -> int:
    """Write one quarantine output of a run; returns its rows as read back.

    Outputs with no rows are not written, but an earlier output of the same run
    is overwritten with the empty result so that a rerun never leaves stale rows.
    """
    spark = df.sparkSession
    path = f"{run_dir(root, run_id)}/{name}"
    if df.isEmpty():
        if read_optional(spark, path) is not None:
            overwrite(df, path)
        return 0
    overwrite(df, path)
    return spark.read.parquet(path).count()


def append_rows(spark: SparkSession, rows: list[tuple], schema: str, path: str) -> None:
    append_report(spark.createDataFrame(rows, schema), path)


def append_report(df: DataFrame, path: str) -> None:
    """Append a report of a few rows as one file; tables that grow are written in parallel instead."""
    df.coalesce(1).write.mode("append").parquet(path)


class AuditLog:
    """Append-only audit tables under one root: runs, data quality and violations."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def runs_path(self) -> str:
        return f"{self.root}/audit_pipeline_runs"

    @property
    def quality_path(self) -> str:
        return f"{self.root}/audit_data_quality"

    @property
    def violations_path(self) -> str:
        return f"{self.root}/audit_dq_violations"

    def record(self, run_id: str, stage: str, status: str, row_count: int = 0,
               error_message: str | None = None, valid_count: int | None = None,
               invalid_count: int | None = None) -> None:
        append_rows(self.spark, [(run_id, stage, status, None, int(row_count), valid_count,
                                  invalid_count, error_message, utc_now())],
                    AUDIT_RUNS_SCHEMA, self.runs_path)

    def record_frame(self, df: DataFrame, run_id: str, path: str) -> None:
        """Append a small report with the run id and one audit time."""
        stamped = df.select(F.lit(run_id).alias("run_id"), "*",
                            F.lit(utc_now().isoformat(sep=" ")).cast("timestamp_ntz").alias("created_at"))
        append_report(stamped, path)

    def runs(self) -> DataFrame | None:
        return read_optional(self.spark, self.runs_path)

    def register(self, schema: str = "audit") -> None:
        """Create the three typed audit tables in the catalog if absent, over this log's folders.

        Appends go to the same folders, so the tables show every row. A table that
        already exists keeps its columns and shows this log from now on.
        """
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        for name, cols, path in (("audit_pipeline_runs", AUDIT_RUNS_SCHEMA, self.runs_path),
                                 ("audit_data_quality", AUDIT_QUALITY_SCHEMA, self.quality_path),
                                 ("audit_dq_violations", AUDIT_VIOLATIONS_SCHEMA, self.violations_path)):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{name} ({cols}) USING parquet "
                           f"LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {schema}.{name} SET LOCATION '{path}'")


def publish_table(df: DataFrame, name: str, path: str, schema: str = "gold") -> None:
    """Replace a catalog table's data and definition; its Parquet files live at ``path``.

    Tables are external, so replacing a definition never deletes files that
    another version of the table still points to.
    """
    df.sparkSession.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    (df.write.mode("overwrite").format("parquet").option("path", path)
     .saveAsTable(f"{schema}.{name}"))


def register_table(spark: SparkSession, name: str, path: str, schema: str = "gold") -> None:
    """Point catalog table ``schema.name`` at Parquet files already written at ``path``.

    The old definition is dropped first; tables are external, so dropping one
    never deletes files.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(f"DROP TABLE IF EXISTS {schema}.{name}")
    spark.catalog.createTable(f"{schema}.{name}", path=path, source="parquet")


def publish(tables: dict[str, DataFrame], root: str, schema: str = "gold") -> None:
    """Publish several tables, each under ``<root>/<name>``."""
    for name, df in tables.items():
        publish_table(df, name, f"{root.rstrip('/')}/{name}", schema)
