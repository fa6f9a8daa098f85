"""Incremental loads: a current student table merged batch by batch, and Silver
tests appended batch by batch behind a loaded_at watermark.

State lives in Parquet under a caller-supplied root. Every merge writes a new
version folder and then a pointer row naming it, so a stop between the two
leaves the previous version current and a rerun repeats the merge safely.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeflow.operators import history
from gradeflow.operators.cleaning import data_columns, normalise_values
from gradeflow.plans import storage
from gradeflow.sources.tables import read_optional


class VersionedState:
    """Numbered versions of a state dataset and a log naming the current one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_versions"

    def current(self) -> int | None:
        log = read_optional(self.spark, self.log_path)
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def path(self, version: int, part: str) -> str:
        return f"{self.root}/v{version}/{part}"

    def read(self, part: str) -> DataFrame | None:
        v = self.current()
        return None if v is None else self.spark.read.parquet(self.path(v, part))

    def commit(self, parts: dict[str, DataFrame]) -> int:
        v = (self.current() or 0) + 1
        for name, df in parts.items():
            storage.overwrite(df, self.path(v, name))
        storage.append_rows(self.spark, [(v, storage.utc_now())],
                            "version long, committed_at timestamp_ntz", self.log_path)
        return v


def upsert_students(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Merge a roster batch into the current student table and return the new table."""
    state = VersionedState(spark, root)
    current = None
    if state.current() is not None:
        current = (state.read("winners"), state.read("names"))
    merged = history.merge_student_state(current, batch)
    state.commit({"winners": merged[0], "names": merged[1]})
    return history.student_table((state.read("winners"), state.read("names")))


def update_name_history(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Add a roster batch to the history of student names and return the history.

    The result is the same whatever the batches and their order; a batch that is
    loaded again changes nothing.
    """
    state = VersionedState(spark, root)
    arrivals = history.name_arrivals(batch)
    if state.current() is not None:
        arrivals = history.name_arrivals(state.read("arrivals").unionByName(arrivals))
    state.commit({"arrivals": arrivals})
    return history.name_versions(state.read("arrivals"))


class TestsAppender:
    """Silver tests kept by appending, batch by batch, only what is new.

    ``silver`` holds each distinct data tuple once; ``arrivals`` holds per-batch
    counts per tuple. A load writes both into folders of its own and becomes
    part of the table with one row in the log of loads, which also names the
    greatest loaded_at it read. A load that stops before that row leaves nothing
    behind that is read, and the next one reads the same rows again.
    """

    LOADS = "load_id string, loaded_until timestamp_ntz, new_tuples long"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _loads(self) -> DataFrame | None:
        return read_optional(self.spark, f"{self.root}/_loads")

    def _read(self, part: str) -> DataFrame | None:
        """The rows of finished loads."""
        loads = self._loads()
        if loads is None:
            return None
        finished = loads.select("load_id")
        return self.spark.read.parquet(f"{self.root}/{part}").join(finished, "load_id", "left_semi").drop("load_id")

    def watermark(self):
        loads = self._loads()
        return None if loads is None else loads.agg(F.max("loaded_until")).first()[0]

    def load(self, tests: DataFrame, until=None) -> int:
        """Append the rows later than the watermark (and not after ``until``); returns new tuples."""
        mark = self.watermark()
        rows = tests
        if mark is not None:
            rows = rows.filter(F.col("loaded_at") > F.lit(mark))
        if until is not None:
            rows = rows.filter(F.col("loaded_at") <= F.lit(until))
        rows = normalise_values(rows)
        top, size = rows.agg(F.max("loaded_at"), F.count(F.lit(1))).first()
        if top is None:
            return 0
        load_id = uuid.uuid4().hex
        batch = self._write(history.tests_batch_state(rows, size), "arrivals", load_id)
        keys = data_columns(rows)
        new = batch.select(*keys)
        known = self._read("silver")
        if known is not None:
            new = new.join(known, _null_safe_cond(new, known, keys), "left_anti")
        added = self._write(new, "silver", load_id).count()
        storage.append_rows(self.spark, [(load_id, top, added)], self.LOADS, f"{self.root}/_loads")
        return added

    def _write(self, df: DataFrame, part: str, load_id: str) -> DataFrame:
        path = f"{self.root}/{part}/load_id={load_id}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def table(self) -> DataFrame:
        """One row per distinct tuple with first and last arrival and its copies."""
        # Silver's rows meet their arrivals in one grouping, which needs one shuffle and no sort.
        silver, arrivals = self._read("silver"), self._read("arrivals")
        return history.combine_arrivals(silver.unionByName(arrivals, allowMissingColumns=True))


def _null_safe_cond(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond
