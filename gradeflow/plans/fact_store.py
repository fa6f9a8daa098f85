"""The result fact stored by exam month and brought up to date load by load.

A load may hold new tests, test details and grading bands, in any order. New tests
add rows; new details or bands change rows of tests that arrived long ago. Both
are worked out as differences, so a load joins only the tests it concerns and
writes only to the months whose rows it changes. A load of new tests adds files to
them; one that changes known rows rewrites its months whole:

``<root>/loads/<load>/fact/exam_month=...``   the rows it added to the month, or all of the month's
``<root>/loads/<load>/tests/exam_month=...``  the distinct tests behind them
``<root>/loads/<load>/test_details``,
``<root>/loads/<load>/grading_groups``         all of these so far, if the load changed them
``<root>/_loads``                             one row per finished load

A load counts once its row is written. One that breaks off leaves nothing that is
read, and can be repeated; a finished load that is repeated changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradeflow.domain import LEVEL_ID
from gradeflow.functions.columns import parse_day_first
from gradeflow.operators.cleaning import data_columns, dealt_by_data, normalise_values, silver_entity
from gradeflow.operators.star import RESULT_COLUMNS as STORED_COLUMNS
from gradeflow.operators.star import result_rows
from gradeflow.plans import stages, storage
from gradeflow.sources.tables import read_optional

MONTH = "exam_month"
STAGE = "fact_refresh"
LOADS = ("load_id string, finished_at timestamp_ntz, dimensions_in string, rewritten boolean, "
         "months array<struct<exam_month: date, added_rows: long, removed_rows: long, rows_after: long>>")
# The small entities that fact rows depend on, and what they are joined by.
KEYS = {"test_details": "assessment_type", "grading_groups": LEVEL_ID}
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


class Dimension(NamedTuple):
    """A small entity's Silver rows before and after a load."""

    old: DataFrame | None
    new: DataFrame


class MonthChange(NamedTuple):
    exam_month: dt.date | None
    added_rows: int
    removed_rows: int
    rows_after: int


def fact_rows(tests: DataFrame, details: DataFrame, bands: DataFrame) -> DataFrame:
    """The stored fact's rows of some Silver tests: one per matching detail and band, at least one."""
    return result_rows(tests, details, bands).select(MONTH, *STORED_COLUMNS)


def same_row(left: DataFrame, right: DataFrame, columns: Iterable[str]) -> Column:
    """Rows are equal in these columns, nulls included."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def new_rows(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    return rows if known is None else rows.join(known, same_row(rows, known, rows.columns), "left_anti")


def new_tests(tests: DataFrame, known: DataFrame | None) -> DataFrame:
    """Distinct rows that are not known yet, found with one shuffle of both tables."""
    both = tests.withColumn("_known", F.lit(False))
    if known is not None:
        both = both.unionByName(known.withColumn("_known", F.lit(True)))
    return (dealt_by_data(both, tests.columns).groupBy(*tests.columns).agg(F.max("_known").alias("_known"))
            .filter("NOT _known").drop("_known"))


class FactStore:
    """One stored fact; ``load`` merges a batch of raw entity rows, ``read`` gives the current rows.

    Only one object may load at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._loads: list | None = None

    # Reading -----------------------------------------------------------------

    def _finished(self) -> list:
        """All finished loads in order; few and small rows."""
        if self._loads is None:
            stored = read_optional(self.spark, f"{self.root}/_loads")
            self._loads = [] if stored is None else stored.orderBy("finished_at").collect()
        return self._loads

    def _month_folders(self, part: str, months: Iterable[dt.date | None] | None = None) -> list[str]:
        """The months' folders: of the last load that rewrote each, and of those that added to it since."""
        current: dict[dt.date | None, list[str]] = {}
        for load in self._finished():
            for m in (m[MONTH] for m in load["months"]):
                earlier = [] if load["rewritten"] else current.get(m, [])
                current[m] = [*earlier, f"{self.root}/loads/{load['load_id']}/{part}/{MONTH}={m or NO_MONTH}"]
        wanted = current if months is None else [m for m in set(months) if m in current]
        return [folder for m in wanted for folder in current[m]]

    def _read_months(self, part: str, months: Iterable[dt.date | None] | None = None,
                     schema: StructType | None = None) -> DataFrame | None:
        folders = self._month_folders(part, months)
        if not folders:
            return None
        day = F.regexp_extract(F.col("_metadata.file_path"), rf"{MONTH}=(\d+-\d+-\d+)", 1)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*folders).withColumn(MONTH, day.try_cast("date"))

    def read(self, months: Iterable[dt.date | None] | None = None) -> DataFrame | None:
        """The fact as of the latest load, or only some months' rows; other months' files are not opened.

        None before the first load, or when none of the months has rows.
        """
        self._loads = None
        rows = self._read_months("fact", months)
        return None if rows is None else rows.select(*STORED_COLUMNS, MONTH)

    # Loading -----------------------------------------------------------------

    def _dimensions(self, batch: dict[str, DataFrame]) -> tuple[dict[str, Dimension], dict[str, list[str]]]:
        """Details and bands before and after a batch, and the keys for which it has new rows.

        Both tables are small, and so is the number of their keys.
        """
        finished, tables, new_keys = self._finished(), {}, []
        for entity, key in KEYS.items():
            old = self.spark.read.parquet(f"{self.root}/loads/{finished[-1]['dimensions_in']}/{entity}") if finished else None
            if entity not in batch:
                tables[entity] = Dimension(old, old)
                continue
            silver = silver_entity(batch[entity], entity)
            new = new_rows(silver.select(*data_columns(silver)), old)
            tables[entity] = Dimension(old, new if old is None else old.unionByName(new))
            new_keys.append(new.select(F.lit(entity).alias("entity"), F.col(key).alias("key")).distinct())
        changed = {entity: [] for entity in KEYS}
        for row in reduce(DataFrame.union, new_keys).collect() if new_keys else []:
            changed[row["entity"]].append(row["key"])
        return tables, changed

    def load(self, batch: dict[str, DataFrame]) -> list[MonthChange]:
        """Merge raw rows of ``tests``, ``test_details`` and ``grading_groups``; the exam months that changed.

        A changed row counts as removed and added. After the first load, details
        and bands may be absent.
        """
        load_id = uuid.uuid4().hex
        folder = f"{self.root}/loads/{load_id}"
        dimensions, changed = self._dimensions(batch)
        kept_in = load_id if any(changed.values()) or not self._finished() else self._finished()[-1]["dimensions_in"]
        if kept_in == load_id:
            for entity, table in dimensions.items():
                storage.append_report(table.new, f"{folder}/{entity}")
        now = [self.spark.read.parquet(f"{self.root}/loads/{kept_in}/{entity}") for entity in KEYS]

        month = F.trunc(parse_day_first("assessment_date"), "month").alias(MONTH)
        tests = normalise_values(batch["tests"].select(*data_columns(batch["tests"])))
        stored_as, tests = tests.schema, tests.select("*", month)
        months = {r[0] for r in tests.select(MONTH).distinct().collect()}
        new = new_tests(tests, self._read_months("tests", months, stored_as))
        known = self._read_months("tests", schema=stored_as) if any(changed.values()) else None
        if known is None:
            changes = self._add(new, now, folder)
        else:
            concerned = known.filter(reduce(Column.__or__, [F.col(key).isin(changed[e]) for e, key in KEYS.items()]))
            before = [dimensions[entity].old for entity in KEYS]
            changes = self._rewrite(new.checkpoint(), concerned, before, now, folder)
        rows_before = {m[MONTH]: m["rows_after"] for load in self._finished() for m in load["months"]}
        rows = [MonthChange(r[MONTH], r["added"], r["removed"], rows_before.get(r[MONTH], 0) + r["added"] - r["removed"])
                for r in changes]
        storage.append_rows(self.spark, [(load_id, storage.utc_now(), kept_in, known is not None, rows)], LOADS, f"{self.root}/_loads")
        self._loads.append({"load_id": load_id, "dimensions_in": kept_in, "rewritten": known is not None,
                            "months": [r._asdict() for r in rows]})
        return [r for r in rows if r.added_rows or r.removed_rows]

    def _add(self, new: DataFrame, now: list[DataFrame], folder: str) -> list:
        """Store new tests and their fact rows beside the months' known ones; rows added per month."""
        self._write_months(new, f"{folder}/tests")
        rows = fact_rows(self.spark.read.schema(new.schema).parquet(f"{folder}/tests"), *now)
        # Each file of tests holds one month, so the rows lie by month already.
        rows.write.partitionBy(MONTH).parquet(f"{folder}/fact")
        return (self.spark.read.schema(rows.schema).parquet(f"{folder}/fact").groupBy(MONTH)
                .agg(F.count(F.lit(1)).alias("added"), F.lit(0).alias("removed")).collect())

    def _rewrite(self, new: DataFrame, concerned: DataFrame, before: list[DataFrame], now: list[DataFrame],
                 folder: str) -> list:
        """Write the months anew whose rows change with new tests, or as known tests' details or bands do."""
        difference = fact_rows(new, *now).withColumns({"_change": F.lit(1), "_new": F.lit(True)})
        for change, rows in ((1, fact_rows(concerned, *now)), (-1, fact_rows(concerned, *before))):
            difference = difference.unionByName(rows.withColumns({"_change": F.lit(change), "_new": F.lit(False)}))
        changes = (difference.groupBy(MONTH, *STORED_COLUMNS).agg(F.sum("_change").alias("n"), F.max("_new").alias("new"))
                   .groupBy(MONTH).agg(F.sum(F.greatest("n", F.lit(0))).alias("added"),
                                       F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("removed"), F.max("new").alias("new"))
                   .filter("added > 0 OR removed > 0 OR new").collect())
        if changes:
            stored_as = new.drop(MONTH).schema
            known = self._read_months("tests", [r[MONTH] for r in changes], stored_as)
            self._write_months(new if known is None else known.unionByName(new), f"{folder}/tests")
            written = self.spark.read.schema(new.schema).parquet(f"{folder}/tests")
            self._write_months(fact_rows(written, *now), f"{folder}/fact")
        return changes

    @staticmethod
    def _write_months(rows: DataFrame, path: str) -> None:
        """Write rows by exam month; a month is one file unless it is large."""
        rows.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)


def load_quarters(store: FactStore, tables: dict[str, DataFrame], run_id: str, audit: storage.AuditLog) -> DataFrame:
    """Load the tables quarter by quarter, as their rows arrived; what each load changed, by exam month."""
    rows = []
    for start, batch in loads_by_quarter(tables):
        changes = stages.audited(audit, run_id, STAGE, lambda: store.load(batch))
        audit.record(run_id, STAGE, "SUCCESS", sum(c.added_rows for c in changes))
        rows += [(start, *change) for change in changes]
    return store.spark.createDataFrame(
        rows, "load_start date, exam_month date, added_rows long, removed_rows long, rows_after long")


def loads_by_quarter(tables: dict[str, DataFrame]) -> list[tuple[dt.date, dict[str, DataFrame]]]:
    """The tables' rows by the calendar quarter in which they arrived, in order of time."""
    quarter = F.date_trunc("quarter", "loaded_at").cast("date")
    starts = sorted(r["q"] for r in reduce(DataFrame.union, [df.select(quarter.alias("q")) for df in tables.values()])
                    .distinct().collect())

    def arrived(df: DataFrame, start: dt.date) -> DataFrame:
        """A range of times, unlike a quarter, lets files skip the rows of other loads."""
        kind = df.schema["loaded_at"].dataType
        first, after = F.lit(start).cast(kind), F.add_months(F.lit(start), 3).cast(kind)
        return df.filter((F.col("loaded_at") >= first) & (F.col("loaded_at") < after))

    return [(start, {e: arrived(df, start) for e, df in tables.items()}) for start in starts]
