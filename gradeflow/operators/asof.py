"""As-of join: each row with the version of another table's row that was valid at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.operators.dealing import dealt

# Rows of one key that a task sorts; a key with more of them is spread over several.
SLOT_ROWS = 1_000_000


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, at: str, valid_from: str,
               slot_rows: int = SLOT_ROWS) -> DataFrame:
    """Every row of ``rows`` with the columns of the last version of its ``key`` that began before ``at``.

    A version whose ``valid_from`` is null was valid from the beginning. One that
    begins exactly at ``at`` is not valid yet. Versions' columns are null for rows
    that have no such version, no key or no time. No row is lost or repeated, and
    the columns of ``versions`` other than the key and ``valid_from`` must not occur
    in ``rows``.

    Both tables are brought together by key and merged in order of time, in one
    sort; no row meets more than the version before it. Keys with very many rows
    are cut into slots, each with its own copy of the key's versions.
    """
    added = [c for c in versions.columns if c not in (key, valid_from)]
    clash = set(added) & set(rows.columns)
    if clash:
        raise ValueError(f"both tables have columns {sorted(clash)}")
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    # At most one row per slot_rows rows of the table.
    hot = (rows.filter(known).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > slot_rows)
           .select(key, F.ceil(F.col("_n") / slot_rows).cast("int").alias("_slots")))
    slots = F.coalesce("_slots", F.lit(1))
    left = (rows.filter(known).join(F.broadcast(hot), key, "left")
            .select(key, F.pmod(F.xxhash64(*rows.columns), slots).cast("int").alias("_slot"), F.col(at).alias("_time"),
                    F.struct(*rows.columns).alias("_row")))
    right = (versions.join(F.broadcast(hot), key, "left")
             .select(key, F.explode(F.sequence(F.lit(0), slots - 1)).alias("_slot"), F.col(valid_from).alias("_time"),
                     F.struct(*added).alias("_version")))
    merged = dealt(left.unionByName(right, allowMissingColumns=True), key, "_slot", rows=rows.count())
    # At equal times rows come before versions, but after those without a beginning.
    in_time = Window.partitionBy(key, "_slot").orderBy(F.col("_time").asc_nulls_first(), F.col("_row").isNull(), "_version")
    joined = (merged.withColumn("_valid", F.last("_version", ignorenulls=True).over(in_time))
              .filter(F.col("_row").isNotNull())
              .select("_row.*", *[F.col("_valid")[c].alias(c) for c in added]))
    return joined.unionByName(rows.filter(~known), allowMissingColumns=True)


def results_with_past_names(fact: DataFrame, name_versions: DataFrame) -> DataFrame:
    """Each result with the student's name as it was when the exam day ended.

    ``name_versions`` is the history of names. For exams before a student's first
    version, that one counts: it is the earliest name known.
    """
    results = fact.select("student_id", "test_id", "exam_date", "score",
                          F.to_timestamp_ntz(F.date_add("exam_date", 1)).alias("day_end"))
    names = name_versions.select("student_id", "version", "student_name",
                                 F.when(F.col("version") > 1, F.col("valid_from")).alias("valid_from"))
    return as_of_join(results, names, "student_id", "day_end", "valid_from").drop("day_end")
