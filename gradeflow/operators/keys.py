"""Dense surrogate keys 1..N that do not depend on partitioning.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` leaves gaps and changes with partitioning.
Instead each row is placed in one of a fixed number of hash buckets computed
from its own values; rows are numbered inside their bucket by a total order on
their values, and each bucket is shifted by the row count of the buckets before
it. The bucket table has at most ``buckets`` rows whatever the data size, so
it is safe to broadcast. Keys depend only on the row values, never on the
partition layout, the session's shuffle settings or the order of arrival.
Large tables that are stored anyway can be numbered by their place in the files
instead, which needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fixed, not derived from session settings, so keys stay the same across runs.
DEFAULT_BUCKETS = 1 << 16


def with_dense_key(df: DataFrame, key: str, order_cols=None,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Append ``key`` numbering the rows 1..N in (bucket, values) order.

    ``order_cols`` must tell rows apart (all columns by default); rows equal in
    all of them are interchangeable, so which of them gets which key does not
    change the result.
    """
    cols = list(order_cols or df.columns)
    values = [F.col(c) for c in cols]
    # The input is read twice: once for the counts, which are summed before they
    # are shuffled, and once for the numbering. Store it first if it is costly.
    tagged = df.withColumn("_kb", F.pmod(F.xxhash64(*values), F.lit(buckets)))
    counts = tagged.groupBy("_kb").agg(F.count(F.lit(1)).alias("_kn"))
    # At most `buckets` rows: a single-task running sum is cheap and bounded.
    before = Window.orderBy("_kb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_kb", F.coalesce(F.sum("_kn").over(before), F.lit(0)).alias("_ko"))
    # Within a bucket, a second hash sorts fast on the prefix; values break ties.
    within = Window.partitionBy("_kb").orderBy(
        F.hash(*values), *[F.col(c).asc_nulls_first() for c in cols])
    numbered = tagged.withColumn("_kr", F.row_number().over(within))
    return (numbered.join(F.broadcast(offsets), "_kb")
            .withColumn(key, (F.col("_ko") + F.col("_kr")).cast("long"))
            .drop("_kb", "_ko", "_kr"))


def with_stored_place(stored: DataFrame, key: str) -> DataFrame:
    """Append ``key`` numbering the rows of stored Parquet files 1..N, file by file in their order.

    No row is shuffled. Keys depend on how the rows were stored: they stay the same
    as long as the files do, and another copy of the rows may have others.
    """
    placed = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    # One row per file: a single-task running sum is cheap.
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
               .select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (placed.join(F.broadcast(offsets), "_file")
            .withColumn(key, F.col("_before") + F.col("_place") + 1).drop("_file", "_place", "_before"))
