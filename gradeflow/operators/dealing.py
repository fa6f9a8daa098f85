"""Shuffles whose tasks stay small however large the table is.

A session's number of shuffle partitions suits tables of one size. Where a task
must sort or group all rows that it gets, larger tables need more tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task gets at most, if keys are even: some hundred MB in memory.
TASK_ROWS = 500_000


def needs_more_tasks(df: DataFrame, rows: int) -> bool:
    """Whether ``rows`` rows are too many for the session's number of shuffle partitions."""
    return rows > TASK_ROWS * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def dealt(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """``df`` shuffled so that rows with equal ``keys`` lie together.

    ``rows`` is how many there are. The session's number of partitions is used
    unless that would give a task more than ``TASK_ROWS``.
    """
    if needs_more_tasks(df, rows):
        return df.repartition(-(-rows // TASK_ROWS), *keys)
    return df.repartition(*keys)
