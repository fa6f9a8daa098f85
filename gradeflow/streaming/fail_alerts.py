"""Alerts for students who fail three times in a row, raised while results arrive.

Each student's run of fails is kept as the stream's own state, with marks of the
results already counted, so a result that is sent again changes nothing. State and
alerts are committed together with each micro-batch: a stream that stops goes on
where it was and neither loses nor repeats an alert. Students are followed in groups,
because handing rows and state over to Python takes far longer than following a student.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gradeflow.domain import PASS_MARK
from gradeflow.operators.cleaning import data_columns
from gradeflow.streaming.tests_stream import read_tests_stream

FAILS = 3
ARRIVAL = ["loaded_at", "source_file", "sheet_name", "row_number"]
ALERT = "student_id string, alert_no long, first_failed_at string, alerted_at string, avg_score double"
# Per student: results counted so far, alerts raised, length of the run of fails, and time and score of its first ones.
STATE = ("students map<string, struct<counted: array<long>, alerts: long, run: long, times: array<string>, "
         "scores: array<double>>>")
# A stream's state is kept by group, so this number must not follow from how many students there are.
GROUPS = 1 << 14


class StudentState:
    """One student's part of a group's state."""

    def __init__(self, value: tuple | None):
        self.get = value

    @property
    def exists(self) -> bool:
        return self.get is not None

    def update(self, value: tuple) -> None:
        self.get = value


def follow_student(key: tuple[str], batches: Iterable[Mapping[str, Sequence]],
                   state: GroupState | StudentState) -> Iterator[tuple]:
    """Go on with a student's run of fails over newly arrived results, given as columns; the alerts raised."""
    counted, alerts, run, times, scores = state.get if state.exists else ([], 0, 0, [], [])
    counted, times, scores, raised = set(counted), list(times), list(scores), []
    # Students have few results each: plain tuples take less time than a data frame's own sorting.
    rows = [row for batch in batches for row in zip(*[batch[c] for c in [*ARRIVAL, "mark", "score"]], strict=True)]
    for loaded_at, *_, mark, score in sorted(rows, key=lambda row: row[:len(ARRIVAL)]):
        if mark in counted:
            continue
        counted.add(mark)
        if score >= PASS_MARK:
            run, times, scores = 0, [], []
            continue
        run += 1
        if run <= FAILS:
            times.append(loaded_at)
            scores.append(score)
        if run == FAILS:
            alerts += 1
            raised.append((*key, alerts, times[0], times[-1], sum(scores) / FAILS))
    state.update((sorted(counted), alerts, run, times, scores))
    yield from raised


def follow_group(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Go on with every student of a group who has newly arrived results."""
    students = dict(state.get[0]) if state.exists else {}
    rows = pd.concat(list(batches)).sort_values("student_id")
    columns = {c: rows[c].tolist() for c in [*ARRIVAL, "mark", "score"]}
    raised, start = [], 0
    for student, same in groupby(rows["student_id"].tolist()):
        end = start + sum(1 for _ in same)
        known = StudentState(students.get(student))
        raised += follow_student((student,), [{c: values[start:end] for c, values in columns.items()}], known)
        students[student], start = known.get, end
    state.update((students,))
    if raised:
        yield pd.DataFrame(raised, columns=[field.split()[0] for field in ALERT.split(", ")])


def raise_fail_alerts(spark: SparkSession, source_dir: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Follow the tests table as a stream until it has caught up, appending alerts to ``<root>/alerts``.

    Results without a student or a score do not count. Later files hold later
    arrivals; within a micro-batch rows may come in any order.
    """
    stream = read_tests_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger)
    score = F.col("standard_score")
    rows = (stream.filter(F.col("student_id").isNotNull() & score.isNotNull() & ~F.isnan(score))
            .select(F.pmod(F.xxhash64("student_id"), F.lit(GROUPS)).alias("students"), "student_id", score.alias("score"),
                    F.xxhash64(F.to_json(F.struct(*data_columns(stream)))).alias("mark"),
                    F.col("loaded_at").cast("string").alias("loaded_at"), *ARRIVAL[1:]))
    alerts = rows.groupBy("students").applyInPandasWithState(
        follow_group, ALERT, STATE, "append", GroupStateTimeout.NoTimeout)
    (alerts.writeStream.format("parquet").option("path", f"{root}/alerts").option("checkpointLocation", f"{root}/_checkpoint")
     .outputMode("append").trigger(availableNow=True).start().awaitTermination())


def raised_alerts(spark: SparkSession, root: str) -> DataFrame:
    alerts = spark.read.schema(ALERT).parquet(f"{root}/alerts")
    return alerts.select("student_id", "alert_no", *[F.col(c).cast("timestamp_ntz").alias(c)
                                                     for c in ("first_failed_at", "alerted_at")], "avg_score")
