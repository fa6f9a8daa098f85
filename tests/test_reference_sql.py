"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from gradeflow.plans import jobs, reference_sql
from tests.conftest import as_bag

TABLES = ("tests", "students", "teachers", "schools", "grading_groups", "test_details",
          "sheet_rows", "run_log", "file_manifest")

QUERIES = sorted(n.lower() for n in dir(reference_sql)
                 if n.isupper() and not n.endswith("_CTES") and hasattr(jobs, n.lower()))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_reference_sql(spark, folder, name):
    result = getattr(jobs, name)(spark, folder)
    relation = duck(folder).sql(getattr(reference_sql, name.upper()))
    assert list(result.columns) == list(relation.columns)
    assert as_bag(result.collect()) == as_bag(relation.fetchall())
