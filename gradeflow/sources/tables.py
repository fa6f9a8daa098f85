"""Parquet scans of the entity and operational tables.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder of
part files). Scans are lazy, so Catalyst pushes filters and column pruning down
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from gradeflow.domain import LEVEL_ID, LEVEL_ID_ALT


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table; a missing path raises."""
    return spark.read.parquet(table_path(root, name))


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """Scan a Parquet dataset that may be absent: None when the path does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def canonical_level_id(df: DataFrame) -> DataFrame:
    """Accept either spelling of the grading level id and keep the workbook's."""
    if LEVEL_ID not in df.columns and LEVEL_ID_ALT in df.columns:
        return df.withColumnRenamed(LEVEL_ID_ALT, LEVEL_ID)
    return df


def read_entity(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Scan a raw entity table with the level id spelled as the workbook spells it."""
    return canonical_level_id(read_table(spark, root, entity))


def read_entities(spark: SparkSession, root: str, entities) -> dict[str, DataFrame]:
    return {e: read_entity(spark, root, e) for e in entities}
