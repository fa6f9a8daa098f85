"""Silver cleaning: required-id split, deduplication, quarantine stacking, schema guard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.domain import (DATA_COLUMNS, ENTITIES, LEVEL_ID, LEVEL_ID_ALT, LINEAGE,
                              NEEDED_COLUMNS, REQUIRED_COLUMN)
from gradeflow.functions.columns import flag, nan_to_null
from gradeflow.operators.dealing import dealt


def data_columns(df: DataFrame) -> list[str]:
    """Every column that is not lineage: unknown workbook columns count as data."""
    return [c for c in df.columns if c not in LINEAGE]


def normalise_values(df: DataFrame) -> DataFrame:
    """NaN in a floating-point column reads as a missing value."""
    out = df
    for field in df.schema.fields:
        if field.dataType.typeName() in ("double", "float"):
            out = out.withColumn(field.name, nan_to_null(field.name))
    return out


def invalid_flag(df: DataFrame, required) -> F.Column:
    """True when a required column is null; all rows pass when one is absent."""
    required = [c for c in ([required] if isinstance(required, str) else (required or []))]
    if not required or any(c not in df.columns for c in required):
        return F.lit(False)
    return flag(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required]))


def split_valid_invalid(df: DataFrame, required) -> tuple[DataFrame, DataFrame]:
    """Rows with every required column present, and the rest. Both keep exact repeats."""
    bad = invalid_flag(df, required)
    return df.filter(~bad), df.filter(bad)


def required_split(tables: dict[str, DataFrame], entities=ENTITIES) -> DataFrame:
    """One row per input row: entity, lineage and whether it enters Silver."""
    parts = [tables[e].select(F.lit(e).alias("entity"), *LINEAGE,
                              (~invalid_flag(tables[e], REQUIRED_COLUMN[e])).alias("is_valid"))
             for e in entities]
    return reduce(DataFrame.unionByName, parts)


def dealt_by_data(df: DataFrame, keys: list[str] | None = None, rows: int = 0) -> DataFrame:
    """Rows shuffled so that equal data tuples lie together; grouping by all ``keys`` needs no other shuffle.

    They are the data columns if none are given. Grouping rewrites fractional
    values (-0.0 is 0.0), so only the other columns count. ``rows`` is the number of rows, if known.
    """
    keys = data_columns(df) if keys is None else keys
    exact = [c for c, kind in df.dtypes if c in keys and kind not in ("double", "float")]
    return dealt(df, *exact, rows=rows) if exact else df


def dedupe(df: DataFrame, copies: str | None = None, rows: int = 0) -> DataFrame:
    """Rows equal in all data columns count once, keeping the earliest arrival's lineage.

    Equality treats nulls as equal, keeps text exact and reads NaN as null.
    The earliest lineage is the least (loaded_at, source_file, sheet_name,
    row_number). Most tuples arrive once, so combining them before the shuffle
    would only sort each file's rows in memory for nothing: rows are dealt out
    first and grouped in the shuffle's partitions. With ``rows``, the number of
    rows, there are enough of them for each to fit in memory.
    """
    df = dealt_by_data(normalise_values(df), rows=rows)
    keys = data_columns(df)
    earliest = F.min(F.struct("loaded_at", "source_file", "sheet_name", "row_number")).alias("_first")
    aggs = [earliest] + ([F.count(F.lit(1)).alias(copies)] if copies else [])
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_first." + c).alias(c) for c in LINEAGE],
                      *([copies] if copies else []))


def silver_entity(df: DataFrame, entity: str, rows: int = 0) -> DataFrame:
    """Silver rows of one entity: required id present, repeats removed. ``rows``: how many ``df`` has, if known."""
    valid, _ = split_valid_invalid(df, REQUIRED_COLUMN[entity])
    return dedupe(valid, rows=rows)


def rejected_rows(tables: dict[str, DataFrame], entities=ENTITIES) -> dict[str, DataFrame]:
    return {e: split_valid_invalid(tables[e], REQUIRED_COLUMN[e])[1] for e in entities}


def quarantine_union(tables: dict[str, DataFrame],
                     entities=("students", "teachers", "schools", "grading_groups",
                               "test_details")) -> DataFrame:
    """Stack the rejected rows of all entities by column name, tagged with the entity.

    A column that two entities type differently is carried as text, so the
    union never fails at run time.
    """
    rejected = rejected_rows(tables, entities)
    types: dict[str, set[str]] = {}
    for e in entities:
        for f in rejected[e].schema.fields:
            types.setdefault(f.name, set()).add(f.dataType.simpleString())
    clash = {c for c, t in types.items() if len(t) > 1}
    data_order: list[str] = []
    for e in entities:
        for c in rejected[e].columns:
            if c not in LINEAGE and c not in data_order:
                data_order.append(c)
    parts = []
    for e in entities:
        df = rejected[e]
        for c in clash & set(df.columns):
            df = df.withColumn(c, F.col(c).cast("string"))
        parts.append(df.withColumn("source_entity", F.lit(e)))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return stacked.select(*data_order, *LINEAGE, "source_entity")


def schema_guard(tables: dict[str, DataFrame]) -> list[tuple[str, str, bool]]:
    """(entity, needed column, present) for every column a rule or join needs."""
    rows = []
    for entity, needed in NEEDED_COLUMNS.items():
        cols = set(tables[entity].columns) if entity in tables else set()
        for c in needed:
            present = c in cols or (c == LEVEL_ID and LEVEL_ID_ALT in cols)
            rows.append((entity, c, present))
    return rows


def entity_columns(entity: str, df: DataFrame) -> list[str]:
    """Known data columns first, then unknown ones, then lineage."""
    known = [c for c in DATA_COLUMNS[entity] if c in df.columns]
    extra = [c for c in df.columns if c not in known and c not in LINEAGE]
    return known + extra + [c for c in LINEAGE if c in df.columns]
