"""Workbook sheets as decoded cell rows.

Input rows are ``(source_file, sheet_name, sheet_index, row_index, cells)``
with ``row_index`` 0 the header row, the layout a workbook decoder produces.
A sheet is never split across tasks by these operators except through joins
on (source_file, sheet_index); the per-sheet facts (header, last non-blank
row, routing) are one row per sheet and are computed by aggregation, so no
sheet is ever collected whole into a task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.domain import (DATA_COLUMNS, LEVEL_ID, LEVEL_ID_ALT, NULL_MARKERS, REQUIRED_COLUMN,
                              SHEET_ALIASES)
from gradeflow.functions.columns import cell_value, clean_header, light_header, number, strip

SHEET = ["source_file", "sheet_index"]

# Columns read as numbers; all others are text.
NUMERIC_COLUMNS = ("standard_score", "score_min", "score_max")


def is_blank_row(cells: str = "cells") -> F.Column:
    """True when every cell is null or a null marker (an empty row too)."""
    markers = F.array(*[F.lit(m) for m in NULL_MARKERS])
    return F.forall(F.coalesce(F.col(cells), F.array()),
                    lambda c: c.isNull() | F.array_contains(markers, c))


def sheet_facts(rows: DataFrame) -> DataFrame:
    """One row per sheet: its name as typed, header cells, data row counts and
    the last non-blank data row (trailing blank rows lie after it)."""
    data = F.col("row_index") > 0
    return rows.groupBy(*SHEET).agg(
        F.first("sheet_name").alias("sheet_name"),
        F.first(F.when(F.col("row_index") == 0, F.col("cells")), ignorenulls=True).alias("header"),
        F.count_if(data).alias("all_data_rows"),
        F.max(F.when(data & ~is_blank_row(), F.col("row_index"))).alias("last_row"))


def data_rows(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Data rows up to each sheet's last non-blank row, with the sheet's header."""
    return (rows.filter(F.col("row_index") > 0).drop("sheet_name")
            .join(facts.select(*SHEET, "sheet_name", "header", "last_row"), SHEET)
            .filter(F.col("row_index") <= F.col("last_row")))


def _cells_by_header(rows: DataFrame) -> DataFrame:
    """One row per data row and header position, the cell read as its value."""
    return (rows.select("*", F.posexplode(F.coalesce("header", F.array())).alias("position", "header_cell"))
            .withColumn("value", cell_value(F.try_element_at("cells", F.col("position") + 1))))


def all_sheet_cells(rows: DataFrame) -> DataFrame:
    """Every sheet of every workbook as (workbook, sheet, row, position) cells."""
    cells = _cells_by_header(data_rows(rows, sheet_facts(rows)))
    return cells.select("source_file", "sheet_index", "sheet_name", "row_index",
                        F.col("position").cast("int").alias("position"),
                        F.col("header_cell").alias("header"), "value")


def first_sheet_cells(rows: DataFrame) -> DataFrame:
    """The first sheet of each workbook with light header cleanup."""
    first = rows.filter(F.col("sheet_index") == 0)
    cells = _cells_by_header(data_rows(first, sheet_facts(first)))
    return cells.select("source_file", "row_index", F.col("position").cast("int").alias("position"),
                        light_header("header_cell", "position").alias("column_name"), "value")


def header_names(rows: DataFrame) -> DataFrame:
    """Standard column names of every sheet header, flagging names that collide."""
    headers = rows.filter(F.col("row_index") == 0).select(
        *SHEET, F.posexplode(F.coalesce("cells", F.array())).alias("position", "raw_header"))
    blank = F.col("raw_header").isNull() | (strip("raw_header") == "")
    named = headers.withColumn(
        "_text", F.when(blank, F.concat(F.lit("Unnamed: "), F.col("position").cast("string")))
        .otherwise(F.col("raw_header")))
    occurrence = F.row_number().over(Window.partitionBy(*SHEET, "_text").orderBy("position")) - 1
    suffixed = named.withColumn(
        "_text", F.when(occurrence > 0, F.concat("_text", F.lit("."), occurrence.cast("string")))
        .otherwise(F.col("_text")))
    out = suffixed.withColumn("column_name", clean_header("_text"))
    collides = F.count(F.lit(1)).over(Window.partitionBy(*SHEET, "column_name")) > 1
    return out.select(*SHEET, F.col("position").cast("int").alias("position"), "raw_header",
                      "column_name", collides.alias("collides"))


def sheet_entity(name: str | F.Column = "sheet_name") -> F.Column:
    """The entity a sheet name stands for, or null for an unrelated sheet."""
    aliases = F.create_map(*[F.lit(x) for kv in SHEET_ALIASES.items() for x in kv])
    return F.try_element_at(aliases, F.lower(strip(name)))


def route_sheets(rows: DataFrame) -> DataFrame:
    """Map each sheet to its entity; of two sheets of one entity the later one is used."""
    sheets = rows.groupBy(*SHEET).agg(F.first("sheet_name").alias("sheet_name"),
                                      F.count_if(F.col("row_index") > 0).alias("data_rows"))
    routed = sheets.withColumn("entity", sheet_entity())
    last = F.max("sheet_index").over(Window.partitionBy("source_file", "entity"))
    used = F.col("entity").isNotNull() & (F.col("sheet_index") == last)
    return routed.select("source_file", "sheet_index", "sheet_name", "entity", "data_rows",
                         used.alias("used"))


def entity_sheet_rows(rows: DataFrame, entity: str) -> DataFrame:
    """Typed rows of one entity from the sheets routed to it.

    Columns are matched by cleaned header name, the leftmost of several; either
    spelling of the level id will do. An absent column is null, other sheet
    columns are ignored. Scores and bounds are read as decimal numbers.
    ``rejected`` marks rows without the entity's required id, unless the whole
    sheet lacks that column.
    """
    used = route_sheets(rows).filter((F.col("entity") == entity) & F.col("used")).select(*SHEET)
    sheet_rows = rows.join(used, SHEET, "left_semi")
    place = {c: "_p_" + c for c in DATA_COLUMNS[entity]}
    spellings = {c: (LEVEL_ID, LEVEL_ID_ALT) if c == LEVEL_ID else (c,) for c in place}
    positions = header_names(sheet_rows).groupBy(*SHEET).agg(*[
        F.min(F.when(F.col("column_name").isin(*spellings[c]), F.col("position"))).alias(p)
        for c, p in place.items()])
    body = data_rows(sheet_rows, sheet_facts(sheet_rows)).join(positions, SHEET, "left")
    cell = {c: cell_value(F.try_element_at("cells", F.col(p) + 1)) for c, p in place.items()}
    values = [(number(v) if c in NUMERIC_COLUMNS else v).alias(c) for c, v in cell.items()]
    required = REQUIRED_COLUMN[entity]
    rejected = F.lit(False) if required is None else F.col(place[required]).isNotNull() & cell[required].isNull()
    return body.select("source_file", "sheet_name", "sheet_index", "row_index", *values, rejected.alias("rejected"))


def extract_tests(rows: DataFrame) -> DataFrame:
    """Typed test rows from every workbook's used test sheet."""
    return entity_sheet_rows(rows, "tests").drop("sheet_name", "rejected")


def sheet_summary(rows: DataFrame) -> DataFrame:
    """Per sheet: name as typed, data rows before the trailing blank ones, header width."""
    facts = sheet_facts(rows)
    counted = (rows.filter(F.col("row_index") > 0).join(facts.select(*SHEET, "last_row"), SHEET)
               .filter(F.col("row_index") <= F.col("last_row"))
               .groupBy(*SHEET).agg(F.count(F.lit(1)).alias("data_rows")))
    return (facts.join(counted, SHEET, "left").select(
        "source_file", "sheet_index", "sheet_name",
        F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"),
        F.size("header").cast("int").alias("columns")))


def bronze_rows(rows: DataFrame) -> DataFrame:
    """Bronze: each sheet's header as typed, and its data rows with null markers as null.

    Trailing blank rows are dropped.
    """
    body = data_rows(rows, sheet_facts(rows)).select(
        "source_file", "sheet_name", "sheet_index", "row_index",
        F.transform("cells", lambda c: cell_value(c)).alias("cells"))
    return body.unionByName(rows.filter("row_index = 0").select(*body.columns))
