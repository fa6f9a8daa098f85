"""Raw sheets of a made-up workbook as cells, headers and routes; results worked out by hand."""

from __future__ import annotations

import pytest

from gradeflow.sources import workbooks

SHEETS = [("a.xlsx", " Students", 0, 0, ["Student ID ", None, "Student  Name", "student id"]),
          ("a.xlsx", " Students", 0, 1, ["s1", "N/A", " Ann "]), ("a.xlsx", " Students", 0, 2, ["", None]),
          ("a.xlsx", " Students", 0, 3, ["s2", "x", "y", "z", "beyond the header"]), ("a.xlsx", " Students", 0, 4, ["nan", ""]),
          ("a.xlsx", "STUDENT", 1, 0, ["id", "id"]), ("a.xlsx", "Notes", 2, 0, []), ("a.xlsx", "Notes", 2, 1, ["hello"])]


@pytest.fixture(scope="module")
def sheets(spark):
    return spark.createDataFrame(SHEETS, "source_file string, sheet_name string, sheet_index int, row_index long, cells array<string>")


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_cells(sheets):
    cells = [(1, 0, "s1"), (1, 1, None), (1, 2, " Ann "), (1, 3, None), (2, 0, None), (2, 1, None), (2, 2, None), (2, 3, None),
             (3, 0, "s2"), (3, 1, "x"), (3, 2, "y"), (3, 3, "z")]
    assert found(workbooks.all_sheet_cells(sheets), "row_index", "position", "value") == cells
    names = {0: "student id", 1: "unnamed: 1", 2: "student  name", 3: "student id"}
    assert found(workbooks.first_sheet_cells(sheets), "row_index", "position", "column_name", "value") == [
        (row, place, names[place], value) for row, place, value in cells]


def test_header_names(sheets):
    assert found(workbooks.header_names(sheets), "sheet_index", "position", "column_name", "collides") == [
        (0, 0, "student_id", True), (0, 1, "unnamed:_1", False), (0, 2, "student__name", False), (0, 3, "student_id", True),
        (1, 0, "id", False), (1, 1, "id.1", False)]


def test_routes(sheets):
    assert found(workbooks.route_sheets(sheets), "sheet_index", "entity", "data_rows", "used") == [
        (0, "students", 4, False), (1, "students", 0, True), (2, None, 1, False)]
