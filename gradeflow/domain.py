"""The school-assessment configuration of the generic operators.

Entity names, their columns, required ids, sheet-name aliases, null markers and
rule parameters live here, so that a change of workbook layout touches no
operator.
"""

from __future__ import annotations

import datetime as _dt

# Lineage carried by every entity row: workbook path, raw sheet name, sheet row
# (header is row 1) and arrival time.
LINEAGE = ("source_file", "sheet_name", "row_number", "loaded_at")

# The workbook spells the grading level id this way; the other spelling is
# accepted on input and renamed to it.
LEVEL_ID = "assessement_level_id"
LEVEL_ID_ALT = "assessment_level_id"

ENTITIES = ("students", "teachers", "schools", "grading_groups", "test_details", "tests")

# Known data columns of each entity, in output order.
DATA_COLUMNS = {
    "students": ("student_id", "student_name"),
    "teachers": ("teacher_id", "teacher_name", "school_id", "school_year",
                 "course_name", "course_no"),
    "schools": ("school_id", "school_name", "municipality"),
    "grading_groups": (LEVEL_ID, "grading_group", "score_min", "score_max"),
    "test_details": ("assessment_type", "test_name", "subject"),
    "tests": ("student_id", "teacher_id", "school_id", "assessment_type", LEVEL_ID,
              "assessment_date", "standard_score"),
}

# Columns of all entities stacked in one table.
STACKED_COLUMNS = (
    "student_id", "student_name", "teacher_id", "teacher_name", "school_id", "school_name", "municipality",
    "school_year", "course_name", "course_no", "assessment_type", "test_name", "subject", LEVEL_ID,
    "grading_group", "score_min", "score_max", "assessment_date", "standard_score")

# Column that must be present (not null) for a row to enter Silver; tests has none.
REQUIRED_COLUMN = {
    "students": "student_id",
    "teachers": "teacher_id",
    "schools": "school_id",
    "grading_groups": LEVEL_ID,
    "test_details": "assessment_type",
    "tests": None,
}

# Sheet-name aliases: the stripped, lower-cased sheet name maps to an entity.
SHEET_ALIASES = {
    "student": "students",
    "students": "students",
    "teacher": "teachers",
    "teachers": "teachers",
    "school": "schools",
    "schools": "schools",
    "test": "tests",
    "tests": "tests",
    "test details": "test_details",
    "test_details": "test_details",
    "grading group": "grading_groups",
    "grading groups": "grading_groups",
    "grading_groups": "grading_groups",
}

# Cell texts that a spreadsheet reader treats as missing values (exact match,
# case and spaces significant).
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL",
                "null", "None", "NaN", "nan", "-NaN", "-nan")

# Columns the rules and joins of each entity need.
NEEDED_COLUMNS = {
    "students": ("student_id",),
    "schools": ("school_id",),
    "test_details": ("assessment_type",),
    "teachers": ("teacher_id", "school_id", "school_year", "course_name", "course_no"),
    "grading_groups": (LEVEL_ID, "score_min", "score_max"),
    "tests": ("assessment_type", LEVEL_ID, "assessment_date", "standard_score"),
}

# Quality rules: a not-null and a unique rule on the id of these entities.
ID_RULE_COLUMNS = {
    "students": "student_id",
    "schools": "school_id",
    "grading_groups": LEVEL_ID,
    "test_details": "assessment_type",
}
TEACHER_COMPOSITE_KEY = ("teacher_id", "school_id", "school_year", "course_name", "course_no")

# Gold dimensions: entity, table name and surrogate key column.
DIMENSIONS = (
    ("students", "dim_student", "student_key"),
    ("teachers", "dim_teacher", "teacher_key"),
    ("schools", "dim_school", "school_key"),
    ("grading_groups", "dim_grading_group", "grading_group_key"),
)
GOLD_TABLES = ("dim_student", "dim_teacher", "dim_school", "dim_grading_group",
               "dim_test", "fact_tests", "fact_test_results")

# Pipeline stages in run order, and the stages a restart considers.
STAGES = ("bronze_ingestion", "silver_transform", "data_quality", "gold_materialization")
RESUMABLE_STAGES = ("bronze_ingestion", "silver_transform", "gold_materialization")

PASS_MARK = 55.0
DATE_FORMAT = "d/M/yyyy"
# Day used as "today" by the date rule unless the caller passes another.
DEFAULT_AS_OF = _dt.date(2024, 6, 30)
