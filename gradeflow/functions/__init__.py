"""Column expressions shared by the operators; all stay inside the JVM."""

from gradeflow.functions.columns import (
    cell_value,
    clean_header,
    flag,
    light_header,
    nan_to_null,
    parse_day_first,
    pass_rate,
    round2,
)

__all__ = ["cell_value", "clean_header", "flag", "light_header", "nan_to_null",
           "parse_day_first", "pass_rate", "round2"]
