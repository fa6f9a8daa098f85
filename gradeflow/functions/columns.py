"""Built-in column expressions for the assessment rules.

Nothing here is a Python UDF: every helper returns a Catalyst expression, so
the work is code-generated on the executors.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeflow.domain import DATE_FORMAT, NULL_MARKERS, PASS_MARK

# A date text parses only when all of it is D/M/YYYY with ASCII digits.
_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round2(c: str | Column) -> Column:
    """Round to 2 decimals, halves away from zero, on the decimal value of the double."""
    return F.round(_col(c), 2)


def nan_to_null(c: str | Column) -> Column:
    """NaN is a missing value, as in the workbooks; Spark would order it above all numbers."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def flag(c: Column) -> Column:
    """A rule flag is never null: a null comparison is a pass."""
    return F.coalesce(c, F.lit(False))


def parse_day_first(c: str | Column) -> Column:
    """Parse day-first D/M/YYYY text to a date; anything else, or an impossible day, is null."""
    c = _col(c)
    return F.when(c.rlike(_DAY_FIRST), F.try_to_date(c, DATE_FORMAT))


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """The day a date rule calls "today": a fixed day when given, else the current date."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def cell_value(c: str | Column) -> Column:
    """A raw cell as the value it stands for: null markers and nulls become null."""
    c = _col(c)
    return F.when(c.isin(*NULL_MARKERS), F.lit(None).cast("string")).otherwise(c)


def number(c: str | Column) -> Column:
    """Text that is a decimal number as a double; other text, also what Java alone reads as one, is null."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER), c.try_cast("double"))


def strip(c: str | Column) -> Column:
    """Remove surrounding white space, Unicode aware (tabs and no-break spaces too)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def light_header(c: str | Column, position: str | Column) -> Column:
    """First-sheet header cleanup: strip and lower-case; blank becomes 'unnamed: N'."""
    stripped = strip(c)
    return F.when(_col(c).isNull() | (stripped == ""),
                  F.concat(F.lit("unnamed: "), _col(position).cast("string"))
                  ).otherwise(F.lower(stripped))


def clean_header(c: str | Column) -> Column:
    """Standard column name: stripped, lower case, each single space to '_' (tabs stay)."""
    return F.replace(F.lower(strip(c)), F.lit(" "), F.lit("_"))


def pass_rate(score: str | Column, total: Column | None = None) -> Column:
    """Aggregate: percentage of rows scoring at least the pass mark; null scores fail."""
    s = _col(score)
    passed = F.count_if(flag(s >= F.lit(PASS_MARK)))
    denominator = F.count(F.lit(1)) if total is None else total
    return round2(F.lit(100.0) * passed / denominator)
