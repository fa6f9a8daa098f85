"""Words of a text: runs of anything but ASCII white space.

``bytes.split()`` splits UTF-8 on exactly space, tab, line feed, vertical tab,
form feed and carriage return; ``WORD`` is the same rule for Spark's SQL
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def utf8_values(column) -> list[bytes]:
    """An Arrow string column as UTF-8 bytes, nulls as empty texts."""
    return [value or b"" for value in column.cast("binary").to_pylist()]


def text_mark(text: Column) -> Column:
    """A hash that, beside its id, tells a document's row from others with the same id or none."""
    return F.xxhash64(text.cast("string"))


def without_rows(docs: DataFrame, rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The documents other than those whose id and :func:`text_mark` are among ``id, mark`` of ``rows``."""
    gone = rows.select(F.col("id").alias("_gone_id"), F.col("mark").alias("_gone_mark")).distinct()
    same = docs[id_col].eqNullSafe(gone["_gone_id"]) & (text_mark(docs[text_col]) == gone["_gone_mark"])
    return docs.join(gone, same, "left_anti")
