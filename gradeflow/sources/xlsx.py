"""Uploaded ``.xlsx`` workbooks as sheet rows.

Input rows are ``(source_file, modified_at, content)``, one per stored version of
a workbook. Spark deals the files to tasks; a task decodes one workbook at a time
with the standard library's zip and XML readers.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DECODED_SCHEMA = ("source_file string, modified_at timestamp_ntz, sheet_index int, sheet_name string, "
                  "row_index long, cells array<string>, error string")
ARROW_SCHEMA = pa.schema([("source_file", pa.string()), ("modified_at", pa.timestamp("us")),
                          ("sheet_index", pa.int32()), ("sheet_name", pa.string()), ("row_index", pa.int64()),
                          ("cells", pa.list_(pa.string())), ("error", pa.string())])
ROWS_PER_BATCH = 10_000

# Built-in number formats that show a day; the others are numbers, times and text.
DAY_FORMATS = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 55), 57, 58}
# Parts of a format code that are shown as they stand or set a colour or condition.
LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.')
ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


# One workbook ----------------------------------------------------------------

def _name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _children(element: ElementTree.Element, name: str) -> Iterator[ElementTree.Element]:
    return (child for child in element if _name(child) == name)


def _text(element: ElementTree.Element) -> str:
    """The text of a string item: its own or that of its formatted pieces, without reading aids."""
    pieces = [t.text or "" for part in element for t in ([part] if _name(part) == "t" else
                                                         _children(part, "t") if _name(part) == "r" else ())]
    return ESCAPED_CHARACTER.sub(lambda m: chr(int(m[1], 16)), "".join(pieces))


def _links(archive: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """The parts that a part refers to: id -> (kind, path)."""
    folder, name = posixpath.split(part)
    path = posixpath.join(folder, "_rels", f"{name}.rels")
    if path not in archive.namelist():
        return {}
    return {link.get("Id"): (link.get("Type", "").rpartition("/")[2],
                             posixpath.normpath(posixpath.join("/", folder, link.get("Target"))).lstrip("/"))
            for link in ElementTree.fromstring(archive.read(path))}


def shows_day(format_code: str) -> bool:
    """Whether a number format shows numbers as calendar days."""
    return bool(re.search("[yd]|mmm", LITERALS.sub("", format_code).partition(";")[0].lower()))


def _day_styles(styles: ElementTree.Element) -> set[int]:
    """The cell styles that show a number as a day."""
    formats = {int(f.get("numFmtId")): shows_day(f.get("formatCode", ""))
               for group in _children(styles, "numFmts") for f in group}
    used = [int(xf.get("numFmtId", 0)) for group in _children(styles, "cellXfs") for xf in group]
    return {i for i, number in enumerate(used) if formats.get(number, number in DAY_FORMATS)}


def plain_number(text: str) -> str:
    """A stored number in plain decimal digits without needless zeros."""
    digits = format(Decimal(repr(float(text))), "f")
    digits = digits.rstrip("0").rstrip(".") if "." in digits else digits
    return "0" if digits == "-0" else digits


def day_text(serial: str, since_1904: bool) -> str:
    """A day number as D/M/YYYY; numbers that are no day stay numbers.

    Day 60 of the 1900 calendar, 29 February 1900, never was: it reads as the day before.
    """
    days = int(float(serial) // 1)
    if since_1904:
        start = dt.date(1904, 1, 1)
    else:
        start = dt.date(1899, 12, 30) if days >= 60 else dt.date(1899, 12, 31)
    if days < (0 if since_1904 else 1) or days > (dt.date.max - start).days:
        return plain_number(serial)
    day = start + dt.timedelta(days)
    return f"{day.day}/{day.month}/{day.year}"


def column_number(reference: str) -> int:
    """The 0-based column of a cell reference such as ``AB12``."""
    number = 0
    for letter in reference.rstrip("0123456789"):
        number = number * 26 + ord(letter) - 64
    return number - 1


class Workbook:
    """The sheets of one workbook file, read one after another."""

    def __init__(self, content: bytes | None):
        self.archive = zipfile.ZipFile(io.BytesIO(content or b""))
        book = next(path for kind, path in _links(self.archive, "").values() if kind == "officeDocument")
        self.links = _links(self.archive, book)
        root = ElementTree.fromstring(self.archive.read(book))
        self.sheets = [(sheet.get("name"), *self.links[next(v for k, v in sheet.items() if k.endswith("}id"))])
                       for group in _children(root, "sheets") for sheet in group]
        self.since_1904 = any(p.get("date1904") in ("1", "true") for p in _children(root, "workbookPr"))
        part = {kind: path for kind, path in self.links.values()}
        self.texts = [_text(item) for item in self._root(part.get("sharedStrings"))]
        self.day_styles = _day_styles(self._root(part.get("styles")))

    def _root(self, path: str | None) -> ElementTree.Element:
        return ElementTree.Element("none") if path is None else ElementTree.fromstring(self.archive.read(path))

    def _value(self, cell: ElementTree.Element) -> str | None:
        """What a cell says, or None for blank cells, empty texts and errors."""
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            return "".join(_text(item) for item in _children(cell, "is")) or None
        stored = next((v.text for v in _children(cell, "v")), None)
        if not stored or kind == "e":
            return None
        if kind == "s":
            return self.texts[int(stored)] or None
        if kind == "str":
            return ESCAPED_CHARACTER.sub(lambda m: chr(int(m[1], 16)), stored)
        if kind == "b":
            return "TRUE" if stored.strip() == "1" else "FALSE"
        if kind == "d":
            day = dt.date.fromisoformat(stored[:10])
            return f"{day.day}/{day.month}/{day.year}"
        if int(cell.get("s", 0)) in self.day_styles:
            return day_text(stored, self.since_1904)
        return plain_number(stored)

    def rows(self) -> Iterator[tuple[int, str, int, list[str | None]]]:
        """``(sheet_index, sheet_name, row_index, cells)`` up to each sheet's last row with a value.

        Blank rows before it are rows without cells, blank cells before a value are None.
        """
        for index, (name, kind, path) in enumerate(self.sheets):
            if kind != "worksheet":
                continue
            following, number = 0, -1
            with self.archive.open(path) as part:
                for _, row in ElementTree.iterparse(part):
                    if _name(row) != "row":
                        continue
                    number = int(row.get("r", number + 2)) - 1
                    cells: list[str | None] = []
                    position = -1
                    for cell in _children(row, "c"):
                        position = column_number(cell.get("r")) if cell.get("r") else position + 1
                        if (value := self._value(cell)) is not None:
                            cells.extend([None] * (position - len(cells)))
                            cells.append(value)
                    row.clear()
                    if cells:
                        yield from ((index, name, blank, []) for blank in range(following, number))
                        yield index, name, number, cells
                        following = number + 1


# All workbooks ---------------------------------------------------------------

def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(ARROW_SCHEMA)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, ARROW_SCHEMA)], ARROW_SCHEMA)

    for files in batches:
        for source, modified, content in zip(*(files.column(c) for c in ("source_file", "modified_at", "content"))):
            version = (source.as_py(), modified.as_py())
            try:
                rows = [(*version, *row, None) for row in Workbook(content.as_py()).rows()]
                error = None
            except Exception as exc:  # whatever is wrong with a file must not stop the others
                rows, error = [], f"{type(exc).__name__}: {exc}"
            held += [(*version, None, None, None, None, error), *rows]
            while len(held) >= ROWS_PER_BATCH:
                yield batch(held[:ROWS_PER_BATCH])
                held = held[ROWS_PER_BATCH:]
    yield batch(held)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Every sheet row of every workbook version, and one row per version without a sheet.

    That row's ``error`` says why the version could not be read, and is null if it
    was. A version that cannot be read completely has no sheet rows. ``cells`` are
    texts as typed, plain numbers, days as D/M/YYYY and the stored results of
    formulas. A task holds one workbook's cells at a time.
    """
    return files.select("source_file", "modified_at", "content").mapInArrow(_decode, DECODED_SCHEMA)


def unreadable(decoded: DataFrame) -> DataFrame:
    """The versions that could not be read: ``source_file, modified_at, error``."""
    return decoded.filter("sheet_index IS NULL AND error IS NOT NULL").select("source_file", "modified_at", "error")


def cell_rows(decoded: DataFrame) -> DataFrame:
    """One row per cell that holds a value."""
    return (decoded.filter("sheet_index IS NOT NULL")
            .select("source_file", "modified_at", "sheet_index", "sheet_name", "row_index",
                    F.posexplode("cells").alias("position", "value"))
            .filter("value IS NOT NULL"))


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.xlsx`` files below a folder as ``source_file, modified_at, content``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder))
    return files.select(F.col("path").alias("source_file"), F.col("modificationTime").cast("timestamp_ntz")
                        .alias("modified_at"), "content")
