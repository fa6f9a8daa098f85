"""Workbook files decoded, loaded listing by listing and taken to a report.

All workbooks here are made up for the tests; some are damaged on purpose.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from xml.sax.saxutils import escape, quoteattr

import pytest
from gradeflow.sources import xlsx
from tests.conftest import as_bag

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"
FILES = "source_file string, modified_at timestamp_ntz, content binary"
LISTINGS = "source_file string, size_bytes long, modified_at timestamp_ntz, listed_at timestamp_ntz"


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def workbook(sheets: dict[str, str], texts: str = "", formats: tuple[str, ...] = (), since_1904: bool = False) -> bytes:
    """A workbook from its sheets' row XML; style N+1 has the N-th number format."""
    def links(*targets: tuple[str, str]) -> str:
        return f'<Relationships xmlns="{PACKAGE}">' + "".join(
            f'<Relationship Id="r{i}" Type="{RELATIONS}/{kind}" Target="{path}"/>'
            for i, (kind, path) in enumerate(targets)) + "</Relationships>"
    # The sheets' files are numbered against their order in the workbook.
    paths = [f"worksheets/sheet{len(sheets) - i}.xml" for i in range(len(sheets))]
    named = "".join(f'<sheet name={quoteattr(n)} sheetId="{i + 1}" r:id="r{i}"/>' for i, n in enumerate(sheets))
    codes = "".join(f'<numFmt numFmtId="{200 + i}" formatCode={quoteattr(f)}/>' for i, f in enumerate(formats))
    styles = "".join(f'<xf numFmtId="{200 + i}"/>' for i in range(len(formats)))
    parts = {
        "_rels/.rels": links(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONS}"><workbookPr date1904="{int(since_1904)}"/>'
                           f"<sheets>{named}</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": links(*[("worksheet", p) for p in paths], ("styles", "styles.xml"),
                                            ("sharedStrings", "/xl/sharedStrings.xml")),
        "xl/styles.xml": f'<styleSheet xmlns="{MAIN}"><numFmts>{codes}</numFmts><cellXfs><xf numFmtId="0"/>{styles}'
                         f'<xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{MAIN}">{texts}</sst>',
    } | {f"xl/{path}": f'<worksheet xmlns="{MAIN}"><sheetData>{rows}</sheetData></worksheet>'
         for path, rows in zip(paths, sheets.values())}
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return out.getvalue()


def table(*rows: tuple) -> str:
    """Row XML of in-place texts and numbers; None leaves the cell out."""
    cell = lambda v, at: (f'<c r="{at}"><v>{v}</v></c>' if isinstance(v, (int, float)) else
                          f'<c r="{at}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>')
    return "".join(f'<row r="{r}">' + "".join(cell(v, f"{chr(65 + c)}{r}") for c, v in enumerate(row) if v is not None)
                   + "</row>" for r, row in enumerate(rows, 1))


def cells(content: bytes) -> dict:
    return {(sheet, row, place): value for sheet, _, row, values in xlsx.Workbook(content).rows()
            for place, value in enumerate(values) if value is not None}


def test_texts_wherever_they_are_stored():
    texts = ('<si><t xml:space="preserve"> a &amp; b </t></si>'
             "<si><r><t>T0</t></r><r><rPr><b/></rPr><t>07</t></r><rPh><t>reading aid</t></rPh></si><si><t></t></si>")
    rows = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
            '<c r="AB1" t="inlineStr"><is><r><t>N/</t></r><r><t>A</t></r></is></c></row>'
            '<row><c t="str"><f>"x"</f><v>x_x000A_y</v></c><c><f>1/0</f></c><c t="e"><v>#N/A</v></c><c t="b"><v>1</v></c></row>')
    assert cells(workbook({"one": rows}, texts)) == {
        (0, 0, 0): " a & b ", (0, 0, 1): "T007", (0, 0, 27): "N/A", (0, 1, 0): "x\ny", (0, 1, 3): "TRUE"}


def test_numbers_and_days():
    formats = ("dd/mm/yyyy", "0.0;[Red]-0.0", '0 "days"', "mmm", "h:mm:ss")
    stored = [("45019", 0), ("45019.75", 1), ("45019", 2), ("80.0", 3), ("45019", 4), ("0.5", 5), ("45019", 6),
              ("69.900000000000006", 0), ("1E-7", 0), ("-0", 0), ("1", 1), ("59", 1), ("61", 1), ("0", 1), ("-5", 1)]
    rows = "<row>" + "".join(f'<c s="{style}"><v>{v}</v></c>' for v, style in stored) + "</row>"
    assert list(cells(workbook({"one": rows}, formats=formats)).values()) == [
        "45019", "3/4/2023", "45019", "80", "3/4/2023", "0.5", "3/4/2023", "69.9", "0.0000001", "0",
        "1/1/1900", "28/2/1900", "1/3/1900", "0", "-5"]
    assert cells(workbook({"one": '<row><c s="1"><v>0</v></c></row>'}, formats=formats, since_1904=True)) == {
        (0, 0, 0): "1/1/1904"}


def test_sheet_order_and_blank_rows():
    gaps = '<row r="3"><c r="B3"><v>1</v></c></row><row r="5"><c r="A5"><v>2</v></c></row><row r="9"/>'
    assert list(xlsx.Workbook(workbook({" Tests ": gaps, "Notes": "", "b": table(("x",))})).rows()) == [
        (0, " Tests ", 0, []), (0, " Tests ", 1, []), (0, " Tests ", 2, [None, "1"]), (0, " Tests ", 3, []),
        (0, " Tests ", 4, ["2"]), (2, "b", 0, ["x"])]


def test_damaged_files_do_not_stop_the_job(spark):
    good = workbook({"tests": table(("x",), (None, 1.5))})
    files = spark.createDataFrame([("good", day(1), good), ("cut", day(1), good[:-40]), ("none", day(1), None),
                                   ("empty", day(1), workbook({"tests": ""})),
                                   ("half", day(1), workbook({"a": table(("x",)), "b": "<row><c t='s'><v>7</v></c></row>"}))], FILES)
    decoded = xlsx.decode_workbooks(files)
    assert as_bag(xlsx.cell_rows(decoded).collect()) == as_bag([
        ("good", day(1), 0, "tests", 0, 0, "x"), ("good", day(1), 0, "tests", 1, 1, "1.5")])
    assert {r.source_file for r in xlsx.unreadable(decoded).collect()} == {"cut", "none", "half"}
    assert xlsx.cell_rows(xlsx.decode_workbooks(files.limit(0))).count() == 0


def test_upload_folder(spark):
    folder = tempfile.mkdtemp(prefix="gradeflow-uploads-")
    os.mkdir(f"{folder}/2024")
    for name in ("a.xlsx", "2024/b ü.xlsx", "notes.txt"):
        with open(f"{folder}/{name}", "wb") as out:
            out.write(workbook({"s": table((name,))}))
    found = xlsx.cell_rows(xlsx.decode_workbooks(xlsx.read_upload_folder(spark, folder))).collect()
    assert {r.value for r in found} == {"a.xlsx", "2024/b ü.xlsx"}


@pytest.fixture(scope="module")
def upload(spark):
    """Three workbooks over four listings: replaced, touched, cut off and missing versions."""
    first, second = (workbook({"tests": table(("student_id",), *[(f"s{i}",) for i in range(n)])}) for n in (3, 1))
    marks = workbook({"tests": table(("student_id",), ("s1",), ("N/A",)), "Notes": table(("only a header",))})
    files = [("a", day(1), first), ("a", day(2), second), ("a", day(3), second[:-30]), ("b", day(1), marks),
             ("b", day(3), marks), ("c", day(2), first[:50]), ("a", day(9), first)]
    listings = [("a", 10, day(1), day(1)), ("b", 5, day(1), day(1)), ("a", 10, day(1), day(2)), ("a", 11, day(2), day(3)),
                ("b", 5, day(3), day(3)), ("c", 1, day(2), day(3)), ("a", 12, day(3), day(4)), ("b", 6, day(4), day(4))]
    return spark.createDataFrame(files, FILES), spark.createDataFrame(listings, LISTINGS)


EXPECTED = [("a", 0, "tests", day(2), 2, 1), ("b", 0, "tests", day(3), 2, 1), ("b", 1, "Notes", day(3), 2, 0)]
