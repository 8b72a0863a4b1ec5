"""The workbook decoder on .xlsx files built here (made up for the test), and undecodable bodies."""

from __future__ import annotations

import io
import zipfile

from deedflow.plans.jobs import clean_workbook_folder
from deedflow.sources.workbooks import decode_failures, decode_workbooks, read_workbook_files, sheet_rows_of, xlsx_rows

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def workbook(sheet_xml: str, shared: list[str], date1904: bool = False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        pr = '<workbookPr date1904="1"/>' if date1904 else ""
        z.writestr("xl/workbook.xml", f'<workbook {NS} {REL}>{pr}<sheets><sheet name="S" sheetId="1" r:id="rId3"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId3" Type="worksheet" Target="worksheets/data.xml"/></Relationships>',
        )
        sst = "".join(f"<si><t>{s}</t></si>" for s in shared[:-1]) + f"<si><r><t>{shared[-1][:2]}</t></r><r><t>{shared[-1][2:]}</t></r></si>"
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        z.writestr(
            "xl/styles.xml",
            f'<styleSheet {NS}><numFmts><numFmt numFmtId="164" formatCode="m/d/yyyy"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        )
        z.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{sheet_xml}</sheetData></worksheet>")
    return buf.getvalue()


SHEET = (
    '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
    '<row r="3"><c r="A3" t="s"><v>1</v></c><c r="C3" t="inlineStr"><is><t> SALE PRICE </t></is></c></row>'
    '<row r="4"><c r="A4"><v>1</v></c><c r="B4"><v>2017.0</v></c><c r="C4" s="1"><v>43466</v></c><c r="D4"><v>0.5</v></c>'
    '<c r="E4" t="s"><v>2</v></c></row>'
)


def test_xlsx_rows_keep_gaps_and_types():
    rows = list(xlsx_rows(workbook(SHEET, ["TITLE", "BOROUGH", "SPLIT"])))
    assert rows == [
        (0, ["TITLE"]),
        (1, []),
        (2, ["BOROUGH", None, " SALE PRICE "]),
        (3, ["1", "2017", "2019-01-01 00:00:00", "0.5", "SPLIT"]),
    ]


def test_date1904():
    rows = list(xlsx_rows(workbook('<row r="1"><c r="A1" s="2"><v>0</v></c></row>', ["x", "yy"], date1904=True)))
    assert rows == [(0, ["1904-01-01 00:00:00"])]


def test_decode_job(spark):
    good = workbook(SHEET, ["TITLE", "BOROUGH", "SPLIT"])
    files = spark.createDataFrame(
        [("a.xlsx", good), ("b.xlsx", b"PK\x03\x04garbage"), ("c.xls", b"\xd0\xcf\x11\xe0junk"), ("d.txt", b"x"), ("e.xls", good)],
        "source_file string, content binary",
    )
    decoded = decode_workbooks(files)
    rows = sorted((r[0], r[1]) for r in sheet_rows_of(decoded).collect())
    assert rows == [("a.xlsx", i) for i in range(4)]
    failed = {r[0] for r in decode_failures(decoded).collect()}
    assert failed == {"b.xlsx", "c.xls", "e.xls"}


def cell(value: str) -> str:
    return f'<c t="inlineStr"><is><t>{value}</t></is></c>' if value else "<c/>"


def sales_sheet(preamble: int, addresses: list[str]) -> bytes:
    """A workbook made up for the test: title rows, the header, one sale per address."""
    lines = [["Sales"]] * preamble + [["BOROUGH", "NEIGHBORHOOD"]]
    lines += [["1", "HARBOR POINT", *[""] * 6, a, *[""] * 10, "900000", "2021-05-06"] for a in addresses]
    return workbook("".join(f"<row>{''.join(cell(v) for v in line)}</row>" for line in lines), ["x", "yy"])


def test_folder_of_workbooks_to_cleaned_table(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name, preamble in (("a.xlsx", 3), ("b.xlsx", 4), ("c.xlsx", 6)):
        (landing / name).write_bytes(sales_sheet(preamble, [f"{preamble} MAIN STREET, 2A", "9 MAIN STREET"]))
    (landing / "cut.xlsx").write_bytes(sales_sheet(3, ["1 MAIN STREET"])[:-40])
    (landing / "notes.xlsx").write_bytes(workbook(f"<row>{cell('just a note')}</row>", ["x", "yy"]))
    files = read_workbook_files(spark, str(landing))
    for _ in range(2):
        cleaned = clean_workbook_folder(files, f"{tmp_path}/work", f"{tmp_path}/prod")
    got = sorted((r.source_file, r.row_idx, r.address, r.apartment_number, r.sale_price) for r in cleaned.collect())
    assert got == [
        row
        for name, k in (("a.xlsx", 3), ("b.xlsx", 4), ("c.xlsx", 6))
        for row in ((name, k + 1, f"{k} MAIN STREET", " 2A", 900000.0), (name, k + 2, "9 MAIN STREET", None, 900000.0))
    ]
    skipped = {r.source_file: r.reason for r in spark.read.parquet(f"{tmp_path}/work/reports/skipped_files").collect()}
    assert skipped["notes.xlsx"] == "no header" and skipped["cut.xlsx"].startswith("undecodable") and len(skipped) == 2
    assert spark.read.option("header", True).csv(f"{tmp_path}/prod").count() == 6


def test_number_text():
    numbers = ["2017.0", "1.25E6", "0.5", "1E-7", "-3", "100", "0"]
    sheet = f"<row>{''.join(f'<c><v>{n}</v></c>' for n in numbers)}</row>"
    assert list(xlsx_rows(workbook(sheet, ["x", "yy"]))) == [(0, ["2017", "1250000", "0.5", "0.0000001", "-3", "100", "0"])]


def test_rows_end_at_last_value():
    sheet = f'<row r="2">{cell("x")}{cell("")}</row><row r="3">{cell("")}</row><row r="9"/>'
    assert list(xlsx_rows(workbook(sheet, ["x", "yy"]))) == [(0, []), (1, ["x"])]
