"""Decode the first sheet of spreadsheet workbooks into numbered rows of text cells.

Workbooks arrive as a DataFrame of ``(source_file, content binary)`` — from
``spark.read.format("binaryFile")`` or from landed fetch bodies. A workbook cannot
be split, so parallelism is across files: each task decodes its files one at a
time and emits a file's rows once all of it was read, so memory is bounded by one sheet.

``.xlsx`` is read with the standard library (a zip of XML parts): the first sheet
is resolved through the workbook relationships; shared and inline strings are
supported; gaps between rows and cells are kept (missing rows as empty lists,
missing cells as nulls) up to the last value; numbers print as plain decimals; date-styled serial
numbers become 'YYYY-MM-DD HH:MM:SS' in either date system. Legacy ``.xls`` is
decoded with ``xlrd`` when the executors have it; otherwise the file is reported.
A failure is reported per file instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.operators.sheets import decoder_for

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times.
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

DECODED_SCHEMA = "source_file string, row_idx bigint, cells array<string>, error string"
BATCH_ROWS = 4096
# First bytes of the compound files that hold .xls workbooks.
OLE_MAGIC = b"\xd0\xcf\x11\xe0"


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        else:
            break
    return n - 1


def _row_number(ref: str) -> int:
    digits = "".join(ch for ch in ref if ch.isdigit())
    return int(digits) - 1 if digits else -1


def _is_date_code(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", stripped, re.IGNORECASE))


def _number_text(raw: str) -> str:
    """A number as a plain decimal: no exponent, no trailing zeros after the point."""
    whole = raw.lstrip("+-").isdigit()
    text = format(Decimal(raw if whole else repr(float(raw))), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def _serial_text(raw: str, date1904: bool) -> str:
    v = float(raw)
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    if not date1904 and 1 <= v < 60:
        # Serial 60 is a 29 February 1900 that never was; the days before it count one less.
        base += dt.timedelta(days=1)
    stamp = base + dt.timedelta(days=v)
    stamp = stamp.replace(microsecond=0) if stamp.microsecond < 500000 else (stamp + dt.timedelta(seconds=1)).replace(microsecond=0)
    return stamp.strftime("%Y-%m-%d %H:%M:%S")


def _text_of(el: ET.Element) -> str:
    """Text of a string item, plain or in formatted runs, without phonetic hints."""
    return "".join(t.text or "" for t in (*el.findall(f"{NS_MAIN}t"), *el.findall(f"{NS_MAIN}r/{NS_MAIN}t")))


def _first_sheet_path(z: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    pr = wb.find(f"{NS_MAIN}workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheet = wb.find(f"{NS_MAIN}sheets/{NS_MAIN}sheet")
    if sheet is None:
        raise ValueError("workbook has no sheet")
    rid = sheet.get(f"{NS_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{NS_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
            return path, date1904
    raise ValueError("first sheet has no relationship target")


def _date_styles(z: zipfile.ZipFile) -> list[bool]:
    if "xl/styles.xml" not in z.namelist():
        return []
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {}
    fmts = st.find(f"{NS_MAIN}numFmts")
    if fmts is not None:
        for f in fmts.iter(f"{NS_MAIN}numFmt"):
            custom[int(f.get("numFmtId"))] = _is_date_code(f.get("formatCode", ""))
    xfs = st.find(f"{NS_MAIN}cellXfs")
    out = []
    if xfs is not None:
        for xf in xfs.iter(f"{NS_MAIN}xf"):
            fid = int(xf.get("numFmtId", "0"))
            out.append(fid in BUILTIN_DATE_FORMATS or custom.get(fid, False))
    return out


def xlsx_rows(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """``(row_idx, cells)`` of the first sheet of an .xlsx workbook, from the top to the last value."""
    z = zipfile.ZipFile(io.BytesIO(data))
    sheet_path, date1904 = _first_sheet_path(z)
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        for _, el in ET.iterparse(z.open("xl/sharedStrings.xml")):
            if el.tag == f"{NS_MAIN}si":
                shared.append(_text_of(el))
                el.clear()
    dates = _date_styles(z)
    next_row, last_seen = 0, -1
    for _, el in ET.iterparse(z.open(sheet_path)):
        if el.tag != f"{NS_MAIN}row":
            continue
        r = el.get("r")
        idx = int(r) - 1 if r else last_seen + 1
        last_seen = idx
        cells: list[str | None] = []
        pos = 0
        for c in el.iter(f"{NS_MAIN}c"):
            ref = c.get("r")
            col = _col_index(ref) if ref else pos
            while len(cells) < col:
                cells.append(None)
            kind = c.get("t", "n")
            v = c.find(f"{NS_MAIN}v")
            if kind == "inlineStr":
                is_ = c.find(f"{NS_MAIN}is")
                text = _text_of(is_) if is_ is not None else None
            elif v is None or v.text is None:
                text = None
            elif kind == "s":
                text = shared[int(v.text)]
            elif kind in ("str", "e"):
                text = v.text
            elif kind == "b":
                text = "True" if v.text == "1" else "False"
            else:
                style = int(c.get("s", "0"))
                is_date = style < len(dates) and dates[style]
                text = _serial_text(v.text, date1904) if is_date else _number_text(v.text)
            cells.append(text or None)
            pos = col + 1
        while cells and cells[-1] is None:
            cells.pop()
        el.clear()
        if not cells:
            continue
        for gap in range(next_row, idx):
            yield gap, []
        yield idx, cells
        next_row = idx + 1


def xls_rows(data: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """``(row_idx, cells)`` of the first sheet of a legacy .xls workbook (needs ``xlrd``)."""
    if not data.startswith(OLE_MAGIC):
        raise ValueError("not an .xls workbook")
    import xlrd

    book = xlrd.open_workbook(file_contents=data, on_demand=True)
    sh = book.sheet_by_index(0)
    next_row = 0
    for i in range(sh.nrows):
        out: list[str | None] = []
        for c in sh.row(i):
            if c.ctype in (xlrd.XL_CELL_EMPTY, xlrd.XL_CELL_BLANK):
                out.append(None)
            elif c.ctype == xlrd.XL_CELL_DATE:
                out.append(xlrd.xldate.xldate_as_datetime(c.value, book.datemode).strftime("%Y-%m-%d %H:%M:%S"))
            elif c.ctype == xlrd.XL_CELL_NUMBER:
                out.append(_number_text(repr(c.value)))
            else:
                out.append(str(c.value) or None)
        while out and out[-1] is None:
            out.pop()
        if out:
            for gap in range(next_row, i):
                yield gap, []
            yield i, out
            next_row = i + 1


def _batch(name: str, rows: list[tuple], error: str | None = None) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([name] * len(rows), pa.string()),
            pa.array([r[0] for r in rows], pa.int64()),
            pa.array([r[1] for r in rows], pa.list_(pa.string())),
            pa.array([error] * len(rows), pa.string()),
        ],
        names=["source_file", "row_idx", "cells", "error"],
    )


def _decode_file(name: str, decoder: str, data: bytes | None) -> list[pa.RecordBatch]:
    """All rows of one workbook, or one row with the reason why it can't be read whole."""
    batches, rows = [], []
    try:
        for row in (xlsx_rows if decoder == "xlsx" else xls_rows)(data or b""):
            rows.append(row)
            if len(rows) == BATCH_ROWS:
                batches.append(_batch(name, rows))
                rows = []
        return [*batches, _batch(name, rows)]
    except ImportError as e:
        return [_batch(name, [(None, None)], f"no decoder available: {e}")]
    except Exception as e:
        # Damaged bodies fail in many ways inside the zip, XML and number readers.
        return [_batch(name, [(None, None)], f"undecodable: {type(e).__name__}: {e}")]


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield from _decode_file(*(batch.column(c)[i].as_py() for c in ("source_file", "decoder", "content")))


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode ``(source_file, content)`` rows whose name ends in .xls or .xlsx, in the format that names.

    Output ``source_file, row_idx, cells, error``: decoded rows have a null error;
    a file that could not be decoded whole gives one row with null row_idx and the reason.
    """
    routed = files.select("source_file", decoder_for(F.col("source_file")).alias("decoder"), "content")
    return routed.where(F.col("decoder").isNotNull()).mapInArrow(_decode, DECODED_SCHEMA)


def sheet_rows_of(decoded: DataFrame) -> DataFrame:
    """Rows of decoded files, in the ``sheet_rows`` layout."""
    return decoded.where(F.col("error").isNull()).select("source_file", "row_idx", "cells")


def decode_failures(decoded: DataFrame) -> DataFrame:
    """One row per file that could not be decoded, with the reason."""
    return decoded.where(F.col("error").isNotNull()).select("source_file", "error")


def read_workbook_files(spark, folder: str) -> DataFrame:
    """Workbook files directly in ``folder`` as ``(source_file, content)``.

    ``binaryFile`` lists no empty files and no names starting with '_' or '.';
    ``pathGlobFilter`` keeps only the two workbook suffixes.
    """
    df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{xls,xlsx}")
        .option("recursiveFileLookup", "false")
        .load(folder)
    )
    return df.select(F.substring_index(F.col("path"), "/", -1).alias("source_file"), "content")
