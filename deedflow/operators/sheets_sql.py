"""DuckDB SQL stating what the sheet operators return, over ``sheet_rows`` and ``sheet_layouts`` views."""

from __future__ import annotations

from deedflow.plans.preset_sql import WS, clean_full_sql, clean_market_sql, q
from deedflow.schema import SALE_FIELDS

SUFFIX = r"regexp_extract({0}, '(?s)^.+(\.[^.]+)$', 1)"


def suffix_of(expr: str) -> str:
    return SUFFIX.format(expr)


def decoder_of(expr: str) -> str:
    s = suffix_of(expr)
    return f"(CASE {s} WHEN '.xls' THEN 'xls' WHEN '.xlsx' THEN 'xlsx' END)"


def normalized(expr: str) -> str:
    return f"replace(lower(trim({expr}, {WS})), ' ', '_')"


LOCATE_HEADER_ROW_SQL = (
    "SELECT source_file, min(row_idx) FILTER (WHERE cells[1] IS NOT NULL AND strpos(cells[1], 'BOROUGH') > 0) "
    "AS header_idx FROM sheet_rows GROUP BY source_file"
)

STRIP_PREAMBLE_SQL = (
    f"SELECT r.source_file, r.row_idx, r.cells FROM sheet_rows r JOIN ({LOCATE_HEADER_ROW_SQL}) h "
    "ON h.source_file = r.source_file WHERE r.row_idx > h.header_idx"
)

READ_FIXED_LAYOUTS_SQL = (
    "SELECT r.source_file, r.row_idx, r.cells FROM sheet_rows r JOIN sheet_layouts l ON l.file_name = r.source_file "
    "WHERE r.row_idx > l.skip_rows"
)

BIND = ", ".join(f"cells[{i + 1}] AS {f}" for i, f in enumerate(SALE_FIELDS))

BIND_COLUMNS_SQL = f"SELECT source_file, row_idx, {BIND} FROM ({STRIP_PREAMBLE_SQL}) s"

_HEADER_ROWS = (
    f"SELECT r.source_file, r.cells FROM sheet_rows r JOIN ({LOCATE_HEADER_ROW_SQL}) h "
    "ON h.source_file = r.source_file AND r.row_idx = h.header_idx"
)

NORMALIZE_COLUMN_NAMES_SQL = (
    "SELECT source_file, CAST(position AS INTEGER) AS position, raw_name, "
    f"{normalized('raw_name')} AS name FROM ("
    f"SELECT source_file, generate_subscripts(cells, 1) AS position, unnest(cells) AS raw_name FROM ({_HEADER_ROWS}) h) u"
)

_EXPECTED = "[" + ", ".join(q(f) for f in SALE_FIELDS) + "]"

HEADER_DRIFT_REPORT_SQL = (
    "SELECT source_file, CAST(position AS INTEGER) AS position, found, expected FROM ("
    f"SELECT source_file, position, {normalized('cells[position]')} AS found, {_EXPECTED}[position] AS expected FROM ("
    f"SELECT source_file, cells, unnest(generate_series(1, greatest({len(SALE_FIELDS)}, len(cells)))) AS position "
    f"FROM ({_HEADER_ROWS}) h) p) d WHERE found IS DISTINCT FROM expected"
)

RAGGED_ROWS_REPORT_SQL = (
    "SELECT source_file, count(*) FILTER (WHERE n < 21) AS short_rows, count(*) FILTER (WHERE n > 21) AS long_rows, "
    "CAST(min(n) AS INTEGER) AS min_cells, CAST(max(n) AS INTEGER) AS max_cells FROM ("
    f"SELECT source_file, len(cells) AS n FROM ({STRIP_PREAMBLE_SQL}) s) x WHERE n > 0 GROUP BY source_file "
    "HAVING count(*) FILTER (WHERE n <> 21) > 0"
)

STAGE_WORKBOOKS_SQL = (
    f"SELECT left(r.source_file, length(r.source_file) - length({suffix_of('r.source_file')})) AS stem, r.row_idx, "
    "CASE WHEN r.row_idx = h.header_idx THEN 'header' ELSE 'data' END AS kind, r.cells "
    f"FROM sheet_rows r JOIN ({LOCATE_HEADER_ROW_SQL}) h ON h.source_file = r.source_file "
    f"WHERE h.header_idx IS NOT NULL AND {decoder_of('r.source_file')} IS NOT NULL AND r.row_idx >= h.header_idx"
)

WORKBOOK_REPORT_SQL = (
    f"SELECT h.source_file, {decoder_of('h.source_file')} AS decoder, h.header_idx, l.skip_rows, "
    "CASE WHEN h.header_idx IS NOT NULL AND l.skip_rows IS NOT NULL THEN h.header_idx = l.skip_rows END AS agrees, "
    "coalesce(d.data_rows, 0) AS data_rows "
    f"FROM ({LOCATE_HEADER_ROW_SQL}) h LEFT JOIN sheet_layouts l ON l.file_name = h.source_file "
    f"LEFT JOIN (SELECT source_file, count(*) AS data_rows FROM ({STRIP_PREAMBLE_SQL}) s GROUP BY source_file) d "
    "ON d.source_file = h.source_file"
)

UNION_ALL_SHEETS_SQL = (
    "SELECT r.source_file, r.row_idx, CASE l.skip_rows WHEN 3 THEN 'early' WHEN 4 THEN 'middle' WHEN 6 THEN 'late' END AS era, "
    f"{', '.join(f'r.cells[{i + 1}] AS {f}' for i, f in enumerate(SALE_FIELDS))} "
    "FROM sheet_rows r JOIN sheet_layouts l ON l.file_name = r.source_file WHERE r.row_idx > l.skip_rows"
)

_WORKBOOK_LINES = (
    f"SELECT source_file, row_idx, {BIND} FROM ({STRIP_PREAMBLE_SQL}) s "
    f"WHERE {decoder_of('source_file')} IS NOT NULL"
)

FULL_FROM_WORKBOOKS_SQL = clean_full_sql(f"({_WORKBOOK_LINES})", ("source_file", "row_idx"))

_LAYOUT_LINES = f"SELECT source_file, row_idx, {BIND} FROM ({READ_FIXED_LAYOUTS_SQL}) s"

MARKET_FROM_WORKBOOKS_SQL = (
    f"SELECT * FROM ({clean_market_sql(f'({_LAYOUT_LINES})', ('source_file', 'row_idx'))}) m "
    "WHERE year BETWEEN '2003' AND '2022'"
)

ROLLING_SALES_STREAM_SQL = (
    "SELECT source_file, row_idx, borough, neighborhood, building_class_category, address, apartment_number, zip_code, "
    f"sale_price, sale_date, year FROM ({clean_market_sql(f'({_LAYOUT_LINES})', ('source_file', 'row_idx'))}) m "
    "WHERE starts_with(source_file, 'rollingsales_')"
)

UNION_ALL_SQL = (
    f"SELECT r.source_file, r.row_idx, {', '.join(f'r.cells[{i + 1}] AS {f}' for i, f in enumerate(SALE_FIELDS))} "
    "FROM sheet_rows r JOIN sheet_layouts l ON l.file_name = r.source_file WHERE r.row_idx > l.skip_rows"
)
