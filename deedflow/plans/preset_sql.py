"""DuckDB SQL stating what the cleaning steps and presets return, over a ``sale_records`` view.

These are independent statements of the rules, used to test the Spark plans; the
fragments below spell each rule once so every statement applies it the same way.
"""

from __future__ import annotations

from deedflow.rules import (
    ADDRESS_PATCHES,
    CATEGORY_MERGES,
    FULL_NEIGHBORHOODS,
    MARKET_FILLS,
    MARKET_NEIGHBORHOODS,
    NULL_TOKENS,
    WHITESPACE,
)
from deedflow.schema import NUMERIC_TYPES, SALE_FIELDS

WS = "(" + "||".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"
TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"
NUMERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DUCK_TYPES = {"tinyint": "TINYINT", "smallint": "SMALLINT", "bigint": "BIGINT", "double": "DOUBLE"}


def q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def tok(expr: str) -> str:
    return f"(CASE WHEN ({expr}) IN {TOKENS} THEN NULL ELSE ({expr}) END)"


def tok_market(col: str) -> str:
    return tok(f"ltrim({col}, ' ')")


def num(expr: str, kind: str) -> str:
    t = f"trim({expr}, {WS})"
    d = f"(CASE WHEN regexp_full_match({t}, '{NUMERAL}') THEN TRY_CAST({t} AS DOUBLE) END)"
    if kind == "double":
        return d
    return f"TRY_CAST(trunc({d}) AS {DUCK_TYPES[kind]})"


def sale_date(expr: str) -> str:
    t = f"trim({expr}, {WS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({t}, '%Y-%m-%d') "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({t}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_strptime({t}, '%m/%d/%Y') END)"
    )


def year_of(expr: str) -> str:
    return f"strftime({expr}, '%Y')"


def replace_values(expr: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {q(k)} THEN {q(v)}" for k, v in mapping.items())
    return f"(CASE ({expr}) {whens} ELSE ({expr}) END)"


def category(expr: str) -> str:
    return replace_values(f"replace(rtrim({expr}, {WS}), '  ', ' ')", CATEGORY_MERGES)


def patched(column: str, address: str = "address") -> str:
    i = 0 if column == "year_built" else 1
    whens = " ".join(f"WHEN {q(a)} THEN {q(v[i])}" for a, v in ADDRESS_PATCHES.items() if v[i] is not None)
    return f"(CASE {address} {whens} ELSE {column} END)"


def split_addr(address: str) -> str:
    return f"(CASE WHEN strpos({address}, ',') > 0 THEN substr({address}, 1, strpos({address}, ',') - 1) ELSE {address} END)"


def split_apt(address: str, apartment: str) -> str:
    moved = f"(CASE WHEN strpos({address}, ',') > 0 THEN substr({address}, strpos({address}, ',') + 1) ELSE {apartment} END)"
    return f"replace({moved}, ',', '')"


def price_kept(col: str = "sale_price", floor: float = 125000.0) -> str:
    d = num(col, "double")
    return f"({d} IS NOT NULL AND NOT isnan({d}) AND {d} >= {floor})"


FIELDS = ", ".join(SALE_FIELDS)
NOT_BLANK = f"coalesce({FIELDS}) IS NOT NULL"

NULL_TOKENS_FULL_SQL = (
    "SELECT source_file, line_no, " + ", ".join(f"{tok(c)} AS {c}" for c in SALE_FIELDS) + " FROM sale_records"
)
NULL_TOKENS_MARKET_SQL = (
    "SELECT source_file, line_no, " + ", ".join(f"{tok_market(c)} AS {c}" for c in SALE_FIELDS) + " FROM sale_records"
)

DROP_BLANK_ROWS_SQL = f"SELECT * FROM ({NULL_TOKENS_FULL_SQL}) t WHERE {NOT_BLANK}"

CAST_NUMERIC_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(f"{num(c, k)} AS {c}" for c, k in NUMERIC_TYPES.items())
    + f" FROM ({NULL_TOKENS_FULL_SQL}) t"
)

PARSE_SALE_DATE_SQL = (
    f"SELECT source_file, line_no, {sale_date('sale_date')} AS sale_date, {year_of(sale_date('sale_date'))} AS year "
    f"FROM ({NULL_TOKENS_FULL_SQL}) t"
)

CAST_ZIP_SQL = (
    f"SELECT source_file, line_no, regexp_replace({tok('zip_code')}, '\\.0$', '') AS zip_full, "
    f"{num('coalesce(' + tok_market('zip_code') + ', ' + q('0') + ')', 'smallint')} AS zip_market FROM sale_records"
)

RECODE_NEIGHBORHOODS_SQL = (
    f"SELECT source_file, line_no, {replace_values(tok('neighborhood'), FULL_NEIGHBORHOODS)} AS neighborhood_full, "
    f"{replace_values('rtrim(' + tok_market('neighborhood') + ', ' + WS + ')', MARKET_NEIGHBORHOODS)} AS neighborhood_market "
    "FROM sale_records"
)

PATCH_BY_ADDRESS_SQL = (
    f"SELECT source_file, line_no, address, {patched('year_built')} AS year_built, {patched('zip_code')} AS zip_code "
    f"FROM ({NULL_TOKENS_FULL_SQL}) t"
)

CANONICALIZE_CATEGORIES_SQL = (
    f"SELECT source_file, line_no, building_class_category AS raw_category, "
    f"{category('building_class_category')} AS building_class_category FROM ({NULL_TOKENS_FULL_SQL}) t"
)

SPLIT_ADDRESS_SQL = (
    f"SELECT source_file, line_no, {split_addr('address')} AS address, {split_apt('address', 'apartment_number')} AS apartment_number "
    f"FROM ({NULL_TOKENS_FULL_SQL}) t"
)

FILL_NULLS_SQL = (
    "SELECT source_file, line_no, "
    + ", ".join(f"coalesce({c}, {q(v)}) AS {c}" for c, v in MARKET_FILLS.items())
    + f" FROM ({NULL_TOKENS_MARKET_SQL}) t"
)

FILTER_MIN_PRICE_SQL = (
    f"SELECT source_file, line_no, {num('sale_price', 'double')} AS sale_price FROM ({NULL_TOKENS_MARKET_SQL}) t "
    f"WHERE {price_kept()}"
)

NULL_INFINITIES_SQL = (
    f"SELECT source_file, line_no, CASE WHEN isinf(sale_price) THEN NULL ELSE sale_price END AS sale_price "
    f"FROM ({CAST_NUMERIC_SQL}) t"
)

OVERLAY_UPDATES_SQL = (
    f"SELECT source_file, line_no, {split_addr('address')} AS address, "
    f"CASE WHEN strpos(address, ',') > 0 THEN substr(address, strpos(address, ',') + 1) ELSE apartment_number END "
    f"AS apartment_number FROM ({NULL_TOKENS_FULL_SQL}) t"
)

DROP_DUPLICATES_SQL = (
    f"SELECT min(source_file || chr(0) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS k, count(*) AS copies, {FIELDS} "
    f"FROM ({NULL_TOKENS_FULL_SQL}) t GROUP BY ALL"
)
DROP_DUPLICATES_SQL = (
    "SELECT split_part(k, chr(0), 1) AS first_file, CAST(split_part(k, chr(0), 2) AS BIGINT) AS first_line, "
    f"copies, {FIELDS} FROM ({DROP_DUPLICATES_SQL}) d"
)


def clean_full_sql(source: str = "sale_records", lineage: tuple[str, str] = ("source_file", "line_no")) -> str:
    """The full preset over a view of raw lines with the given lineage."""
    l1, l2 = lineage
    tokens = f"SELECT {l1}, {l2}, " + ", ".join(f"{tok(c)} AS {c}" for c in SALE_FIELDS) + f" FROM {source}"
    a = "address"
    return (
        f"SELECT {l1}, {l2}, {num('borough', 'tinyint')} AS borough, "
        f"{replace_values('neighborhood', FULL_NEIGHBORHOODS)} AS neighborhood, "
        f"{category('building_class_category')} AS building_class_category, tax_class_as_of_final_roll, "
        f"{num('block', 'smallint')} AS block, {num('lot', 'smallint')} AS lot, building_class_as_of_final_roll, "
        f"{split_addr(a)} AS address, {split_apt(a, 'apartment_number')} AS apartment_number, "
        f"regexp_replace({patched('zip_code')}, '\\.0$', '') AS zip_code, "
        f"{num('residential_units', 'smallint')} AS residential_units, {num('commercial_units', 'smallint')} AS commercial_units, "
        f"{num('total_units', 'smallint')} AS total_units, {num('land_square_feet', 'bigint')} AS land_square_feet, "
        f"{num('gross_square_feet', 'bigint')} AS gross_square_feet, {num(patched('year_built'), 'smallint')} AS year_built, "
        f"{num('tax_class_at_time_of_sale', 'tinyint')} AS tax_class_at_time_of_sale, building_class_at_time_of_sale, "
        f"{num('sale_price', 'double')} AS sale_price, {sale_date('sale_date')} AS sale_date "
        f"FROM ({tokens}) t WHERE {NOT_BLANK}"
    )


def clean_market_sql(source: str = "sale_records", lineage: tuple[str, str] = ("source_file", "line_no")) -> str:
    """The market preset over a view of raw lines with the given lineage."""
    l1, l2 = lineage
    tokens = f"SELECT {l1}, {l2}, " + ", ".join(f"{tok_market(c)} AS {c}" for c in SALE_FIELDS) + f" FROM {source}"
    a = "address"

    def filled(expr: str, kind: str) -> str:
        return num(f"coalesce({expr}, '0')", kind)

    return (
        f"SELECT {l1}, {l2}, {num('borough', 'tinyint')} AS borough, "
        f"{replace_values('rtrim(neighborhood, ' + WS + ')', MARKET_NEIGHBORHOODS)} AS neighborhood, "
        f"{category('coalesce(building_class_category, ' + q('0') + ')')} AS building_class_category, "
        f"tax_class_as_of_final_roll, {num('block', 'smallint')} AS block, {num('lot', 'smallint')} AS lot, "
        f"building_class_as_of_final_roll, {split_addr(a)} AS address, {split_apt(a, 'apartment_number')} AS apartment_number, "
        f"{filled(patched('zip_code'), 'smallint')} AS zip_code, "
        f"{filled('residential_units', 'smallint')} AS residential_units, {filled('commercial_units', 'smallint')} AS commercial_units, "
        f"{filled('total_units', 'smallint')} AS total_units, {filled('land_square_feet', 'bigint')} AS land_square_feet, "
        f"{filled('gross_square_feet', 'bigint')} AS gross_square_feet, {filled(patched('year_built'), 'smallint')} AS year_built, "
        f"{num('tax_class_at_time_of_sale', 'tinyint')} AS tax_class_at_time_of_sale, building_class_at_time_of_sale, "
        f"{num('sale_price', 'double')} AS sale_price, {sale_date('sale_date')} AS sale_date, "
        f"{year_of(sale_date('sale_date'))} AS year "
        f"FROM ({tokens}) t WHERE {price_kept()}"
    )


CLEAN_FULL_SQL = clean_full_sql()
CLEAN_MARKET_SQL = clean_market_sql()
EXPORTED_MARKET_SQL = f"SELECT * FROM ({CLEAN_MARKET_SQL}) m WHERE year BETWEEN '2003' AND '2022'"

CLEAN_FULL_STREAM_SQL = (
    "SELECT source_file, line_no, borough, neighborhood, building_class_category, address, apartment_number, "
    f"zip_code, year_built, sale_price, sale_date FROM ({CLEAN_FULL_SQL}) c"
)

EXPORT_MARKET_BY_YEAR_SQL = f"SELECT year, count(*) AS rows FROM ({EXPORTED_MARKET_SQL}) m GROUP BY year"

RSTRIP_TEXT_SQL = (
    f"SELECT source_file, line_no, rtrim(building_class_category, {WS}) AS building_class_category, "
    f"rtrim(neighborhood, {WS}) AS neighborhood FROM ({NULL_TOKENS_FULL_SQL}) t"
)
REPLACE_DOUBLE_SPACES_SQL = (
    f"SELECT source_file, line_no, replace(rtrim(building_class_category, {WS}), '  ', ' ') AS building_class_category "
    f"FROM ({NULL_TOKENS_FULL_SQL}) t"
)
STRIP_COMMAS_SQL = f"SELECT source_file, line_no, replace(apartment_number, ',', '') AS apartment_number FROM ({NULL_TOKENS_FULL_SQL}) t"
SALE_YEAR_SQL = f"SELECT source_file, line_no, year FROM ({PARSE_SALE_DATE_SQL}) t"
DROP_COLUMNS_SQL = f"SELECT * EXCLUDE (easement) FROM ({NULL_TOKENS_FULL_SQL}) t"
FILTER_CONTAINS_SQL = f"SELECT source_file, line_no, address FROM ({NULL_TOKENS_FULL_SQL}) t WHERE strpos(address, ',') > 0"
FILTER_YEARS_SQL = EXPORTED_MARKET_SQL
WRITE_BY_YEAR_SQL = EXPORT_MARKET_BY_YEAR_SQL
