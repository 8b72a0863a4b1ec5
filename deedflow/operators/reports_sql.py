"""DuckDB SQL stating what the audit reports return, over a ``sale_records`` view."""

from __future__ import annotations

from deedflow.plans.preset_sql import (
    CLEAN_FULL_SQL,
    CLEAN_MARKET_SQL,
    DROP_BLANK_ROWS_SQL,
    FIELDS,
    NOT_BLANK,
    NULL_TOKENS_FULL_SQL,
    NULL_TOKENS_MARKET_SQL,
    WS,
    category,
    num,
    price_kept,
    q,
    replace_values,
    sale_date,
    tok,
    tok_market,
)
from deedflow.rules import ADDRESS_PATCHES, FULL_NEIGHBORHOODS, MARKET_NEIGHBORHOODS
from deedflow.schema import NUMERIC_TYPES, SALE_FIELDS

TABLE_SHAPE_SQL = (
    "SELECT * FROM (VALUES "
    "('full', 'raw', (SELECT count(*) FROM sale_records), 21), "
    f"('full', 'clean', (SELECT count(*) FROM ({CLEAN_FULL_SQL}) f), 20), "
    "('market', 'raw', (SELECT count(*) FROM sale_records), 21), "
    f"('market', 'clean', (SELECT count(*) FROM ({CLEAN_MARKET_SQL}) m), 21)"
    ") AS t(preset, stage, rows, data_columns)"
)

_MARKET_KEPT_TOKENS = f"SELECT * FROM ({NULL_TOKENS_MARKET_SQL}) t WHERE {price_kept()}"

CARDINALITY_REPORT_SQL = (
    "SELECT * FROM (VALUES "
    f"('full', 'building_class_category', (SELECT count(DISTINCT building_class_category) FROM ({DROP_BLANK_ROWS_SQL}) a), "
    f"(SELECT count(DISTINCT building_class_category) FROM ({CLEAN_FULL_SQL}) b)), "
    f"('full', 'neighborhood', (SELECT count(DISTINCT neighborhood) FROM ({DROP_BLANK_ROWS_SQL}) a), "
    f"(SELECT count(DISTINCT neighborhood) FROM ({CLEAN_FULL_SQL}) b)), "
    f"('market', 'building_class_category', (SELECT count(DISTINCT coalesce(building_class_category, '0')) FROM ({_MARKET_KEPT_TOKENS}) a), "
    f"(SELECT count(DISTINCT building_class_category) FROM ({CLEAN_MARKET_SQL}) b)), "
    f"('market', 'neighborhood', (SELECT count(DISTINCT neighborhood) FROM ({_MARKET_KEPT_TOKENS}) a), "
    f"(SELECT count(DISTINCT neighborhood) FROM ({CLEAN_MARKET_SQL}) b))"
    ") AS t(preset, column_name, before, after)"
)

DISTINCT_VALUES_SQL = (
    "SELECT building_class_category, CAST(row_number() OVER (ORDER BY building_class_category COLLATE C) AS INTEGER) AS position "
    f"FROM (SELECT DISTINCT building_class_category FROM ({CLEAN_MARKET_SQL}) m WHERE building_class_category IS NOT NULL) d"
)

_MARKET_COLUMNS = [
    ("source_file", "string"), ("line_no", "bigint"), ("borough", "tinyint"), ("neighborhood", "string"),
    ("building_class_category", "string"), ("tax_class_as_of_final_roll", "string"), ("block", "smallint"),
    ("lot", "smallint"), ("building_class_as_of_final_roll", "string"), ("address", "string"),
    ("apartment_number", "string"), ("zip_code", "smallint"), ("residential_units", "smallint"),
    ("commercial_units", "smallint"), ("total_units", "smallint"), ("land_square_feet", "bigint"),
    ("gross_square_feet", "bigint"), ("year_built", "smallint"), ("tax_class_at_time_of_sale", "tinyint"),
    ("building_class_at_time_of_sale", "string"), ("sale_price", "double"), ("sale_date", "timestamp_ntz"),
    ("year", "string"),
]

PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, {q(c)} AS column_name, {q(t)} AS data_type, "
    f"(SELECT count({c}) FROM ({CLEAN_MARKET_SQL}) m) AS non_null"
    for i, (c, t) in enumerate(_MARKET_COLUMNS)
)

PREVIEW_ROWS_SQL = (
    "SELECT source_file, line_no, borough, neighborhood, building_class_category, address, apartment_number, "
    f"zip_code, sale_price, sale_date, year FROM ({CLEAN_MARKET_SQL}) m "
    "ORDER BY source_file COLLATE C, line_no LIMIT 5"
)

_CHECKED = [(c, k) for c, k in NUMERIC_TYPES.items()] + [("sale_date", "date")]

QUARANTINE_CAST_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT source_file, line_no, {q(c)} AS column_name, {c} AS raw_value FROM ({NULL_TOKENS_FULL_SQL}) t "
    f"WHERE {c} IS NOT NULL AND {(sale_date(c) if k == 'date' else num(c, k))} IS NULL"
    for c, k in _CHECKED
)

FILE_QUALITY_REPORT_SQL = (
    f"WITH t AS ({NULL_TOKENS_FULL_SQL}), "
    f"r AS (SELECT source_file, row_number() OVER (PARTITION BY {FIELDS} ORDER BY source_file COLLATE C, line_no) AS rn FROM t) "
    "SELECT f.source_file, f.lines, f.blank, coalesce(r2.repeats, 0) AS repeats, f.no_price, f.no_date, f.late FROM ("
    f"SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE NOT ({NOT_BLANK})) AS blank, "
    f"count(*) FILTER (WHERE {num('sale_price', 'double')} IS NULL) AS no_price, "
    f"count(*) FILTER (WHERE {sale_date('sale_date')} IS NULL) AS no_date, "
    f"count(*) FILTER (WHERE {sale_date('sale_date')} IS NOT NULL AND strftime({sale_date('sale_date')}, '%Y') <> substr(source_file, 1, 4)) AS late "
    "FROM t GROUP BY source_file) f "
    "LEFT JOIN (SELECT source_file, count(*) AS repeats FROM r WHERE rn > 1 GROUP BY source_file) r2 USING (source_file)"
)

_RULES = (
    [(f"neighborhood:{c}", f"neighborhood = {q(c)}") for c in FULL_NEIGHBORHOODS]
    + [(f"address:{a}", f"address = {q(a)}") for a in ADDRESS_PATCHES]
    + [
        ("category:merged", f"building_class_category IS NOT NULL AND {category('building_class_category')} <> building_class_category"),
        ("address:split", "strpos(address, ',') > 0"),
    ]
)

RULE_HITS_SQL = " UNION ALL ".join(
    f"SELECT {q(name)} AS rule, count(*) FILTER (WHERE {cond}) AS lines FROM ({DROP_BLANK_ROWS_SQL}) t"
    for name, cond in _RULES
)

NEIGHBORHOOD_SPELLINGS_SQL = (
    f"SELECT nb AS neighborhood, count(DISTINCT raw) AS spellings, count(*) AS lines FROM ("
    f"SELECT neighborhood AS raw, {replace_values('rtrim(' + tok_market('neighborhood') + ', ' + WS + ')', MARKET_NEIGHBORHOODS)} AS nb "
    "FROM sale_records) s WHERE nb IS NOT NULL GROUP BY nb"
)

CSV_ROUND_TRIP_SQL = NULL_TOKENS_FULL_SQL

__all__ = [n for n in dir() if n.endswith("_SQL")] + ["tok", "SALE_FIELDS"]
