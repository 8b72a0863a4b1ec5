"""Row-local cleaning steps of the two presets.

Each step exists at two levels. The row level maps a dict of column expressions
(``Row``) to a new one; it is pure Python and costs nothing until Spark plans it,
so a preset composes all of its steps into a single projection and filter. The
DataFrame level (``null_tokens(df)``, ``split_address(df)``, ...) applies one step
to a table. Either way the work is native expressions in one whole-stage-codegen
span, with no shuffle and no Python in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.dates import parse_sale_date, sale_year
from deedflow.functions.numbers import null_infinity, parse_numeral, strip_trailing_point_zero, to_number
from deedflow.functions.text import (
    null_token_of,
    replace_double_spaces,
    replace_whole,
    rstrip_whitespace,
    strip_commas,
)
from deedflow.rules import (
    ADDRESS_PATCHES,
    CATEGORY_MERGES,
    FULL_NEIGHBORHOODS,
    MARKET_FILLS,
    MARKET_NEIGHBORHOODS,
    MIN_PRICE,
    NULL_TOKENS,
)
from deedflow.schema import NUMERIC_TYPES, SALE_FIELDS

PRESETS = ("full", "market")

Row = dict[str, Column]


def _check_preset(preset: str) -> None:
    if preset not in PRESETS:
        raise ValueError(f"unknown preset {preset!r}; expected one of {PRESETS}")


def row_of(df: DataFrame) -> Row:
    """The columns of ``df`` as a row of expressions."""
    return {c: F.col(f"`{c}`") for c in df.columns}


def project(df: DataFrame, row: Row) -> DataFrame:
    """Select ``row`` from ``df``, keeping the row's column order."""
    return df.select(*[v.alias(k) for k, v in row.items()])


# ---- row level ---------------------------------------------------------------


def tokens_row(row: Row, preset: str = "full", fields: Sequence[str] = SALE_FIELDS, tokens: Iterable[str] = NULL_TOKENS) -> Row:
    """Null-token rule on the input columns ``fields``; ``market`` first strips leading U+0020 spaces.

    This is the first step of every chain: it reads the named input columns.
    """
    _check_preset(preset)
    tokens = list(tokens)
    out = dict(row)
    for f in fields:
        out[f] = null_token_of(f, preset == "market", tokens)
    return out


def not_blank(row: Row, fields: Sequence[str] = SALE_FIELDS) -> Column:
    """True when at least one of ``fields`` is not null."""
    return F.greatest(*[row[f].isNotNull() for f in fields])


def recode_row(row: Row, preset: str = "full", mapping: Mapping[str, str] | None = None, column: str = "neighborhood") -> Row:
    """Neighborhood codes to names; ``market`` removes trailing whitespace first."""
    _check_preset(preset)
    c = row[column]
    if preset == "market":
        value = replace_whole(rstrip_whitespace(c), MARKET_NEIGHBORHOODS if mapping is None else mapping)
    else:
        value = replace_whole(c, FULL_NEIGHBORHOODS if mapping is None else mapping)
    return {**row, column: value}


def patch_row(row: Row, patches: Mapping[str, tuple[str | None, str | None]] = ADDRESS_PATCHES) -> Row:
    """Set year_built and zip_code for exact addresses; a None in a patch keeps the value."""
    address = row["address"]
    out = dict(row)
    for i, column in enumerate(("year_built", "zip_code")):
        hits = [(a, v[i]) for a, v in patches.items() if v[i] is not None]
        if not hits:
            continue
        case = F.when(address == F.lit(hits[0][0]), F.lit(hits[0][1]))
        for a, v in hits[1:]:
            case = case.when(address == F.lit(a), F.lit(v))
        out[column] = case.otherwise(row[column])
    return out


def numeric_row(row: Row, types: Mapping[str, str] = NUMERIC_TYPES) -> Row:
    """Numeral text to typed numbers; unreadable or out-of-range values become null."""
    return {**row, **{c: to_number(row[c], t) for c, t in types.items()}}


def zip_row(row: Row, preset: str = "full", column: str = "zip_code") -> Row:
    """Postal code as text without a trailing '.0' (``full``) or as smallint, 0 for null (``market``)."""
    _check_preset(preset)
    c = row[column]
    if preset == "market":
        return {**row, column: to_number(F.coalesce(c, F.lit("0")), "smallint")}
    return {**row, column: strip_trailing_point_zero(c)}


def dates_row(row: Row, column: str = "sale_date") -> Row:
    """Sale date text to a timestamp without zone."""
    return {**row, column: parse_sale_date(row[column])}


def year_row(row: Row, column: str = "sale_date", year: str = "year") -> Row:
    """Add the four-digit sale year of a parsed date, as text."""
    return {**row, year: sale_year(row[column])}


def canonical_category(c: Column, merges: Mapping[str, str] = CATEGORY_MERGES) -> Column:
    """Trailing whitespace removed, double spaces halved once, known variants merged."""
    return replace_whole(replace_double_spaces(rstrip_whitespace(c)), merges)


def categories_row(row: Row, merges: Mapping[str, str] = CATEGORY_MERGES, column: str = "building_class_category") -> Row:
    """Normalized building class category."""
    return {**row, column: canonical_category(row[column], merges)}


def split_row(row: Row) -> Row:
    """Text after the address's first comma replaces the unit; then all commas leave the unit."""
    address = row["address"]
    has_comma = address.contains(",")
    parts = F.split(address, ",", 2)
    apartment = F.when(has_comma, F.get(parts, 1)).otherwise(row["apartment_number"])
    return {
        **row,
        "address": F.when(has_comma, F.get(parts, 0)).otherwise(address),
        "apartment_number": strip_commas(apartment),
    }


def fill_row(row: Row, fills: Mapping[str, str] = MARKET_FILLS) -> Row:
    """Nulls replaced by the given text, column by column."""
    return {**row, **{c: F.coalesce(row[c], F.lit(v)) for c, v in fills.items()}}


def price_kept(row: Row, floor: float = MIN_PRICE, column: str = "sale_price") -> Column:
    """The price is a number, not NaN, and at least ``floor``."""
    p = parse_numeral(row[column])
    return p.isNotNull() & ~F.isnan(p) & (p >= F.lit(float(floor)))


# ---- DataFrame level ----------------------------------------------------------


def null_tokens(
    df: DataFrame, preset: str = "full", fields: Sequence[str] = SALE_FIELDS, tokens: Iterable[str] = NULL_TOKENS
) -> DataFrame:
    """Turn missing-value tokens in the sale fields into nulls.

    ``market`` first removes leading U+0020 spaces from every field, as its reader
    skips spaces after delimiters; ``full`` keeps the text as exported.
    """
    return project(df, tokens_row(row_of(df), preset, fields, tokens))


def drop_blank_rows(df: DataFrame, fields: Sequence[str] = SALE_FIELDS) -> DataFrame:
    """Drop rows whose data fields are all null; lineage columns do not count."""
    return df.where(not_blank(row_of(df), fields))


def recode_neighborhoods(
    df: DataFrame, preset: str = "full", mapping: Mapping[str, str] | None = None, column: str = "neighborhood"
) -> DataFrame:
    """Replace wrong neighborhood codes by names (exact match in ``full``, after trailing trim in ``market``)."""
    return project(df, recode_row(row_of(df), preset, mapping, column))


def patch_by_address(df: DataFrame, patches: Mapping[str, tuple[str | None, str | None]] = ADDRESS_PATCHES) -> DataFrame:
    """Correct year_built and zip_code of listed addresses; runs before addresses are split."""
    return project(df, patch_row(row_of(df), patches))


def cast_numeric(df: DataFrame, types: Mapping[str, str] = NUMERIC_TYPES) -> DataFrame:
    """Convert numeral text to typed numbers; unreadable or out-of-range values become null."""
    return project(df, numeric_row(row_of(df), types))


def cast_zip(df: DataFrame, preset: str = "full", column: str = "zip_code") -> DataFrame:
    """Postal code as ``full`` keeps it (text) or as ``market`` does (smallint)."""
    return project(df, zip_row(row_of(df), preset, column))


def parse_dates(df: DataFrame, column: str = "sale_date") -> DataFrame:
    """Parse the sale date text into a timestamp without zone."""
    return project(df, dates_row(row_of(df), column))


def add_sale_year(df: DataFrame, column: str = "sale_date", year: str = "year") -> DataFrame:
    """Add the four-digit sale year as text."""
    return project(df, year_row(row_of(df), column, year))


def canonicalize_categories(
    df: DataFrame, merges: Mapping[str, str] = CATEGORY_MERGES, column: str = "building_class_category"
) -> DataFrame:
    """Normalize building class category spellings; not idempotent, so run it once."""
    return project(df, categories_row(row_of(df), merges, column))


def split_address(df: DataFrame) -> DataFrame:
    """Move the text after an address's first comma into apartment_number, then drop all commas there.

    The moved text keeps its leading space and replaces the old unit even when empty.
    """
    return project(df, split_row(row_of(df)))


def fill_nulls(df: DataFrame, fills: Mapping[str, str] = MARKET_FILLS) -> DataFrame:
    """Fill nulls with the given text, column by column."""
    return project(df, fill_row(row_of(df), fills))


def price_value(column: str = "sale_price") -> Column:
    """The sale price text converted by the numeral rule."""
    return parse_numeral(F.col(column))


def filter_min_price(df: DataFrame, floor: float = MIN_PRICE, column: str = "sale_price") -> DataFrame:
    """Keep rows whose price is a number, not NaN, and at least ``floor``; null and unreadable prices go."""
    return df.where(price_kept(row_of(df), floor, column))


def null_infinities(df: DataFrame, column: str = "sale_price") -> DataFrame:
    """Turn +/- infinity in a converted double column into null."""
    return df.withColumn(column, null_infinity(F.col(column)))


def overlay_updates(base: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overwrite cells of ``base`` with the non-null cells of the ``updates`` row with the same key.

    Adds no rows: update keys absent from ``base`` are ignored. Update keys must be
    unique. The join is a left outer equi-join on the keys, shuffled on them.
    """
    keys = list(keys)
    cols = [c for c in updates.columns if c not in keys]
    u = updates.select(*keys, *[F.col(c).alias(f"__upd_{c}") for c in cols])
    joined = base.join(u, on=keys, how="left")
    return joined.select(
        *[F.coalesce(F.col(f"__upd_{c}"), F.col(c)).alias(c) if c in cols else F.col(c) for c in base.columns]
    )


def address_split_updates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update rows for addresses with a comma: the text before it as address, after it as unit."""
    address = F.col("address")
    parts = F.split(address, ",", 2)
    return df.where(address.contains(",")).select(
        *keys, F.get(parts, 0).alias("address"), F.get(parts, 1).alias("apartment_number")
    )


def drop_duplicates(
    df: DataFrame, fields: Sequence[str] = SALE_FIELDS, lineage: Sequence[str] = ("source_file", "line_no")
) -> DataFrame:
    """Collapse rows that repeat all ``fields`` into one, with the copy count and the first lineage.

    Null equals null. The aggregation combines map-side, so a group of many copies
    never lands whole in one task.
    """
    first = F.min(F.struct(*[F.col(c) for c in lineage])).alias("__first")
    out = df.groupBy(*fields).agg(first, F.count(F.lit(1)).alias("copies"))
    return out.select(
        F.col("__first").getField(lineage[0]).alias("first_file"),
        F.col("__first").getField(lineage[1]).alias("first_line"),
        "copies",
        *fields,
    )
