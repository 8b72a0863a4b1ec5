"""Audit reports over the sale lines and the cleaned tables.

Each report is one aggregation pass where possible: counts that belong to
different row subsets are conditional aggregates over the same scan instead of
separate jobs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.dates import parse_sale_date, sale_year
from deedflow.functions.numbers import to_number
from deedflow.functions.text import null_token_of, replace_whole, rstrip_whitespace
from deedflow.operators.cleaning import canonical_category, patch_row, price_value, row_of, tokens_row
from deedflow.rules import (
    ADDRESS_PATCHES,
    CATEGORY_MERGES,
    FULL_NEIGHBORHOODS,
    MARKET_NEIGHBORHOODS,
    MIN_PRICE,
    NULL_TOKENS,
)
from deedflow.schema import CLEAN_FIELDS, NUMERIC_TYPES, SALE_FIELDS
from deedflow.workspace import ensure_checkpoint_dir


def _full(c: str) -> Column:
    return null_token_of(c, False, NULL_TOKENS)


def _market(c: str) -> Column:
    return null_token_of(c, True, NULL_TOKENS)


def _not_blank_full() -> Column:
    return F.greatest(*[_full(f).isNotNull() for f in SALE_FIELDS])


def _market_kept() -> Column:
    p = to_number(_market("sale_price"), "double")
    return p.isNotNull() & ~F.isnan(p) & (p >= F.lit(MIN_PRICE))


def table_shape(raw: DataFrame) -> DataFrame:
    """Rows and data columns before and after each preset, from one pass over the raw lines."""
    counts = raw.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(_not_blank_full()).alias("full"),
        F.count_if(_market_kept()).alias("market"),
    )
    def row(preset: str, stage: str, rows: str, width: int) -> Column:
        return F.struct(
            F.lit(preset).alias("preset"),
            F.lit(stage).alias("stage"),
            F.col(rows).alias("rows"),
            F.lit(width).alias("data_columns"),
        )

    return counts.select(
        F.inline(
            F.array(
                row("full", "raw", "raw", len(SALE_FIELDS)),
                row("full", "clean", "full", len(CLEAN_FIELDS)),
                row("market", "raw", "raw", len(SALE_FIELDS)),
                row("market", "clean", "market", len(CLEAN_FIELDS) + 1),
            )
        )
    )


def _cardinality_columns(exact: bool, category: str, neighborhood: str, full_kept: Column, market_kept: Column) -> list[Column]:
    def distinct(c: Column) -> Column:
        return F.count_distinct(c) if exact else F.approx_count_distinct(c, 0.01)

    full_cat, full_nb = _full(category), _full(neighborhood)
    market_cat = F.coalesce(_market(category), F.lit("0"))
    market_nb = _market(neighborhood)
    is_cat, is_nb = (F.col("field") == "cat", F.col("field") == "nb") if exact else (F.lit(True), F.lit(True))
    return [
        distinct(F.when(full_kept & is_cat, full_cat)).alias("full_cat_before"),
        distinct(F.when(full_kept & is_cat, canonical_category(full_cat))).alias("full_cat_after"),
        distinct(F.when(full_kept & is_nb, full_nb)).alias("full_nb_before"),
        distinct(F.when(full_kept & is_nb, replace_whole(full_nb, FULL_NEIGHBORHOODS))).alias("full_nb_after"),
        distinct(F.when(market_kept & is_cat, market_cat)).alias("market_cat_before"),
        distinct(F.when(market_kept & is_cat, canonical_category(market_cat))).alias("market_cat_after"),
        distinct(F.when(market_kept & is_nb, market_nb)).alias("market_nb_before"),
        distinct(F.when(market_kept & is_nb, replace_whole(rstrip_whitespace(market_nb), MARKET_NEIGHBORHOODS))).alias("market_nb_after"),
    ]


def _raw_values(raw: DataFrame) -> DataFrame:
    """Distinct raw categories and neighborhoods, and whether any line that a preset keeps has them."""
    both = F.array(*[F.struct(F.lit(f).alias("field"), F.col(c).alias("value")) for f, c in (("cat", "building_class_category"), ("nb", "neighborhood"))])
    values = raw.select(_not_blank_full().alias("in_full"), _market_kept().alias("in_market"), F.explode(both).alias("v"))
    return values.groupBy("v.field", "v.value").agg(F.max("in_full").alias("in_full"), F.max("in_market").alias("in_market"))


def _cardinality(raw: DataFrame, exact: bool) -> DataFrame:
    if exact:
        # Cleaning and counting the few distinct raw values equals cleaning and counting all lines.
        counts = _raw_values(raw).agg(*_cardinality_columns(True, "value", "value", F.col("in_full"), F.col("in_market")))
    else:
        counts = raw.agg(*_cardinality_columns(False, "building_class_category", "neighborhood", _not_blank_full(), _market_kept()))
    kind = "bigint" if exact else "double"
    rows = []
    for preset in ("full", "market"):
        for name, short in (("building_class_category", "cat"), ("neighborhood", "nb")):
            rows.append(
                F.struct(
                    F.lit(preset).alias("preset"),
                    F.lit(name).alias("column_name"),
                    F.col(f"{preset}_{short}_before").cast(kind).alias("before"),
                    F.col(f"{preset}_{short}_after").cast(kind).alias("after"),
                )
            )
    return counts.select(F.inline(F.array(*rows)))


def cardinality_report(raw: DataFrame) -> DataFrame:
    """Exact distinct category and neighborhood counts before and after each preset's cleaning."""
    return _cardinality(raw, exact=True)


def approx_cardinality_report(raw: DataFrame) -> DataFrame:
    """As ``cardinality_report`` with HyperLogLog++ estimates (1% relative standard deviation)."""
    return _cardinality(raw, exact=False)


def sorted_positions(values: DataFrame, column: str, position: str = "position") -> DataFrame:
    """Number the rows of ``values`` from 1 in ascending order of ``column``.

    The rows are range-sorted once and kept as a checkpoint. Each sorted partition then
    needs only the number of rows before it, from a table with one row per partition.
    """
    ensure_checkpoint_dir(values.sparkSession)
    # The generated id holds the partition in its upper bits and the place in it in the lower 33.
    ordered = values.orderBy(F.col(column).asc()).withColumn("__id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__id", 33).alias("__part")
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy(part).agg(F.count(F.lit(1)).alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")
    )
    place = F.col("__id") - F.shiftleft("__part", 33) + F.col("__before") + 1
    return ordered.withColumn("__part", F.shiftright("__id", 33)).join(offsets, on="__part").select(
        *values.columns, place.cast("int").alias(position)
    )


def distinct_values(market: DataFrame, column: str = "building_class_category") -> DataFrame:
    """Distinct non-null values of ``column`` with their 1-based position in code-point order."""
    vals = market.select(column).where(F.col(column).isNotNull()).distinct()
    return sorted_positions(vals, column)


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, type and non-null count (NaN counts), in one pass."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def preview_rows(df: DataFrame, order: Sequence[str] = ("source_file", "line_no"), n: int = 5, columns: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in load order (a distributed top-k, not a full sort)."""
    out = df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
    return out.select(*columns) if columns else out


CHECKED_COLUMNS = (*NUMERIC_TYPES.keys(), "sale_date")


def quarantine_cast_failures(raw: DataFrame, lineage: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Every present value of a numeric field or the sale date that does not convert."""
    cells = []
    for c in CHECKED_COLUMNS:
        v = _full(c)
        conv = parse_sale_date(v) if c == "sale_date" else to_number(v, NUMERIC_TYPES[c])
        cells.append(
            F.struct(F.lit(c).alias("column_name"), v.alias("raw_value"), (v.isNotNull() & conv.isNull()).alias("bad"))
        )
    exploded = raw.select(*lineage, F.explode(F.array(*cells)).alias("x"))
    return exploded.where(F.col("x.bad")).select(*lineage, "x.column_name", "x.raw_value")


def conversion_failures(raw: DataFrame, lineage: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Columns whose present values do not all convert in the full preset.

    Per column: the number of lines that fail, and the first of them with its value. One
    pass with a fixed-size aggregate.
    """
    row = patch_row(tokens_row(row_of(raw), "full"))
    aggs, cells = [], []
    for c in CHECKED_COLUMNS:
        v = row[c]
        conv = parse_sale_date(v) if c == "sale_date" else to_number(v, NUMERIC_TYPES[c])
        line = F.struct(F.col(lineage[0]).alias("file"), F.col(lineage[1]).alias("line"), v.alias("value"))
        bad = F.when(v.isNotNull() & conv.isNull(), line)
        aggs += [F.count(bad).alias(f"{c}_n"), F.min(bad).alias(f"{c}_first")]
        first = F.col(f"{c}_first")
        cells.append(
            F.struct(
                F.lit(c).alias("column_name"), F.col(f"{c}_n").alias("failures"), first["file"].alias("first_file"),
                first["line"].alias("first_line"), first["value"].alias("first_value"),
            )
        )
    return raw.agg(*aggs).select(F.inline(F.array(*cells))).where(F.col("failures") > 0)


def file_quality_report(raw: DataFrame) -> DataFrame:
    """Per staged file: lines, blank, repeated, unpriced, undated and late lines.

    A repeat is a line whose 21 fields equal those of an earlier line anywhere.
    A file's repeats are its lines less the combinations of fields that appear first in
    it, so two aggregates with map-side combining suffice.
    """
    fields = [_full(f).alias(f) for f in SALE_FIELDS]
    lines = raw.select("source_file", "line_no", *fields)
    firsts = (
        lines.groupBy(*SALE_FIELDS).agg(F.min("source_file").alias("source_file"))
        .groupBy("source_file").agg(F.count(F.lit(1)).alias("firsts"))
    )
    date = parse_sale_date(F.col("sale_date"))
    price = to_number(F.col("sale_price"), "double")
    blank = ~F.greatest(*[F.col(f).isNotNull() for f in SALE_FIELDS])
    per_file = lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(blank).alias("blank"),
        F.count_if(price.isNull()).alias("no_price"),
        F.count_if(date.isNull()).alias("no_date"),
        F.count_if(date.isNotNull() & (sale_year(date) != F.substring(F.col("source_file"), 1, 4))).alias("late"),
    )
    return per_file.join(firsts, on="source_file", how="left").select(
        "source_file", "lines", "blank", (F.col("lines") - F.coalesce(F.col("firsts"), F.lit(0))).alias("repeats"),
        "no_price", "no_date", "late",
    )


def late_lines_report(raw: DataFrame) -> DataFrame:
    """Per (file, borough): lines sold before the file's report year, and their share of all lines of the file.

    The report year is the first four characters of the file name; files where these are
    not digits give no rows. Lines without a date are not late.
    """
    year = F.substring("source_file", 1, 4)
    sold = sale_year(parse_sale_date(_full("sale_date")))
    rows = raw.where(year.rlike("^[0-9]{4}$")).select("source_file", to_number(_full("borough"), "tinyint").alias("borough"), (sold < year).alias("is_late"))
    counts = rows.groupBy("source_file", "borough").agg(F.count(F.lit(1)).alias("lines"), F.count_if("is_late").alias("late"))
    # One row per file and borough is left for the file's total.
    total = F.sum("lines").over(Window.partitionBy("source_file"))
    return counts.withColumn("share", F.col("late") / total).where("late > 0").select("source_file", "borough", "late", "share")


def rule_hits(raw: DataFrame) -> DataFrame:
    """How many non-blank lines each rule of the full preset changes; unused rules give 0."""
    kept = raw.where(_not_blank_full())
    nb = _full("neighborhood")
    addr = _full("address")
    cat = _full("building_class_category")
    aggs = []
    names = []
    for code in FULL_NEIGHBORHOODS:
        names.append(f"neighborhood:{code}")
        aggs.append(F.count_if(nb == F.lit(code)))
    for a in ADDRESS_PATCHES:
        names.append(f"address:{a}")
        aggs.append(F.count_if(addr == F.lit(a)))
    names.append("category:merged")
    aggs.append(F.count_if(cat.isNotNull() & (canonical_category(cat, CATEGORY_MERGES) != cat)))
    names.append("address:split")
    aggs.append(F.count_if(addr.contains(",")))
    counts = kept.agg(*[a.alias(f"r{i}") for i, a in enumerate(aggs)])
    rows = [F.struct(F.lit(n).alias("rule"), F.col(f"r{i}").alias("lines")) for i, n in enumerate(names)]
    return counts.select(F.inline(F.array(*rows)))


def neighborhood_spellings(raw: DataFrame) -> DataFrame:
    """Per cleaned market neighborhood: distinct raw spellings mapping to it and its line count."""
    clean = replace_whole(rstrip_whitespace(_market("neighborhood")), MARKET_NEIGHBORHOODS)
    rows = raw.select(F.col("neighborhood").alias("raw"), clean.alias("neighborhood")).where(
        F.col("neighborhood").isNotNull()
    )
    return rows.groupBy("neighborhood").agg(
        F.count_distinct("raw").alias("spellings"), F.count(F.lit(1)).alias("lines")
    )
