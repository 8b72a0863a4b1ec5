"""Ready-made jobs over a folder of input tables, one function per report or step.

Each function takes ``(spark, folder)`` where ``folder`` holds the job's Parquet
tables (``sale_records``, ``sheet_rows``, ``sheet_layouts``, ``listing_pages``,
``fetch_responses``, ``raw_files``, ``workbook_files``) and returns a DataFrame. Functions whose job
writes files (landing, staging, exports, streams) write under a fresh folder of
the session's shared ``spark.checkpoint.dir``. Those that take an ``output`` folder replace
the table there, so that repeated runs leave one output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import cleaning as C
from deedflow.operators import links as L
from deedflow.operators import reports as R
from deedflow.operators import sheets as S
from deedflow.operators import trends as T
from deedflow.operators import misspellings, neighborhood_codes, price_estimates, price_index, settled_facts
from deedflow.plans import jobs as J
from deedflow.plans.presets import clean_full as _clean_full
from deedflow.plans.presets import clean_market as _clean_market
from deedflow.rules import DEFAULT_HOST, LAST_EXPORT_YEAR
from deedflow.schema import NUMERIC_TYPES, SALE_FIELDS, SHEET_LINEAGE, STAGED_LINEAGE
from deedflow.sources import tables as io
from deedflow.sources.workbooks import decode_workbooks
from deedflow.streaming import jobs as ST
from deedflow.workspace import ensure_checkpoint_dir, fresh_folder, is_folder

LINEAGE = list(STAGED_LINEAGE)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return io.sale_records(spark, folder)


def _market(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_market(_raw(spark, folder))


def _full(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_full(_raw(spark, folder))


def _tokens(spark: SparkSession, folder: str, preset: str = "full") -> DataFrame:
    return C.null_tokens(_raw(spark, folder), preset).select(*LINEAGE, *SALE_FIELDS)


# ---- dashboard figures -------------------------------------------------------


def sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Market sales count, total and exact median price per (sale year, borough)."""
    return T.sales_trends(_market(spark, folder))


def trends_by_neighborhood(spark: SparkSession, folder: str) -> DataFrame:
    """Market figures per (sale year, borough, neighborhood)."""
    return T.trends_by_neighborhood(_market(spark, folder))


def trends_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Market figures per (sale year, borough, building class category)."""
    return T.trends_by_category(_market(spark, folder))


def top_neighborhoods(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` busiest neighborhoods per borough and sale year."""
    return T.top_neighborhoods(_market(spark, folder), k)


def yearly_median_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-over-year change of each borough's median market price."""
    return T.yearly_median_change(_market(spark, folder))


def price_per_sqft_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Median market price per gross square foot per (sale year, borough)."""
    return T.price_per_sqft_trends(_market(spark, folder))


def sales_volume_all(spark: SparkSession, folder: str) -> DataFrame:
    """All full-preset sales per (sale year, borough) with zero, missing and market price counts."""
    return T.sales_volume_all(_full(spark, folder))


def approx_sales_trends(spark: SparkSession, folder: str) -> DataFrame:
    """``sales_trends`` with a sketch-based approximate median."""
    return T.approx_sales_trends(_market(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price quantiles of exported market sales per borough."""
    return T.approx_price_quantiles(_market(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Market sales per (sale year, month, borough) with exact median price."""
    return T.monthly_sales(_market(spark, folder))


def price_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Market sales per (sale year, borough, price band)."""
    return T.price_bands(_market(spark, folder))


def repeat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Tax lots sold more than once, with first and last sale and the price change."""
    return T.repeat_sales(_market(spark, folder))


def sales_by_tax_class(spark: SparkSession, folder: str) -> DataFrame:
    """Market figures per (sale year, borough, tax class at time of sale)."""
    return T.sales_by_tax_class(_market(spark, folder))


def zip_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Market figures per (sale year, postal code), for a map view."""
    return T.zip_trends(_market(spark, folder))


def building_age_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Median market price per (sale year, decade built)."""
    return T.building_age_trends(_market(spark, folder))


def units_price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Median market price per residential unit per (sale year, borough)."""
    return T.units_price_trends(_market(spark, folder))


def late_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines sold before their file's report year, per file and borough."""
    return R.late_lines_report(_raw(spark, folder))


# ---- cleaning steps ----------------------------------------------------------


def null_tokens(spark: SparkSession, folder: str, preset: str = "full") -> DataFrame:
    """Sale lines with missing-value tokens turned into nulls."""
    return _tokens(spark, folder, preset)


def drop_blank_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines with at least one present field."""
    return C.drop_blank_rows(_tokens(spark, folder))


def cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven numeric fields converted to typed numbers."""
    return C.cast_numeric(_tokens(spark, folder)).select(*LINEAGE, *NUMERIC_TYPES.keys())


def parse_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    """Sale date as a timestamp without zone and its four-digit year."""
    df = C.add_sale_year(C.parse_dates(_tokens(spark, folder)))
    return df.select(*LINEAGE, "sale_date", "year")


def cast_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Postal code as the full preset keeps it (text) and as the market preset keeps it (smallint)."""
    from deedflow.functions.numbers import strip_trailing_point_zero, to_number
    from deedflow.functions.text import null_token, strip_leading_spaces

    z = F.col("zip_code")
    return _raw(spark, folder).select(
        *LINEAGE,
        strip_trailing_point_zero(null_token(z)).alias("zip_full"),
        to_number(F.coalesce(null_token(strip_leading_spaces(z)), F.lit("0")), "smallint").alias("zip_market"),
    )


def recode_neighborhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Neighborhood after the full preset's and the market preset's recoding."""
    from deedflow.functions.text import null_token, replace_whole, rstrip_whitespace, strip_leading_spaces
    from deedflow.rules import FULL_NEIGHBORHOODS, MARKET_NEIGHBORHOODS

    n = F.col("neighborhood")
    return _raw(spark, folder).select(
        *LINEAGE,
        replace_whole(null_token(n), FULL_NEIGHBORHOODS).alias("neighborhood_full"),
        replace_whole(rstrip_whitespace(null_token(strip_leading_spaces(n))), MARKET_NEIGHBORHOODS).alias(
            "neighborhood_market"
        ),
    )


def patch_by_address(spark: SparkSession, folder: str, preset: str = "full") -> DataFrame:
    """Year built and postal code after the address patches."""
    return C.patch_by_address(_tokens(spark, folder, preset)).select(*LINEAGE, "address", "year_built", "zip_code")


def canonicalize_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Building class category before and after normalization."""
    t = _tokens(spark, folder)
    return t.select(
        *LINEAGE,
        F.col("building_class_category").alias("raw_category"),
        C.canonical_category(F.col("building_class_category")).alias("building_class_category"),
    )


def split_address(spark: SparkSession, folder: str) -> DataFrame:
    """Address and unit after moving the text behind the first comma into the unit."""
    return C.split_address(C.patch_by_address(_tokens(spark, folder))).select(*LINEAGE, "address", "apartment_number")


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """The market preset's zero fills, as text."""
    from deedflow.rules import MARKET_FILLS

    return C.fill_nulls(_tokens(spark, folder, "market")).select(*LINEAGE, *MARKET_FILLS.keys())


def filter_min_price(spark: SparkSession, folder: str) -> DataFrame:
    """Market lines priced at or above the floor, with the converted price."""
    kept = C.filter_min_price(_tokens(spark, folder, "market"))
    return kept.select(*LINEAGE, C.price_value().alias("sale_price"))


def null_infinities(spark: SparkSession, folder: str) -> DataFrame:
    """Converted sale price with infinities turned into null."""
    return C.null_infinities(C.cast_numeric(_tokens(spark, folder))).select(*LINEAGE, "sale_price")


def overlay_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Address and unit after overlaying the address-split updates on the lines."""
    base = _tokens(spark, folder)
    updates = C.address_split_updates(base, LINEAGE)
    return C.overlay_updates(base, updates, LINEAGE).select(*LINEAGE, "address", "apartment_number")


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct 21-field combinations with copy count and first lineage."""
    return C.drop_duplicates(_tokens(spark, folder))


def clean_full(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The full preset, written as headed CSV with its shape and category counts reported."""
    return J.clean_full_job(_raw(spark, folder), output or fresh_folder(spark, "clean_full"))


def strict_clean_full(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The full preset, written only if every present value converts; the columns that stopped it."""
    return J.strict_clean_full(_raw(spark, folder), output or fresh_folder(spark, "strict_clean_full"))


def clean_market(spark: SparkSession, folder: str) -> DataFrame:
    """The market preset, with its step counts and distinct counts reported."""
    return J.clean_market_job(_raw(spark, folder))


def export_market_by_year(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write market rows as one output per sale year 2003-2022; rows written per year."""
    return J.export_by_year(_market(spark, folder), output or fresh_folder(spark, "export_market_by_year"))


# ---- single rules over the sale lines -----------------------------------------


def rstrip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Category and neighborhood with trailing whitespace removed (after the full null tokens)."""
    from deedflow.functions.text import rstrip_whitespace

    t = _tokens(spark, folder)
    return t.select(
        *LINEAGE,
        rstrip_whitespace(F.col("building_class_category")).alias("building_class_category"),
        rstrip_whitespace(F.col("neighborhood")).alias("neighborhood"),
    )


def replace_double_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Category with each pair of spaces halved once, after trailing whitespace is removed."""
    from deedflow.functions.text import replace_double_spaces as halve
    from deedflow.functions.text import rstrip_whitespace

    t = _tokens(spark, folder)
    return t.select(*LINEAGE, halve(rstrip_whitespace(F.col("building_class_category"))).alias("building_class_category"))


def strip_commas(spark: SparkSession, folder: str) -> DataFrame:
    """Apartment number with every comma removed."""
    from deedflow.functions.text import strip_commas as drop_commas

    return _tokens(spark, folder).select(*LINEAGE, drop_commas(F.col("apartment_number")).alias("apartment_number"))


def sale_year(spark: SparkSession, folder: str) -> DataFrame:
    """Four-digit sale year of every line, null when the date does not parse."""
    return parse_sale_date(spark, folder).select(*LINEAGE, "year")


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines after the null tokens without the easement field."""
    return _tokens(spark, folder).drop("easement")


def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose address contains a comma (null addresses do not)."""
    return _tokens(spark, folder).where(F.col("address").contains(",")).select(*LINEAGE, "address")


def filter_years(spark: SparkSession, folder: str) -> DataFrame:
    """Market rows of the exported sale years 2003 to 2022."""
    from deedflow.plans.presets import exported_years

    return exported_years(_market(spark, folder))


def sort_values(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the landing folder's entries with their 1-based position in code-point order."""
    names = L.list_source_files(io.raw_files(spark, folder)).select("file_name")
    return R.sorted_positions(names, "file_name")


def union_all(spark: SparkSession, folder: str) -> DataFrame:
    """Bound rows of every listed workbook stacked by name, duplicates kept."""
    return S.union_all_sheets(io.sheet_rows(spark, folder), io.sheet_layouts(spark, folder)).drop("era")


def write_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Write the exported market rows as one folder per sale year; rows written per year."""
    return J.export_by_year(_market(spark, folder), fresh_folder(spark, "by_year"))


def write_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full preset as headed CSV and read it back as text."""
    from deedflow.plans.presets import FULL_COLUMNS
    from deedflow.sources.csv_io import read_csv_positional, write_csv as write

    target = fresh_folder(spark, "prod")
    write(_full(spark, folder), target)
    return read_csv_positional(spark, target, [*LINEAGE, *FULL_COLUMNS])


def price_against_comparables(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Every market sale against the median of similar sales in the months before."""
    return T.price_against_comparables(_market(spark, folder), months)


def where_to_buy(spark: SparkSession, folder: str, year: int = LAST_EXPORT_YEAR, back: int = 5) -> DataFrame:
    """Neighborhoods by the price of family homes, with the yearly growth."""
    return T.where_to_buy(_market(spark, folder), year, back)


# ---- reports -----------------------------------------------------------------


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and data columns before and after each preset."""
    return R.table_shape(_raw(spark, folder))


def cardinality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct category and neighborhood counts before and after cleaning."""
    return R.cardinality_report(_raw(spark, folder))


def approx_cardinality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct category and neighborhood counts before and after cleaning."""
    return R.approx_cardinality_report(_raw(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct building class categories after market cleaning."""
    return R.distinct_values(_market(spark, folder))


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Name, type and non-null count of every market output column."""
    return R.profile_columns(_market(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """First five market rows in load order."""
    cols = [
        "source_file", "line_no", "borough", "neighborhood", "building_class_category", "address",
        "apartment_number", "zip_code", "sale_price", "sale_date", "year",
    ]
    return R.preview_rows(_market(spark, folder), columns=cols)


def neighborhood_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings and lines per cleaned market neighborhood."""
    return R.neighborhood_spellings(_raw(spark, folder))


def quarantine_cast_failures(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the cleaned full-preset table, and beside it the present values that do not convert; return those."""
    target = output or fresh_folder(spark, "clean_full")
    J.write_cleaned(_full(spark, folder), target, "quarantine_cast_failures")
    quarantine = f"{target.rstrip('/')}_quarantine"
    R.quarantine_cast_failures(_raw(spark, folder)).write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged file: blank, repeated, unpriced, undated and late lines."""
    return R.file_quality_report(_raw(spark, folder))


def rule_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Lines changed by each rule of the full preset."""
    return R.rule_hits(_raw(spark, folder))


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines written as CSV and read back, checked against the source."""
    return J.csv_round_trip(_raw(spark, folder), fresh_folder(spark, "csv_round_trip"))


# ---- links and landing -------------------------------------------------------


def extract_table_links(spark: SparkSession, folder: str, skip_tables: int = 1) -> DataFrame:
    """Spreadsheet links in the index pages' tables after the first ``skip_tables``."""
    return L.extract_table_links(io.listing_pages(spark, folder), skip_tables)


def extract_first_table_links(spark: SparkSession, folder: str) -> DataFrame:
    """.xlsx links of each page's first table."""
    return L.extract_first_table_links(io.listing_pages(spark, folder))


def prefix_urls(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Absolute URLs of the spreadsheet links."""
    return L.prefix_urls(L.extract_table_links(io.listing_pages(spark, folder), 1), host)


def path_parts(spark: SparkSession, folder: str) -> DataFrame:
    """File name, suffix and stem of every fetched URL."""
    return L.path_parts(io.fetch_responses(spark, folder))


def land_responses(spark: SparkSession, folder: str, require_ok: bool = False) -> DataFrame:
    """One landed body per file name, written to a landing folder."""
    return J.land_responses_job(io.fetch_responses(spark, folder), fresh_folder(spark, "landing"), require_ok)


def fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch history per URL."""
    return L.fetch_audit(io.fetch_responses(spark, folder))


def unfetched_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links never fetched successfully, with attempt counts."""
    return L.unfetched_links(io.listing_pages(spark, folder), io.fetch_responses(spark, folder))


def list_source_files(spark: SparkSession, folder: str, landing: str = "/landing/raw") -> DataFrame:
    """Entries directly in the landing folder."""
    return L.list_source_files(io.raw_files(spark, folder), landing)


def route_by_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Decoder per listed file; the skipped files are written as a report table."""
    routed = L.route_by_extension(L.list_source_files(io.raw_files(spark, folder)))
    J.write_report(routed.where(F.col("skipped")).select("file_name"), fresh_folder(spark, "reports"), "skipped_files")
    return routed


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Landed names against listed names."""
    return L.landing_inventory(io.fetch_responses(spark, folder), io.raw_files(spark, folder))


def land_annual(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Annual workbook links landed, the latest fetch per file name winning."""
    return J.land_annual(io.listing_pages(spark, folder), io.fetch_responses(spark, folder), fresh_folder(spark, "raw"), host)


def land_rolling(spark: SparkSession, folder: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Rolling workbooks landed, the latest successful fetch per file name winning."""
    return J.land_rolling(
        io.listing_pages(spark, folder), io.fetch_responses(spark, folder), fresh_folder(spark, "rolling_sales"), host
    )


def etl_entry(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The script end to end: land, stage, clean with the full preset, write."""
    base = fresh_folder(spark, "etl")
    return J.etl_entry(
        io.listing_pages(spark, folder), io.fetch_responses(spark, folder), io.sheet_rows(spark, folder), base, output or f"{base}/prod"
    )


# ---- workbook files ----------------------------------------------------------


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every workbook's first sheet; a file that can't be read whole gives one row, not decoded.

    Files that no decoder reads are written as a report table.
    """
    files = io.workbook_files(spark, folder)
    skipped = files.select("source_file").where(S.decoder_for(F.col("source_file")).isNull())
    J.write_report(skipped, fresh_folder(spark, "reports"), "skipped_files")
    return decode_workbooks(files).select("source_file", "row_idx", "cells", F.col("error").isNull().alias("decoded"))


def clean_workbook_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """From workbook files to the cleaned full-preset table, written as headed CSV."""
    base = fresh_folder(spark, "clean_workbook_folder")
    return J.clean_workbook_folder(io.workbook_files(spark, folder), base, output or f"{base}/prod")


# ---- workbook sheets ---------------------------------------------------------


def locate_header_row(spark: SparkSession, folder: str) -> DataFrame:
    """Header row index per workbook sheet."""
    return S.locate_header_row(io.sheet_rows(spark, folder))


def strip_preamble(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows below each detected header."""
    return S.strip_preamble(io.sheet_rows(spark, folder))


def read_fixed_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet rows below each listed preamble and header; missing workbooks are written as a report table."""
    rows, layouts = io.sheet_rows(spark, folder), io.sheet_layouts(spark, folder)
    J.write_report(S.missing_layouts(rows, layouts), fresh_folder(spark, "reports"), "missing_layouts")
    return S.read_fixed_layouts(rows, layouts)


def workbook_report(spark: SparkSession, folder: str) -> DataFrame:
    """Decoder, header row, listed layout and data rows per workbook."""
    return S.workbook_report(io.sheet_rows(spark, folder), io.sheet_layouts(spark, folder))


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Clean column names of every header cell."""
    return S.normalize_column_names(io.sheet_rows(spark, folder))


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Header positions that differ from the expected field names."""
    return S.header_drift(io.sheet_rows(spark, folder))


def bind_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows bound by position to the 21 fields."""
    return S.bind_columns(S.strip_preamble(io.sheet_rows(spark, folder)), SHEET_LINEAGE)


def ragged_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files with data rows of other than 21 cells."""
    return S.ragged_rows(io.sheet_rows(spark, folder))


def stage_workbooks(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Header and data rows per stem, written to a stage area."""
    rows = io.sheet_rows(spark, folder)
    ensure_checkpoint_dir(spark)
    # One row per workbook, used by the report, the stem check and the staging.
    headers = S.locate_header_row(rows).checkpoint()
    staged = S.stage_rows(rows, headers)
    target = output or fresh_folder(spark, "stage")
    J.write_report(S.skipped_workbooks(rows, headers), f"{target}_reports", "skipped_workbooks")
    J.stage_workbooks(staged, target, S.staged_stems(headers))
    back = spark.read.schema(staged.schema).parquet(target)
    return back.select("stem", "row_idx", "kind", "cells")


def union_all_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Bound rows of all listed workbooks with their era."""
    return S.union_all_sheets(io.sheet_rows(spark, folder), io.sheet_layouts(spark, folder))


def full_from_workbooks(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The script's job from decoded sheets to the cleaned full-preset table."""
    base = fresh_folder(spark, "full_from_workbooks")
    return J.full_from_workbooks(io.sheet_rows(spark, folder), f"{base}/stage", output or f"{base}/prod")


def market_from_workbooks(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The notebook's job from decoded sheets to the yearly market export."""
    base = fresh_folder(spark, "market_from_workbooks")
    return J.market_from_workbooks(
        io.sheet_rows(spark, folder), io.sheet_layouts(spark, folder), f"{base}/stage", output or f"{base}/production"
    )


def refresh_year_partitions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fold the rolling workbooks into the yearly export in ``output``, rewriting only the years they touch."""
    return J.refresh_year_partitions(
        io.sheet_rows(spark, folder), io.sheet_layouts(spark, folder), output or fresh_folder(spark, "production")
    )


# ---- streams -----------------------------------------------------------------


def _stream_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    table = f"{folder.rstrip('/')}/{name}.parquet"
    # A table is a folder that part files arrive in, or a single file.
    return ST.read_stream(spark, table) if is_folder(spark, table) else ST.read_stream(spark, folder, glob=f"{name}.parquet")


def clean_full_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the sale lines through the full preset into an appended table; return that table."""
    base = fresh_folder(spark, "clean_full_stream")
    ST.run_available(ST.clean_full_stream(_stream_of(spark, folder, "sale_records"), f"{base}/out", f"{base}/ckpt"))
    return spark.read.parquet(f"{base}/out")


def rolling_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream rolling workbook rows through the market preset into a yearly table; return that table."""
    base = fresh_folder(spark, "rolling_sales_stream")
    writer = ST.rolling_sales_stream(
        _stream_of(spark, folder, "sheet_rows"), io.sheet_layouts(spark, folder),
        f"{base}/out", f"{base}/ckpt",
    )
    ST.run_available(writer)
    out = spark.read.parquet(f"{base}/out")
    return out.withColumn("year", F.lpad(F.col("year").cast("string"), 4, "0")).select(*ST.ROLLING_STREAM_COLUMNS)


def landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream fetch results into the landed table per file name; return that table."""
    base = fresh_folder(spark, "landing_stream")
    ST.run_available(ST.landing_stream(_stream_of(spark, folder, "fetch_responses"), f"{base}/out", f"{base}/ckpt"))
    return ST.landed_bodies(spark, f"{base}/out").select("file_name", "seq", "url", F.length("content").cast("long").alias("content_bytes"))


def sales_trends_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream sale lines into the yearly borough price figures; return the final figures."""
    base = fresh_folder(spark, "sales_trends_stream")
    ST.run_available(ST.sales_trends_stream(_stream_of(spark, folder, "sale_records"), f"{base}/out", f"{base}/ckpt"))
    return spark.read.parquet(f"{base}/out")


# ---- corrections and prices learned from the sales -----------------------------


def name_neighborhood_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The neighborhood that each four-digit code stands for, by the named sales on the nearest blocks."""
    return neighborhood_codes.name_neighborhood_codes(_raw(spark, folder))


def repeat_sales_index(spark: SparkSession, folder: str) -> DataFrame:
    """Price index per borough and year from lots that sold more than once."""
    return price_index.repeat_sales_index(_market(spark, folder))


def estimate_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Every market sale of the latest year with the price that earlier sales suggest."""
    return price_estimates.estimate_prices(_market(spark, folder))


def settle_lot_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Year built and postal code of every lot, settled by the files that are mostly right."""
    return settled_facts.settle_lot_facts(_full(spark, folder))


def misspelled_names(spark: SparkSession, folder: str) -> DataFrame:
    """Probable misspellings among categories, neighborhoods and addresses, with the more common spelling."""
    return misspellings.misspelled_names(_raw(spark, folder))
