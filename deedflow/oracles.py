"""DuckDB statements of what the jobs return, keyed by job name, for tests.

Each statement reads the input tables registered as views under their names.
Jobs that parse HTML or decode workbooks, the approximate reports and the
inspection read have no statement here.
"""

from __future__ import annotations

from deedflow.operators import links_sql as L
from deedflow.operators import reports_sql as R
from deedflow.operators import sheets_sql as S
from deedflow.operators import trends_sql as T
from deedflow.plans import preset_sql as P


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL."""
    return {
        "sales_trends": T.SALES_TRENDS_SQL,
        "trends_by_neighborhood": T.TRENDS_BY_NEIGHBORHOOD_SQL,
        "trends_by_category": T.TRENDS_BY_CATEGORY_SQL,
        "top_neighborhoods": T.TOP_NEIGHBORHOODS_SQL,
        "yearly_median_change": T.YEARLY_MEDIAN_CHANGE_SQL,
        "price_per_sqft_trends": T.PRICE_PER_SQFT_TRENDS_SQL,
        "sales_volume_all": T.SALES_VOLUME_ALL_SQL,
        "sales_trends_stream": T.SALES_TRENDS_SQL,
        "monthly_sales": T.MONTHLY_SALES_SQL,
        "price_bands": T.PRICE_BANDS_SQL,
        "repeat_sales": T.REPEAT_SALES_SQL,
        "price_against_comparables": T.PRICE_AGAINST_COMPARABLES_SQL,
        "neighborhood_spellings": R.NEIGHBORHOOD_SPELLINGS_SQL,
        "null_tokens": P.NULL_TOKENS_FULL_SQL,
        "drop_blank_rows": P.DROP_BLANK_ROWS_SQL,
        "cast_numeric": P.CAST_NUMERIC_SQL,
        "parse_sale_date": P.PARSE_SALE_DATE_SQL,
        "cast_zip": P.CAST_ZIP_SQL,
        "recode_neighborhoods": P.RECODE_NEIGHBORHOODS_SQL,
        "patch_by_address": P.PATCH_BY_ADDRESS_SQL,
        "canonicalize_categories": P.CANONICALIZE_CATEGORIES_SQL,
        "split_address": P.SPLIT_ADDRESS_SQL,
        "fill_nulls": P.FILL_NULLS_SQL,
        "filter_min_price": P.FILTER_MIN_PRICE_SQL,
        "null_infinities": P.NULL_INFINITIES_SQL,
        "overlay_updates": P.OVERLAY_UPDATES_SQL,
        "drop_duplicates": P.DROP_DUPLICATES_SQL,
        "clean_full": P.CLEAN_FULL_SQL,
        "clean_market": P.CLEAN_MARKET_SQL,
        "clean_full_stream": P.CLEAN_FULL_STREAM_SQL,
        "export_market_by_year": P.EXPORT_MARKET_BY_YEAR_SQL,
        "rstrip_text": P.RSTRIP_TEXT_SQL,
        "replace_double_spaces": P.REPLACE_DOUBLE_SPACES_SQL,
        "strip_commas": P.STRIP_COMMAS_SQL,
        "sale_year": P.SALE_YEAR_SQL,
        "drop_columns": P.DROP_COLUMNS_SQL,
        "filter_contains": P.FILTER_CONTAINS_SQL,
        "filter_years": P.FILTER_YEARS_SQL,
        "write_by_year": P.WRITE_BY_YEAR_SQL,
        "sort_values": L.SORT_VALUES_SQL,
        "union_all": S.UNION_ALL_SQL,
        "table_shape": R.TABLE_SHAPE_SQL,
        "cardinality_report": R.CARDINALITY_REPORT_SQL,
        "distinct_values": R.DISTINCT_VALUES_SQL,
        "profile_columns": R.PROFILE_COLUMNS_SQL,
        "preview_rows": R.PREVIEW_ROWS_SQL,
        "quarantine_cast_failures": R.QUARANTINE_CAST_FAILURES_SQL,
        "file_quality_report": R.FILE_QUALITY_REPORT_SQL,
        "rule_hits": R.RULE_HITS_SQL,
        "csv_round_trip": R.CSV_ROUND_TRIP_SQL,
        "locate_header_row": S.LOCATE_HEADER_ROW_SQL,
        "strip_preamble": S.STRIP_PREAMBLE_SQL,
        "read_fixed_layouts": S.READ_FIXED_LAYOUTS_SQL,
        "bind_columns": S.BIND_COLUMNS_SQL,
        "normalize_column_names": S.NORMALIZE_COLUMN_NAMES_SQL,
        "header_drift_report": S.HEADER_DRIFT_REPORT_SQL,
        "ragged_rows_report": S.RAGGED_ROWS_REPORT_SQL,
        "stage_workbooks": S.STAGE_WORKBOOKS_SQL,
        "workbook_report": S.WORKBOOK_REPORT_SQL,
        "union_all_sheets": S.UNION_ALL_SHEETS_SQL,
        "full_from_workbooks": S.FULL_FROM_WORKBOOKS_SQL,
        "market_from_workbooks": S.MARKET_FROM_WORKBOOKS_SQL,
        "rolling_sales_stream": S.ROLLING_SALES_STREAM_SQL,
        "path_parts": L.PATH_PARTS_SQL,
        "land_responses": L.LAND_RESPONSES_SQL,
        "landing_stream": L.LANDING_STREAM_SQL,
        "fetch_audit": L.FETCH_AUDIT_SQL,
        "list_source_files": L.LIST_SOURCE_FILES_SQL,
        "route_by_extension": L.ROUTE_BY_EXTENSION_SQL,
        "landing_inventory": L.LANDING_INVENTORY_SQL,
    }
