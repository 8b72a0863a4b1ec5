"""Field names and output types of the property-sale tables.

A sale line has 21 data fields, always bound by position. Staged extracts carry
``(source_file, line_no)`` as lineage; rows decoded from workbooks carry
``(source_file, row_idx)``. Every operator takes the lineage columns as a
parameter so that one cleaning chain serves both.
"""

from __future__ import annotations

# The 21 sale fields, in the order the published spreadsheets list them.
SALE_FIELDS: tuple[str, ...] = (
    "borough",
    "neighborhood",
    "building_class_category",
    "tax_class_as_of_final_roll",
    "block",
    "lot",
    "easement",
    "building_class_as_of_final_roll",
    "address",
    "apartment_number",
    "zip_code",
    "residential_units",
    "commercial_units",
    "total_units",
    "land_square_feet",
    "gross_square_feet",
    "year_built",
    "tax_class_at_time_of_sale",
    "building_class_at_time_of_sale",
    "sale_price",
    "sale_date",
)

# Header texts of the same 21 fields as they appear in the workbooks.
SALE_HEADERS: tuple[str, ...] = tuple(f.upper().replace("_", " ") for f in SALE_FIELDS)

STAGED_LINEAGE: tuple[str, ...] = ("source_file", "line_no")
SHEET_LINEAGE: tuple[str, ...] = ("source_file", "row_idx")

# Numeric fields and the Spark type each is converted to.
NUMERIC_TYPES: dict[str, str] = {
    "borough": "tinyint",
    "block": "smallint",
    "lot": "smallint",
    "residential_units": "smallint",
    "commercial_units": "smallint",
    "total_units": "smallint",
    "land_square_feet": "bigint",
    "gross_square_feet": "bigint",
    "year_built": "smallint",
    "tax_class_at_time_of_sale": "tinyint",
    "sale_price": "double",
}

# Fields of the cleaned tables (easement is dropped by both presets).
CLEAN_FIELDS: tuple[str, ...] = tuple(f for f in SALE_FIELDS if f != "easement")


def clean_full_types() -> dict[str, str]:
    """Output type of every field of the full preset."""
    out = {}
    for f in CLEAN_FIELDS:
        if f == "zip_code":
            out[f] = "string"
        elif f == "sale_date":
            out[f] = "timestamp_ntz"
        else:
            out[f] = NUMERIC_TYPES.get(f, "string")
    return out


def clean_market_types() -> dict[str, str]:
    """Output type of every field of the market preset, ``year`` included."""
    out = clean_full_types()
    out["zip_code"] = "smallint"
    out["year"] = "string"
    return out
