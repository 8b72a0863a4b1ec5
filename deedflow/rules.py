"""Rule data of the two cleaning presets.

``full`` is the batch script's cleaning; ``market`` is the notebook's, which keeps
sales of $125,000 and up and exports them by year. Operators take these values as
parameters; the presets pass the defaults below.
"""

from __future__ import annotations

# The spreadsheet reader's default missing-value tokens (exact, case-sensitive).
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The 29 code points that count as whitespace for trailing-space removal:
# U+0009-000D, U+001C-001F, U+0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " "
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Neighborhood codes replaced by names in the full preset.
FULL_NEIGHBORHOODS: dict[str, str] = {
    "3004": "GRAVESEND",
    "3019": "PROSPECT HEIGHTS",
    "1026": "MIDTOWN EAST",
    "1021": "SOHO",
}

# Neighborhood codes replaced by names in the market preset.
MARKET_NEIGHBORHOODS: dict[str, str] = {
    "3004": "BATH BEACH",
}

# Address patches: exact address -> (year_built, zip_code); None keeps the value.
ADDRESS_PATCHES: dict[str, tuple[str | None, str | None]] = {
    "762 MARCY AVENUE, 1B": ("2017", "11216"),
    "762 MARCY AVENUE, 4": ("2017", "11216"),
    "9 BARTLETT AVENUE, 0": ("2019", None),
}

# Building class category spellings merged after trimming and space halving.
CATEGORY_MERGES: dict[str, str] = {
    "01 ONE FAMILY DWELLINGS": "01 ONE FAMILY HOMES",
    "02 TWO FAMILY DWELLINGS": "02 TWO FAMILY HOMES",
    "03 THREE FAMILY DWELLINGS": "03 THREE FAMILY HOMES",
    "17 CONDOPS": "17 CONDO COOPS",
    "18 TAX CLASS 3 - UNTILITY PROPERTIES": "18 TAX CLASS 3 - UTILITY PROPERTIES",
}

# Fields the market preset fills before conversion, and the fill text.
MARKET_FILLS: dict[str, str] = {
    "residential_units": "0",
    "commercial_units": "0",
    "total_units": "0",
    "land_square_feet": "0",
    "gross_square_feet": "0",
    "zip_code": "0",
    "year_built": "0",
    "building_class_category": "0",
}

# The market preset's price floor and exported sale years.
MIN_PRICE: float = 125000.0
FIRST_EXPORT_YEAR: int = 2003
LAST_EXPORT_YEAR: int = 2022

# Workbook eras by rows above the header row.
ERAS: dict[int, str] = {3: "early", 4: "middle", 6: "late"}

# Text that marks the header row in the first cell.
HEADER_MARKER: str = "BOROUGH"

# Host put in front of site-relative workbook links.
DEFAULT_HOST: str = "https://records.example.org"

# Suffixes with a workbook decoder.
DECODERS: dict[str, str] = {".xls": "xls", ".xlsx": "xlsx"}
