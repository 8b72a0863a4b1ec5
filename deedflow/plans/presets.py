"""The two cleaning presets.

``clean_full`` is the batch script's cleaning: every non-blank line, 20 typed
fields. ``clean_market`` is the notebook's: sales of $125,000 and up, filled with
zeros where counts are missing, typed, with the sale year added.

Each preset composes its row-level steps (see ``deedflow.operators.cleaning``) in
their required order — patches before the address split, fills before the casts —
into one filter and one projection. The plan is narrow: no shuffle, no Python, one
codegen span, so it scales linearly with the input and never concentrates a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import cleaning as C
from deedflow.rules import FIRST_EXPORT_YEAR, LAST_EXPORT_YEAR, MIN_PRICE
from deedflow.schema import CLEAN_FIELDS, STAGED_LINEAGE

FULL_COLUMNS = CLEAN_FIELDS
MARKET_COLUMNS = (*CLEAN_FIELDS, "year")
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def full_row(row: C.Row) -> tuple[C.Row, object]:
    """The full preset's expressions and its keep condition over a raw row."""
    r = C.tokens_row(row, "full")
    keep = C.not_blank(r)
    r = C.recode_row(r, "full")
    r = C.patch_row(r)
    r = C.numeric_row(r)
    r = C.zip_row(r, "full")
    r = C.dates_row(r)
    r = C.categories_row(r)
    r = C.split_row(r)
    return r, keep


def market_row(row: C.Row, floor: float = MIN_PRICE) -> tuple[C.Row, object]:
    """The market preset's expressions and its keep condition over a raw row."""
    r = C.tokens_row(row, "market")
    keep = C.price_kept(r, floor)
    r = C.recode_row(r, "market")
    r = C.patch_row(r)
    r = C.split_row(r)
    r = C.fill_row(r)
    r = C.numeric_row(r)
    r = C.zip_row(r, "market")
    r = C.dates_row(r)
    r = C.categories_row(r)
    r = C.year_row(r)
    return r, keep


def keep_methods_compilable(spark: SparkSession) -> None:
    """Let Spark split generated methods that the JVM would only interpret, unless the session has a limit of its own.

    A preset's projection makes one method of more than the 8,000 bytes that HotSpot compiles.
    """
    if spark.conf.get(METHOD_LIMIT) == "65535":
        spark.conf.set(METHOD_LIMIT, "8000")


def clean_full(df: DataFrame, lineage: Sequence[str] = STAGED_LINEAGE) -> DataFrame:
    """Full preset over raw sale lines (21 text fields plus lineage)."""
    keep_methods_compilable(df.sparkSession)
    r, keep = full_row(C.row_of(df))
    return df.where(keep).select(*[r[c].alias(c) for c in (*lineage, *FULL_COLUMNS)])


def clean_market(df: DataFrame, lineage: Sequence[str] = STAGED_LINEAGE, floor: float = MIN_PRICE) -> DataFrame:
    """Market preset over raw sale lines (21 text fields plus lineage)."""
    keep_methods_compilable(df.sparkSession)
    r, keep = market_row(C.row_of(df), floor)
    return df.where(keep).select(*[r[c].alias(c) for c in (*lineage, *MARKET_COLUMNS)])


def exported_years(
    df: DataFrame, first: int = FIRST_EXPORT_YEAR, last: int = LAST_EXPORT_YEAR, column: str = "year"
) -> DataFrame:
    """Rows whose year text lies in ``first..last``; null years and others are left out."""
    years = [f"{y:04d}" for y in range(first, last + 1)]
    return df.where(F.col(column).isin(years))
