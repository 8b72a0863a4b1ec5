"""Sales that two deliveries both report.

Annual files and the rolling files of the last twelve months overlap. A sale has no key,
so sales are matched by all their fields, and by number: one row in either delivery is one
sale, two equal rows in one of them are two. Null equals null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.plans.presets import MARKET_COLUMNS
from deedflow.schema import STAGED_LINEAGE

#: Into how many parts the rows of one often repeated sale are dealt.
SHARES = 32


def reconcile_sales(
    annual: DataFrame, rolling: DataFrame, fields: Sequence[str] = MARKET_COLUMNS, lineage: Sequence[str] = STAGED_LINEAGE
) -> DataFrame:
    """One row per distinct sale in either delivery, with its rows in each and the number of ``sales``, the larger of the two.

    ``first_file`` and ``first_line`` name its smallest row. Only counts and minima travel,
    so a sale repeated in a third of all rows costs no more than another.
    """

    def rows(delivery: DataFrame, is_annual: int) -> DataFrame:
        flags = (F.lit(is_annual).alias("is_annual"), F.lit(1 - is_annual).alias("is_rolling"))
        return delivery.select(*fields, F.struct(*lineage).alias("row"), *flags)

    merged = rows(annual, 1).unionByName(rows(rolling, 0)).groupBy(*fields).agg(
        F.min("row").alias("row"), F.sum("is_annual").alias("annual_rows"), F.sum("is_rolling").alias("rolling_rows")
    )
    first = (F.col("row")[lineage[0]].alias("first_file"), F.col("row")[lineage[1]].alias("first_line"))
    return merged.select(*first, *fields, "annual_rows", "rolling_rows", F.greatest("annual_rows", "rolling_rows").alias("sales"))


def each_sale(merged: DataFrame, fields: Sequence[str] = MARKET_COLUMNS) -> DataFrame:
    """The sales of ``reconcile_sales`` one by one, each as often as it counts."""
    return merged.select(*fields, F.explode(F.sequence(F.lit(1).cast("long"), "sales")).alias("copy")).drop("copy")


def sale_identity(fields: Sequence[str]) -> Column:
    """A digest that equal sales share, over fields as text; an empty text counts as null, as in delimited files."""
    texts = [F.nullif(F.col(f).cast("string"), F.lit("")).alias(f) for f in fields]
    return F.sha2(F.to_json(F.struct(*texts)), 256)


def without_known(rows: DataFrame, is_rolling: Column, identity: Column, lineage: Sequence[str]) -> DataFrame:
    """Rows without those rolling ones that an annual row already reports; of equal ones, only the surplus stays."""
    marked = rows.withColumns({"sale": identity, "rolling": is_rolling})
    known = marked.where(~F.col("rolling")).groupBy("sale").agg(F.count(F.lit(1)).alias("known"))
    share = F.pmod(F.xxhash64(*lineage), F.lit(SHARES)).alias("share")
    shared = marked.where("rolling").join(known, "sale").select("*", share)
    # Number equal rows within their share, and add the sizes of the shares before it.
    before = Window.partitionBy("sale").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shared.groupBy("sale", "share").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select("sale", "share", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("sale", "share").orderBy(*lineage)) + F.col("offset")
    surplus = shared.join(offsets, ["sale", "share"]).withColumn("number", number).where(F.col("number") > F.col("known"))
    fresh = marked.where("rolling").join(known, "sale", "left_anti")
    return marked.where(~F.col("rolling")).select(*rows.columns).unionByName(fresh.select(*rows.columns)).unionByName(surplus.select(*rows.columns))
