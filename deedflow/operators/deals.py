"""Deals over several lots that are recorded on each lot with the full price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEAL = ("borough", "block", "sale_date", "sale_price")


def package_sales(records: DataFrame, deal: Sequence[str] = DEAL) -> DataFrame:
    """One row per deal: records that agree in ``deal`` and whose ``lot`` numbers form a run without a gap.

    ``first_lot`` and ``last_lot`` are the run's ends, ``lots`` its distinct lots and
    ``records`` its records, repeated ones included. Null equals null in ``deal``; records
    without a lot are left out. Records are first counted per lot, so the window over a
    block's lots stays as small as the lot numbers of one block, however often a sale is repeated.
    """
    lots = records.where("lot is not null").groupBy(*deal, F.col("lot").cast("int").alias("lot")).agg(F.count(F.lit(1)).alias("records"))
    # Along a run, the lot number and its place rise together.
    run = F.col("lot") - F.row_number().over(Window.partitionBy(*deal).orderBy("lot"))
    return lots.withColumn("run", run).groupBy(*deal, "run").agg(
        F.min("lot").alias("first_lot"), F.max("lot").alias("last_lot"), F.count(F.lit(1)).alias("lots"), F.sum("records").alias("records")
    ).drop("run")
