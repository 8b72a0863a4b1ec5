"""Trend figures that follow corrected files without a new pass over all sales.

For every file of sale lines, its market sales are stored as counts per sale year, borough
and price. A corrected file replaces its own counts and no others. The yearly figures,
exact medians included, come from the counts alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.medians import grouped_median
from deedflow.plans.presets import clean_market, exported_years

COUNTS = "year string, borough tinyint, sale_price double, sales bigint, source_file string"


def price_counts(lines: DataFrame) -> DataFrame:
    """Market sales per file, sale year, borough and price."""
    market = exported_years(clean_market(lines))
    return market.groupBy("year", "borough", "sale_price", "source_file").agg(F.count(F.lit(1)).alias("sales"))


def store_price_counts(lines: DataFrame, files: DataFrame, folder: str) -> None:
    """Store the counts of the ``files`` (a column ``source_file``) in place of their earlier ones.

    ``lines`` are all lines that these files hold now. A file without any, withdrawn or
    empty, keeps one row without sales, which replaces what it had. Every file is a
    partition of the stored table, and only those of ``files`` are written.
    """
    names = files.select("source_file").distinct()
    counts = names.join(price_counts(lines.join(names, "source_file", "left_semi")), "source_file", "left")
    rows = counts.select("year", "borough", "sale_price", F.coalesce("sales", F.lit(0)).cast("long").alias("sales"), "source_file")
    rows.hint("rebalance", "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(folder)


def stored_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Count, total and exact median price per sale year and borough, from the stored counts."""
    counts = spark.read.schema(COUNTS).parquet(folder).where("sales > 0")
    found = grouped_median(
        counts, ["year", "borough"], "sale_price", alias="median_price", with_totals=True, count_alias="sales", sum_alias="total_price", weight="sales"
    )
    return found.select("year", "borough", "sales", "total_price", "median_price")
