"""Price and volume figures behind the sales dashboard.

Inputs are cleaned tables (see ``deedflow.plans.presets``). Medians are exact and
computed by ``grouped_median``, which never gathers a group into one task; the
approximate variants use Spark's mergeable sketches for very large inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.dates import sale_year
from deedflow.operators.medians import grouped_median, join_on_keys, value_bucket
from deedflow.operators.reports import sorted_positions
from deedflow.plans.presets import MARKET_COLUMNS, exported_years
from deedflow.rules import LAST_EXPORT_YEAR, MIN_PRICE

# Rank accuracy of the approximate quantile sketches: rank error below n / 10000.
APPROX_ACCURACY = 10000


def price_trends(market: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count, total and exact median sale price of exported market rows per group."""
    keys = list(keys)
    out = grouped_median(
        exported_years(market),
        keys,
        "sale_price",
        alias="median_price",
        with_totals=True,
        count_alias="sales",
        sum_alias="total_price",
    )
    return out.select(*keys, "sales", "total_price", "median_price")


def sales_trends(market: DataFrame) -> DataFrame:
    """Per (year, borough): sales, total_price and median_price."""
    return price_trends(market, ["year", "borough"])


def trends_by_neighborhood(market: DataFrame) -> DataFrame:
    """Per (year, borough, neighborhood): sales, total_price and median_price."""
    return price_trends(market, ["year", "borough", "neighborhood"])


def trends_by_category(market: DataFrame) -> DataFrame:
    """Per (year, borough, building_class_category): sales, total_price and median_price."""
    return price_trends(market, ["year", "borough", "building_class_category"])


def sales_by_tax_class(market: DataFrame) -> DataFrame:
    """Per (year, borough, tax class at time of sale): sales, total_price and median_price."""
    return price_trends(market, ["year", "borough", "tax_class_at_time_of_sale"])


def zip_trends(market: DataFrame) -> DataFrame:
    """Per (year, zip_code): sales, total_price and median_price."""
    return price_trends(market, ["year", "zip_code"])


def building_age_trends(market: DataFrame) -> DataFrame:
    """Median price per (year, decade built), over rows with a known year built."""
    rows = exported_years(market).where(F.col("year_built") > 0)
    rows = rows.withColumn("decade_built", (F.floor(F.col("year_built") / 10) * 10).cast("int"))
    out = grouped_median(rows, ["year", "decade_built"], "sale_price", alias="median_price", with_totals=True, count_alias="sales")
    return out.select("year", "decade_built", "sales", "median_price")


def units_price_trends(market: DataFrame) -> DataFrame:
    """Median price per residential unit per (year, borough), over rows with at least one; each sale counts once."""
    rows = exported_years(market).where(F.col("residential_units") >= 1)
    rows = rows.withColumn("__unit", F.col("sale_price") / F.col("residential_units"))
    out = grouped_median(rows, ["year", "borough"], "__unit", alias="median_unit_price", with_totals=True, count_alias="sales")
    return out.select("year", "borough", "sales", "median_unit_price")


def top_neighborhoods(market: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` neighborhoods with the most sales per (year, borough), ties by name.

    The ranking window runs over the per-neighborhood figures, a table with one row
    per group, so no sale row is ranked.
    """
    groups = trends_by_neighborhood(market).where(F.col("borough").isNotNull() & F.col("neighborhood").isNotNull())
    w = Window.partitionBy("year", "borough").orderBy(F.col("sales").desc(), F.col("neighborhood").asc())
    return (
        groups.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "borough", "rank", "neighborhood", "sales", "median_price")
    )


def yearly_median_change(market: DataFrame) -> DataFrame:
    """Median price per (borough, year) with the previous calendar year's median and the relative change.

    The previous year is matched by an equi-join on (borough, year - 1), so a gap
    year gives null rather than bridging to an older year.
    """
    cur = sales_trends(market).where(F.col("borough").isNotNull()).select("borough", "year", "median_price")
    prev = cur.select(
        "borough",
        F.lpad((F.col("year").cast("int") + 1).cast("string"), 4, "0").alias("year"),
        F.col("median_price").alias("prev_median"),
    )
    out = cur.join(prev, on=["borough", "year"], how="left")
    change = F.when(
        F.col("prev_median").isNotNull() & (F.col("prev_median") != 0),
        (F.col("median_price") - F.col("prev_median")) / F.col("prev_median"),
    )
    return out.select("borough", "year", "median_price", "prev_median", change.alias("change"))


def price_per_sqft_trends(market: DataFrame) -> DataFrame:
    """Median price per gross square foot per (year, borough), over rows with a positive area."""
    rows = exported_years(market).where(F.col("gross_square_feet") > 0)
    rows = rows.withColumn("__ppsf", F.col("sale_price") / F.col("gross_square_feet"))
    out = grouped_median(
        rows, ["year", "borough"], "__ppsf", alias="median_ppsf", with_totals=True, count_alias="sales", sum_alias="__s"
    )
    return out.select("year", "borough", "sales", "median_ppsf")


def sales_volume_all(full: DataFrame, floor: float = MIN_PRICE) -> DataFrame:
    """All cleaned full-preset rows per (sale year, borough), with zero, missing and market price counts."""
    price = F.col("sale_price")
    return (
        full.withColumn("year", sale_year(F.col("sale_date")))
        .groupBy("year", "borough")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(price == 0).alias("zero_price"),
            F.count_if(price.isNull()).alias("no_price"),
            F.count_if(price >= F.lit(float(floor))).alias("market"),
        )
    )


def approx_sales_trends(market: DataFrame) -> DataFrame:
    """As ``sales_trends`` with an approximate median from a bounded-memory quantile sketch."""
    return (
        exported_years(market)
        .groupBy("year", "borough")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("sale_price").alias("total_price"),
            F.percentile_approx("sale_price", 0.5, APPROX_ACCURACY).cast("double").alias("median_price"),
        )
    )


QUANTILES = (0.10, 0.25, 0.50, 0.75, 0.90)


def approx_price_quantiles(market: DataFrame) -> DataFrame:
    """Approximate price deciles and quartiles of exported market rows per borough."""
    q = F.percentile_approx("sale_price", list(QUANTILES), APPROX_ACCURACY).alias("__q")
    out = exported_years(market).groupBy("borough").agg(F.count(F.lit(1)).alias("sales"), q)
    names = ["p10", "p25", "p50", "p75", "p90"]
    return out.select("borough", "sales", *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)])


__all__ = [
    "approx_price_quantiles",
    "approx_sales_trends",
    "join_on_keys",
    "price_per_sqft_trends",
    "price_trends",
    "sales_trends",
    "sales_volume_all",
    "top_neighborhoods",
    "trends_by_category",
    "trends_by_neighborhood",
    "yearly_median_change",
]


def monthly_sales(market: DataFrame) -> DataFrame:
    """Exported market sales per (year, month, borough) with exact median price, for seasonal views."""
    rows = exported_years(market).withColumn("month", F.month("sale_date").cast("int"))
    out = grouped_median(
        rows, ["year", "month", "borough"], "sale_price", alias="median_price", with_totals=True,
        count_alias="sales", sum_alias="total_price",
    )
    return out.select("year", "month", "borough", "sales", "total_price", "median_price")


# Lower bounds of the price bands of the dashboard's distribution view, in dollars.
PRICE_BANDS = (125000.0, 250000.0, 500000.0, 1000000.0, 5000000.0)


def price_bands(market: DataFrame, bands: tuple[float, ...] = PRICE_BANDS) -> DataFrame:
    """Exported market sales per (year, borough, price band); a band is named by its lower bound."""
    price = F.col("sale_price")
    band = None
    for lo in sorted(bands, reverse=True):
        band = F.when(price >= lo, F.lit(lo)) if band is None else band.when(price >= lo, F.lit(lo))
    return (
        exported_years(market)
        .withColumn("band_floor", band)
        .groupBy("year", "borough", "band_floor")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("total_price"))
    )


#: Of the price buckets of ``medians``: eight make a band about 9% wide.
BUCKETS_PER_BAND = 8


def price_against_comparables(market: DataFrame, months: int = 12) -> DataFrame:
    """Every exported market sale beside the median price of similar sales in the ``months`` before its month.

    Similar sales share borough, neighborhood and building class category; a sale without
    borough or neighborhood has none. All sales of a group and month share one figure.
    Prices are counted per group, month and narrow price band, and only these counts are
    repeated for the later months that they bear on. They tell the one or two bands that
    hold a month's middle ranks, of which alone the prices are looked up and ranked.
    """
    place = ["borough", "neighborhood", "building_class_category"]
    keys = [*place, "month"]
    month = F.year("sale_date") * 12 + F.month("sale_date")
    sales = exported_years(market).select("source_file", "line_no", "sale_price", *place, month.alias("month"))
    placed = sales.where(" AND ".join(f"{c} IS NOT NULL" for c in (*keys, "sale_price")))
    # The band is never null, so that both uses of the prices have the same plan and share its exchange.
    band = F.coalesce(F.floor(value_bucket(F.col("sale_price")) / BUCKETS_PER_BAND), F.lit(0)).alias("band")
    prices = placed.groupBy(*keys, "sale_price").agg(F.count(F.lit(1)).alias("n")).select(*keys, band, "sale_price", "n")
    later = (
        prices.groupBy(*keys, "band").agg(F.sum("n").alias("n"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(months))))
        .select(*place, (F.col("month") + F.col("step")).alias("month"), "band", F.when(F.col("step") > 0, F.col("n")).otherwise(0).alias("n"), (F.col("step") == 0).alias("sold"))
    )
    group = Window.partitionBy(*keys)
    bands = (
        later.groupBy(*keys, "band").agg(F.sum("n").alias("n"), F.max("sold").alias("sold"))
        .withColumn("upto", F.sum("n").over(group.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)))
        .withColumns({"comparables": F.sum("n").over(group), "sold": F.max("sold").over(group), "before": F.col("upto") - F.col("n")})
    )
    lower, upper = F.floor((F.col("comparables") + 1) / 2), F.floor(F.col("comparables") / 2) + 1
    middle = bands.where(F.col("sold") & (F.col("n") > 0) & (F.col("before") < upper) & (F.col("upto") >= lower))
    found = (
        middle.select(*place, F.col("month").alias("of"), "band", "before", "comparables", F.explode(F.sequence(F.col("month") - months, F.col("month") - 1)).alias("month"))
        .join(prices, on=[*keys, "band"])
        .groupBy(*place, "of", "band", "before", "comparables", "sale_price").agg(F.sum("n").alias("n"))
        .withColumn("upto", F.col("before") + F.sum("n").over(Window.partitionBy(*place, "of", "band").orderBy("sale_price").rowsBetween(Window.unboundedPreceding, 0)))
    )

    def price_at(rank: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("n") < rank) & (F.col("upto") >= rank), F.col("sale_price")))

    figures = found.groupBy(*place, F.col("of").alias("month")).agg(
        F.max("comparables").alias("comparables"), ((price_at(lower) + price_at(upper)) / 2).alias("median_price")
    )
    return sales.join(figures, on=keys, how="left").select(
        "source_file", "line_no", "sale_price",
        F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
        "median_price",
        (F.col("sale_price") / F.col("median_price")).alias("ratio"),
    )


# Building class categories of houses for one to three families.
HOME_CATEGORIES = ("01 ONE FAMILY HOMES", "02 TWO FAMILY HOMES", "03 THREE FAMILY HOMES")


def where_to_buy(market: DataFrame, year: int = LAST_EXPORT_YEAR, back: int = 5) -> DataFrame:
    """Neighborhoods where family homes sold in ``year``: median price, its yearly growth over ``back`` years, and rank.

    The cheapest neighborhood has rank 1 and equal medians share a rank.
    """
    now, then = f"{year:04d}", f"{year - back:04d}"
    homes = market.where(
        F.col("building_class_category").isin(*HOME_CATEGORIES)
        & F.col("borough").isNotNull() & F.col("neighborhood").isNotNull() & F.col("year").isin(now, then)
    )
    medians = grouped_median(
        homes, ["borough", "neighborhood", "year"], "sale_price", alias="median", with_totals=True, count_alias="n"
    )
    is_now = F.col("year") == now
    places = medians.groupBy("borough", "neighborhood").agg(
        F.max(F.when(is_now, F.col("n"))).alias("sales"),
        F.max(F.when(is_now, F.col("median"))).alias("median_price"),
        F.max(F.when(~is_now, F.col("median"))).alias("earlier_median"),
    ).where(F.col("sales").isNotNull())
    ranked = sorted_positions(places, "median_price")
    ranks = ranked.groupBy("median_price").agg(F.min("position").alias("price_rank"))
    growth = F.pow(F.col("median_price") / F.col("earlier_median"), F.lit(1.0 / back)) - 1
    return ranked.join(ranks, on="median_price").select(
        "borough", "neighborhood", "sales", "median_price", "earlier_median", growth.alias("yearly_growth"), "price_rank"
    )


def repeat_sales(market: DataFrame) -> DataFrame:
    """Tax lots (borough, block, lot) with two or more dated market sales: first and last sale and the change.

    First and last come from ``min_by``/``max_by`` on (sale_date, source_file,
    line_no), aggregates that combine map-side, so a lot with very many sales
    (a large condominium) never gathers its rows in one task. Lines that repeat another
    in every cleaned field are one sale.
    """
    rows = exported_years(market).where(
        F.col("borough").isNotNull() & F.col("block").isNotNull() & F.col("lot").isNotNull()
    )
    rows = rows.groupBy(*MARKET_COLUMNS).agg(F.min(F.struct("source_file", "line_no")).alias("line")).select(*MARKET_COLUMNS, "line.*")
    order = F.struct("sale_date", "source_file", "line_no")
    agg = rows.groupBy("borough", "block", "lot").agg(
        F.count(F.lit(1)).alias("sales"),
        F.min_by(F.struct("sale_date", "sale_price"), order).alias("f"),
        F.max_by(F.struct("sale_date", "sale_price"), order).alias("l"),
    )
    return agg.where(F.col("sales") >= 2).select(
        "borough", "block", "lot", "sales",
        F.col("f.sale_date").alias("first_date"), F.col("f.sale_price").alias("first_price"),
        F.col("l.sale_date").alias("last_date"), F.col("l.sale_price").alias("last_price"),
        F.when(F.col("f.sale_price") != 0, (F.col("l.sale_price") - F.col("f.sale_price")) / F.col("f.sale_price")).alias("change"),
    )
