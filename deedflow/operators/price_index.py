"""Price index from lots that sold more than once.

Comparing a lot with itself keeps a changing mix of homes out of the index. The levels of a
borough's years are the least-squares solution over all pairs of successive sales. What the
solution needs of the pairs is their number and their summed log price change per pair of
years, at most a few hundred rows per borough however many sales there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.plans.presets import exported_years

LOT = ("borough", "block", "lot")
INDEX = "borough tinyint, year string, base_year string, pairs long, price_index double"


def repeat_pairs(market: DataFrame) -> DataFrame:
    """Pairs of successive years in which a lot sold, added up per borough and years: ``pairs`` and ``change``.

    A lot's price in a year is that of its latest sale there, the highest of several.
    """
    sold = market.where(F.greatest(*[F.col(c).isNull() for c in LOT]) == F.lit(False))
    last = sold.groupBy(*LOT, "year").agg(F.max(F.struct("sale_date", "sale_price")).alias("sale"))
    # A lot has at most one row per year here.
    earlier = Window.partitionBy(*LOT).orderBy("year")
    price = F.col("sale.sale_price")
    pairs = last.select("borough", "year", F.lag("year").over(earlier).alias("earlier"), F.log(price / F.lag(price).over(earlier)).alias("change"))
    return pairs.where("earlier is not null").groupBy("borough", "earlier", "year").agg(F.count(F.lit(1)).alias("pairs"), F.sum("change").alias("change"))


def year_levels(earlier: np.ndarray, later: np.ndarray, pairs: np.ndarray, change: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Levels of ``n`` years that fit the summed changes best, and the first year that each is linked to, whose level is 0."""
    base = np.arange(n)
    while True:
        low = np.minimum(base[earlier], base[later])
        new = base.copy()
        np.minimum.at(new, earlier, low)
        np.minimum.at(new, later, low)
        if (new == base).all():
            break
        base = new
    matrix, right = np.zeros((n, n)), np.zeros(n)
    for a, b, sign in ((earlier, later, -1), (later, earlier, 1)):
        np.add.at(matrix, (a, a), pairs)
        np.add.at(matrix, (a, b), -pairs)
        np.add.at(right, a, sign * change)
    for year in np.unique(base):
        matrix[year], right[year] = np.arange(n) == year, 0
    return np.where(base == np.arange(n), 0.0, np.linalg.solve(matrix, right)), base


def repeat_sales_index(market: DataFrame) -> DataFrame:
    """Index per borough and year with a pair: 100 in ``base_year``, the first year that pairs link it to.

    Over exported market rows with a borough, block and lot. ``pairs`` begin or end in the
    year. Repeated lines change nothing.
    """

    def solve(key: tuple, table: pa.Table) -> pa.Table:
        both = [table.column(c).to_pylist() for c in ("earlier", "year")]
        years = sorted({*both[0], *both[1]})
        earlier, later = (np.array([years.index(y) for y in side]) for side in both)
        pairs, change = (table.column(c).to_numpy().astype(float) for c in ("pairs", "change"))
        level, base = year_levels(earlier, later, pairs, change, len(years))
        number = np.bincount(earlier, pairs, len(years)) + np.bincount(later, pairs, len(years))
        return pa.table(
            {
                "borough": pa.array([key[0].as_py()] * len(years), pa.int8()), "year": years, "base_year": [years[b] for b in base],
                "pairs": number.astype(np.int64), "price_index": 100 * np.exp(level),
            }
        )

    return repeat_pairs(exported_years(market)).groupBy("borough").applyInArrow(solve, INDEX)
