"""Price estimates: the fit against a direct solution, sales with known prices, and what estimates may depend on."""

from __future__ import annotations

import math
import random
import statistics
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import deedflow.entrypoints as jobs
from deedflow.operators.price_estimates import CELLS, RIDGES, SLOTS, estimate_prices, fit_batches, fit_slots, slot_sums
from deedflow.plans.presets import clean_market, exported_years

from sale_tables import folder


def test_fit_equals_direct_solution(spark):
    rng = np.random.default_rng(3)
    # One trait of every sale and two others, which may share a slot.
    slots = np.column_stack([np.zeros(300, int), rng.integers(1, 9, 300), rng.integers(5, 12, 300)])
    price = 12000 + 300 * slots[:, 1] + rng.integers(-50, 50, 300)
    last = rng.integers(0, 2, 300)
    rows = [(s.tolist(), int(p), int(x)) for s, p, x in zip(slots, price, last, strict=True)]
    sums = slot_sums(spark.createDataFrame(rows, "slots array<long>, log_price long, last int").repartition(5)).toPandas()
    mean, weights = fit_slots(sums["cell"].to_numpy(), sums["total"].to_numpy())

    design = np.zeros((300, 12))
    for column in slots.T:
        design[np.arange(300), column] += 1

    def direct(rows: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
        # The penalty as additional rows of the least-squares problem.
        x = np.vstack([design[rows], math.sqrt(ridge) * np.eye(12)])
        return price[rows].mean(), np.linalg.lstsq(x, np.append(price[rows] - price[rows].mean(), np.zeros(12)), rcond=None)[0]

    def error(ridge: float) -> float:
        level, w = direct(last == 0, ridge)
        return np.var(price[last == 1] - level - design[last == 1] @ w)

    level, w = direct(last >= 0, min(RIDGES, key=error))
    assert math.isclose(mean, level)
    assert np.allclose(weights[:12], w, atol=1e-6) and not weights[12:].any()


def test_fit_of_every_slot_stays_small(spark):
    """Sums in which all slots occur: numpy holds little more than two halves of their matrix."""
    slots = np.arange(SLOTS)
    a, b = np.triu_indices(SLOTS)
    near = (a == 0) | (a == b) | (b == a + 1)
    pairs, counts = (a * SLOTS + b)[near], np.where(a == b, 50, 1)[near]
    counts[0] = 100 * SLOTS
    sums = [(part * CELLS + np.append(pairs, SLOTS**2 + slots), np.append(counts, 12000 * np.where(slots, 1, 100 * SLOTS) + slots)) for part in (0, 1)]
    del a, b, near
    tracemalloc.start()
    _, weights = fit_batches(lambda: sums)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert weights.all()
    assert peak < 2 * SLOTS**2 * 8


def test_known_prices_are_found(spark):
    """Made-up sales whose price follows from place and size, some of them with absurd prices."""
    market = clean_market(spark.read.parquet(f"{folder('sf0.001')}/sale_records.parquet"))
    rng = random.Random(1)
    rows = []
    for i in range(6000):
        borough, area, year = rng.randint(1, 5), rng.choice([1000, 2000, 4000]), rng.randint(2015, 2022)
        price = 2e5 * borough * area / 1000 * math.exp(rng.gauss(0, 0.05))
        rows.append((f"f{i % 7}", i, borough, area, str(year), 4e9 if i % 100 == 0 else price))
    sales = spark.createDataFrame(rows, "source_file string, line_no long, borough byte, gross_square_feet long, year string, sale_price double")
    # All other fields are null.
    for field in market.schema.fields:
        if field.name not in sales.columns:
            sales = sales.withColumn(field.name, F.lit(None).cast(field.dataType))
    found = estimate_prices(sales).collect()
    assert len(found) == sum(r[4] == "2022" for r in rows)
    errors = [abs(math.log(r["estimate"] / r["sale_price"])) for r in found if r["sale_price"] < 4e9]
    assert statistics.median(errors) < 0.15
    assert all(r["estimate"] is None for r in estimate_prices(sales.where("year = '2022'")).collect())
    assert estimate_prices(sales.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_of_whole_tables(spark, scale):
    market = exported_years(clean_market(spark.read.parquet(f"{folder(scale)}/sale_records.parquet"))).checkpoint()
    got = jobs.estimate_prices(spark, folder(scale)).collect()
    now = market.where("year = '2022'")
    assert sorted((r["source_file"], r["line_no"]) for r in got) == sorted((r[0], r[1]) for r in now.select("source_file", "line_no").collect())
    assert all(0 < r["estimate"] < math.inf for r in got)
    # Other prices of the estimated year, in another order, change no estimate.
    dearer = market.withColumn("sale_price", F.when(F.col("year") == "2022", F.col("sale_price") * 3 + 1).otherwise(F.col("sale_price")))
    again = {(r["source_file"], r["line_no"]): r["estimate"] for r in estimate_prices(dearer.repartition(7)).collect()}
    assert again == {(r["source_file"], r["line_no"]): r["estimate"] for r in got}

    prices: dict = {}
    for r in market.where("year = '2021' and borough is not null").collect():
        prices.setdefault(r["borough"], []).append(r["sale_price"])
    places = {(r["source_file"], r["line_no"]): r["borough"] for r in now.collect()}
    pairs = [(r, places[r["source_file"], r["line_no"]]) for r in got]
    plain = statistics.median(abs(math.log(statistics.median(prices[b]) / r["sale_price"])) for r, b in pairs if b in prices)
    assert statistics.median(abs(math.log(r["estimate"] / r["sale_price"])) for r, b in pairs if b in prices) <= 1.1 * plain
