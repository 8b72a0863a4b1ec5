"""What a property should cost, learned from earlier sales.

A ridge regression of the log price on the place, kind, size and age of what was sold. Every
trait is one of ``SLOTS`` numbered slots, found by hashing, so values need no list and a value
never seen before adds nothing. The regression needs the sales only for how often two slots
occur together and for the summed log prices of each slot. Tasks add these up as whole
numbers, so the result depends neither on the order of the sales nor on the partitions, and
what reaches the driver is bounded by the number of slots.

Sale prices have wild outliers, such as whole portfolios sold under one lot. The lowest and
highest log prices are therefore pulled in before the fit, and the fitted level is moved to the
median of the last earlier year.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.plans.presets import exported_years
from deedflow.rules import FIRST_EXPORT_YEAR, LAST_EXPORT_YEAR
from deedflow.workspace import ensure_checkpoint_dir

#: Slots that the traits share. Their square bounds what the driver solves.
SLOTS = 4096
#: Cells of one set of sums: the pairs of slots, then the slots.
CELLS = SLOTS**2 + SLOTS
#: Slots that the driver solves at a time; a divisor of their number.
BLOCK = 512
#: Sales of average price that every trait may be taken to have had besides its own.
RIDGES = (10.0, 300.0, 10000.0, 300000.0)
#: Steps to which log prices are rounded, per unit: a thousandth of the price.
LOG_STEPS = 1000
#: Share of the sales at either end whose log prices are pulled in.
TAIL = 0.02


def traits(latest: int) -> Column:
    """Slots of a sale's traits. All sales have slot 0 and nothing else falls there; years after ``latest`` count as that year."""

    def steps(name: str) -> Column:
        """Size in steps of a factor of the square root of two; null when it is not known."""
        return F.when(F.col(name) > 0, F.floor(2 * F.log2(name)))

    year = F.least(F.col("year").cast("int"), F.lit(latest))
    built = F.when(F.col("year_built") > 0, F.floor(F.col("year_built") / 10))
    category = F.col("building_class_category")
    every = [
        [F.col("borough")],
        [F.col("borough"), year],
        [F.col("borough"), F.col("neighborhood")],
        [F.col("zip_code")],
        [F.col("borough"), category],
        [F.col("building_class_at_time_of_sale")],
        [category, steps("gross_square_feet")],
        [F.col("borough"), steps("land_square_feet")],
        [category, F.least("total_units", F.lit(50))],
        [F.col("borough"), built],
    ]
    # A null would leave the hash as it is, so that another column's value could take its place.
    hashes = [F.xxhash64(F.lit(i), *(F.coalesce(c.cast("string"), F.lit("")) for c in of)) for i, of in enumerate(every)]
    return F.array(F.lit(0).cast("long"), *[1 + F.pmod(h, F.lit(SLOTS - 1)) for h in hashes])


def slot_matrix(slots: pa.Array) -> np.ndarray:
    """The slots of a batch of sales, one row each."""
    return slots.flatten().to_numpy().reshape(len(slots), -1)


def slot_sums(sales: DataFrame) -> DataFrame:
    """From ``slots``, ``log_price`` (in steps) and ``last`` (0 or 1), ``total`` per ``cell``.

    Cell ``a * SLOTS + b``, where a is at most b, counts the sales with slots a and b; those from
    ``SLOTS ** 2`` on hold the summed log prices of each slot. Sales with ``last`` 1 have a set of cells of their own, after the others.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            slots, part = slot_matrix(batch.column("slots")), CELLS * batch.column("last").to_numpy().astype(np.int64)
            first, second = slots[:, :, None], slots[:, None, :]
            pairs, counts = np.unique((part[:, None, None] + first * SLOTS + second)[first <= second], return_counts=True)
            own, which = np.unique(part[:, None] + SLOTS**2 + slots, return_inverse=True)
            # Sums of one batch are whole numbers that a double holds exactly.
            sums = np.bincount(which.reshape(-1), np.repeat(batch.column("log_price").to_numpy(), slots.shape[1])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(pairs, own)), pa.array(np.append(counts, sums))], ["cell", "total"])

    return sales.select("slots", "log_price", "last").mapInArrow(add, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))


def sums_in_batches(sums: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cells and totals of ``slot_sums``, of which the driver holds one partition at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.column(c).to_numpy().tobytes()]) for c in ("cell", "total")], ["cells", "totals"])

    for row in sums.select("cell", "total").mapInArrow(pack, "cells binary, totals binary").toLocalIterator():
        yield np.frombuffer(row["cells"], np.int64), np.frombuffer(row["totals"], np.int64)


def add_pairs(rows: list[np.ndarray], pairs: np.ndarray, counts: np.ndarray) -> None:
    """Add counts of pairs of slots to a matrix kept as blocks of rows, each from its diagonal on."""
    a, b = np.divmod(pairs, SLOTS)
    for i in np.unique(a // BLOCK):
        here = a // BLOCK == i
        rows[i][a[here] - i * BLOCK, b[here] - i * BLOCK] += counts[here]


def solve_ridge(rows: list[np.ndarray], right: np.ndarray, ridge: float) -> np.ndarray:
    """Solution of the symmetric system with ``ridge`` added to its diagonal, by Cholesky's method on the blocks."""
    rows, found = [r.copy() for r in rows], right.copy()
    for i, row in enumerate(rows):
        row[:, :BLOCK] += ridge * np.eye(BLOCK)
        # Only the upper half of a diagonal block is filled, and only the lower half is read.
        lower = np.linalg.cholesky(row[:, :BLOCK].T)
        row[:, :BLOCK], row[:, BLOCK:] = lower.T, np.linalg.solve(lower, row[:, BLOCK:])
        own, after = slice(i * BLOCK, (i + 1) * BLOCK), slice((i + 1) * BLOCK, None)
        found[own] = np.linalg.solve(lower, found[own])
        found[after] -= found[own] @ row[:, BLOCK:]
        for k, later in enumerate(rows[i + 1 :], 1):
            later -= row[:, k * BLOCK : (k + 1) * BLOCK].T @ row[:, k * BLOCK :]
    for i, row in reversed(list(enumerate(rows))):
        own, after = slice(i * BLOCK, (i + 1) * BLOCK), slice((i + 1) * BLOCK, None)
        found[own] = np.linalg.solve(row[:, :BLOCK], found[own] - row[:, BLOCK:] @ found[after])
    return found


def fit_slots(cells: np.ndarray, totals: np.ndarray, ridges: Sequence[float] = RIDGES) -> tuple[float, np.ndarray]:
    """``fit_batches`` of sums that are at hand."""
    return fit_batches(lambda: [(cells, totals)], ridges)


def fit_batches(batches: Callable[[], Iterable[tuple[np.ndarray, np.ndarray]]], ridges: Sequence[float] = RIDGES) -> tuple[float, np.ndarray]:
    """Mean log price in steps, and what each slot adds to it.

    The penalty is the one with which the years before best predict the differences within the
    last one; without either of them it is the strongest. The fit then takes all years.
    ``batches`` gives the sums anew at each call. One half of one matrix of slots is kept, to
    which the last year is added once the earlier ones are solved.
    """
    rows = [np.zeros((BLOCK, SLOTS - start)) for start in range(0, SLOTS, BLOCK)]
    # Sales and summed log prices of each slot, before and in the last year.
    sales, prices = np.zeros((2, SLOTS)), np.zeros((2, SLOTS))
    for cells, totals in batches():
        part, cell = np.divmod(cells, CELLS)
        with_all, own, pair = cell < SLOTS, cell >= SLOTS**2, (cell < SLOTS**2) & (part == 0)
        sales[part[with_all], cell[with_all]] = totals[with_all]
        prices[part[own], cell[own] - SLOTS**2] = totals[own]
        add_pairs(rows, cell[pair], totals[pair])

    def solve(sales: np.ndarray, prices: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
        mean = prices[0] / sales[0]
        return float(mean), solve_ridge(rows, prices - mean * sales, ridge)

    both_known = sales[:, 0].all()
    tried = [solve(sales[0], prices[0], ridge) for ridge in ridges] if both_known else []
    squares = np.zeros(len(tried))
    for cells, totals in batches():
        pair = (cells >= CELLS) & (cells < CELLS + SLOTS**2)
        pairs, counts = cells[pair] - CELLS, totals[pair]
        a, b = np.divmod(pairs, SLOTS)
        squares += [(weights[a] * weights[b]) @ (counts * np.where(a < b, 2, 1)) for _, weights in tried]
        add_pairs(rows, pairs, counts)

    def variance(i: int) -> float:
        """Variance of the last year's errors, less that of its prices."""
        mean, weights = tried[i]
        n, off, level = sales[1, 0], prices[1] - mean * sales[1], weights @ sales[1]
        return (squares[i] - 2 * weights @ off) / n - (level**2 - 2 * level * off[0]) / n**2

    return solve(sales.sum(0), prices.sum(0), ridges[min(range(len(ridges)), key=variance)] if both_known else max(ridges))


def with_estimates(sales: DataFrame, mean: float, weights: np.ndarray) -> DataFrame:
    """``sales`` with ``log_estimate``, in steps, in place of ``slots``."""
    kept = [f for f in sales.schema.fields if f.name != "slots"]

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = mean + weights[slot_matrix(batch.column("slots"))].sum(1) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found)], [*(f.name for f in kept), "log_estimate"])

    return sales.mapInArrow(estimate, ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "log_estimate double"]))


def quantiles(rows: DataFrame, steps: Column, shares: Sequence[float]) -> list[int]:
    """Quantiles of a whole number, from its counts; log prices in steps take few different values."""
    counts = rows.groupBy(steps.cast("long").alias("value")).agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("value")
    upto = counts["n"].cumsum().to_numpy()
    return [int(counts["value"].iloc[np.searchsorted(upto, share * upto[-1])]) for share in shares]


def estimate_prices(market: DataFrame, year: int = LAST_EXPORT_YEAR) -> DataFrame:
    """Every exported market sale of ``year`` with the price that the sales of earlier years suggest.

    The estimate depends on nothing but the earlier sales and the sale's own fields other than its
    price. It is null only if there is no earlier sale. Null, zero and unknown fields are traits like others.
    """
    ensure_checkpoint_dir(market.sparkSession)
    last = F.col("year") == f"{year - 1:04d}"
    log_price = F.round(F.log("sale_price") * LOG_STEPS).cast("long")
    # The sales are read several times; the checkpoint keeps the cleaning out of that.
    sales = exported_years(market, FIRST_EXPORT_YEAR, year).select(
        "source_file", "line_no", "sale_price", (F.col("year") == f"{year:04d}").alias("wanted"),
        last.cast("int").alias("last"), log_price.alias("log_price"), traits(year - 1).alias("slots"),
    ).checkpoint()
    earlier = sales.where(~F.col("wanted") & (F.col("sale_price") < float("inf")))
    wanted = sales.where("wanted").select("source_file", "line_no", "sale_price", "slots")
    if earlier.isEmpty():
        return wanted.select("source_file", "line_no", "sale_price", F.lit(None).cast("double").alias("estimate"))
    low, high = quantiles(earlier, F.col("log_price"), (TAIL, 1 - TAIL))
    sums = slot_sums(earlier.withColumn("log_price", F.greatest(F.least("log_price", F.lit(high)), F.lit(low)))).checkpoint()
    mean, weights = fit_batches(lambda: sums_in_batches(sums))
    recent = earlier.where("last = 1")
    known = with_estimates((earlier if recent.isEmpty() else recent).select("slots", "log_price"), mean, weights)
    (shift,) = quantiles(known, F.round(F.col("log_price") - F.col("log_estimate")), (0.5,))
    # No estimate leaves the range of the earlier prices that the fit saw.
    within = F.greatest(F.least(F.col("log_estimate") + shift, F.lit(float(high))), F.lit(float(low)))
    return with_estimates(wanted, mean, weights).select("source_file", "line_no", "sale_price", F.exp(within / LOG_STEPS).alias("estimate"))
