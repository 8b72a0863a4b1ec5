"""Approximate reports stay within their stated bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

import deedflow.entrypoints as jobs
from deedflow.plans.presets import clean_market, exported_years

from sale_tables import folder


def test_approx_cardinality_within_five_percent(spark):
    path = folder("sf0.01")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in jobs.cardinality_report(spark, path).collect()}
    approx = {(r[0], r[1]): (r[2], r[3]) for r in jobs.approx_cardinality_report(spark, path).collect()}
    assert exact.keys() == approx.keys()
    for k, (b, a) in exact.items():
        for e, g in ((b, approx[k][0]), (a, approx[k][1])):
            assert abs(g - e) <= 0.05 * e


def _ranks(values, x):
    values = sorted(values)
    return [i + 1 for i, v in enumerate(values) if v == x]


def test_approx_medians_and_quantiles_rank_bounds(spark):
    path = folder("sf0.01")
    rows = exported_years(clean_market(spark.read.parquet(f"{path}/sale_records.parquet"))).select("year", "borough", "sale_price").collect()
    by_group, by_borough = {}, {}
    for r in rows:
        by_group.setdefault((r[0], r[1]), []).append(r[2])
        by_borough.setdefault(r[1], []).append(r[2])
    for r in jobs.approx_sales_trends(spark, path).collect():
        vals = by_group[(r["year"], r["borough"])]
        n = len(vals)
        assert r["sales"] == n
        assert any(abs(k - (n + 1) / 2) <= 0.01 * n + 1 for k in _ranks(vals, r["median_price"]))
    for r in jobs.approx_price_quantiles(spark, path).collect():
        vals = by_borough[r["borough"]]
        n = len(vals)
        for q, col in ((0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in _ranks(vals, r[col])), (r["borough"], col)
