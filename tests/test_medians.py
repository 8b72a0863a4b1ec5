"""The exact grouped median against a direct computation, with a hot group, nulls and ties."""

from __future__ import annotations

import random
import statistics

from deedflow.operators.medians import grouped_median


def brute(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: (len(vs), sum(vs), statistics.median(vs)) for g, vs in groups.items()}


def test_median_matches_direct(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(4000):  # one group holds about a third of the rows
        rows.append(("hot", float(rng.choice([0, 125000, 99999.5]) + rng.randint(0, 3000))))
    for i in range(8000):
        g = f"g{i % 37}"
        v = None if i % 19 == 0 else float(rng.choice([-5.5, 0.0, 1e9, rng.randint(1, 10**7)]))
        rows.append((g, v))
    rows.append((None, 3.0))
    rows.append((None, 4.0))
    df = spark.createDataFrame(rows, "g string, v double")
    out = grouped_median(df, ["g"], "v", alias="m", with_totals=True, count_alias="n", sum_alias="s")
    got = {r["g"]: (r["n"], r["s"], r["m"]) for r in out.collect()}
    want = brute(rows)
    assert got.keys() == want.keys()
    for g in want:
        assert got[g][0] == want[g][0]
        assert abs(got[g][1] - want[g][1]) <= 1e-6 * max(1.0, abs(want[g][1]))
        assert got[g][2] == want[g][2], g


def test_weighted_median(spark):
    df = spark.createDataFrame([("a", 1.0, 3), ("a", 10.0, 1), ("b", 2.0, 2), ("b", 4.0, 2), ("c", 5.0, 0)], "g string, v double, w long")
    got = {r["g"]: r["m"] for r in grouped_median(df, ["g"], "v", alias="m", weight="w").collect()}
    assert got == {"a": 1.0, "b": 3.0}


def test_single_and_even_groups(spark):
    df = spark.createDataFrame([(1, 7.0), (2, 1.0), (2, 2.0), (2, 100.0), (2, 101.0), (3, float("inf")), (3, 1.0)], "g int, v double")
    got = {r["g"]: r["m"] for r in grouped_median(df, ["g"], "v", alias="m").collect()}
    assert got == {1: 7.0, 2: 51.0, 3: float("inf")}
