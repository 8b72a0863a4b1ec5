import hashlib
import math

import numpy as np
import pytest

from deedflow.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows: list[tuple], k: int = 8, rounds: int = 10) -> dict[int, tuple[int, int]]:
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]
    means = [v for _, v in start]

    def nearest(v: list[int]) -> tuple[int, int]:
        far = [sum((a - b) ** 2 for a, b in zip(v, m, strict=True)) for m in means]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        own = [nearest(v)[0] for _, v in kept]
        for c in range(len(means)):
            mine = [v for (_, v), o in zip(kept, own, strict=True) if o == c]
            if mine:
                means[c] = [sum(x) // len(mine) for x in zip(*mine, strict=True)]
    return {i: nearest(v) for i, v in kept}


def test_equals_brute_force(spark):
    rng = np.random.default_rng(12)
    middles = rng.normal(0, 1, (5, 64))
    rows = [(i, (middles[i % 5] + rng.normal(0, 0.3, 64)).tolist(), 1) for i in range(300)]
    # Equal vectors, one of zeros, and embeddings that do not count.
    rows += [(400 + i, rows[3][1], 1) for i in range(40)] + [(500, [0.0] * 64, None)]
    rows += [(600, None, 1), (601, [], 1), (602, [1.0] * 63, 1), (603, [float("nan")] * 64, 1), (604, [None] + [1.0] * 63, 1), (605, [math.inf] * 64, 1)]
    table = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("label", "cluster").repartition(3)
    found = centroids.cluster_vectors(table)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.members.collect()} == brute_force(rows)


def test_bounds_stay_below_distances():
    rng = np.random.default_rng(13)
    vectors = rng.integers(-1000, 1000, (200, 64))
    means = rng.integers(-1000, 1000, (8, 64))
    pivots = centroids.chosen_pivots(vectors)
    assert len(pivots) == centroids.PIVOTS
    to_pivots = centroids.distances(vectors, pivots).astype(np.float32).astype(float)
    real = np.sqrt(np.stack([centroids.squared(vectors - m) for m in means], 1))
    least = centroids.lower_bounds(to_pivots, means, pivots)
    assert (least <= real).all() and (least > 0).any()


@pytest.mark.parametrize("rows", [[], [(1, [0.5] * 64, 1)], [(1, [0.5] * 64, 1)] * 9 + [(None, [0.1] * 64, 1)]])
def test_few_vectors(spark, rows):
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA))
    assert found.members.count() == len(rows) and len(found.centroids) == min(len(rows), 8)
    assert all(r["distance"] == 0 for r in found.members.collect())


def test_report_adds_up(spark, tmp_path):
    rng = np.random.default_rng(14)
    rows = [(i, rng.normal(0, 1, 64).tolist(), 1) for i in range(50)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    report = centroids.cluster_report(spark, str(tmp_path)).collect()
    assert {r["inertia"] for r in report} == {sum(r["distance"] for r in report)}
    for r in report:
        assert r["cluster_inertia"] == sum(x["distance"] for x in report if x["cluster"] == r["cluster"])
