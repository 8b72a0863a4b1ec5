"""Clustering of embedding vectors around centroids, with whole-number arithmetic throughout.

Vectors are scaled to whole numbers, so that sums and distances are exact and the result
does not depend on how the table is dealt over tasks. Every vector keeps its distances to
a few fixed pivots. For a vector v, a centroid c and two pivots p and q, Ptolemy's
inequality says ``|vc| * |pq| >= ||vp| * |cq| - |vq| * |cp||``: a lower bound of the distance
from v to c that needs no component of either. In each round a vector is compared exactly
with the centroid of its smallest bound, and then only with those whose bound does not
exceed that distance. Bounds are rounded down by more than their floating-point error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.workspace import ensure_checkpoint_dir

SIZE = 64
CLUSTERS = 8
ROUNDS = 10
#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Larger components are left out: their squared distances exceed 64 bits.
LARGEST = 1 << 27
PIVOTS = 4
#: Relative part taken off a bound; distances to pivots are kept with a relative error of 6e-8.
SLACK = 1e-6


@dataclass
class Clusters:
    """``members`` has a row per vector (``vec_id``, ``cluster``, ``distance``); ``centroids`` a row per cluster."""

    members: DataFrame
    centroids: np.ndarray


def squared(difference: np.ndarray) -> np.ndarray:
    """Exact squared lengths of whole-number vectors."""
    return np.einsum("ij,ij->i", difference, difference)


def chosen_pivots(vectors: np.ndarray, number: int = PIVOTS) -> np.ndarray:
    """Up to ``number`` different vectors that lie far apart."""
    chosen = vectors[:1]
    while 0 < len(chosen) < number:
        near = np.min([squared(vectors - p) for p in chosen], axis=0)
        if not near.max():
            break
        chosen = np.concatenate([chosen, vectors[[int(near.argmax())]]])
    return chosen


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every vector to every pivot."""
    return np.sqrt(np.stack([squared(vectors - p) for p in pivots], axis=1).astype(float))


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """A distance that no centroid is nearer than, for every vector (rows) and centroid (columns)."""
    own, between = distances(centroids, pivots), distances(pivots, pivots)
    least = np.zeros((len(to_pivots), len(centroids)))
    for p, q in combinations(range(len(pivots)), 2):
        a, b = to_pivots[:, [p]] * own[:, q], to_pivots[:, [q]] * own[:, p]
        np.maximum(least, (np.abs(a - b) - SLACK * (a + b)) / between[p, q], out=least)
    return least * (1 - SLACK)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first of equals, and its exact squared distance."""
    least = lower_bounds(to_pivots, centroids, pivots)
    start = least.argmin(1)
    best, own = squared(vectors - centroids[start]), start.copy()
    for c, centroid in enumerate(centroids):
        at = np.flatnonzero((least[:, c] ** 2 <= best) & (start != c))
        found = squared(vectors[at] - centroid)
        wins = (found < best[at]) | ((found == best[at]) & (c < own[at]))
        best[at[wins]], own[at[wins]] = found[wins], c
    return own, best


def whole_numbers(column: pa.Array, size: int, kind: type = np.int32) -> np.ndarray:
    """The vectors of a binary column as 64-bit whole numbers (or distances, by ``kind``)."""
    wide = np.int64 if kind is np.int32 else float
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, size).astype(wide)


def scaled_vectors(table: DataFrame, size: int = SIZE, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector`` (32-bit whole numbers) of the rows whose ``embedding`` has ``size`` finite components."""

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
            whole = np.floor(flat * scale).astype(np.int32).reshape(-1, size)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([v.tobytes() for v in whole], pa.binary())], ["vec_id", "vector"])

    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) <= LARGEST / scale, F.lit(False)))
    whole = table.where((F.size("embedding") == size) & fits)
    return whole.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(scaled, "vec_id long, vector binary")


def cluster_vectors(table: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE, seed: int = 3) -> Clusters:
    """Cluster the rows of a table with ``vec_id`` and ``embedding`` (an array of numbers).

    Rows whose embedding is null, has another size, or has a null, non-finite or huge
    component are left out. The ``k`` vectors whose SHA-256 of ``seed:vec_id`` is smallest
    start as centroids; equal hashes are ordered by their components. Each round gives
    every vector to its nearest centroid (at equal distances the first) and moves centroids
    to their vectors' mean, rounded down; one without vectors stays. Repeated rows count
    each time. With fewer than ``k`` vectors there are as many clusters as vectors.
    """
    ensure_checkpoint_dir(table.sparkSession)
    vectors = scaled_vectors(table, size, scale)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    # The k rows kept of each task and the k kept of those.
    first = vectors.orderBy(F.sha2(name.cast("binary"), 256), "vector").limit(k).collect()
    if not first:
        return Clusters(table.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), np.zeros((0, size), np.int64))
    centroids = np.stack([np.frombuffer(r["vector"], np.int32).astype(np.int64) for r in first])
    pivots = chosen_pivots(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = distances(whole_numbers(batch.column("vector"), size), pivots).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([d.tobytes() for d in far], pa.binary())], ["vec_id", "vector", "to_pivots"])

    held = vectors.mapInArrow(measure, "vec_id long, vector binary, to_pivots binary").checkpoint()
    for _ in range(rounds):
        centroids = moved(held, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, best = nearest(
                whole_numbers(batch.column("vector"), size), whole_numbers(batch.column("to_pivots"), len(pivots), np.float32), centroids, pivots
            )
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(own.astype(np.int32)), pa.array(best)], ["vec_id", "cluster", "distance"])

    return Clusters(held.mapInArrow(assign, "vec_id long, cluster int, distance long").checkpoint(), centroids)


def moved(held: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round over the vectors and their distances to the pivots.

    Tasks send one sum per cluster and component, added up in Spark.
    """
    k, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, size + 1), np.int64)
        for batch in batches:
            vectors = whole_numbers(batch.column("vector"), size)
            own, _ = nearest(vectors, whole_numbers(batch.column("to_pivots"), len(pivots), np.float32), centroids, pivots)
            for c in np.unique(own):
                total[c, :size] += vectors[own == c].sum(0)
                total[c, size] += (own == c).sum()
        full = np.flatnonzero(total[:, size])
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(list(total[full]), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = held.mapInArrow(sums, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("place", "part"))
    found: dict[int, dict[int, int]] = {}
    for r in parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")).collect():
        found.setdefault(r["cluster"], {})[r["place"]] = int(r["sum"])
    out = centroids.copy()
    for c, total in found.items():
        out[c] = [total[i] // total[size] for i in range(size)]
    return out


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and exact squared distance of every embedding, with the sums of distances and a digest of each centroid."""
    found = cluster_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    inertia = {r["cluster"]: int(r["sum"]) for r in found.members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in found.centroids]

    def of_cluster(values: list, kind: str):
        return F.get(F.array(*[F.lit(v).cast(kind) for v in values]) if values else F.array().cast(f"array<{kind}>"), F.col("cluster"))

    return found.members.select(
        "vec_id", "cluster", "distance", of_cluster([inertia.get(c, 0) for c in range(len(digests))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"),
    )
