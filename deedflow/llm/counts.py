"""Sums over the whole corpus into a table of fixed size.

Each task counts into a dense array and sends its non-zero entries, grouped by segment;
one task per segment adds them up. What travels grows with the number of tasks, what
arrives is bounded by ``size``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENTS = 16


def summed(table: DataFrame, places: Callable[[pa.RecordBatch], Iterable[np.ndarray]], size: int) -> np.ndarray:
    """How often each place ``0 .. size - 1`` occurs in the arrays that ``places`` gives for the table's batches."""
    width = -(-size // SEGMENTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for found in places(batch):
                if len(found) > size // 8:
                    total += np.bincount(found, minlength=size)
                else:
                    at, n = np.unique(found, return_counts=True)
                    total[at] += n
        full = np.flatnonzero(total)
        cut = np.searchsorted(full, np.arange(SEGMENTS + 1) * width)
        spans = [(s, full[cut[s] : cut[s + 1]]) for s in range(SEGMENTS) if cut[s] < cut[s + 1]]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([s for s, _ in spans], pa.int32()),
                pa.array([(at - s * width).astype(np.int32).tobytes() for s, at in spans], pa.binary()),
                pa.array([total[at].tobytes() for _, at in spans], pa.binary()),
            ],
            ["segment", "places", "counts"],
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, at, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums.setdefault(segment, np.zeros(width, np.int64))[np.frombuffer(at, np.int32)] += np.frombuffer(n, np.int64)
        for segment, total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["segment", "counts"]
            )

    sent = table.mapInArrow(count, "segment int, places binary, counts binary")
    out = np.zeros((SEGMENTS, width), np.int64)
    for row in sent.repartition(SEGMENTS, "segment").mapInArrow(add, "segment int, counts binary").toLocalIterator():
        out[row["segment"]] = np.frombuffer(row["counts"], np.int64)
    return out.reshape(-1)[:size]
