"""Distributed Bloom filters of values seen once and seen twice.

Tasks send the bit places of their values, grouped by segment of the filter; one task
per segment merges them into two bit sets, *seen* and *seen again*. Only the second is
kept: it is broadcast, its size fixed by ``log2_bits``. It never misses a value that two
sources sent. The more values there are for its size, the more single values it lets
through, which costs later exact steps time but never changes their result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = 16
MIN_LOG2_BITS, MAX_LOG2_BITS = 20, 30
PLACES = pa.schema([("segment", pa.int32()), ("again", pa.bool_()), ("places", pa.binary())])


def log2_bits_for(values: float) -> int:
    """Filter size for about ``values`` values: 8 bits each, between 128 KB and 128 MB in all."""
    return int(np.clip(np.ceil(np.log2(max(values, 1) * 8)), MIN_LOG2_BITS, MAX_LOG2_BITS))


def probes(values: np.ndarray, log2_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bit places of each 64-bit fingerprint."""
    return values >> np.uint64(64 - log2_bits), (values & np.uint64(0xFFFFFFFF)) >> np.uint64(32 - log2_bits)


def place_rows(values: np.ndarray, log2_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows of PLACES for fingerprints that a value's every source contributes once."""
    distinct, count = np.unique(values, return_counts=True)
    shift = np.uint64(log2_bits - SEGMENTS.bit_length() + 1)
    for again, part in ((False, distinct), (True, distinct[count > 1])):
        if not len(part):
            continue
        places = np.unique(np.concatenate(probes(part, log2_bits)))
        cut = np.searchsorted(places >> shift, np.arange(SEGMENTS + 1, dtype=np.uint64))
        low = (places & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.uint32)
        blobs = [low[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SEGMENTS), pa.int32()), pa.array([again] * SEGMENTS), pa.array(blobs, pa.binary())], schema=PLACES
        )


def seen_again(
    table: DataFrame, fingerprints: Callable[[pa.RecordBatch], Iterable[np.ndarray]], log2_bits: int, flush: int = 4_000_000
) -> Broadcast:
    """Filter of the fingerprints that at least two sources of ``table`` yield; see ``suspected``.

    ``fingerprints`` gives arrays of 64-bit values of a batch, each value once per source.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for values in fingerprints(batch):
                held.append(values)
                size += len(values)
                if size >= flush:
                    yield from place_rows(np.concatenate(held), log2_bits)
                    held, size = [], 0
        if size:
            yield from place_rows(np.concatenate(held), log2_bits)

    width = (1 << log2_bits) // SEGMENTS

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, again, blob in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                bits = seen.setdefault(segment, np.zeros(width, np.uint8))
                at = np.frombuffer(blob, np.uint32)
                # 0 unseen, 1 seen, 2 seen again; places are distinct within a blob.
                bits[at] = 2 if again else np.minimum(bits[at] + 1, 2)
        for segment, bits in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment], pa.int32()), pa.array([np.packbits(bits == 2).tobytes()], pa.binary())], ["segment", "bits"]
            )

    sent = table.mapInArrow(places, "segment int, again boolean, places binary")
    # Places sent as seen also arrive in the same task's 'again' rows, so order does not matter.
    merged = sent.repartition(SEGMENTS, F.col("segment")).mapInArrow(merge, "segment int, bits binary")
    out = np.zeros((SEGMENTS, width // 8), np.uint8)
    for row in merged.toLocalIterator():
        out[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return table.sparkSession.sparkContext.broadcast(out.reshape(-1))


def suspected(bits: np.ndarray, values: np.ndarray, log2_bits: int) -> np.ndarray:
    """Whether each fingerprint may have been seen again."""
    hit = np.ones(len(values), bool)
    for place in probes(values, log2_bits):
        byte = bits[(place >> np.uint64(3)).astype(np.int64)]
        hit &= (byte >> (7 - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1
    return hit
