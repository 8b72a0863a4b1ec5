"""Ranges to cut from texts, found in many tasks and brought together per document.

Tasks send their findings as a few arrays per receiving task rather than as a row for
each document and sender, so the number of rows does not grow with the number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from deedflow.llm.buffers import mix

#: Bytes of text for each receiving task, up to MAX_TASKS of them; still larger tables give each task more.
TASK_BYTES, MAX_TASKS = 16 << 20, 100_000
FOUND = "target int, doc_ids binary, text_keys binary, ranges binary"


def tasks_for(size: int) -> int:
    """Receiving tasks for texts of ``size`` bytes; they grow in number with the texts, not in size."""
    return min(8 + size // TASK_BYTES, MAX_TASKS)


def found_ranges(doc_ids: np.ndarray, text_keys: np.ndarray, start: np.ndarray, end: np.ndarray, targets: int) -> Iterator[pa.RecordBatch]:
    """Rows of FOUND for ranges ``[start, end)`` of the texts that ``doc_ids`` and ``text_keys`` name."""
    target = (mix(doc_ids.view(np.uint64)) >> np.uint64(20)).astype(np.int64) % targets
    order = np.argsort(target, kind="stable")
    cut = np.searchsorted(target[order], np.arange(targets + 1))
    ranges = np.column_stack([start, end]).astype(np.int32)
    at = [(t, order[cut[t] : cut[t + 1]]) for t in np.flatnonzero(np.diff(cut)).tolist()]
    yield pa.RecordBatch.from_arrays(
        [pa.array([t for t, _ in at], pa.int32()), *(pa.array([x[i].tobytes() for _, i in at], pa.binary()) for x in (doc_ids, text_keys, ranges))],
        ["target", "doc_ids", "text_keys", "ranges"],
    )


def united(ranges: np.ndarray) -> np.ndarray:
    """The union of ranges as separate ranges in order; those that touch become one."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    upto = np.maximum.accumulate(ranges[:, 1])
    new = np.flatnonzero(np.append(True, ranges[1:, 0] > upto[:-1]))
    return np.column_stack([ranges[new, 0], upto[np.append(new[1:], len(ranges)) - 1]])


def ranges_per_text(found: DataFrame, targets: int) -> DataFrame:
    """One row per text with findings: ``doc_id``, ``text_key`` and its united ranges as pairs of 32-bit numbers."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[list[np.ndarray]] = [[], [], []]
        for batch in batches:
            for part, name, kind in zip(parts, ("doc_ids", "text_keys", "ranges"), (np.int64, np.int64, np.int32), strict=True):
                part += [np.frombuffer(b, kind) for b in batch.column(name).to_pylist()]
        if not parts[0]:
            return
        doc_ids, text_keys, ranges = (np.concatenate(p) for p in parts)
        if not len(doc_ids):
            return
        order = np.lexsort((text_keys, doc_ids))
        d, k, r = doc_ids[order], text_keys[order], ranges.reshape(-1, 2)[order]
        first = np.flatnonzero(np.append(True, (d[1:] != d[:-1]) | (k[1:] != k[:-1])))
        ends = np.append(first[1:], len(d))
        for i in range(0, len(first), 10_000):
            blobs = [united(r[a:b]).tobytes() for a, b in zip(first[i : i + 10_000], ends[i : i + 10_000], strict=True)]
            at = first[i : i + 10_000]
            yield pa.RecordBatch.from_arrays([pa.array(d[at]), pa.array(k[at]), pa.array(blobs, pa.binary())], ["doc_id", "text_key", "ranges"])

    return found.repartition(targets, "target").mapInArrow(assemble, "doc_id long, text_key long, ranges binary")


def with_ranges(rows: DataFrame, found: DataFrame, targets: int) -> DataFrame:
    """``doc_id``, ``row`` and ``text`` of every row of ``keyed`` with the ``ranges`` found for it, null for none.

    A plain join, so that adaptive execution can split the partition of a row that is repeated very often.
    """
    return rows.join(ranges_per_text(found, targets), ["doc_id", "text_key"], "left").select("doc_id", "row", "text", "ranges")


def read_ranges(blob: bytes | None) -> list[list[int]]:
    """The ranges of one text; none for null."""
    return np.frombuffer(blob or b"", np.int32).reshape(-1, 2).tolist()
