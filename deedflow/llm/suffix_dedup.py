"""Removal of every byte run that occurred earlier in the corpus, by sorted suffixes.

A long repeated string holds a representative short one, chosen from its content alone,
so only suffixes that start at representatives need sorting, about one in forty.

1. A twice-seen filter finds the representatives that occur more than once.
2. Each task sorts the suffixes that start there, with the bytes before them at hand. It
   settles exact copies among its own, and sends the rest in front-coded runs: of each
   suffix only what its predecessor does not share.
3. One task per bucket merges its runs with a loser tree that keeps the common prefix of
   each candidate with the last suffix given out, and so never compares known prefixes
   again. The merged order and its common prefixes tell which strings are equal, and the
   earliest occurrence of each stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.buffers import BASE, BYTE_CODES, MASK, Piece, anchors, mix, pieces, prefix_sums, span_hash
from deedflow.llm.documents import keyed, read_documents, text_bytes, with_row
from deedflow.llm.filters import log2_bits_for, seen_again, suspected
from deedflow.llm.ranges import FOUND, found_ranges, read_ranges, tasks_for, with_ranges

LENGTH = 100
#: Length of the representative strings; a repeated string has LENGTH - SHORT + 1 of them to choose from.
SHORT = 24
REACH = LENGTH - SHORT
#: Suffixes that a task sorts into one run; about 60 MB.
RUN = 200_000
COLUMNS = ("doc_ids", "text_keys", "places", "before", "after", "shared", "tails", "lefts")
SENT = "bucket int, settled boolean, " + ", ".join(f"{c} binary" for c in COLUMNS)
TYPES = (np.int64, np.int64, np.int64, np.uint8, np.uint8, np.uint8, np.uint8, np.uint8)


def representatives(piece: Piece) -> tuple[np.ndarray, ...]:
    """Places of representative strings, their fingerprints, and the first and last start of the strings each stands for."""
    n = len(piece.data) - SHORT + 1
    if n <= 0:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    at = np.arange(n)
    grams = span_hash(prefix_sums(BYTE_CODES[piece.data]), at, at + SHORT)
    row = np.repeat(np.arange(piece.rows, dtype=np.int32), np.diff(piece.offsets))
    grams[row[:n] != row[SHORT - 1 :]] = MASK
    place, first, last = anchors(grams, row[:n], REACH + 1)
    # The strings must end within the row.
    last = np.minimum(last, piece.offsets[1:][row[place]] - LENGTH)
    whole = last >= first
    place, first, last = place[whole], first[whole], last[whole]
    return place, grams[place], first, last


def front_coded(rights: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For sorted suffixes: how much each shares with the one before, and the rest of all of them."""
    shared = np.zeros(len(rights), np.int64)
    if len(rights) > 1:
        differs = rights[1:] != rights[:-1]
        shared[1:] = np.where(differs.any(1), differs.argmax(1), LENGTH)
        shared[1:] = np.minimum(shared[1:], np.minimum(after[1:], after[:-1]))
    place = np.arange(LENGTH)
    return shared.astype(np.uint8), rights[(place >= shared[:, None]) & (place < after[:, None])]


def suffixes(shared: np.ndarray, after: np.ndarray, tails: bytes) -> list[bytes]:
    """The suffixes of a front-coded run."""
    out, last, at = [], b"", 0
    for s, n in zip(shared.tolist(), after.tolist(), strict=True):
        last = last[:s] + tails[at : at + n - s]
        at += n - s
        out.append(last)
    return out


def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share the first ``known`` bytes."""
    n = min(len(a), len(b))
    while known < n and a[known] == b[known]:
        known += 1
        if a[known : known + 16] == b[known : known + 16]:
            known = min(known + 16, n)
    return known


def merge_runs(runs: list[list[bytes]], shared: list[list[int]]) -> tuple[list[tuple[int, int]], list[int]]:
    """Merge sorted runs: the run and place of every suffix in order, and what it shares with the one before.

    ``shared`` holds the common prefixes within each run. Every candidate carries its
    common prefix with the last suffix given out. The candidate with the longer one comes
    first, with no look at its bytes; only for equal ones are bytes compared, from there on.
    """
    width = 1
    while width < len(runs):
        width *= 2
    ended = (-1, b"", -1, 0)

    def duel(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser of two candidates (prefix known, suffix, run, place)."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        n = common_prefix(a[1], b[1], a[0])
        if a[1][n : n + 1] > b[1][n : n + 1]:
            a, b = b, a
        return a, (n, *b[1:])

    losers = [ended] * width
    row = [(0, r[0], i, 0) if r else ended for i, r in enumerate(runs)] + [ended] * (width - len(runs))
    while len(row) > 1:
        duels = [duel(row[i], row[i + 1]) for i in range(0, len(row), 2)]
        for i, (_, loser) in enumerate(duels):
            losers[len(duels) + i] = loser
        row = [winner for winner, _ in duels]
    order, prefixes, best = [], [], row[0]
    while best[0] >= 0:
        known, _, run, place = best
        order.append((run, place))
        prefixes.append(known)
        place += 1
        best = (shared[run][place], runs[run][place], run, place) if place < len(runs[run]) else ended
        node = (width + run) >> 1
        while node:
            other = losers[node]
            if other[0] > best[0]:
                best, losers[node] = other, best
            elif other[0] == best[0] >= 0:
                best, losers[node] = duel(best, other)
            node >>= 1
    return order, prefixes


def repeated_ranges(doc_ids: np.ndarray, places: np.ndarray, before: np.ndarray, after: np.ndarray, lefts: np.ndarray, prefixes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Byte ranges covered by strings with an earlier occurrence, for suffixes in sorted order.

    ``before`` and ``after`` tell how far the strings that a suffix's start stands for
    reach to either side of it, ``lefts`` holds the bytes before it, nearest first. Strings
    that begin the same number of bytes before their representative are equal if those
    bytes are and the suffixes share the rest. Returns suffix number, start and end.
    """
    n = len(doc_ids)
    order = np.lexsort((places, doc_ids))
    rank = np.empty(n, np.int64)
    rank[order] = np.cumsum(np.append(True, (np.diff(doc_ids[order]) != 0) | (np.diff(places[order]) != 0))[:n])
    again = np.zeros((n, REACH + 2), bool)
    left = np.zeros(n, np.uint64)
    least = LENGTH - after.astype(np.int64)  # of the bytes before, for the last of a suffix's strings
    for d in range(REACH + 1):
        if d:
            left = left * np.uint64(BASE) + BYTE_CODES[lefts[:, d - 1]]
        group = np.cumsum(prefixes < LENGTH - d).astype(np.uint64)
        at = order[(least[order] <= d) & (before[order] >= d)]
        key = mix(mix(left[at] + np.uint64(d)) + group[at])
        by_key = np.argsort(key, kind="stable")  # the earliest of equals stays in front
        at, key = at[by_key], key[by_key]
        new = np.append(True, key[1:] != key[:-1])[: len(at)]
        if len(at):
            again[at, d] = rank[at] > rank[at[new]][np.cumsum(new) - 1]
    edge = np.diff(again.astype(np.int8), axis=1, prepend=0)
    suffix, nearest = np.nonzero(edge == 1)
    _, beyond = np.nonzero(edge == -1)
    return suffix, places[suffix] - beyond + 1, places[suffix] - nearest + LENGTH


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a 100-byte string that also starts earlier.

    Texts are taken as UTF-8. Earlier means in a smaller ``doc_id``, or further ahead in
    the same document; overlapping occurrences count, and strings are judged on the input.
    Null and empty texts have no bytes. Rows with a null ``doc_id`` lose nothing and take
    nothing from others; equal rows do not take from each other. Returns one row per input
    row: ``doc_id``, ``row`` (the other input columns), ``kept`` (the bytes left, which may
    cut characters), ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes).
    """
    rows = keyed(docs)
    size = text_bytes(docs)
    log2_bits, buckets = log2_bits_for(size / 39), tasks_for(size)
    known = rows.where(F.col("doc_id").isNotNull()).select("doc_id", "text_key", "text")
    twice = seen_again(known.select("text"), lambda batch: (representatives(p)[1] for p in pieces(batch.column("text"))), log2_bits)

    def send(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        grams, whole, doc_ids, text_keys, places, before, after, rights, lefts = (np.concatenate(x) for x in zip(*held, strict=True))
        # Copies with all they stand for: the earliest in this task speaks for them.
        order = np.lexsort((places, doc_ids, whole))
        new = np.append(True, whole[order][1:] != whole[order][:-1])
        own = order[new][np.cumsum(new) - 1]
        later = order[(doc_ids[order] != doc_ids[own]) | (places[order] != places[own])]
        none = b""
        bucket = (grams >> np.uint64(20)).astype(np.int64) % buckets
        target = bucket[later]
        for b in np.unique(target).tolist():
            i = later[target == b]
            blobs = [doc_ids[i].tobytes(), text_keys[i].tobytes(), places[i].tobytes(), before[i].tobytes(), after[i].tobytes(), none, none, none]
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([True]), *(pa.array([x], pa.binary()) for x in blobs)], ["bucket", "settled", *COLUMNS])
        rest = np.ones(len(whole), bool)
        rest[later] = False
        rest = np.flatnonzero(rest)
        text = np.ascontiguousarray(rights[rest]).view(f"S{LENGTH}").reshape(-1)
        rest = rest[np.lexsort((after[rest], text, bucket[rest]))]
        cut = np.searchsorted(bucket[rest], np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(cut)).tolist():
            i = rest[cut[b] : cut[b + 1]]
            shared, tails = front_coded(rights[i], after[i])
            near = lefts[i][np.arange(REACH) < before[i][:, None]]
            blobs = [x.tobytes() for x in (doc_ids[i], text_keys[i], places[i], before[i], after[i], shared, tails, near)]
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([False]), *(pa.array([x], pa.binary()) for x in blobs)], ["bucket", "settled", *COLUMNS])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            for piece in pieces(batch.column("text")):
                place, grams, first, last = representatives(piece)
                hit = suspected(twice.value, grams, log2_bits)
                place, grams, first, last = place[hit], grams[hit], first[hit], last[hit]
                if not len(place):
                    continue
                row = np.searchsorted(piece.offsets, place, "right") - 1
                after, before = last + LENGTH - place, place - first
                whole = mix(span_hash(prefix_sums(BYTE_CODES[piece.data]), first, last + LENGTH) + before.astype(np.uint64))
                side = np.arange(LENGTH)
                rights = piece.data[np.minimum(place[:, None] + side, len(piece.data) - 1)] * (side < after[:, None])
                lefts = piece.data[np.maximum(place[:, None] - 1 - side[:REACH], 0)]
                held.append((
                    grams, whole, ids[row + piece.first], keys[row + piece.first], place - piece.offsets[row],
                    before.astype(np.uint8), after.astype(np.uint8), rights, lefts,
                ))
                if sum(len(x[0]) for x in held) >= RUN:
                    yield from send(held)
                    held = []
        if held:
            yield from send(held)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, done = [], []
        for batch in batches:
            for _, settled, *blobs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                arrays = [np.frombuffer(b, t) for b, t in zip(blobs, TYPES, strict=True)]
                if settled:
                    doc_ids, text_keys, places, before, after = arrays[:5]
                    done.append((doc_ids, text_keys, places - before, places + after))
                else:
                    runs.append(arrays)
        if runs:
            order, prefixes = merge_runs([suffixes(r[5], r[4], r[6].tobytes()) for r in runs], [r[5].tolist() for r in runs])
            order, prefixes = np.array(order), np.array(prefixes)
            base = np.cumsum([0, *(len(r[0]) for r in runs)])
            at = base[order[:, 0]] + order[:, 1]
            # A suffix that shares no representative with a neighbour repeats nothing.
            near = prefixes >= SHORT
            near |= np.append(near[1:], False)
            doc_ids, text_keys, places, before, after = (np.concatenate([r[i] for r in runs]) for i in range(5))
            lefts = np.zeros((len(doc_ids), REACH), np.uint8)
            lefts[np.arange(REACH) < before[:, None]] = np.concatenate([r[7] for r in runs])
            at, prefixes = at[near], prefixes[near]
            suffix, start, end = repeated_ranges(doc_ids[at], places[at], before[at], after[at], lefts[at], prefixes)
            done.append((doc_ids[at][suffix], text_keys[at][suffix], start, end))
        if done:
            yield from found_ranges(*(np.concatenate(x) for x in zip(*done, strict=True)), buckets)

    found = known.mapInArrow(sort, SENT).repartition(buckets, "bucket").mapInArrow(merge, FOUND)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, gone, spans = [], [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
                data = text.as_buffer() if text.is_valid else pa.py_buffer(b"")
                total.append(data.size)
                parts, n, at = [], 0, 0
                for start, end in read_ranges(ranges.as_py()):
                    parts.append(data[at:start])
                    n, at = n + end - start, end
                spans.append(len(parts))
                gone.append(n)
                kept.append(b"".join([*parts, data[at:]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (total, gone, spans))],
                ["doc_id", "row", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return with_ranges(rows, found, buckets).mapInArrow(cut, with_row(rows, "kept binary, n_bytes long, n_removed long, n_spans long"))


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes, bytes and runs removed, and a digest of the bytes left, for every document."""
    return drop_repeated_bytes(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
