"""Removal of passages that an earlier document already holds.

1. A twice-seen filter over representative word runs marks phrases that recur in two
   documents or more.
2. Each task compiles the recurring phrases of its own documents into an Aho-Corasick
   automaton and streams those documents through it, which locates every occurrence.
   The automata are thus sharded along with the documents: no task needs a phrase that
   none of its documents holds, and all documents are streamed once, however many there are.
3. The windows around the occurrences meet by fingerprint, and the smallest ``doc_id``
   that holds a window keeps it. A task settles copies among its own documents first, so
   a passage that millions of documents share arrives once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedflow.llm.buffers import BYTE_CODES, MASK, Piece, anchors, pieces, prefix_sums, span_hash, words
from deedflow.llm.documents import keyed, read_documents, text_bytes, unpacked, utf8_sha256, with_row
from deedflow.llm.filters import log2_bits_for, seen_again, suspected
from deedflow.llm.ranges import FOUND, found_ranges, read_ranges, tasks_for, with_ranges

WINDOW = 50
#: Windows that a task holds before it sends them on; about 100 MB.
HELD_WINDOWS = 2_000_000
SENT = "bucket int, settled boolean, hashes binary, doc_ids binary, text_keys binary, starts binary"


def word_sums(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint of every word, the running sums over them, and each word's row."""
    found = words(piece)
    codes = span_hash(prefix_sums(BYTE_CODES[piece.data]), found.start, found.end)
    return codes, prefix_sums(codes), found.row


def representative_phrases(sums: np.ndarray, row: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and fingerprints of the half-window phrases that stand for every window."""
    length = (window + 1) // 2
    n = len(row) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n)
    grams = span_hash(sums, at, at + length)
    grams[row[:n] != row[length - 1 :]] = MASK
    chosen, _, _ = anchors(grams, row[:n], window - length + 1)
    # A run of rows too short for a window chooses nothing; equal windows choose equal phrases.
    chosen = np.unique(chosen)
    return chosen, grams[chosen]


def located(codes: np.ndarray, row: np.ndarray, phrases: np.ndarray, length: int) -> np.ndarray:
    """Start of every occurrence of the phrases that begin at the given words, in all rows."""
    symbols = (codes % np.uint64(0x10F800)).astype(np.uint32)
    symbols[symbols >= 0xD800] += 0x800  # skips the code points that are no characters
    text = symbols.tobytes().decode("utf-32-le")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for at in phrases.tolist():
        automaton.add_word(text[at : at + length])
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
    starts = ends - length + 1
    return starts[row[starts] == row[ends]]


def windows_around(starts: np.ndarray, row: np.ndarray, length: int, window: int) -> np.ndarray:
    """First words of the windows of one row that contain a phrase starting at one of ``starts``."""
    n = len(row) - window + 1
    if n <= 0 or not len(starts):
        return np.zeros(0, np.int64)
    change = np.zeros(len(row) + 1, np.int32)
    np.add.at(change, np.maximum(starts - (window - length), 0), 1)
    np.add.at(change, starts + 1, -1)
    inside = np.flatnonzero(np.cumsum(change[:n]) > 0)
    return inside[row[inside] == row[inside + window - 1]]


def settle(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Whether each window also starts in a document with a smaller id."""
    order = np.lexsort((doc_ids, hashes))
    h, d = hashes[order], doc_ids[order]
    first = np.append(True, h[1:] != h[:-1])[: len(h)]
    owner = d[first][np.cumsum(first) - 1] if len(h) else d
    out = np.empty(len(h), bool)
    out[order] = d > owner
    return out


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every word that lies in a ``window``-word passage of an earlier document.

    Words are runs of characters other than space and tab to carriage return, compared
    as they are. Passages never cross documents and are judged on the input. Null and
    empty texts have no words. Rows with a null ``doc_id`` lose nothing and take nothing
    from others; rows that repeat an id do not take from each other. Returns one row per
    input row: ``doc_id``, ``row`` (the other input columns), ``kept`` (the words left,
    joined by one space), ``n_words``, ``n_removed``.
    """
    rows = keyed(docs)
    length = (window + 1) // 2
    size = text_bytes(docs)
    log2_bits, buckets = log2_bits_for(size / 70), tasks_for(size)

    def fingerprints(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in pieces(batch.column("text")):
            _, sums, row = word_sums(piece)
            at, grams = representative_phrases(sums, row, window)
            order = np.lexsort((grams, row[at]))
            r, g = row[at][order], grams[order]
            yield g[np.append(True, (r[1:] != r[:-1]) | (g[1:] != g[:-1]))[: len(g)]]

    known = rows.where(F.col("doc_id").isNotNull()).select("doc_id", "text_key", "text")
    twice = seen_again(known.select("text"), fingerprints, log2_bits)

    def send(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        hashes, doc_ids, text_keys, starts = (np.concatenate(x) for x in zip(*held, strict=True))
        done = settle(hashes, doc_ids)
        bucket = (hashes >> np.uint64(33)).astype(np.int64) % buckets
        for settled in (True, False):
            part = np.flatnonzero(done == settled)
            part = part[np.argsort(bucket[part], kind="stable")]
            cut = np.searchsorted(bucket[part], np.arange(buckets + 1))
            spans = [(b, part[cut[b] : cut[b + 1]]) for b in range(buckets) if cut[b] < cut[b + 1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([b for b, _ in spans], pa.int32()),
                    pa.array([settled] * len(spans), pa.bool_()),
                    *(pa.array([x[i].tobytes() for _, i in spans], pa.binary()) for x in (hashes, doc_ids, text_keys, starts)),
                ],
                ["bucket", "settled", "hashes", "doc_ids", "text_keys", "starts"],
            )

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            for piece in pieces(batch.column("text")):
                codes, sums, row = word_sums(piece)
                at, grams = representative_phrases(sums, row, window)
                recurring = suspected(twice.value, grams, log2_bits)
                _, once = np.unique(grams[recurring], return_index=True)
                if not len(once):
                    continue
                found = located(codes, row, at[recurring][once], length)
                start = windows_around(found, row, length, window)
                whose = row[start] + piece.first
                begins = np.searchsorted(row, np.arange(piece.rows))
                number = (start - begins[row[start]]).astype(np.int32)
                held.append((span_hash(sums, start, start + window), ids[whose], keys[whose], number))
                if sum(len(x[0]) for x in held) >= HELD_WINDOWS:
                    yield from send(held)
                    held = []
        if held:
            yield from send(held)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, done = [], []
        for batch in batches:
            for _, settled, *blobs in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                arrays = [np.frombuffer(b, t) for b, t in zip(blobs, (np.uint64, np.int64, np.int64, np.int32), strict=True)]
                (done if settled else open_).append(arrays)
        if open_:
            hashes, doc_ids, text_keys, starts = (np.concatenate(x) for x in zip(*open_, strict=True))
            late = settle(hashes, doc_ids)
            done.append([hashes[late], doc_ids[late], text_keys[late], starts[late]])
        if done:
            _, doc_ids, text_keys, starts = (np.concatenate(x) for x in zip(*done, strict=True))
            yield from found_ranges(doc_ids, text_keys, starts, starts + window, buckets)

    found = known.mapInArrow(locate, SENT).repartition(buckets, "bucket").mapInArrow(judge, FOUND)
    return cut_passages(with_ranges(rows, found, buckets), with_row(rows, "kept string, n_words long, n_removed long"))


def cut_passages(rows: DataFrame, schema: StructType) -> DataFrame:
    """Take each row's ranges of words out of its text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, gone = [], [], []
            for text, found in zip(batch.column("text"), batch.column("ranges"), strict=True):
                parts = (text.as_py() or "").encode().split()  # splits at exactly the blanks above
                total.append(len(parts))
                for start, end in reversed(read_ranges(found.as_py())):
                    del parts[start:end]
                gone.append(total[-1] - len(parts))
                kept.append(b" ".join(parts))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("row"), pa.array(kept, pa.binary()).cast(pa.string()),
                    pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                ],
                ["doc_id", "row", "kept", "n_words", "n_removed"],
            )

    return rows.mapInArrow(cut, schema)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The document table with repeated passages removed from its texts."""
    return unpacked(drop_repeated_passages(docs), docs.columns, F.col("kept"))


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words, words removed, and a digest of the text left, for every document."""
    return drop_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", utf8_sha256(F.col("kept")).alias("kept_sha256")
    )
