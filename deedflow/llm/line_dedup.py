"""Removal of lines that many documents share.

Two Bloom filters (lines seen in one document, and in two) let only suspected repeats
leave their task. Those are confirmed by an exact aggregation over 128-bit digests of
the lines' keys, which also chooses the document that keeps the line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.buffers import ASCII_LOWER, BLANK, BYTE_CODES, Piece, lines, pieces, prefix_sums, span_hash
from deedflow.llm.documents import keyed, read_documents, text_bytes, unpacked, utf8_sha256, with_row
from deedflow.llm.filters import log2_bits_for, seen_again, suspected

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Shares that the documents holding one line are dealt into, so that no task meets them all.
SHARES = 64


def line_keys(piece: Piece, min_chars: int) -> tuple[np.ndarray, ...]:
    """Lines of a piece whose key is long enough: row, line number, and the key's bytes ``[start, end)``.

    The last value is the piece's text with A-Z lower-cased, from which keys are read.
    """
    found = lines(piece)
    lowered = ASCII_LOWER[piece.data]
    solid = np.flatnonzero(~BLANK[piece.data])
    if not len(solid):
        none = np.zeros(0, np.int64)
        return none, none, none, none, lowered
    # First and last non-blank byte of each line; a blank line gets start > end.
    lo = np.searchsorted(solid, found.start)
    hi = np.searchsorted(solid, found.end) - 1
    letters = np.zeros(len(lowered) + 1, np.int32)
    np.cumsum((piece.data & 0xC0) != 0x80, dtype=np.int32, out=letters[1:])
    full = np.flatnonzero(hi >= lo)
    start, end = solid[lo[full]], solid[hi[full]] + 1
    # Trailing continuation bytes are never blank, so ``end`` closes a whole character.
    keep = letters[end] - letters[start] >= min_chars
    full = full[keep]
    number = np.arange(len(found)) - found.first_of_row(piece.rows)[found.row]
    return found.row[full], number[full], start[keep], end[keep], lowered


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Drop lines found in at least ``min_documents`` documents from all but the largest ``doc_id``.

    Texts split at newlines; a null or empty text is one empty line. A line's key is the
    line without blanks at its ends and with A-Z lower-cased; keys under ``min_chars``
    code points always stay. Rows with a null ``doc_id`` keep all their lines and count
    for no line. Rows that repeat an id count as one document. Returns one row per input
    row: ``doc_id``, ``row`` (the other input columns), ``kept`` (text), ``n_lines``,
    ``n_dropped``.
    """
    rows = keyed(docs)
    log2_bits = log2_bits_for(text_bytes(docs) / 60)

    def fingerprints(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in pieces(batch.column("text")):
            row, _, start, end, lowered = line_keys(piece, min_chars)
            keys = span_hash(prefix_sums(BYTE_CODES[lowered]), start, end)
            order = np.lexsort((keys, row))
            row, keys = row[order], keys[order]
            yield keys[np.append(True, (row[1:] != row[:-1]) | (keys[1:] != keys[:-1]))[: len(keys)]]

    known = rows.where(F.col("doc_id").isNotNull())
    twice = seen_again(known.select("text"), fingerprints, log2_bits)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, text_keys = batch.column("doc_id"), batch.column("text_key")
            for piece in pieces(batch.column("text")):
                row, number, start, end, lowered = line_keys(piece, min_chars)
                hit = suspected(twice.value, span_hash(prefix_sums(BYTE_CODES[lowered]), start, end), log2_bits)
                raw = lowered.tobytes()
                digests = [xxhash.xxh3_128_digest(raw[a:b]) for a, b in zip(start[hit].tolist(), end[hit].tolist(), strict=True)]
                at = pa.array(row[hit] + piece.first)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(at), text_keys.take(at), pa.array(number[hit].astype(np.int32)), pa.array(digests, pa.binary())],
                    ["doc_id", "text_key", "line", "digest"],
                )

    lines_seen = known.select("doc_id", "text_key", "text").mapInArrow(
        suspects, "doc_id long, text_key long, line int, digest binary"
    ).withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(SHARES)))
    # A document counts once for a line: first per (line, document), then per share, then per
    # line. The verdict returns to the shares that hold the line, never more rows than came.
    shared = (
        lines_seen.groupBy("digest", "share", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("digest", "share").agg(F.count("one").alias("documents"), F.max("doc_id").alias("keeper"))
        .groupBy("digest")
        .agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"), F.collect_list("share").alias("shares"))
        .where(F.col("documents") >= min_documents)
        .select("digest", "keeper", F.explode("shares").alias("share"))
    )
    drops = (
        lines_seen.join(shared, ["digest", "share"]).where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "text_key").agg(F.collect_set("line").alias("drop"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, dropped = [], [], []
            for text, drop in zip(batch.column("text"), batch.column("drop"), strict=True):
                parts = (text.as_py() or "").split("\n")
                gone = set(drop.as_py() or ())
                total.append(len(parts))
                dropped.append(len(gone))
                kept.append("\n".join([x for i, x in enumerate(parts) if i not in gone]) if gone else "\n".join(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(dropped, pa.int64())],
                ["doc_id", "row", "kept", "n_lines", "n_dropped"],
            )

    joined = rows.join(drops, ["doc_id", "text_key"], "left").select("doc_id", "row", "text", "drop")
    return joined.mapInArrow(cut, with_row(rows, "kept string, n_lines long, n_dropped long"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """The document table with shared lines removed from its texts."""
    return unpacked(drop_shared_lines(docs), docs.columns, F.col("kept"))


def shared_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and dropped, and a digest of the text left, for every document."""
    return drop_shared_lines(read_documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", utf8_sha256(F.col("kept")).alias("kept_sha256")
    )
