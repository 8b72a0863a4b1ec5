"""Vectorised views of text columns inside Arrow tasks.

A string column of an Arrow batch is one byte buffer plus row offsets. The functions
here split that buffer into words or lines and fingerprint any span of it with numpy,
so a task handles millions of words without a Python loop. ``pieces`` cuts a batch
into runs of whole rows of a bounded number of bytes, which bounds the memory of the
arrays derived from it; a single longer row is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20
#: Space and the control characters tab to carriage return.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[0x41:0x5B] += 0x20

BASE = 0x9E3779B97F4A7C15 | 1
MASK = (1 << 64) - 1
BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@dataclass
class Piece:
    """Whole rows of a batch: their bytes, ``offsets`` into them (rows + 1) and the first row's number."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; a null row is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at.astype(np.int64) - int(at[0])


def pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """The rows of a string column in order, in pieces of at most ``limit`` bytes or one row."""
    data, offsets = utf8(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, n, row + 20_000)
        lo, hi = offsets[row], offsets[end]
        yield Piece(data[lo:hi], offsets[row : end + 1] - lo, row)
        row = end


class Scratch(dict):
    """Values that each process computes for itself; a pickled copy is empty."""

    def __reduce__(self) -> tuple:
        return Scratch, ()


_powers = Scratch()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of BASE and of its inverse, modulo 2**64; kept for the next call."""
    if len(_powers.get("up", ())) < max(n, 1):
        size = max(n, PIECE_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums of 64-bit codes, from which ``span_hash`` gets any span's fingerprint."""
    up, _ = powers(len(codes))
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up, dtype=np.uint64, out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the spans ``[start, end)``; equal spans anywhere get equal values."""
    _, down = powers(len(sums))
    return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))


@dataclass
class Spans:
    """Spans of a piece: start and end byte, and the row (of the piece) that each lies in."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def first_of_row(self, rows: int) -> np.ndarray:
        """Where each row's spans begin, with the total at the end."""
        return np.searchsorted(self.row, np.arange(rows + 1))


def runs(inside: np.ndarray, piece: Piece) -> Spans:
    """The runs of bytes that ``inside`` marks; a run never crosses rows."""
    if not inside.any():
        none = np.zeros(0, np.int64)
        return Spans(none, none, none)
    edge = piece.offsets[:-1][np.diff(piece.offsets) > 0]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edge] = inside[edge]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edge[1:] - 1] = inside[edge[1:] - 1]
    start = np.flatnonzero(begins)
    return Spans(start, np.flatnonzero(ends) + 1, np.searchsorted(piece.offsets, start, "right") - 1)


def words(piece: Piece) -> Spans:
    """The runs of non-blank bytes."""
    return runs(~BLANK[piece.data], piece)


def lower_latin(text: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z and the capital letters of Latin-1 lower-cased."""
    out = ASCII_LOWER[text]
    after = np.flatnonzero(text[:-1] == 0xC3) + 1
    capital = after[(text[after] <= 0x9E) & (text[after] != 0x97)]
    out[capital] += 0x20
    return out


def lines(piece: Piece) -> Spans:
    """The newline-separated lines of every row; an empty row has one empty line."""
    breaks = np.flatnonzero(piece.data == 0x0A)
    # A row's first line starts at its offset; a break belongs to the row it lies in.
    start = np.concatenate([piece.offsets[:-1], breaks + 1])
    row = np.concatenate([np.arange(piece.rows), np.searchsorted(piece.offsets, breaks, "right") - 1])
    order = np.lexsort((start, row))
    start, row = start[order], row[order]
    end = np.empty_like(start)
    end[:-1] = start[1:] - 1
    last = np.append(row[1:] != row[:-1], True)
    end[last] = piece.offsets[1:][row[last]]
    return Spans(start, end, row)


def anchors(grams: np.ndarray, row: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions that represent every run of ``width`` grams of one row.

    The representative of a run is its smallest gram, the leftmost of equals, so equal
    runs anywhere choose the same place in them. ``grams`` are fingerprints in text
    order, ``row`` their rows. Returns the chosen positions with the first and last
    start of the runs that chose each.
    """
    n = len(grams) - width + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none, none, none
    whole = row[:n] == row[width - 1 :]
    runs = np.flatnonzero(whole)
    if not len(runs):
        return none, none, none
    chosen = leftmost_minimum(grams, width)[runs]
    new = np.append(True, chosen[1:] != chosen[:-1])
    first = np.flatnonzero(new)
    return chosen[first], runs[first], runs[np.append(first[1:], len(runs)) - 1]


def leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` neighbours, the leftmost of equals."""
    best, at, have = values, np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        a, b = best[: len(best) - step], best[step:]
        right = b < a
        at = np.where(right, at[step:], at[: len(at) - step])
        best = np.where(right, b, a)
        have += step
    return at
