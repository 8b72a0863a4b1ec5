"""Checksums of all runs of one to three words, composed from those of single words.

A text's distinct words go into an Aho-Corasick automaton, each between two delimiters and
with its CRC-32 and length as payload. One scan emits the payload of every word in order,
and the CRC-32 of neighbouring words joined by a space follows from theirs alone: CRC-32 is
linear, so ``crc(a + b)`` is ``crc(a)`` moved on by ``len(b)`` zero bytes, xor ``crc(b)``.
"""

from __future__ import annotations

import re
from itertools import chain
from zlib import crc32

import ahocorasick
import numpy as np

from deedflow.llm.buffers import Piece

#: Longer words are summed one by one; the automaton's size is bounded by text and word length.
LONGEST = 63
LONG_WORD = re.compile(f"[^ ]{{{LONGEST + 1},}}")
#: Lower-cases A-Z; every byte that is neither a letter, a digit nor part of a non-ASCII character becomes a space.
PLAIN = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))
#: The generator polynomial of CRC-32, bits reversed.
POLYNOMIAL = np.uint32(0xEDB88320)


def _moved(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """What the zero bytes of a table make of checksums: the xor over what becomes of each of their bytes."""
    out = np.zeros_like(sums)
    for b in range(4):
        out ^= table[b][(sums >> np.uint32(8 * b)) & np.uint32(255)]
    return out


def _zero_byte() -> np.ndarray:
    """For each byte of a checksum and each of its values, what one zero byte makes of it."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & np.uint32(1), (table >> np.uint32(1)) ^ POLYNOMIAL, table >> np.uint32(1))
    low = np.arange(256, dtype=np.uint32)
    return np.stack([table, low, low << np.uint32(8), low << np.uint32(16)])


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Tables for 0 to LONGEST + 1 zero bytes, and for every power of two of them."""
    one = _zero_byte()
    few = [np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * b) for b in range(4)])]
    while len(few) < LONGEST + 2:
        few.append(_moved(one, few[-1]))
    doubled = [one]
    while len(doubled) < 32:
        doubled.append(_moved(doubled[-1], doubled[-1]))
    return np.stack(few), np.stack(doubled)


FEW, DOUBLED = _tables()
SPACE = np.uint32(crc32(b" "))


def moved_on(sums: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """CRC-32 contributions of texts after ``zeros`` further bytes."""
    out = np.zeros_like(sums)
    short = np.minimum(zeros, LONGEST + 1) * 1024
    flat = FEW.reshape(-1)
    for b in range(4):
        out ^= flat[short + (256 * b) + ((sums >> np.uint32(8 * b)) & np.uint32(255))]
    long = np.flatnonzero(zeros > LONGEST + 1)
    if len(long):
        value = sums[long]
        for power, table in enumerate(DOUBLED):
            value = np.where((zeros[long] >> power) & 1, _moved(table, value), value)
        out[long] = value
    return out


def joined(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two texts with a space between, from theirs and the length of the second."""
    return moved_on(left, length + 1) ^ moved_on(np.full(len(right), SPACE), length) ^ right


def word_payloads(text: str) -> np.ndarray:
    """End position, CRC-32 and length of every space-delimited word, in order.

    ``text`` begins and ends with a space and has one character per byte.
    """
    words = ahocorasick.Automaton()
    for word in set(text.split(" ")):
        if 0 < len(word) <= LONGEST:
            words.add_word(f" {word} ", crc32(word.encode("latin-1")) << 8 | len(word))
    found = np.zeros((0, 2), np.int64)
    if len(words):
        words.make_automaton()
        found = np.fromiter(chain.from_iterable(words.iter(text)), np.int64).reshape(-1, 2)
    out = np.column_stack([found[:, 0], found[:, 1] >> 8, found[:, 1] & 255])
    long = [(m.end(), crc32(m[0].encode("latin-1")), m.end() - m.start()) for m in LONG_WORD.finditer(text)]
    if long:
        out = np.concatenate([out, np.array(long, np.int64)])
        out = out[out[:, 0].argsort(kind="stable")]
    return out


def word_runs(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 and row of every run of one to three words of a piece, and each row's number of words."""
    plain = piece.data.tobytes().translate(PLAIN)
    rows = [plain[a:b] for a, b in zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist(), strict=True)]
    end, crc, length = word_payloads(f" {b' '.join(rows).decode('latin-1')} ").T
    row = np.searchsorted(piece.offsets[1:] + np.arange(1, piece.rows + 1), end)
    one = crc.astype(np.uint32)
    two = joined(one[:-1], one[1:], length[1:])
    three = joined(two[:-1], one[2:], length[2:])
    pair = row[:-1] == row[1:]
    triple = row[:-2] == row[2:]
    return np.concatenate([one, two[pair], three[triple]]), np.concatenate([row, row[:-1][pair], row[:-2][triple]]), np.bincount(row, minlength=piece.rows)
