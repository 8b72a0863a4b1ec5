"""Figures of every text that quality rules and heuristic labellers look at."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from deedflow.llm.buffers import BASE, BLANK, BYTE_CODES, Piece, Spans, lines, mix, prefix_sums, span_hash, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[0x41:0x5B] = True
LETTER = UPPER.copy()
LETTER[0x61:0x7B] = True
LETTER[0x80:] = True
SIGN = ~(LETTER | BLANK)
SIGN[0x30:0x3A] = False


def per_row(marks: np.ndarray, piece: Piece) -> np.ndarray:
    """Marked bytes in each row."""
    out, filled = np.zeros(piece.rows, np.int64), np.flatnonzero(np.diff(piece.offsets))
    if len(filled):
        out[filled] = np.add.reduceat(marks, piece.offsets[filled], dtype=np.int64)
    return out


def repeated(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For fingerprints with their rows, in order of row: whether each occurs twice or more in its row, and whether it is one of the later ones."""
    full = keys + mix(np.arange(row[-1] + 1 if len(row) else 0, dtype=np.uint64))[row]
    later, more = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    # Only keys that share their place in a table with another one can be equal to it.
    size, every = 4 << len(keys).bit_length(), np.arange(len(keys), dtype=np.int32)
    place = (full & np.uint64(size - 1)).astype(np.int64)
    holder, shared = np.empty(size, np.int32), np.zeros(size, bool)
    holder[place] = every
    shared[place[holder[place] != every]] = True
    some = np.flatnonzero(shared[place])
    if len(some):
        order = some[np.argsort(full[some], kind="stable")]
        same = full[order][1:] == full[order][:-1]
        later[order[1:]] = same
        more[order] = np.append(same, False) | np.append(False, same)
    return more, later


@dataclass
class Words:
    """The words of a piece, and which of them lie in a three-word sequence that their text holds twice or more."""

    spans: Spans
    codes: np.ndarray
    covered: np.ndarray


def find_words(piece: Piece, sums: np.ndarray) -> Words:
    """``sums`` are the ``prefix_sums`` of the piece."""
    w = words(piece)
    codes = span_hash(sums, w.start, w.end)
    covered = np.zeros(len(codes), bool)
    if len(codes) > 2:
        three = (codes[:-2] * np.uint64(BASE) + codes[1:-1]) * np.uint64(BASE) + codes[2:]
        whole = np.flatnonzero(w.row[:-2] == w.row[2:])
        again = whole[repeated(three[whole], w.row[whole])[0]]
        for step in range(3):
            covered[again + step] = True
    return Words(w, codes, covered)


def word_figures(piece: Piece, found: Words | None = None) -> dict[str, np.ndarray]:
    """``n_words`` and ``n_repeat_words`` of ``text_figures`` alone."""
    found = found or find_words(piece, prefix_sums(BYTE_CODES[piece.data]))
    row = found.spans.row
    return {"n_words": np.bincount(row, minlength=piece.rows), "n_repeat_words": np.bincount(row[found.covered], minlength=piece.rows)}


def text_figures(piece: Piece, every: bool = True) -> dict[str, np.ndarray]:
    """Figures per row of a piece, without ``every`` the first five alone.

    ``n_words`` and ``word_chars`` count runs of non-blank characters and the code points
    in them, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a
    word that equal an earlier one, ``n_repeat_words`` the words in three-word sequences
    that the text holds twice or more; ``n_same_words`` the words equal to the one before,
    ``n_lines`` the lines with a word, ``n_letters``, ``n_capitals`` and ``n_signs`` the
    bytes of letters, of A-Z, and of what is neither a letter, a digit nor blank.
    """
    data, rows = piece.data, piece.rows
    solid = ~BLANK[data]
    sums = prefix_sums(BYTE_CODES[data])
    of_words = find_words(piece, sums)
    w, codes = of_words.spans, of_words.codes
    found = lines(piece)
    filled = np.zeros(len(data) + 1, np.int64)
    np.cumsum(solid, out=filled[1:])
    text = np.flatnonzero(filled[found.end] > filled[found.start])
    _, later = repeated(span_hash(sums, found.start[text], found.end[text]), found.row[text])
    of_row = word_figures(piece, of_words)
    first = {
        "n_words": of_row["n_words"],
        "word_chars": per_row(solid & ((data & 0xC0) != 0x80), piece),
        "n_symbols": per_row(SYMBOLS[data], piece),
        "n_dup_lines": np.bincount(found.row[text][later], minlength=rows),
        "n_repeat_words": of_row["n_repeat_words"],
    }
    if not every:
        return first
    return {
        **first,
        "n_same_words": np.bincount(w.row[1:][(codes[1:] == codes[:-1]) & (w.row[1:] == w.row[:-1])], minlength=rows),
        "n_lines": np.bincount(found.row[text], minlength=rows),
        "n_letters": per_row(LETTER[data], piece),
        "n_capitals": per_row(UPPER[data], piece),
        "n_signs": per_row(SIGN[data], piece),
    }
