"""Which texts are ordinary is learned from all of them."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from deedflow.llm.buffers import pieces
from deedflow.llm.perplexity import find_ordinary, sequences


def test_long_texts_count(spark):
    """Made-up texts of over 20,000 characters each, in two languages."""
    rng = random.Random(4)
    rows = [(lang, "".join(rng.choice(letters) for _ in range(24_000)), i % 2) for lang, letters in (("aa", "abcde "), ("bb", "vwxyz ")) for i in range(8)]
    ordinary = find_ordinary(spark.createDataFrame(rows, "lang string, text string, half int"))
    assert set(ordinary.middle) == {"aa", "bb"}
    assert all(0 < low <= high for low, high in ordinary.middle.values())


def test_sequences_are_counted_without_sorting(monkeypatch):
    """Made-up texts with characters of one to four bytes, against counts by hand."""
    rng = random.Random(5)
    texts = ["", "abc", None, *("".join(rng.choice("ab é漢字😀") for _ in range(rng.randrange(3, 400))) for _ in range(40))]
    monkeypatch.setattr(np, "unique", None)
    (piece,) = pieces(pa.array(texts))
    found = sequences(piece)
    names = ["".join(int(c).to_bytes(4, "big").lstrip(b"\0").decode() for c in gram) for gram in found.grams.T]
    assert len(set(names)) == len(names)
    want = Counter((row, t[i : i + 4]) for row, t in enumerate(texts) if t for i in range(len(t) - 3))
    assert Counter((row, names[i]) for row, i in zip(found.row.tolist(), found.which.tolist(), strict=True)) == want


def test_sequences_end_with_their_row():
    """Made-up texts that are mostly too short for a sequence, beside each other."""
    texts = ["ab", "é", "abcd", "", "xyz", "漢字ab😀", "a", "b", "abc"]
    (piece,) = pieces(pa.array(texts))
    found = sequences(piece)
    names = ["".join(int(c).to_bytes(4, "big").lstrip(b"\0").decode() for c in gram) for gram in found.grams.T]
    assert [(row, names[i]) for row, i in zip(found.row.tolist(), found.which.tolist(), strict=True)] == [(2, "abcd"), (5, "漢字ab"), (5, "字ab😀")]
