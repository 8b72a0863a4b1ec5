import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from deedflow.llm.buffers import BLANK, lines, pieces, powers, words
from deedflow.llm.suffix_dedup import representatives


def test_words_and_lines_never_cross_rows():
    texts = ["one two", None, "", "three", "\n four\n\nfive ", "é\x0bß"]
    got_words, got_lines = [[] for _ in texts], [[] for _ in texts]
    for piece in pieces(pa.array(["cut", *texts]).slice(1), limit=9):
        for out, found in ((got_words, words(piece)), (got_lines, lines(piece))):
            for a, b, row in zip(found.start, found.end, found.row, strict=True):
                out[piece.first + row].append(piece.data[a:b].tobytes().decode())
    assert got_words == [(t or "").encode().split() and [w.decode() for w in t.encode().split()] for t in texts]
    assert got_lines == [(t or "").split("\n") for t in texts]
    assert BLANK.sum() == 6


def test_functions_travel_without_their_scratch_values():
    powers(1000)
    assert len(cloudpickle.dumps(representatives)) < 50_000
    assert powers(3)[0][0] == np.uint64(1)


def test_empty_first_piece():
    fresh = cloudpickle.loads(cloudpickle.dumps(representatives))
    assert all(len(x) == 0 for p in pieces(pa.array(["", None])) for x in fresh(p))
    assert len(cloudpickle.loads(cloudpickle.dumps(powers))(0)[0]) == 0
