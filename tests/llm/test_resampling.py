import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from llm_rows import documents

from deedflow.llm.buffers import pieces
from deedflow.llm.resampling import resample
from deedflow.llm.word_checksums import joined, word_runs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None) -> tuple[list[str], list[int]]:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return w, [crc32(" ".join(w[i : i + n]).encode()) for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def brute_force(texts: dict[int, str | None], target: list[str]) -> dict[int, tuple]:
    s, t = Counter(), Counter()
    for text in texts.values():
        s.update(c % 10_000 for c in runs(text)[1])
    for text in target:
        t.update(c % 10_000 for c in runs(text)[1])
    total_s, total_t = s.total() + 10_000, t.total() + 10_000
    out, order = {}, []
    for i, text in texts.items():
        w, features = runs(text)
        weight = sum(math.floor(1000 * math.log((t[c % 10_000] + 1) * total_s / ((s[c % 10_000] + 1) * total_t))) for c in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = (len(features), weight, score, None)
        if len(w) >= 20:
            order.append((-score, i))
    for rank, (_, i) in enumerate(sorted(order)[: 5 * len(order) // 100], 1):
        out[i] = (*out[i][:3], rank)
    return out


def test_checksums_of_joined_words():
    words = ["a", "é", "x" * 64, "y" * 65, "z" * 70_000, "b1"]
    crc = np.array([crc32(w.encode()) for w in words], np.uint32)
    length = np.array([len(w.encode()) for w in words])
    assert joined(crc[:-1], crc[1:], length[1:]).tolist() == [crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])]


def test_runs_of_odd_texts():
    texts = [None, "", "...", "One two,THREE four", "Ünder\x85the 　 ice", f"a {'w' * 100_000} b {'v' * 63} {'v' * 64}", "last", "last"]
    for piece in pieces(pa.array(texts)):
        crc, row, words = word_runs(piece)
        for r, text in enumerate(texts):
            w, want = runs(text)
            assert Counter(crc[row == r].tolist()) == Counter(want) and words[r] == len(w)


def test_equals_brute_force(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "Straße", "x" * 90]
    text = lambda: " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60)))
    texts: dict[int, str | None] = {i: text() for i in range(300)} | {i: "copy " * 30 for i in range(400, 480)} | {500: None, 501: "", 502: "!?"}
    target = [text() for _ in range(5)] + ["copy copy"]
    docs = documents(spark, texts, weight="mine", rank="r")
    got = {r["doc_id"]: tuple(r)[1:] for r in resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert got == brute_force(texts, target)


def test_odd_tables(spark):
    empty = documents(spark, {})
    assert resample(empty, empty).count() == 0
    rows = resample(documents(spark, [(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)] * 10), empty).collect()
    assert len(rows) == 30 and [r["rank"] for r in rows if r["rank"]] == [1]
