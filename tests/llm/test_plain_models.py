"""The language centroids and the weak-label model against plain versions, over texts and votes made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from llm_rows import documents
from pyspark.sql import functions as F

from deedflow.llm.language import fit_centroids, identify_language
from deedflow.llm.quality import LIMITS, PATTERNS, fit_quality, good_probability

LETTERS = {"one": "ab ", "two": "bcd "}


def unit(vector: dict) -> dict:
    length = math.sqrt(sum(x * x for x in vector.values()))
    return {k: x / length for k, x in vector.items()} if length else {}


def test_languages_match_plain_centroids(spark):
    """One centroid a language is the direction of its texts' summed TF-IDF vectors."""
    rng = random.Random(41)
    made = {i: list(LETTERS)[i % 2] for i in range(120)}
    texts = {i: "a" + "".join(rng.choices(LETTERS[lang], k=rng.randrange(4, 60))) for i, lang in made.items()}
    names = F.element_at(F.array(*[F.lit(x) for x in LETTERS]), (F.col("doc_id") % 2 + 1).cast("int"))
    docs = documents(spark, texts)
    model = fit_centroids(docs.withColumn("lang", names).where("doc_id < 90"), sample=10**9, k=1)

    counts = {i: Counter(t[k : k + 3] for k in range(len(t) - 2)) for i, t in texts.items()}
    among = Counter(x for i in range(90) for x in counts[i])
    vectors = {i: unit({x: math.log1p(n) * (math.log(91 / (1 + among[x])) + 1) for x, n in c.items()}) for i, c in counts.items()}
    centroids = {}
    for lang in LETTERS:
        total = Counter()
        for i in range(90):
            if made[i] == lang:
                total.update(vectors[i])
        centroids[lang] = unit(total)
    rows = identify_language(docs, model).collect()
    assert len(rows) == len(texts)
    for r in rows:
        near = {lang: sum(x * c.get(k, 0) for k, x in vectors[r["doc_id"]].items()) for lang, c in centroids.items()}
        assert r["score"] == pytest.approx(max(near.values()), abs=1e-5)
        assert near[r["lang_pred"]] == pytest.approx(max(near.values()), abs=1e-5)


def test_odd_language_rows(spark):
    """No rows, repeated rows, a text equally near to two languages, and further columns of the names used inside."""
    docs = documents(spark, [(1, "abab"), (1, "abab"), (None, "abab")], letters="x", score="y", dimension="z")
    both = docs.withColumn("lang", F.lit("b")).unionByName(docs.withColumn("lang", F.lit("a")))
    rows = identify_language(docs, fit_centroids(both)).collect()
    assert [r["lang_pred"] for r in rows] == ["a"] * 3
    assert identify_language(docs.where("false"), fit_centroids(both)).count() == 0


def test_weak_labels_match_plain_estimates():
    """Expectation-maximisation text by text, with the same starting rates."""
    rng = random.Random(42)
    texts = []
    for _ in range(150):
        good = rng.random() < 0.7
        texts.append(tuple(rng.choices(range(3), [2, 1, 6] if good else [3, 4, 2])[0] for _ in LIMITS))
    rates = [[[0.2, 0.3, 0.5], [0.1, 0.01, 0.89]] for _ in LIMITS]
    prior = [0.2, 0.8]
    for _ in range(20):
        shares = []
        for votes in texts:
            likely = [prior[c] * math.prod(rates[i][c][v] for i, v in enumerate(votes)) for c in (0, 1)]
            shares.append([x / sum(likely) for x in likely])
        prior = [(sum(s[c] for s in shares) + 1) / (len(texts) + 2) for c in (0, 1)]
        for i in range(len(LIMITS)):
            for c in (0, 1):
                sums = [0.5 + sum(s[c] for s, votes in zip(shares, texts, strict=True) if votes[i] == v) for v in range(3)]
                rates[i][c] = [x / sum(sums) for x in sums]
    patterns = [int("".join(map(str, votes)), 3) for votes in texts]
    found = good_probability(np.bincount(patterns, minlength=PATTERNS), rounds=20)
    assert found[patterns] == pytest.approx([s[1] for s in shares], abs=1e-9)


def test_copies_of_a_text_are_sampled_apart(spark, monkeypatch):
    """A text that fills most of the table doesn't enlarge the sample that the scorer learns from."""
    from deedflow.llm import quality

    sizes = []
    fit = quality.fit_scorer
    monkeypatch.setattr(quality, "SAMPLE", 200)
    monkeypatch.setattr(quality, "fit_scorer", lambda x, y: sizes.append(len(x)) or fit(x, y, rounds=1))
    for text in ("one text", "another text", "a third text", "and a fourth"):
        fit_quality(documents(spark, {i: text for i in range(2000)}))
    assert len(sizes) == 4 and all(120 < n < 300 for n in sizes)
