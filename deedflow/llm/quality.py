"""A quality classifier learned without labels.

Simple labellers each look at one trait of a text and vote good, poor or nothing. They
overlap and err, so expectation-maximisation estimates how often each is right from how
they agree over all texts, and with that the probability that a text with given votes is
good. A linear scorer over hashed features then learns those probabilities from a bounded
sample (``SAMPLE``) and judges every text, also those that no labeller votes on.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.buffers import BLANK, Piece, pieces
from deedflow.llm.counts import summed
from deedflow.llm.documents import keyed, read_documents, unpacked, with_row
from deedflow.llm.text_figures import LETTER, UPPER, text_figures

#: Texts, at most about this many, from which the scorer learns.
SAMPLE = 12_000
FEATURES = 1024
ABSTAIN, POOR, GOOD = 0, 1, 2
#: Per labeller: below the first share it votes good, above the second poor, and nothing between.
LIMITS = {
    "symbols per word": (0.02, 0.10),
    "words in repeated sequences": (0.20, 0.60),
    "words equal to the one before": (0.02, 0.15),
    "signs among characters": (0.06, 0.09),
    "capitals among letters": (0.15, 0.50),
    "repeated lines": (0.20, 0.60),
    "distance from usual word length": (2.0, 4.5),
}
USUAL_WORD_LENGTH = 5.5
PATTERNS = 3 ** len(LIMITS)


def traits(found: dict[str, np.ndarray]) -> np.ndarray:
    """The traits that the labellers look at, one row per labeller."""
    words, lines, letters = (np.maximum(found[c], 1) for c in ("n_words", "n_lines", "n_letters"))
    return np.stack([
        found["n_symbols"] / words, found["n_repeat_words"] / words, found["n_same_words"] / words,
        found["n_signs"] / np.maximum(found["n_signs"] + found["n_letters"], 1), found["n_capitals"] / letters, found["n_dup_lines"] / lines,
        np.abs(found["word_chars"] / words - USUAL_WORD_LENGTH),
    ])


def vote_patterns(found: dict[str, np.ndarray]) -> np.ndarray:
    """All labellers' votes on each text as one number; texts without words get no votes."""
    pattern = np.zeros(len(found["n_words"]), np.int64)
    for values, (good, poor) in zip(traits(found), LIMITS.values(), strict=True):
        vote = np.select([found["n_words"] == 0, values > poor, values < good], [ABSTAIN, POOR, GOOD], ABSTAIN)
        pattern = pattern * 3 + vote
    return pattern


def good_probability(texts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a text is good for every vote pattern, by expectation-maximisation.

    ``texts`` are the numbers of texts by pattern. Each labeller has its own rates of votes
    on good and on poor texts, abstentions included; given the class, labellers vote
    independently. It starts from labellers that seldom call a good text poor but miss
    most poor ones, since a text can be poor in one way and sound in all others.
    """
    votes = np.stack(np.unravel_index(np.arange(PATTERNS), [3] * len(LIMITS)))
    one_hot = votes[:, :, None] == np.arange(3)
    rates = np.tile(np.array([[0.2, 0.3, 0.5], [0.1, 0.01, 0.89]]), (len(LIMITS), 1, 1))
    prior = np.array([0.2, 0.8])
    for _ in range(rounds):
        logs = np.log(prior) + np.einsum("lpv,lcv->pc", one_hot, np.log(rates))
        share = np.exp(logs - logs.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        weight = share * texts[:, None]
        prior = (weight.sum(0) + 1) / (texts.sum() + 2)
        rates = np.einsum("lpv,pc->lcv", one_hot, weight) + 0.5
        rates /= rates.sum(2, keepdims=True)
    return share[:, 1]


def hashed_features(piece: Piece, found: dict[str, np.ndarray]) -> np.ndarray:
    """Per row: root shares of hashed character-shape 4-grams, with the traits in steps as further hashed features."""
    data = piece.data
    shape = np.where(UPPER[data], 1, np.where(LETTER[data], 2, np.where(BLANK[data], 3, data))).astype(np.uint32)
    shape[(data >= 0x30) & (data < 0x3A)] = 4
    out = np.zeros((piece.rows, FEATURES), np.float32)
    if len(shape) > 3:
        code = ((shape[:-3] * np.uint32(251) + shape[1:-2]) * np.uint32(251) + shape[2:-1]) * np.uint32(251) + shape[3:]
        place = ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64)
        for row, (a, b) in enumerate(zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist(), strict=True)):
            if b - a > 3:
                out[row] = np.sqrt(np.bincount(place[a : b - 3], minlength=FEATURES) / (b - a - 3))
    for i, (values, (good, poor)) in enumerate(zip(traits(found), LIMITS.values(), strict=True)):
        step = np.clip(4 * (values - good) / (poor - good), 0, 8).astype(np.int64)
        out[np.arange(piece.rows), ((i * 16 + step + 1) * 0x9E3779B1 >> 7) % FEATURES] += 1
    return out


def fit_scorer(x: np.ndarray, y: np.ndarray, rounds: int = 400, rate: float = 0.05, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a logistic scorer for probabilities ``y``, by Adam over the whole sample; the intercept comes last."""
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    w, m, v = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for t in range(1, rounds + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        g = (p - y) @ x / len(x) + ridge * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


@dataclass
class QualityModel:
    """Weights over hashed features."""

    weights: np.ndarray

    def score(self, piece: Piece) -> np.ndarray:
        values = hashed_features(piece, text_figures(piece)) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def fit_quality(docs: DataFrame) -> QualityModel:
    """Learn from the texts alone: votes over all of them, the scorer from a sample drawn by a hash of id and text."""

    def places(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in pieces(batch.column("text")):
            yield vote_patterns(text_figures(piece))

    texts = summed(docs.select("text"), places, PATTERNS)
    probability = good_probability(texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                found = text_figures(piece)
                x = hashed_features(piece, found)
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in x], pa.binary()), pa.array(probability[vote_patterns(found)])], ["x", "y"])

    # Copies of a text have ids of their own, so they are drawn apart and the sample stays bounded.
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("quality")), F.lit(1 << 30)) / (1 << 30)
    sample = docs.where(draw < SAMPLE / max(int(texts.sum()), 1)).select("text").mapInArrow(features, "x binary, y double").toPandas()
    if not len(sample):
        return QualityModel(np.zeros(FEATURES + 1, np.float32))
    x = np.frombuffer(b"".join(sample["x"]), np.float32).reshape(-1, FEATURES)
    return QualityModel(fit_scorer(x, sample["y"].to_numpy(np.float32)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score of every whole text: ``doc_id``, ``text``, ``row`` (the other input columns), ``score`` (0 to 1), ``good`` (from 0.5 on).

    A null or empty text scores 0.
    """
    rows = keyed(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                value = np.where(np.diff(piece.offsets) > 0, model.score(piece), 0.0).astype(float)
                part = batch.slice(piece.first, piece.rows)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", "row", "text")), pa.array(value), pa.array(value >= 0.5)],
                    ["doc_id", "row", "text", "score", "good"],
                )

    return rows.select("doc_id", "row", "text").mapInArrow(score, with_row(rows, "text string, score double, good boolean"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The document table without the texts that the classifier finds poor."""
    scored = score_quality(docs, fit_quality(docs)).where("good")
    return unpacked(scored, docs.columns, F.col("text"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = read_documents(spark, folder)
    return score_quality(docs.select("doc_id", "text"), fit_quality(docs)).select("doc_id", "score", "good")
