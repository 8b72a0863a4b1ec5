"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte trigrams, normalised to unit length.
Document frequencies come from all labelled training texts. Each language's centroids
come from spherical k-means over a bounded sample of its texts (``SAMPLE``), so that a
language with several kinds of text has a centroid near each. A text takes the language
of the centroid with the largest cosine, and is marked as not accepted where nearly all
of the centroid's own texts lie closer to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.buffers import ASCII_LOWER, Piece, pieces
from deedflow.llm.documents import read_documents

DIMENSIONS = 4096
CENTROIDS = 4
#: Expected number of sampled training texts per language.
SAMPLE = 1500
ROUNDS = 12
#: A text is accepted down to the cosine that this share of its centroid's own texts stay below.
REJECTED = 0.01
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"


@dataclass
class Centroids:
    """Inverse document frequencies, and for each centroid its language, direction and least accepted cosine."""

    idf: np.ndarray
    languages: list[str]
    directions: np.ndarray
    least: np.ndarray


def trigram_counts(piece: Piece) -> np.ndarray:
    """Counts of hashed, lower-cased byte trigrams per row of a piece."""
    out = np.zeros((piece.rows, DIMENSIONS), np.float32)
    text = ASCII_LOWER[piece.data]
    if len(text) < 3:
        return out
    text = np.where((text >= 0x61) | (text == 0x27), text, np.uint8(0x20)).astype(np.uint32)
    code = (text[:-2] << np.uint32(16)) | (text[1:-1] << np.uint32(8)) | text[2:]
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
    for row, (a, b) in enumerate(zip(piece.offsets[:-1].tolist(), piece.offsets[1:].tolist(), strict=True)):
        if b - a > 2:
            out[row] = np.bincount(bucket[a : b - 2], minlength=DIMENSIONS)
    return out


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors with dampened counts, of length 1 (or 0 for an empty text)."""
    vectors = np.log1p(counts) * idf
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(length, 1e-9)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the part that nothing is learned from; so does a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each dimension occurs, and the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in batches:
            total[-1] += batch.num_rows
            for piece in pieces(batch.column("text"), 1 << 20):
                total[:-1] += (trigram_counts(piece) > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(DIMENSIONS + 1)), pa.array(total)], ["dimension", "texts"])

    sums = texts.select("text").mapInArrow(count, "dimension long, texts long").groupBy("dimension").agg(F.sum("texts").alias("texts"))
    out = np.zeros(DIMENSIONS + 1, np.int64)
    for r in sums.collect():  # one row per dimension
        out[r["dimension"]] = r["texts"]
    return out[:-1], int(out[-1])


def spherical_means(vectors: np.ndarray, k: int, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` unit centroids of unit vectors, and each vector's centroid.

    Starts are chosen far apart: the vector nearest the overall mean, then each time the
    one least similar to those chosen.
    """
    start = [int(np.argmax(vectors @ vectors.mean(0)))]
    while len(start) < min(k, len(vectors)):
        near = (vectors @ vectors[start].T).max(1)
        if near.min() > 0.999:
            break
        start.append(int(np.argmin(near)))
    means = vectors[start]
    for _ in range(rounds):
        own = np.argmax(vectors @ means.T, axis=1)
        sums = np.stack([vectors[own == j].sum(0) if (own == j).any() else means[j] for j in range(len(means))])
        means = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return means, np.argmax(vectors @ means.T, axis=1)


def fit_centroids(training: DataFrame, sample: int = SAMPLE, k: int = CENTROIDS) -> Centroids:
    """Learn from rows with ``doc_id``, ``text`` and ``lang``; null and letterless texts and null languages are left out."""
    training = training.where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER)).select("doc_id", "text", "lang")
    frequency, texts = document_frequencies(training)
    idf = np.log((1 + texts) / (1 + frequency)).astype(np.float32) + 1
    per_language = training.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    # A hash of the id picks about ``sample`` texts of each language, the same ones every time.
    draw = F.pmod(F.xxhash64("doc_id", F.lit("centroids")), F.lit(1 << 30)) / (1 << 30)
    # One row per language.
    chosen = training.join(F.broadcast(per_language), "lang").where(draw < sample / F.col("texts")).select("lang", "text")

    def cluster(key: tuple, table: pa.Table) -> pa.Table:
        vectors = np.concatenate([unit_vectors(trigram_counts(p), idf) for p in pieces(table.column("text"), 1 << 20)])
        means, own = spherical_means(vectors, k)
        cosine = np.einsum("ij,ij->i", vectors, means[own])
        rows = []
        for j, mean in enumerate(means):
            near = cosine[own == j]
            if len(near):
                rows.append((key[0].as_py(), mean.astype(np.float32).tobytes(), float(np.quantile(near, REJECTED))))
        return pa.table(dict(zip(("lang", "direction", "least"), map(list, zip(*rows, strict=True)), strict=True)))

    found = chosen.groupBy("lang").applyInArrow(cluster, "lang string, direction binary, least double").collect()
    found.sort(key=lambda r: (r["lang"], r["direction"]))
    directions = np.array([np.frombuffer(r["direction"], np.float32) for r in found]).reshape(-1, DIMENSIONS)
    return Centroids(idf, [r["lang"] for r in found], directions, np.array([r["least"] for r in found]))


def identify_language(docs: DataFrame, model: Centroids) -> DataFrame:
    """Language of every text: ``doc_id``, ``lang_pred``, ``score`` (the cosine, 0 to 1), ``accepted``.

    A text that is null or has no letter gets ``und`` with score 0, as does every text
    when nothing was learned. Of equally near centroids the one of the first language counts. ``accepted`` is false where the text is unlike any learned
    language; ``lang_pred`` then still names the nearest.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, cosine = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            if model.languages:
                for piece in pieces(batch.column("text"), 1 << 20):
                    near = unit_vectors(trigram_counts(piece), model.idf) @ model.directions.T
                    at = slice(piece.first, piece.first + piece.rows)
                    best[at], cosine[at] = near.argmax(1), near.max(1)
            known = batch.column("letters").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            names = np.array([*model.languages, UNKNOWN], object)[np.where(known, best, -1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(known, np.clip(cosine, 0, 1), 0.0)),
                    pa.array(known & (cosine >= model.least[best] if model.languages else False)),
                ],
                ["doc_id", "lang_pred", "score", "accepted"],
            )

    letters = F.coalesce(F.col("text").rlike(HAS_LETTER), F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letters.alias("letters")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the four fifths that are not held out."""
    docs = read_documents(spark, folder)
    model = fit_centroids(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
