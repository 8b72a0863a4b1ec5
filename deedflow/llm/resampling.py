"""Importance resampling of documents towards the word use of a target collection.

Every run of one to three words falls into a bucket. Buckets that are more common in the
target than in the corpus have a positive gain, the others a negative one, and a document's
weight is the sum over its runs. Adding Gumbel noise to the weights and taking the highest
scores draws documents without replacement, with odds that follow the weights.

The noise comes from a hash of the document id, so a run can be repeated. Counting and
scoring are one pass over the texts each. The ranking sorts ids and scores by ranges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.buffers import pieces
from deedflow.llm.counts import summed
from deedflow.llm.documents import read_documents
from deedflow.llm.word_checksums import word_runs
from deedflow.workspace import ensure_checkpoint_dir

BUCKETS = 10_000
#: Percent of the documents with enough words that are drawn.
PERCENT = 5
MIN_WORDS = 20
SEED = 42


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def places(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for piece in pieces(batch.column("text")):
            yield (word_runs(piece)[0] % np.uint32(buckets)).astype(np.int64)

    return summed(texts.select("text"), places, buckets)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a word run of each bucket adds to a weight: 1000 times the log ratio of its smoothed shares, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = (((int(t) + 1) * (all_corpus + n)) / ((int(s) + 1) * (all_target + n)) for s, t in zip(corpus, target, strict=True))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every whole text; null and wordless texts have zeros."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                crc, row, words = word_runs(piece)
                # Sums of whole numbers below 2**53 are exact.
                weight = np.bincount(row, gains[crc % np.uint32(len(gains))], piece.rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(piece.first, piece.rows), *map(pa.array, (words, np.bincount(row, minlength=piece.rows), weight))],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` percent of the documents with at least ``min_words`` words, in favour of those like ``target``.

    Both tables have a ``text``. Returns ``doc_id``, ``n_features`` (word runs), ``weight``,
    ``score`` (weight plus noise) and ``rank`` for every document: 1, 2, 3... in order of
    falling score, then rising id, for those drawn and null for the others. Texts that are
    null or have no words weigh 0. Rows that share an id share its noise and are drawn each
    on their own; a null id has the noise of an empty one and comes last among equals.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    # Sorting by ranges reads its input twice; the checkpoint keeps that away from the texts.
    scored = weigh_documents(docs, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).checkpoint()
    fits = F.col("n_words") >= min_words
    order = [fits.desc(), F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("n_features")]
    # The id counts rows within a partition in its lower 33 bits and partitions above.
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    partition = F.shiftright("place", 33)
    sizes = sorted(placed.groupBy(partition.alias("partition")).agg(F.count(F.lit(1)).alias("n"), F.count_if(fits).alias("fits")).collect())
    before = np.cumsum([0, *(r["n"] for r in sizes)]).tolist()
    starts = docs.sparkSession.createDataFrame([(r["partition"], b) for r, b in zip(sizes, before, strict=False)], "partition long, before long")
    drawn = percent * sum(r["fits"] for r in sizes) // 100
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    # One row per partition.
    return placed.withColumn("partition", partition).join(F.broadcast(starts), "partition").select(
        "doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank")
    )


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every document in a draw towards the benchmark's texts."""
    return resample(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
