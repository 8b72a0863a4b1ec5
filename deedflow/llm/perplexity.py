"""Quality rules with a modified Kneser-Ney model of character sequences.

The model holds every sequence of four characters that occurs in ordinary texts, so it
grows with the corpus and its scripts. Ordinary are the texts in the middle half of their
language by a first model, which is fitted to all texts and once more to the middle half of
them; otherwise common junk would teach the model to expect it. Spark counts the sequences,
and the model is looked up in sorted arrays of their hashes.

Every text is measured by a model of the other half of the texts, where it has no copy of
its own. Each language gets a lower and an upper bound of perplexity from the scores of all
its texts: too low means repetitive or templated text, too high means junk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.buffers import BASE, Piece, mix, pieces
from deedflow.llm.documents import read_documents
from deedflow.llm.text_figures import text_figures, word_figures
from deedflow.workspace import ensure_checkpoint_dir

ORDER = 4
#: Bounds lie this many robust spreads of log-perplexity from a language's median.
SPREADS = 8.0
MIN_WORDS = 50
MAX_REPEATED_SHARE = 50
#: Entries of the largest table by which sequences are numbered; more are sorted.
MAX_TABLE = 1 << 24


def characters(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a piece, each as its UTF-8 bytes in one number, and how many every row has."""
    data = piece.data
    lead = (data & 0xC0) != 0x80
    lead[piece.offsets[:-1][np.diff(piece.offsets) > 0]] = True
    codes, more = data[lead].astype(np.int64), np.flatnonzero(~lead)
    of = more - np.arange(1, len(more) + 1)
    step = np.arange(len(of)) - np.searchsorted(of, of)
    for k in range(3):
        longer = np.flatnonzero(step == k)
        codes[of[longer]] = (codes[of[longer]] << 8) | data[more[longer]]
    return codes, np.diff(piece.offsets - np.searchsorted(more, piece.offsets))


def hashes(grams: np.ndarray) -> np.ndarray:
    """64-bit hashes of sequences, whose characters are the rows of ``grams``."""
    out = np.full(grams.shape[1], len(grams), np.uint64)
    for codes in grams:
        out = out * np.uint64(BASE) + codes
    return mix(out)


@dataclass
class Sequences:
    """The distinct sequences of a piece, and for each of its sequences which of them it is and its row."""

    grams: np.ndarray
    which: np.ndarray
    row: np.ndarray


def numbered(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 on for the distinct ones of ``keys``, which are below ``size``, and the key of each number."""
    if size > MAX_TABLE:
        found, which = np.unique(keys, return_inverse=True)
        return which, found
    seen = np.zeros(size, bool)
    seen[keys] = True
    found = np.flatnonzero(seen)
    number = np.empty(size, np.int64)
    number[found] = np.arange(len(found))
    return number[keys], found


def sequences(piece: Piece) -> Sequences:
    codes, sizes = characters(piece)
    # Numbering sequences by tables takes a fraction of the time of sorting them.
    most = int(codes.max(initial=0))
    if most >= MAX_TABLE:
        upper, high = numbered(codes >> 16, (most >> 16) + 1)
        chars, values = numbered(upper << 16 | codes & 0xFFFF, len(high) << 16)
        values = high[values >> 16] << 16 | values & 0xFFFF
    else:
        chars, values = numbered(codes, most + 1)
    kinds = len(values)
    which, count, shorter = chars, kinds, {}
    for i in range(1, ORDER):
        if count * kinds > MAX_TABLE >> 3:
            which, shorter[i] = numbered(which, count)
            count = len(shorter[i])
        which = which[: len(codes) - i] * kinds
        which += chars[i:]
        count *= kinds
    # The last characters of a row begin no sequence of it.
    inside, ends = np.ones(len(which), bool), np.cumsum(sizes)
    for i in range(1, ORDER):
        last = ends[sizes >= i] - i
        inside[last[last < len(which)]] = False
    which, keys = numbered(which[inside], count)
    grams = np.empty((ORDER, len(keys)), np.uint32)
    for i in range(ORDER - 1, 0, -1):
        grams[i], keys = values[keys % kinds], keys // kinds
        keys = shorter[i][keys] if i in shorter else keys
    grams[0] = values[keys]
    return Sequences(grams, which, np.repeat(np.arange(piece.rows), np.maximum(sizes - ORDER + 1, 0)))


@dataclass
class SequenceModel:
    """Log-probabilities of sequences of every length, and log-weights of backing off from contexts, by sorted hash."""

    grams: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray
    weights: np.ndarray
    unknown: float

    def parts(self) -> tuple:
        """The fields as plain values, which workers read without this package."""
        return self.grams, self.logs, self.contexts, self.weights, self.unknown

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Of the last character of every sequence after the others."""
        out = np.zeros(grams.shape[1])
        left = np.arange(len(out))
        for n in range(len(grams), 0, -1):
            at, known = find(self.grams, hashes(grams[-n:, left]))
            out[left[known]] += self.logs[at[known]]
            left = left[~known]
            at, known = find(self.contexts, hashes(grams[-n:-1, left]))
            out[left[known]] += self.weights[at[known]]
        out[left] += self.unknown
        return out


def find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted table, and whether they are there."""
    # In ascending order neighbours look at the same part of the table.
    order, at = np.argsort(values), np.empty(len(values), np.int64)
    at[order] = np.searchsorted(table, values[order])
    known = at < len(table)
    known[known] = table[at[known]] == values[known]
    return at, known


def fit_sequences(grams: np.ndarray, counts: np.ndarray) -> SequenceModel:
    """Interpolated modified Kneser-Ney probabilities from distinct sequences and their counts."""
    orders = [(grams, counts)]
    while len(orders) < ORDER:
        # Lower orders count the distinct characters seen before a sequence.
        _, first, before = np.unique(hashes(orders[-1][0][1:]), return_index=True, return_counts=True)
        orders.append((orders[-1][0][1:, first], before))
    share = 1 / (len(orders[-1][1]) + 1)
    tables, weights = [], []
    for grams, n in reversed(orders):
        seen = [max(int((n == k).sum()), 1) for k in range(1, 5)]
        y = seen[0] / (seen[0] + 2 * seen[1])
        discounts = [np.clip(k - (k + 1) * y * seen[k] / seen[k - 1], 0.05 * k, 0.95 * k) for k in (1, 2, 3)]
        taken = np.select([n == 1, n == 2], discounts[:2], discounts[2])
        contexts, which = np.unique(hashes(grams[:-1]), return_inverse=True)
        total = np.bincount(which, n, len(contexts))
        left = np.bincount(which, taken, len(contexts)) / total
        # The backoff drops the first character of the context.
        lower = tables[-1][1][np.searchsorted(tables[-1][0], hashes(grams[1:]))] if tables else share
        chance = (n - taken) / total[which] + left[which] * lower
        keys = hashes(grams)
        order = np.argsort(keys)
        tables.append((keys[order], chance[order]))
        weights.append((contexts, left))
    (keys, chance), (contexts, left) = ([np.concatenate(x) for x in zip(*t, strict=True)] for t in (tables, weights))
    a, b = np.argsort(keys), np.argsort(contexts)
    return SequenceModel(keys[a], np.log(chance[a]).astype(np.float32), contexts[b], np.log(left[b]).astype(np.float32), float(np.log(share)))


def surprise(piece: Piece, found: Sequences, half: np.ndarray, models: list[SequenceModel]) -> np.ndarray:
    """Mean negative log-probability per character of every row by the model of the other half; NaN for rows without a sequence."""
    logs = np.concatenate([m.log_probability(found.grams) for m in models])
    n = np.diff(np.searchsorted(found.row, np.arange(piece.rows + 1)))
    other = (1 - half.astype(np.int64)) * found.grams.shape[1]
    total = np.bincount(found.row, logs[np.repeat(other, n) + found.which], piece.rows)
    return np.where(n > 0, -total / np.maximum(n, 1), np.nan)


def fails_base(figures: dict[str, np.ndarray]) -> np.ndarray:
    words = figures["n_words"]
    return (words < MIN_WORDS) | (100 * figures["n_repeat_words"] > MAX_REPEATED_SHARE * words)


def tallies(found: Sequences, half: np.ndarray, used: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For either half, the distinct sequences of the used rows and their counts."""
    size = found.grams.shape[1]
    # Rows that are not used are counted behind those of both halves.
    group = np.where(used, half, 2).astype(np.int64) * size
    counts = np.bincount(group[found.row] + found.which, minlength=3 * size).reshape(3, size)
    for part in (0, 1):
        n = counts[part]
        yield part, found.grams[:, n > 0], n[n > 0]


def fit_halves(parts: Iterable[tuple[int, np.ndarray, np.ndarray]]) -> list[SequenceModel]:
    """A model of either half from tallies, in which sequences may occur repeatedly."""
    parts, models = list(parts), []
    for half in (0, 1):
        grams = np.concatenate([np.zeros((ORDER, 0), np.uint32), *(g for p, g, _ in parts if p == half)], axis=1)
        counts = np.concatenate([np.zeros(0, np.int64), *(n for p, _, n in parts if p == half)])
        _, first, which = np.unique(hashes(grams), return_index=True, return_inverse=True)
        models.append(fit_sequences(grams[:, first], np.bincount(which, counts, len(first)).astype(np.int64)))
    return models


@dataclass
class Ordinary:
    """First models of either half, and the middle half of every language's scores by them."""

    models: list[SequenceModel]
    middle: dict[str | None, tuple[float, float]]

    def holds(self, scores: np.ndarray, languages: list[str | None]) -> np.ndarray:
        low, high = np.array([self.middle.get(x, (np.inf, -np.inf)) for x in languages]).reshape(-1, 2).T
        return (scores >= low) & (scores <= high)


def middle_scores(texts: DataFrame, models: list[SequenceModel]) -> dict[str | None, tuple[float, float]]:
    """Quartiles of every language's scores by ``models``, over all texts that pass the base rules."""
    shared = texts.sparkSession.sparkContext.broadcast([m.parts() for m in models])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [SequenceModel(*m) for m in shared.value]
        for batch in batches:
            for piece in pieces(batch.column("text")):
                part = batch.slice(piece.first, piece.rows)
                scores = surprise(piece, sequences(piece), part.column("half").to_numpy(), models)
                sound = ~fails_base(word_figures(piece)) & ~np.isnan(scores)
                yield pa.RecordBatch.from_arrays([part.column("lang").filter(pa.array(sound)), pa.array(scores[sound])], ["lang", "surprise"])

    quartiles = F.percentile_approx("surprise", [0.25, 0.75], 10_000)
    return {r["lang"]: tuple(r["q"]) for r in texts.mapInArrow(score, "lang string, surprise double").groupBy("lang").agg(quartiles.alias("q")).collect()}


def find_ordinary(texts: DataFrame) -> Ordinary:
    """Learn from all rows with ``lang``, ``text`` and ``half`` which texts are ordinary."""
    result = None
    for _ in range(2):
        models = count_sequences(texts, result)
        result = Ordinary(models, middle_scores(texts, models))
    return result


def count_sequences(texts: DataFrame, ordinary: Ordinary | None) -> list[SequenceModel]:
    """Models of either half from all sequences of all ordinary texts, or of all that pass the base rules."""
    shared = texts.sparkSession.sparkContext.broadcast([m.parts() for m in ordinary.models] if ordinary else [])
    first = Ordinary([], ordinary.middle) if ordinary else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [SequenceModel(*m) for m in shared.value]
        for batch in batches:
            for piece in pieces(batch.column("text")):
                part = batch.slice(piece.first, piece.rows)
                half, found, used = part.column("half").to_numpy(), sequences(piece), np.ones(piece.rows, bool)
                if first:
                    used = first.holds(surprise(piece, found, half, models), part.column("lang").to_pylist())
                # Only these need to be held against the base rules.
                chosen = np.flatnonzero(used)
                for some in pieces(part.column("text").filter(pa.array(used))):
                    used[chosen[some.first : some.first + some.rows]] = ~fails_base(word_figures(some))
                for of, grams, n in tallies(found, half, used):
                    wide = grams.astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(n), of, np.int32)), *(pa.array(wide[i] << 32 | wide[i + 1]) for i in (0, 2)), pa.array(n)],
                        ["half", "a", "b", "n"],
                    )

    sums = texts.mapInArrow(count, "half int, a long, b long, n long").groupBy("half", "a", "b").agg(F.sum("n").alias("n")).toArrow()
    half, a, b, n = (sums[c].to_numpy() for c in ("half", "a", "b", "n"))
    grams = np.stack([x.view(np.uint64) >> np.uint64(s) & np.uint64(0xFFFFFFFF) for x in (a, b) for s in (32, 0)]).astype(np.uint32)
    return fit_halves((of, grams[:, half == of], n[half == of]) for of in (0, 1))


def judge_quality(docs: DataFrame, spreads: float = SPREADS) -> DataFrame:
    """Quality figures and verdict of every text.

    Returns ``doc_id``, the first five figures of ``text_figures``, ``base_failed``
    (under 50 words, or over half of them in repeated three-word sequences),
    ``perplexity`` per character (null for texts under four characters), the bounds ``lower``
    and ``upper`` of the text's language (null languages form one), and ``kept``: not
    ``base_failed`` and within the bounds. Null texts count as empty. Scores are
    checkpointed, since the bounds need all of them before the first verdict.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text",
        F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"),
    )
    shared = spark.sparkContext.broadcast([m.parts() for m in count_sequences(texts, find_ordinary(texts))])
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = [SequenceModel(*m) for m in shared.value]
        for batch in batches:
            for piece in pieces(batch.column("text")):
                part = batch.slice(piece.first, piece.rows)
                found = text_figures(piece, every=False)
                scores = surprise(piece, sequences(piece), part.column("half").to_numpy(), models)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"), part.column("lang"), *(pa.array(found[c]) for c in figures),
                        pa.array(fails_base(found)), pa.array(scores, mask=np.isnan(scores)),
                    ],
                    ["doc_id", "lang", *figures, "base_failed", "surprise"],
                )

    scored = texts.mapInArrow(
        measure, f"doc_id long, lang string, {', '.join(f'{c} long' for c in figures)}, base_failed boolean, surprise double"
    ).checkpoint()
    quartiles = F.percentile_approx("surprise", [0.25, 0.5, 0.75], 10_000)
    bounds = (
        scored.where(~F.col("base_failed")).groupBy(F.col("lang").alias("of")).agg(quartiles.alias("q"))
        # A normal distribution's spread is its quartile distance by 1.349.
        .select("of", F.col("q")[1].alias("middle"), (spreads * F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.01))).alias("reach"))
    )
    inside = F.abs(F.col("surprise") - F.col("middle")) <= F.col("reach")
    return scored.join(bounds, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", *figures, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        F.exp("surprise").alias("perplexity"),
        F.exp(F.col("middle") - F.col("reach")).alias("lower"), F.exp(F.col("middle") + F.col("reach")).alias("upper"),
    )


def perplexity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return judge_quality(read_documents(spark, folder))
