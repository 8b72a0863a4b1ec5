"""Documents that hold benchmark questions, also with their numbers, names or units changed.

Texts become templates: numbers, units after numbers, and names inside sentences turn into
typed placeholders. Windows of template tokens are matched by hash. A match counts only
if its placeholders are filled consistently: one value of the question always stands
for one value in the document. What is left is measured by how much of the question it
covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.buffers import BYTE_CODES, Piece, lower_latin, mix, pieces, prefix_sums, runs, span_hash
from deedflow.llm.documents import read_documents

WINDOW = 8
#: Tokens of a window that must be words rather than placeholders.
MIN_WORDS = 5
#: Share of a question's windows that a document must hold.
MIN_COVERED = 0.5
#: Share of a question's slot values that must map to one value each.
MIN_CONSISTENT = 0.8
#: Questions with fewer template tokens are too common to tell a leak.
SHORTEST = 4
#: Benchmark windows sent to the tasks at a time; larger benchmarks take several passes.
BLOCK_WINDOWS = 4_000_000
LOG2_MARKS = 24
#: Units of measure that follow a number.
UNITS = """mm cm m km in ft yd mi mg g kg t oz lb ml cl l gal s sec min h hr hrs ms w kw kwh v kb mb gb tb
seconds minutes hours days weeks months years metres meters kilometres kilometers miles feet inches grams
kilograms pounds ounces litres liters gallons dollars euros cents percent degrees""".split()

NUMBER, UNIT, NAME = (np.uint64(x) for x in (11, 22, 33))
TOKEN = np.zeros(256, bool)
TOKEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
DIGIT = np.zeros(256, bool)
DIGIT[0x30:0x3A] = True
STOP = np.zeros(256, bool)
STOP[list(b".!?:;\n|\"")] = True
HITS = "{id} long, place int, window long, slots array<long>, size int"


def fingerprint(texts: list[str]) -> np.ndarray:
    """Fingerprints of whole words, as ``templates`` computes them."""
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ends = np.cumsum([len(t.encode()) for t in texts])
    return span_hash(prefix_sums(BYTE_CODES[data]), np.append(0, ends[:-1]), ends)


UNIT_CODES = np.sort(fingerprint(UNITS))


def templates(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template tokens of all rows: code, fingerprint of the token's own text, and row.

    Neighbouring names make one placeholder. A word with a capital counts as a name unless
    it begins a sentence or line.
    """
    data = piece.data
    inside = TOKEN[data]
    if len(data) > 2:
        # A comma or point between digits belongs to the number.
        inside[1:-1] |= DIGIT[data[:-2]] & DIGIT[data[2:]] & ((data[1:-1] == 0x2C) | (data[1:-1] == 0x2E))
    lowered = lower_latin(data)
    found = runs(inside, piece)
    own = span_hash(prefix_sums(BYTE_CODES[lowered]), found.start, found.end)
    if not len(own):
        return own, own, found.row
    code = own.copy()
    number = DIGIT[data[found.start]]
    same_row = np.append(False, found.row[1:] == found.row[:-1])
    after_number = np.append(False, number[:-1]) & same_row
    code[after_number & (UNIT_CODES[np.minimum(np.searchsorted(UNIT_CODES, own), len(UNIT_CODES) - 1)] == own)] = UNIT
    stops = np.zeros(len(data) + 1, np.int64)
    np.cumsum(STOP[data], out=stops[1:])
    open_sentence = same_row & np.append(False, stops[found.start[1:]] == stops[found.end[:-1]])
    second = np.minimum(found.start + 1, len(data) - 1)
    capital = (data[found.start] != lowered[found.start]) | ((data[found.start] == 0xC3) & (data[second] != lowered[second]))
    code[capital & open_sentence & (code == own)] = NAME
    code[number] = NUMBER
    keep = ~((code == NAME) & np.append(False, code[:-1] == NAME) & same_row)
    return code[keep], own[keep], found.row[keep]


def windows(code: np.ndarray, row: np.ndarray, size: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of the windows of ``size`` tokens within one row."""
    n = len(code) - size + 1
    start = np.arange(max(n, 0))
    start = start[row[start] == row[start + size - 1]]
    return start, span_hash(prefix_sums(code), start, start + size)


def slot_values(code: np.ndarray, own: np.ndarray, start: np.ndarray, size: int = WINDOW) -> list[list[int]]:
    """For each window, the fingerprints of what fills its placeholders, in order."""
    at = start[:, None] + np.arange(size)
    slot = code[at] <= NAME
    values = own.view(np.int64)[at]
    return [v[s].tolist() for v, s in zip(values, slot, strict=True)]


def window_rows(batch: pa.RecordBatch, name: str, piece: Piece, row: np.ndarray, start: np.ndarray, value: np.ndarray, slots: list, size: int) -> pa.RecordBatch:
    """Rows of HITS for windows of a piece."""
    place = start - np.searchsorted(row, row[start])
    return pa.RecordBatch.from_arrays(
        [
            batch.column(name).take(pa.array(row[start] + piece.first)), pa.array(place.astype(np.int32)), pa.array(value.view(np.int64)),
            pa.array(slots, pa.list_(pa.int64())), pa.array(np.full(len(start), size, np.int32)),
        ],
        [name, "place", "window", "slots", "size"],
    )


def asked_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The windows that stand for each benchmark item.

    These are its windows with enough plain words. An item without one has all its windows
    of WINDOW tokens, or one over its whole template if that is shorter. With too few plain words, their
    numbers and names must match too.
    """
    for piece in pieces(batch.column("text")):
        code, own, row = templates(piece)
        words = np.append(0, np.cumsum(code > NAME))
        start, value = windows(code, row)
        full = words[start + WINDOW] - words[start] >= MIN_WORDS
        yield window_rows(batch, "item_id", piece, row, start[full], value[full], slot_values(code, own, start[full]), WINDOW)
        tokens = np.bincount(row, minlength=piece.rows)
        irregular = np.setdiff1d(np.flatnonzero(tokens >= SHORTEST), row[start[full]])
        for size in np.unique(np.minimum(tokens[irregular], WINDOW)).tolist():
            start, value = windows(code, row, size)
            here = np.isin(row[start], irregular[np.minimum(tokens[irregular], WINDOW) == size])
            start, value = start[here], value[here]
            exact = words[start + size] - words[start] < MIN_WORDS
            value[exact] = mix(windows(own, row, size)[1][here][exact])
            yield window_rows(batch, "item_id", piece, row, start, value, slot_values(code, own, start, size), size)


def found_rows(batch: pa.RecordBatch, wanted: np.ndarray, marks: np.ndarray, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """The ``wanted`` windows of a batch's documents."""

    def known(value: np.ndarray) -> np.ndarray:
        hit = marks[(value >> np.uint64(64 - LOG2_MARKS)).astype(np.int64)]
        maybe = np.flatnonzero(hit)
        hit[maybe] = wanted[np.minimum(np.searchsorted(wanted, value[maybe]), len(wanted) - 1)] == value[maybe]
        return hit

    for piece in pieces(batch.column("text")):
        code, own, row = templates(piece)
        for size in sizes:
            start, value = windows(code, row, size)
            found = [value] if sizes == [WINDOW] else [value, mix(windows(own, row, size)[1])]
            for values in found:
                hit = known(values)
                yield window_rows(batch, "doc_id", piece, row, start[hit], values[hit], slot_values(code, own, start[hit], size), size)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_covered: float = MIN_COVERED) -> DataFrame:
    """Pairs of documents and benchmark items whose question the document holds.

    Returns ``doc_id``, ``item_id``, ``covered`` (share of the item's template windows
    found with consistent slots) and ``windows`` (their number). Items with fewer than
    ``SHORTEST`` template tokens match nothing; nor do null and empty texts and rows with a null id. Repeated rows
    of either table give one pair.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null").distinct()
    asked = items.mapInArrow(
        lambda batches: (r for b in batches for r in asked_rows(b)), HITS.format(id="item_id")
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    distinct = asked.select("window").distinct()
    sizes = sorted({WINDOW, *(r["size"] for r in asked.select("size").distinct().collect())})
    blocks = max(1, -(-distinct.count() // BLOCK_WINDOWS))
    found = None
    for block in range(blocks):
        part = distinct.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        wanted = np.sort(part.toPandas()["window"].to_numpy(np.int64).view(np.uint64))
        if not len(wanted):
            wanted = np.zeros(1, np.uint64)
        marks = np.zeros(1 << LOG2_MARKS, bool)
        marks[(wanted >> np.uint64(64 - LOG2_MARKS)).astype(np.int64)] = True
        sent = spark.sparkContext.broadcast((wanted, np.packbits(marks)))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            wanted, bits = sent.value
            marks = np.unpackbits(bits).astype(bool)
            for batch in batches:
                yield from found_rows(batch, wanted, marks, sizes)

        hits = texts.mapInArrow(search, HITS.format(id="doc_id")).drop("size")
        found = hits if found is None else found.union(hits)
    asked = asked.select("item_id", F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots"))
    matched = found.join(asked, "window").withColumn("shift", F.col("place") - F.col("item_place"))
    # Windows at one distance between document and item belong to one occurrence of the item.
    occurrence = ["doc_id", "item_id", "shift"]
    held = matched.groupBy(occurrence).agg(F.collect_set("item_place").alias("places"))
    slots = matched.select(*occurrence, F.explode(F.arrays_zip("item_slots", "slots")).alias("s")).distinct()
    consistent = (
        slots.groupBy(*occurrence, "s.item_slots").agg(F.count(F.lit(1)).alias("values"))
        .groupBy(occurrence).agg(F.avg((F.col("values") == 1).cast("double")).alias("consistent"))
    )
    size = asked.groupBy("item_id").agg(F.countDistinct("item_place").alias("size"))
    return (
        held.join(consistent, occurrence, "left").where(F.coalesce("consistent", F.lit(1.0)) >= MIN_CONSISTENT)
        .groupBy("doc_id", "item_id").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).cast("long").alias("windows"))
        .join(size, "item_id").withColumn("covered", F.col("windows") / F.col("size")).where(F.col("covered") >= min_covered)
        .select("doc_id", "item_id", "covered", "windows")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The document table without the rows whose text holds a benchmark question; other texts with the same id stay."""
    content = F.xxhash64("doc_id", "text")
    leaks = benchmark_leaks(docs.select(content.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("__content")).distinct()
    return docs.join(leaks, content == F.col("__content"), "left_anti")


def leak_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, with the items and the share covered."""
    return benchmark_leaks(read_documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
