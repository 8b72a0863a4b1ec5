"""Similarity join of texts by the Jaccard similarity of their word shingles.

Texts with equal shingle sets form one class and are compared once. Classes that agree
in a band of MinHash values become candidates; only the link of each to the smallest in
its bucket is kept, and the components of these links are the groups within which texts
are compared. There, MinHash values of pairs are compared a few at a time, and a pair is
dropped as soon as the posterior probability that its similarity reaches the threshold
falls below a tolerance. The similarity of the remaining pairs is computed exactly.

Large groups are split into blocks whose pairs are separate tasks. Pairs are counted
where they are found, never written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.llm.buffers import ASCII_LOWER, BYTE_CODES, Piece, mix, pieces, prefix_sums, span_hash, words
from deedflow.llm.components import components
from deedflow.llm.documents import content_id, read_documents
from deedflow.workspace import ensure_checkpoint_dir

SHINGLE = 5
THRESHOLD = 0.8
#: 32 bands of 4 values: a pair at the threshold shares none with probability 5e-8.
HASHES, BAND = 128, 4
#: MinHash values compared before each decision.
STEP = 16
#: A pair is dropped when it reaches the threshold with a smaller probability than this.
TOLERANCE = 1e-7
BLOCK = 400
FACTORS = np.random.default_rng(5).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def shingles(piece: Piece, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of every row in ascending order, with their rows.

    A shingle is ``size`` consecutive words with A-Z lower-cased; a text with fewer words
    has one of all its words, a text without words none.
    """
    found = words(piece)
    sums = prefix_sums(span_hash(prefix_sums(BYTE_CODES[ASCII_LOWER[piece.data]]), found.start, found.end))
    first = found.first_of_row(piece.rows)
    count = np.diff(first)
    n = len(found) - size + 1
    start = np.arange(max(n, 0))
    start = start[found.row[start] == found.row[start + size - 1]]
    short = np.flatnonzero((count > 0) & (count < size))
    value = np.concatenate([span_hash(sums, start, start + size), span_hash(sums, first[short], first[short] + count[short])])
    row = np.concatenate([found.row[start], short])
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.append(True, (value[1:] != value[:-1]) | (row[1:] != row[:-1]))[: len(value)]
    return value[new], row[new]


def signatures(value: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of the shingle sets that begin at ``first``."""
    out = np.empty((len(first), HASHES), np.uint32)
    for j, factor in enumerate(FACTORS):
        out[:, j] = np.minimum.reduceat(((value * factor) >> np.uint64(32)).astype(np.uint32), first)
    return out


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For every number of compared values, how many must agree for a pair to stay.

    With a uniform prior the similarity's posterior is a Beta distribution, summed here
    over a fine grid.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        for m in range(n + 1):
            logs = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(logs - logs.max())
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                out.append(m)
                break
    return out


def linked_pairs(left: tuple, right: tuple | None, least: list[int], threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of similar pairs between two blocks, or within one; a block is (signatures, shingle sets)."""
    a_sig, a_sets = left
    b_sig, b_sets = right or left
    sizes = np.array([len(s) for s in b_sets])
    found_a, found_b = [], []
    for i, (sig, own) in enumerate(zip(a_sig, a_sets, strict=True)):
        near = np.arange(0 if right else i + 1, len(b_sig))
        matches = np.zeros(len(near), np.int32)
        for step, need in enumerate(least):
            at = slice(step * STEP, (step + 1) * STEP)
            matches += (b_sig[near, at] == sig[at]).sum(1, dtype=np.int32)
            stays = matches >= need
            near, matches = near[stays], matches[stays]
            if not len(near):
                break
        if len(near):
            flat = np.concatenate([b_sets[j] for j in near])
            place = np.minimum(np.searchsorted(own, flat), len(own) - 1)
            common = np.add.reduceat((own[place] == flat).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            similar = near[common >= threshold * (len(own) + sizes[near] - common) - 1e-9]
            found_a.append(np.full(len(similar), i))
            found_b.append(similar)
    none = [np.zeros(0, np.int64)]
    return np.concatenate(none + found_a), np.concatenate(none + found_b)


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node that the given links connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def similar_documents(docs: DataFrame, threshold: float = THRESHOLD, size: int = SHINGLE) -> DataFrame:
    """Near-duplicate group and number of links of every document.

    Two documents link when the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``threshold``. Returns ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` among all documents that links connect), ``copy_id`` (the smallest with
    the same shingles) and ``n_links`` (documents it links to). Texts that are null or
    have no words link to nothing. Rows with a null ``doc_id`` are left out. Rows that
    repeat an id with different texts count as one document, compared by one of them.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                value, row = shingles(piece, size)
                keys = np.zeros((piece.rows, 2), np.uint64)
                bands: list[bytes | None] = [None] * piece.rows
                if len(value):
                    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                    rows = row[first]
                    for k in (0, 1):
                        keys[rows, k] = np.add.reduceat(mix(value + np.uint64(k * 7919 + 1)), first)
                    bits = np.ascontiguousarray(signatures(value, first)).view(np.uint64).reshape(len(first), -1, BAND // 2)
                    hashed = mix(mix(bits[:, :, 0]) + bits[:, :, 1]).view(np.int64)
                    for r, h in zip(rows.tolist(), hashed, strict=True):
                        bands[r] = h
                signed = keys.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(piece.first, piece.rows), pa.array(signed[:, 0]), pa.array(signed[:, 1]),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "key1", "key2", "bands"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    described = texts.mapInArrow(describe, "doc_id long, key1 long, key2 long, bands array<long>").checkpoint()
    worded = described.where(F.col("bands").isNotNull())
    classes = worded.groupBy("key1", "key2").agg(
        F.min("doc_id").alias("copy_id"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")
    )
    buckets = classes.select("copy_id", F.posexplode("bands").alias("band", "value"))
    hubs = buckets.groupBy("band", "value").agg(F.min("copy_id").alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = components(buckets.join(hubs, ["band", "value"]).where("copy_id <> hub").select(F.col("copy_id").alias("a"), F.col("hub").alias("b")))

    members = groups.withColumnRenamed("node", "copy_id").join(classes.select("copy_id", "copies", "key1"), "copy_id")
    blocks = groups.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    placed = (
        members.join(blocks, "root")
        .withColumn("block", F.pmod(F.xxhash64("copy_id"), F.col("blocks")).cast("int"))
        # Every pair of blocks of a group is one task; a member goes to the pairs that hold its block.
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("copy_id").alias("doc_id"), "copies", "root", "block",
            F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        )
    )
    candidates = texts.join(groups.select(F.col("node").alias("doc_id")), "doc_id")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column("text")):
                value, row = shingles(piece, size)
                cut = np.searchsorted(row, np.arange(piece.rows + 1))
                blobs = [value[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(piece.first, piece.rows), pa.array(blobs, pa.binary())], ["doc_id", "shingles"])

    held = candidates.mapInArrow(sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]).join(placed, "doc_id")
    least = least_matches(threshold, TOLERANCE)

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        low, high = key[1].as_py(), key[2].as_py()
        table = table.sort_by("doc_id")
        ids, copies, block = (table.column(c).to_numpy() for c in ("doc_id", "copies", "block"))
        all_sets = [np.frombuffer(b, np.uint64) for b in table.column("shingles").to_pylist()]
        flat = np.concatenate(all_sets)
        size_of = np.array([len(s) for s in all_sets])
        sig = signatures(flat, np.cumsum(size_of) - size_of)
        at = [np.flatnonzero(block == x) for x in (low, high)]
        part = [(sig[i], [all_sets[j] for j in i]) for i in at]
        a, b = linked_pairs(part[0], None if low == high else part[1], least, threshold)
        a, b = at[0][a], at[1][b]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        full = np.flatnonzero(links)
        return pa.table({"doc_id": ids[full], "links": links[full].astype(np.int64), "nearest": ids[smallest_linked(len(ids), a, b)][full]})

    compared = held.groupBy("root", "low", "high").applyInArrow(compare, "doc_id long, links long, nearest long").checkpoint()
    links = compared.groupBy(F.col("doc_id").alias("copy_id")).agg(F.sum("links").alias("links"))
    linked = components(compared.select(F.col("doc_id").alias("a"), F.col("nearest").alias("b"))).toDF("copy_id", "class_id")
    outcome = classes.select("key1", "key2", "copy_id", "copies").join(links, "copy_id", "left").join(linked, "copy_id", "left")
    described = described.select("doc_id", "key1", "key2", F.col("bands").isNotNull().alias("worded"))
    # Texts without words have no class and stay by themselves.
    return described.join(outcome.withColumn("worded", F.lit(True)), ["key1", "key2", "worded"], "left").select(
        "doc_id", F.coalesce("class_id", "copy_id", "doc_id").alias("class_id"), F.coalesce("copy_id", "doc_id").alias("copy_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document table with one row of each near-duplicate group, that of the smallest ``doc_id``.

    Rows are told apart by id and text: an id that occurs with different texts keeps each
    text that copies no other. Of equal rows one stays. Rows without an id stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = similar_documents(docs.select(content_id().alias("doc_id"), "text")).select(F.col("doc_id").alias("content"), "class_id")
    ids = docs.select("doc_id", content_id().alias("content")).where("content is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")
    )
    members = ids.join(found.distinct(), "content").checkpoint()
    kept = members.groupBy("class_id").agg(F.min(F.struct("doc_id", "content"))["content"].alias("content"))
    gone = members.join(kept, "content", "left_anti").select(F.col("content").alias("__content"))
    # Rows that repeat id and text are rare; one of each is taken without gathering them.
    repeated = members.where("copies > 1").join(kept, "content", "left_semi").select(F.col("content").alias("__content"))
    single = docs.join(gone.union(repeated), content_id() == F.col("__content"), "left_anti")
    if not repeated.take(1):
        return single
    one = docs.join(repeated, content_id() == F.col("__content"), "left_semi").withColumn("__content", content_id())
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return single.union(one.groupBy("__content").agg(F.any_value(rest).alias("row")).select(*[F.col("row")[c].alias(c) for c in docs.columns]))


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group and number of links of every document."""
    return similar_documents(read_documents(spark, folder))
