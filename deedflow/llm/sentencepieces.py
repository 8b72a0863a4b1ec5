"""SentencePiece encoding and decoding of whole texts, through tables of distinct words.

When no piece of a model holds a whitespace marker after another character, a text's
segmentation is the concatenation of those of its marked words (a run of markers and the
characters up to the next one). Each task then segments every distinct marked word once
and joins the ids back by position. Decoding gathers the bytes of the pieces by id.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from deedflow.llm.documents import keyed, read_documents, utf8_sha256, with_row

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")
#: Distinct words that a task keeps; its table starts anew beyond them (about 150 MB).
KEPT_WORDS = 600_000
BATCH_CHARS = 2_000_000


def model_bytes(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def marked_words(text: str) -> list[str]:
    """The marked words of a text, each without its first marker and with spaces for the others."""
    text = text.replace(MARK, " ")
    if not text:
        return []
    if text[0] != " " and text[-1] != " " and "  " not in text:
        return text.split(" ")
    return [x[1:] for x in MARKED_WORD.findall(" " + text)]


class WordTable:
    """Piece ids of the distinct marked words seen so far."""

    def __init__(self, model: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("this model has pieces that cross whitespace markers")
        self.marker = self.processor.piece_to_id(MARK)
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in one array, and where each text's ids begin (texts + 1)."""
        if len(self.number) > KEPT_WORDS:
            self.clear()
        split = [marked_words(t) for t in texts]
        known = self.number
        new = list(set(chain.from_iterable(split)).difference(known))
        if new:
            # The library adds no marker to an empty text, so a marker alone is looked up.
            found = self.processor.encode(new, num_threads=1)
            if "" in new:
                found[new.index("")] = [self.marker]
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            known.update(zip(new, range(len(self.ends) - 1, len(self.ends) - 1 + len(new)), strict=True))
            flat = np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))
            self.ids = np.concatenate([self.ids, flat])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        start, size = self.ends[words], self.ends[words + 1] - self.ends[words]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = gather(self.ids, start, size)
        return ids, upto[np.concatenate([[0], np.cumsum(counts)])]


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs ``values[start : start + size]`` one after another."""
    upto = np.cumsum(size)
    total = int(upto[-1]) if len(upto) else 0
    return values[np.arange(total) + np.repeat(start - (upto - size), size)]


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode whole texts: ``doc_id``, ``row`` (the other input columns) and ``ids``, without begin or end ids.

    The ids equal those of the sentencepiece library's ``encode``. A null or empty text
    has none. Ids, repeated rows and nulls of other columns play no part.
    """
    rows = keyed(docs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            at = 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and (end == at or chars + len(texts[end]) <= BATCH_CHARS):
                    chars += len(texts[end])
                    end += 1
                ids, begins = table.encode(texts[at:end])
                part = batch.slice(at, end - at)
                lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row"), lists], ["doc_id", "row", "ids"])
                at = end

    return rows.select("doc_id", "row", "text").mapInArrow(encode, with_row(rows, "ids array<int>"))


class PieceBytes:
    """What each id adds to a decoded text."""

    def __init__(self, model: bytes) -> None:
        p = self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        texts, plain = [], []
        for i in range(p.get_piece_size()):
            piece = p.id_to_piece(i)
            texts.append(bytes([int(piece[3:5], 16)]) if p.is_byte(i) else piece.replace(MARK, " ").encode())
            plain.append(not (p.is_control(i) or p.is_unknown(i) or p.is_unused(i)))
        self.plain = np.array(plain)
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of one list of ids, as the library's ``decode`` gives it."""
        if self.plain[ids].all():
            raw = gather(self.bytes, self.start[ids], self.size[ids]).tobytes()
            try:
                return raw.removeprefix(b" ").decode()
            except UnicodeDecodeError:
                pass  # byte pieces that form no character: the library marks them
        return self.processor.decode(ids.tolist())


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = PieceBytes(model)
        for batch in batches:
            lists = batch.column("ids")
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = [table.decode(values[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))


def piece_ids(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens``, ``ids``."""
    encoded = encode_pieces(docs, model or model_bytes())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


def piece_report(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them, for every document."""
    model = model_bytes()
    encoded = encode_pieces(read_documents(spark, folder), model).select("doc_id", "ids")
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        utf8_sha256(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
        utf8_sha256(F.col("decoded")).alias("decoded_sha256"),
    )
