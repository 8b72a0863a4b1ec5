"""Shared handling of document tables: row identity, pass-through columns and result texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def keyed(docs: DataFrame) -> DataFrame:
    """Document id, text, a fingerprint of the text, and all input columns packed in ``row``.

    ``(doc_id, text_key)`` identifies a row's content, so that tables with repeated ids
    stay right. Packing keeps any further columns, whatever their names, out of the way
    of the columns an operator adds.
    """
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text"),
        F.xxhash64("text").alias("text_key"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"),
    )


def content_id() -> Column:
    """One number for a row's id and text, so that equal ids with different texts stay apart; null without an id."""
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))


def with_row(rows: DataFrame, more: str) -> StructType:
    """Schema of ``doc_id``, ``row`` and the further columns that a task adds to ``keyed`` rows."""
    return StructType([rows.schema["doc_id"], rows.schema["row"], *StructType.fromDDL(more)])


def unpacked(result: DataFrame, columns: list[str], text: Column) -> DataFrame:
    """The columns of the input table again, with ``text`` in place of the old one."""
    return result.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in columns])


def text_bytes(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return int(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)


def utf8_sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)
