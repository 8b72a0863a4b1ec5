"""Cleaning of a document corpus for language-model training, from raw documents to token ids.

``STAGES`` names the steps in order. Each takes the session, the documents that the step
before kept, and the folder of input tables, and returns a table; all but the last return
the columns of ``documents``. ``run`` applies them and keeps every step's result on disk,
so a lost executor or a failed step costs no earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedflow.llm.decontamination import without_leaks
from deedflow.llm.documents import read_documents
from deedflow.llm.jaccard import one_of_each_group
from deedflow.llm.line_dedup import without_shared_lines
from deedflow.llm.quality import good_documents
from deedflow.llm.sentencepieces import piece_ids
from deedflow.workspace import fresh_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return good_documents(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return without_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return piece_ids(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate join", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the cleaned corpus in a folder of input tables."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        folder = fresh_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
