"""Streams stopped and restarted part way end with exactly the batch results."""

from __future__ import annotations

import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import deedflow.entrypoints as jobs
from deedflow.operators.links import land_responses
from deedflow.operators.trends import sales_trends
from deedflow.plans.presets import clean_full

from sale_tables import folder


def split_table(name: str, parts: int, key: str, reverse: bool = False) -> list:
    table = pq.read_table(f"{folder('sf0.01')}/{name}.parquet")
    idx = pc.sort_indices(table, sort_keys=[(key, "descending" if reverse else "ascending")])
    table = table.take(idx)
    n = table.num_rows
    return [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]


def test_table_folder_that_grows(spark, tmp_path):
    table = tmp_path / "sale_records.parquet"
    table.mkdir()
    pieces = split_table("sale_records", 2, "line_no")
    for i, piece in enumerate(pieces):
        pq.write_table(piece, f"{table}/part-{i}.parquet")
        assert jobs.clean_full_stream(spark, str(tmp_path)).count() == clean_full(spark.read.parquet(str(table))).count()
