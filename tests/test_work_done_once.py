"""Costly steps happen once: what jobs return does not clean again, and rounds and files stay small."""

from __future__ import annotations

import deedflow.entrypoints as jobs
from deedflow.sources.csv_io import write_csv

from sale_tables import folder


def reads_sale_lines(table) -> bool:
    return any("sale_records" in f for f in table.inputFiles())


def test_cleaned_table_is_not_cleaned_again(spark):
    assert not reads_sale_lines(jobs.clean_full(spark, folder("sf0.001")))


def test_last_round_of_lot_facts_moves_no_rows(spark):
    settled = jobs.settle_lot_facts(spark, folder("sf0.001"))
    assert "Exchange" not in settled._jdf.queryExecution().executedPlan().toString()


def test_long_csv_is_written_in_several_files(spark, tmp_path):
    write_csv(spark.range(0, 500_001, 1, 1), str(tmp_path / "long"))
    assert len(list((tmp_path / "long").glob("part-*"))) == 2
