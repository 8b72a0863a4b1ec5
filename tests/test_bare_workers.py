"""Jobs with Python tasks run on workers that cannot import the package."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path

from sale_tables import folder

JOBS = ("extract_table_links", "extract_first_table_links", "prefix_urls", "unfetched_links", "land_annual", "land_rolling", "scan_workbooks", "clean_workbook_folder", "repeat_sales_index")


def test_python_tasks_without_the_package(tmp_path):
    """Only the session's own process finds the package; its workers start without that path."""
    script = f"""
    import sys
    from pyspark.sql import SparkSession
    spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
             .config("spark.checkpoint.dir", {str(tmp_path)!r}).getOrCreate())
    def importable(rows):
        try:
            import deedflow
            yield True
        except ImportError:
            yield False
    assert spark.sparkContext.parallelize([1], 1).mapPartitions(importable).collect() == [False]
    sys.path.insert(0, {str(Path(__file__).parents[1])!r})
    import deedflow.entrypoints as jobs
    from deedflow.operators.header_binding import bind_by_header
    for name in {JOBS!r}:
        print(name, getattr(jobs, name)(spark, {folder("sf0.001")!r}).count())
    print("bound", bind_by_header(spark.read.parquet({folder("sf0.001")!r} + "/sheet_rows.parquet")).count())
    """
    bare = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", textwrap.dedent(script)], cwd=tmp_path, env=bare, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stdout + done.stderr[-3000:]
    assert done.stdout.count("\n") == len(JOBS) + 1
