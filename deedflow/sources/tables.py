"""Readers for the job's input tables, stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("listing_pages", "fetch_responses", "raw_files", "sheet_layouts", "sheet_rows", "sale_records", "workbook_files")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push down to the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sale_records(spark: SparkSession, folder: str) -> DataFrame:
    """Staged sale lines: lineage (source_file, line_no) and the 21 text fields."""
    return read_table(spark, folder, "sale_records")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded first sheets: (source_file, row_idx, cells array<string>)."""
    return read_table(spark, folder, "sheet_rows")


def sheet_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows above the header row per workbook file name."""
    return read_table(spark, folder, "sheet_layouts")


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched index pages with their raw HTML."""
    return read_table(spark, folder, "listing_pages")


def fetch_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per HTTP fetch of a workbook link, in ``seq`` order."""
    return read_table(spark, folder, "fetch_responses")


def raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of the landing folder and its subfolders."""
    return read_table(spark, folder, "raw_files")


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Workbook bodies of a landing folder as (source_file, content)."""
    return read_table(spark, folder, "workbook_files").withColumnRenamed("file_name", "source_file")
