"""Headed delimited text in and out, keeping every character of every value.

Spark's CSV defaults trim values on write and escape quotes with a backslash; the
options below keep leading and trailing spaces, tabs and inner newlines, and use
doubled quotes. Reading uses ``multiLine`` so quoted newlines stay inside a value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
    "lineSep": "\n",
    # One task reads a whole file, since values may hold newlines; about 100 MB of sale lines.
    "maxRecordsPerFile": "500000",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "enforceSchema": "true",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as headed CSV under ``path``; ``overwrite`` replaces the previous output."""
    w = df.write.mode(mode).options(**WRITE_OPTIONS)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def string_schema(names: Sequence[str]) -> T.StructType:
    """All-text schema with the given column names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def read_csv_positional(spark: SparkSession, paths: str | Sequence[str], names: Sequence[str], strict: bool = False) -> DataFrame:
    """Read headed CSV files as text, binding columns by position to ``names``.

    The header line is skipped, whatever it says. With ``strict`` a row with the
    wrong number of fields fails the read instead of being padded or cut.
    """
    reader = spark.read.schema(string_schema(names)).options(**READ_OPTIONS)
    if strict:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read headed CSV inferring column types and skipping spaces after delimiters.

    Inference costs an extra pass over the files; use it for inspection, not for
    the cleaning presets, which bind text by position.
    """
    return (
        spark.read.options(**READ_OPTIONS)
        .option("inferSchema", "true")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("enforceSchema", "false")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )


def normalize_header_names(df: DataFrame) -> DataFrame:
    """Column names trimmed, lower-cased, spaces to underscores."""
    return df.toDF(*[c.strip().lower().replace(" ", "_") for c in df.columns])


def rows_differing(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows that one table holds more often than the other, with how often ``left`` has them more (null equals null)."""
    both = left.select("*", F.lit(1).alias("more_in_left")).unionByName(right.select("*", F.lit(-1).alias("more_in_left")))
    return both.groupBy(*left.columns).agg(F.sum("more_in_left").alias("more_in_left")).where("more_in_left <> 0")
