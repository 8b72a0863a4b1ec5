"""Operators over decoded workbook sheets.

A sheet is a table ``(source_file, row_idx, cells array<string>)``: a preamble of
titles and notes, one header row, then data rows. Per-file facts (header position,
layout) are small tables joined back to the rows; Spark picks a broadcast or a
shuffle join from their measured size, and adaptive execution splits a file that
holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.paths import suffix
from deedflow.functions.text import normalize_name
from deedflow.rules import DECODERS, ERAS, HEADER_MARKER
from deedflow.schema import SALE_FIELDS


def decoder_for(name_col) -> F.Column:
    """'xls' or 'xlsx' when the name ends in that suffix exactly (case-sensitive), else null."""
    return F.coalesce(*[F.when(name_col.endswith(s), F.lit(d)) for s, d in DECODERS.items()])


def locate_header_row(rows: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Per file, the smallest row_idx whose first cell contains ``marker``; null when none does."""
    hit = F.get(F.col("cells"), 0).contains(marker)
    return rows.groupBy("source_file").agg(F.min(F.when(hit, F.col("row_idx"))).alias("header_idx"))


def strip_preamble(rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Rows below each file's header row; files without a header give no rows."""
    headers = locate_header_row(rows) if headers is None else headers
    h = headers.where(F.col("header_idx").isNotNull())
    return rows.join(h, on="source_file", how="inner").where(F.col("row_idx") > F.col("header_idx")).select(
        "source_file", "row_idx", "cells"
    )


def header_rows(rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """The header row of each file that has one."""
    headers = locate_header_row(rows) if headers is None else headers
    h = headers.where(F.col("header_idx").isNotNull())
    return rows.join(h, on="source_file", how="inner").where(F.col("row_idx") == F.col("header_idx")).select(
        "source_file", "row_idx", "cells"
    )


def read_fixed_layouts(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Rows below each listed file's fixed preamble and header; unlisted files give none."""
    lay = layouts.select(F.col("file_name").alias("source_file"), "skip_rows")
    return rows.join(lay, on="source_file", how="inner").where(F.col("row_idx") > F.col("skip_rows")).select(
        "source_file", "row_idx", "cells"
    )


def missing_layouts(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Files of ``rows`` that the layout list does not name."""
    files = rows.select("source_file").distinct()
    lay = layouts.select(F.col("file_name").alias("source_file"))
    return files.join(lay, on="source_file", how="left_anti")


def bind_columns(rows: DataFrame, lineage: Sequence[str] = ("source_file", "row_idx"), fields=SALE_FIELDS) -> DataFrame:
    """Bind cell i to field i by position; short rows give nulls, extra cells are ignored."""
    return rows.select(*lineage, *[F.get(F.col("cells"), i).alias(f) for i, f in enumerate(fields)])


def normalize_column_names(rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """One row per header cell: 1-based position, the raw cell and the normalized column name."""
    h = header_rows(rows, headers)
    return h.select("source_file", F.posexplode(F.col("cells")).alias("pos", "raw_name")).select(
        "source_file",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        normalize_name(F.col("raw_name")).alias("name"),
    )


def header_drift(rows: DataFrame, headers: DataFrame | None = None, expected: Sequence[str] = SALE_FIELDS) -> DataFrame:
    """Positions where a header's normalized name differs from the expected field name."""
    h = header_rows(rows, headers)
    n = len(expected)
    exp = F.array(*[F.lit(e) for e in expected])
    width = F.greatest(F.lit(n), F.size(F.col("cells")))
    per_pos = h.select("source_file", "cells", F.explode(F.sequence(F.lit(1), width)).alias("position"))
    found = normalize_name(F.get(F.col("cells"), F.col("position") - 1))
    want = F.get(exp, F.col("position") - 1)
    return per_pos.select(
        "source_file", F.col("position").cast("int").alias("position"), found.alias("found"), want.alias("expected")
    ).where(~F.col("found").eqNullSafe(F.col("expected")))


def ragged_rows(rows: DataFrame, headers: DataFrame | None = None, width: int = len(SALE_FIELDS)) -> DataFrame:
    """Files with non-empty data rows whose cell count is not ``width``."""
    data = strip_preamble(rows, headers).withColumn("__n", F.size(F.col("cells"))).where(F.col("__n") > 0)
    out = data.groupBy("source_file").agg(
        F.count_if(F.col("__n") < width).alias("short_rows"),
        F.count_if(F.col("__n") > width).alias("long_rows"),
        F.min("__n").cast("int").alias("min_cells"),
        F.max("__n").cast("int").alias("max_cells"),
    )
    return out.where((F.col("short_rows") + F.col("long_rows")) > 0)


def stage_rows(rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Header and data rows of every decodable workbook with a header, under the file's stem.

    Output: ``stem, source_file, row_idx, kind ('header'|'data'), cells``.
    """
    headers = locate_header_row(rows) if headers is None else headers
    ok = headers.where(F.col("header_idx").isNotNull() & decoder_for(F.col("source_file")).isNotNull())
    staged = rows.join(ok, on="source_file", how="inner").where(F.col("row_idx") >= F.col("header_idx"))
    name = F.col("source_file")
    return staged.select(
        F.substring(name, F.lit(1), F.char_length(name) - F.char_length(suffix(name))).alias("stem"),
        "source_file",
        "row_idx",
        F.when(F.col("row_idx") == F.col("header_idx"), F.lit("header")).otherwise(F.lit("data")).alias("kind"),
        "cells",
    )


def staged_stems(headers: DataFrame) -> DataFrame:
    """``(stem, source_file)`` of every workbook that staging keeps, from the per-file header table."""
    name = F.col("source_file")
    ok = headers.where(F.col("header_idx").isNotNull() & decoder_for(name).isNotNull())
    return ok.select(F.substring(name, F.lit(1), F.char_length(name) - F.char_length(suffix(name))).alias("stem"), "source_file")


def stem_conflicts(staged: DataFrame) -> DataFrame:
    """Stems shared by more than one staged file (``staged`` needs ``stem`` and ``source_file``)."""
    return (
        staged.select("stem", "source_file")
        .distinct()
        .groupBy("stem")
        .agg(F.count(F.lit(1)).alias("files"))
        .where(F.col("files") > 1)
    )


def skipped_workbooks(rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Files staging skips, with the reason: no decoder for the suffix, or no header row."""
    headers = locate_header_row(rows) if headers is None else headers
    dec = decoder_for(F.col("source_file"))
    return headers.select(
        "source_file",
        F.when(dec.isNull(), F.lit("no decoder")).when(F.col("header_idx").isNull(), F.lit("no header")).alias("reason"),
    ).where(F.col("reason").isNotNull())


def union_all_sheets(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Bound data rows of every listed workbook, stacked by name, with the layout era."""
    lay = layouts.select(F.col("file_name").alias("source_file"), "skip_rows")
    era = None
    for k, v in ERAS.items():
        era = F.when(F.col("skip_rows") == k, F.lit(v)) if era is None else era.when(F.col("skip_rows") == k, F.lit(v))
    kept = rows.join(lay, on="source_file", how="inner").where(F.col("row_idx") > F.col("skip_rows"))
    return kept.select(
        "source_file", "row_idx", era.alias("era"), *[F.get(F.col("cells"), i).alias(f) for i, f in enumerate(SALE_FIELDS)]
    )


def workbook_report(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Per workbook: decoder, header row, listed preamble size, whether they agree, and data row count."""
    headers = locate_header_row(rows)
    data = strip_preamble(rows, headers).groupBy("source_file").agg(F.count(F.lit(1)).alias("data_rows"))
    lay = layouts.select(F.col("file_name").alias("source_file"), "skip_rows")
    out = headers.join(data, on="source_file", how="left").join(lay, on="source_file", how="left")
    agrees = F.when(
        F.col("header_idx").isNotNull() & F.col("skip_rows").isNotNull(), F.col("header_idx") == F.col("skip_rows")
    )
    return out.select(
        "source_file",
        decoder_for(F.col("source_file")).alias("decoder"),
        "header_idx",
        "skip_rows",
        agrees.alias("agrees"),
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("long").alias("data_rows"),
    )
