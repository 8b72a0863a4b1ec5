"""Binding of workbook columns to the sale fields by what the header says.

Header cells and field names are paired one to one with the smallest total edit distance,
so moved, renamed or misspelled columns still land in the right field. The pairing is found
once per distinct header; the rows are then bound by native expressions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.functions.text import normalize_name
from deedflow.operators.sheets import header_rows, strip_preamble
from deedflow.rules import HEADER_MARKER
from deedflow.schema import SALE_FIELDS, SHEET_LINEAGE

#: A header row has at least this many filled cells.
LEAST_CELLS = 11


def edit_distance(a: str, b: str) -> int:
    """Characters to insert, remove or replace to turn one text into the other."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def cheapest_pairs(costs: list[list[int]]) -> list[int]:
    """For every row a column of its own such that the total cost is smallest; there are at least as many columns as rows.

    The Hungarian method with whole numbers of any size.
    """
    n, m = len(costs), len(costs[0])
    of_row, of_column, owner = [0] * (n + 1), [0] * (m + 1), [0] * (m + 1)
    for i in range(1, n + 1):
        owner[0], column = i, 0
        least: list[int | None] = [None] * (m + 1)
        way, used = [0] * (m + 1), [False] * (m + 1)
        while owner[column]:
            used[column] = True
            row, best, step = owner[column], None, 0
            for j in range(1, m + 1):
                if not used[j]:
                    rest = costs[row - 1][j - 1] - of_row[row] - of_column[j]
                    if least[j] is None or rest < least[j]:
                        least[j], way[j] = rest, column
                    if best is None or least[j] < best:
                        best, step = least[j], j
            for j in range(m + 1):
                if used[j]:
                    of_row[owner[j]] += best
                    of_column[j] -= best
                elif least[j] is not None:
                    least[j] -= best
            column = step
        while column:
            owner[column] = owner[way[column]]
            column = way[column]
    out = [0] * n
    for j in range(1, m + 1):
        if owner[j]:
            out[owner[j] - 1] = j - 1
    return out


def bound_cells(names: Sequence[str | None], fields: Sequence[str] = SALE_FIELDS) -> list[int | None]:
    """For every field the position of its header cell, or None.

    As many pairs as possible, with the smallest total distance; among equal totals the
    first field gets the leftmost cell, then the second, and so on.
    """
    cells = [i for i, name in enumerate(names) if name is not None]
    spare = max(len(fields) - len(cells), 0)
    base = len(cells) + 1
    costs = []
    for f, field in enumerate(fields):
        # The distance decides; lower digits hold the cell's place, the first field's highest.
        weight = base ** (len(fields) - 1 - f)
        near = [edit_distance(field, names[i]) * base ** len(fields) + place * weight for place, i in enumerate(cells)]
        costs.append(near + [len(cells) * weight] * spare)
    return [cells[c] if c < len(cells) else None for c in cheapest_pairs(costs)]


def locate_header(rows: DataFrame, marker: str = HEADER_MARKER, least: int = LEAST_CELLS) -> DataFrame:
    """Per file, the first row with enough filled cells of which one contains ``marker``; null when there is none."""
    filled = F.size(F.filter("cells", lambda c: c.isNotNull()))
    marked = F.exists("cells", lambda c: F.coalesce(c.contains(marker), F.lit(False)))
    return rows.groupBy("source_file").agg(F.min(F.when((filled >= least) & marked, F.col("row_idx"))).alias("header_idx"))


def bind_by_header(rows: DataFrame, headers: DataFrame | None = None, fields: Sequence[str] = SALE_FIELDS) -> DataFrame:
    """The rows below each file's header, each field taken unchanged from the column that its name fits best.

    A field is null where no column is left for it or the row is too short. Files without a header give no rows.
    """
    headers = locate_header(rows) if headers is None else headers
    named = header_rows(rows, headers).select("source_file", F.transform("cells", normalize_name).alias("names"))

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple, list[int | None]] = {}
        for batch in batches:
            found = []
            for names in map(tuple, batch.column("names").to_pylist()):
                if names not in known:
                    known[names] = bound_cells(names, fields)
                found.append(known[names])
            yield pa.RecordBatch.from_arrays([batch.column("source_file"), pa.array(found, pa.list_(pa.int32()))], ["source_file", "places"])

    places = named.mapInArrow(pair, "source_file string, places array<int>")
    data = strip_preamble(rows, headers).join(places, "source_file")
    return data.select(*SHEET_LINEAGE, *[F.get("cells", F.col("places")[i]).alias(f) for i, f in enumerate(fields)])
