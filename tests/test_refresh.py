"""Folding a rolling workbook whose twelve-month window moves on."""

from __future__ import annotations

from deedflow.plans.jobs import refresh_year_partitions
from deedflow.schema import SALE_FIELDS


def sheet(name: str, dates: list[str]) -> list[tuple]:
    """Rows of a workbook made up for the test: a title, the header, one sale per date."""
    header = ["BOROUGH", *SALE_FIELDS[1:]]
    sale = {"borough": "1", "block": "7", "lot": "9", "neighborhood": "HARBOR POINT", "sale_price": "900000"}
    rows = [[sale | {"sale_date": d}][0] for d in dates]
    cells = [["Sales"], header, *[[r.get(f) for f in SALE_FIELDS] for r in rows]]
    return [(name, i, c) for i, c in enumerate(cells)]


def test_months_that_left_the_window_stay(spark, tmp_path):
    table = lambda rows: spark.createDataFrame(rows, "source_file string, row_idx long, cells array<string>")
    layouts = spark.createDataFrame([("rollingsales_a.xlsx", 1), ("2021_a.xlsx", 1)], "file_name string, skip_rows int")
    out = f"{tmp_path}/export"
    annual = sheet("2021_a.xlsx", ["2021-01-05"])
    count = lambda df: {r["year"]: r["rows"] for r in df.collect()}
    first = refresh_year_partitions(table(annual + sheet("rollingsales_a.xlsx", ["2021-02-01", "2021-03-01", "2022-01-01"])), layouts, out)
    assert count(first) == {"2021": 3, "2022": 1}
    moved = sheet("rollingsales_a.xlsx", ["2021-03-01", "2021-03-09", "2022-01-01", "2022-02-01"])
    assert count(refresh_year_partitions(table(annual + moved), layouts, out)) == {"2021": 4, "2022": 2}


def test_a_sale_in_both_workbooks_is_exported_once(spark, tmp_path):
    table = lambda rows: spark.createDataFrame(rows, "source_file string, row_idx long, cells array<string>")
    layouts = spark.createDataFrame([("rollingsales_a.xlsx", 1), ("2021_a.xlsx", 1)], "file_name string, skip_rows int")
    annual = sheet("2021_a.xlsx", ["2021-01-05", "2021-02-05", "2021-02-05"])
    # One sale as often as in the annual workbook, one more often, one new.
    rolling = sheet("rollingsales_a.xlsx", ["2021-01-05", "2021-02-05", "2021-02-05", "2021-02-05", "2021-03-05"])
    for _ in range(2):
        report = refresh_year_partitions(table(annual + rolling), layouts, f"{tmp_path}/export")
        assert {r["year"]: r["rows"] for r in report.collect()} == {"2021": 5}
