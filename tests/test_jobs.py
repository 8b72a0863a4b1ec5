"""Jobs that write: yearly export, landing files, staging, CSV round trip and the yearly refresh."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import deedflow.entrypoints as jobs
from deedflow.operators import links as L
from deedflow.operators import sheets as S
from deedflow.operators.trends_sql import WHERE_TO_BUY_SQL
from deedflow.plans import jobs as J
from deedflow.plans.presets import clean_market
from deedflow.schema import SALE_FIELDS
from deedflow.sources.landing import land
from deedflow.sources.versions import read_published

from sale_tables import assert_same_rows, duck, folder, rows_of_spark
from test_rules import sale_rows


def fresh() -> str:
    return tempfile.mkdtemp(prefix="jobs-test-")


def test_export_by_year_writes_only_range(spark):
    rows = [{"sale_price": "200000", "sale_date": f"{y}-05-01"} for y in (2002, 2003, 2003, 2022, 2023)] + [{"sale_price": "200000"}]
    out = f"{fresh()}/export"
    counts = {r["year"]: r["rows"] for r in J.export_by_year(clean_market(sale_rows(spark, rows)), out).collect()}
    assert counts == {"2003": 2, "2022": 1}
    assert sorted(d for d in os.listdir(out) if d.startswith("year=")) == ["year=2003", "year=2022"]


def test_landing_writes_named_bodies(spark):
    resp = spark.createDataFrame(
        [(1, "https://h/a.xls", 200, b"old"), (2, "https://h/a.xls", 200, b"new"), (3, "https://h/b.xlsx?v=2", 404, None)],
        "seq bigint, url string, status int, content binary",
    )
    target = f"{fresh()}/raw"
    assert land(L.land_responses(resp), target) == 2
    assert open(f"{target}/a.xls", "rb").read() == b"new"
    assert open(f"{target}/b.xlsx?v=2", "rb").read() == b""
    assert land(L.land_responses(resp), target) == 2
    assert sorted(os.listdir(target)) == ["a.xls", "b.xlsx?v=2"]


def test_stage_rejects_equal_stems(spark):
    rows = spark.createDataFrame(
        [("s.xls", 0, ["BOROUGH"]), ("s.xls", 1, ["1"]), ("s.xlsx", 0, ["BOROUGH"]), ("t.csv", 0, ["BOROUGH"])],
        "source_file string, row_idx bigint, cells array<string>",
    )
    with pytest.raises(ValueError, match="share a stem"):
        J.stage_workbooks(S.stage_rows(rows), f"{fresh()}/stage")
    ok = rows.where(F.col("source_file") != "s.xlsx")
    J.stage_workbooks(S.stage_rows(ok), f"{fresh()}/stage")
    skipped = {r[0]: r[1] for r in S.skipped_workbooks(rows).collect()}
    assert skipped == {"t.csv": "no decoder"}


def test_strict_cleaning_keeps_published_table(spark):
    out = f"{fresh()}/published"
    good = [{"sale_price": "200000", "sale_date": "2021-05-01"}, {"address": "1 MAIN STREET"}]
    assert J.strict_clean_full(sale_rows(spark, good), out).count() == 0
    bad = [*good, {"sale_price": "$5"}, {"sale_price": "$4", "sale_date": "TBD"}]
    failed = [tuple(r)[:2] + (r.first_value,) for r in J.strict_clean_full(sale_rows(spark, bad), out).collect()]
    assert sorted(failed) == [("sale_date", 1, "TBD"), ("sale_price", 2, "$5")]
    assert read_published(spark, out).count() == 2
    # A run that dies on a value that cannot be read, with an error made up for the test.
    dying = sale_rows(spark, good).withColumn("address", F.expr("if(address = '1 MAIN STREET', raise_error('made up for the test'), address)"))
    with pytest.raises(Exception, match="made up for the test"):
        J.strict_clean_full(dying, out)
    assert read_published(spark, out).count() == 2
    assert J.strict_clean_full(sale_rows(spark, good[:1]), out).count() == 0
    assert read_published(spark, out).count() == 1


def test_where_to_buy_matches_sql(spark):
    for scale in ("sf0.01", "odd"):
        got = jobs.where_to_buy(spark, folder(scale)).withColumn("yearly_growth", F.round("yearly_growth", 9))
        assert_same_rows(got, duck(folder(scale)), WHERE_TO_BUY_SQL)


def test_csv_round_trip_keeps_text(spark):
    # Made-up values chosen to break naive CSV handling.
    nasty = ['  lead', 'trail  ', 'tab\there', 'line\nbreak', 'cr\r\nlf', 'quote "q"', 'comma, inside', 'Ünïcødé straße', '""', ' ', 'N/A', '']
    rows = [{f: nasty[(i + j) % len(nasty)] for j, f in enumerate(SALE_FIELDS)} for i in range(len(nasty))]
    raw = sale_rows(spark, rows)
    back = J.csv_round_trip(raw, f"{fresh()}/csv")
    from deedflow.operators.cleaning import null_tokens

    assert rows_of_spark(back) == rows_of_spark(null_tokens(raw, "full"))


def test_refresh_rewrites_only_touched_years(spark):
    src = folder("sf0.01")
    rows = spark.read.parquet(f"{src}/sheet_rows.parquet")
    layouts = spark.read.parquet(f"{src}/sheet_layouts.parquet")
    export = f"{fresh()}/production"
    annual = clean_market(S.bind_columns(S.read_fixed_layouts(rows.where(~F.col("source_file").startswith("rollingsales_")), layouts), ("source_file", "row_idx")), ("source_file", "row_idx"))
    J.export_by_year(annual, export)
    before = {d: sorted(os.listdir(f"{export}/{d}")) for d in os.listdir(export) if d.startswith("year=")}
    out = {r["year"]: (r["rows"], r["refreshed"]) for r in J.refresh_year_partitions(rows, layouts, export).collect()}
    touched = {y for y, (_, t) in out.items() if t}
    for d, files in before.items():
        if d[5:] not in touched:
            assert sorted(os.listdir(f"{export}/{d}")) == files
    full = clean_market(S.bind_columns(S.read_fixed_layouts(rows, layouts), ("source_file", "row_idx")), ("source_file", "row_idx"))
    want = {r["year"]: r["count"] for r in full.where(F.col("year").between("2003", "2022")).groupBy("year").count().collect()}
    assert {y: n for y, (n, _) in out.items()} == want
