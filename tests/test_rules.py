"""Edge cases of the cleaning rules, on small rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deedflow.functions.dates import parse_sale_date
from deedflow.functions.numbers import to_number
from deedflow.functions.paths import file_name, stem, suffix
from deedflow.functions.text import normalize_name, replace_double_spaces, rstrip_whitespace, strip_commas
from deedflow.operators import cleaning as C
from deedflow.operators import sheets as S
from deedflow.operators.links import list_source_files, route_by_extension
from deedflow.plans.presets import clean_full, clean_market
from deedflow.rules import WHITESPACE
from deedflow.schema import SALE_FIELDS


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def sale_rows(spark, rows):
    """Sale lines from dicts; missing fields are null."""
    data = [(f"2019_file_{i:03d}", i + 1, *[r.get(f) for f in SALE_FIELDS]) for i, r in enumerate(rows)]
    schema = "source_file string, line_no bigint, " + ", ".join(f"{f} string" for f in SALE_FIELDS)
    return spark.createDataFrame(data, schema)


def test_split_address_cases(spark):
    df = spark.createDataFrame(
        [("1 A ST, 4A", None), ("1 A ST, 4A, REAR", "9"), ("1 A ST,", "9"), (None, "1,2"), ("NO COMMA", "7")],
        "address string, apartment_number string",
    )
    got = [tuple(r) for r in C.split_address(df).collect()]
    assert got == [("1 A ST", " 4A"), ("1 A ST", " 4A REAR"), ("1 A ST", ""), (None, "12"), ("NO COMMA", "7")]


def test_patch_by_address_exact_only(spark):
    df = spark.createDataFrame(
        [
            ("762 MARCY AVENUE, 1B", "1900", "10001"),
            ("762 MARCY AVENUE, 4", None, None),
            ("9 BARTLETT AVENUE, 0", "1999", "10002"),
            ("762 MARCY AVENUE, 1B ", "1900", "10001"),
            ("762 marcy avenue, 1b", "1900", "10001"),
        ],
        "address string, year_built string, zip_code string",
    )
    got = [tuple(r) for r in C.patch_by_address(df).collect()]
    assert got == [
        ("762 MARCY AVENUE, 1B", "2017", "11216"),
        ("762 MARCY AVENUE, 4", "2017", "11216"),
        ("9 BARTLETT AVENUE, 0", "2019", "10002"),
        ("762 MARCY AVENUE, 1B ", "1900", "10001"),
        ("762 marcy avenue, 1b", "1900", "10001"),
    ]


def test_recode_presets_differ(spark):
    df = one_col(spark, ["3004", "3004 ", "3019", None, "1021"], "neighborhood")
    full = [r[0] for r in C.recode_neighborhoods(df, "full").collect()]
    market = [r[0] for r in C.recode_neighborhoods(df, "market").collect()]
    assert full == ["GRAVESEND", "3004 ", "PROSPECT HEIGHTS", None, "SOHO"]
    assert market == ["BATH BEACH", "BATH BEACH", "3019", None, "1021"]


def test_categories(spark):
    df = one_col(
        spark,
        ["01  ONE FAMILY DWELLINGS  ", "10   COOPS", "10    COOPS", "X\t\xa0", "17 CONDOPS", None, "\t10 COOPS"],
        "building_class_category",
    )
    got = [r[0] for r in C.canonicalize_categories(df).collect()]
    assert got == ["01 ONE FAMILY HOMES", "10  COOPS", "10  COOPS", "X", "17 CONDO COOPS", None, "\t10 COOPS"]


def test_null_tokens_exact(spark):
    df = sale_rows(spark, [{"apartment_number": v} for v in ["N/A", "NA", "n/a", "na", " N/A", "-", " ", ""]])
    full = [r["apartment_number"] for r in C.null_tokens(df, "full").orderBy("line_no").collect()]
    market = [r["apartment_number"] for r in C.null_tokens(df, "market").orderBy("line_no").collect()]
    assert full == [None, None, None, "na", " N/A", "-", " ", None]
    assert market == [None, None, None, "na", None, "-", None, None]


def test_null_tokens_idempotent(spark):
    df = sale_rows(spark, [{"borough": v} for v in ["  NA", "N/A", "x", None]])
    once = C.null_tokens(df, "market")
    twice = C.null_tokens(once, "market")
    assert once.collect() == twice.collect()


def test_numerals(spark):
    vals = ["2017.0", "1.5e3", "1,250", "$1,250,000", "-", "TBD", " 42 ", ".5", "5.", "-7.9", "99999", "1e400", None]
    df = one_col(spark, vals)
    got = [tuple(r) for r in df.select(to_number(F.col("v"), "smallint"), to_number(F.col("v"), "double")).collect()]
    assert [g[0] for g in got] == [2017, 1500, None, None, None, None, 42, 0, 5, -7, None, None, None]
    assert got[11][1] == float("inf")
    assert got[0][1] == 2017.0 and got[2][1] is None


def test_min_price_filter(spark):
    df = sale_rows(spark, [{"sale_price": v} for v in ["124999", "125000", None, "NaN", "1.25E6", "$125,000", " 130000"]])
    kept = sorted(r["sale_price"] for r in C.filter_min_price(C.null_tokens(df, "market")).collect())
    assert kept == ["1.25E6", "125000", "130000"]


def test_dates(spark):
    vals = ["2019-02-13", "2019-02-13 10:11:12", "4/9/2009", "12/31/2009", "2019-02-30", "00/00/0000", "TBD", " 2019-01-01 ",
            "2019-1-1", "2019-01-01 24:00:00", "2019-01-01 23:59:60", None]
    df = one_col(spark, vals).select(parse_sale_date(F.col("v")).alias("d"))
    got = [r[0] for r in df.collect()]
    assert got[:4] == [dt.datetime(2019, 2, 13), dt.datetime(2019, 2, 13, 10, 11, 12), dt.datetime(2009, 4, 9), dt.datetime(2009, 12, 31)]
    assert got[4:7] == [None, None, None]
    assert got[7] == dt.datetime(2019, 1, 1)
    assert got[8:] == [None, None, None, None]


def test_blank_rows_keep_easement_only(spark):
    df = sale_rows(spark, [{}, {"easement": "E"}, {"borough": "NA"}])
    kept = C.drop_blank_rows(C.null_tokens(df, "full")).select("line_no").collect()
    assert [r[0] for r in kept] == [2]


def test_header_names_and_marker(spark):
    df = one_col(spark, [" SALE  PRICE ", "SALE\nPRICE", None]).select(normalize_name(F.col("v")))
    assert [r[0] for r in df.collect()] == ["sale__price", "sale\nprice", None]
    rows = spark.createDataFrame(
        [("a.xlsx", 0, ["Borough: X"]), ("a.xlsx", 1, ["note"]), ("a.xlsx", 2, [" BOROUGH "]), ("b.xls", 0, ["BOROUGH OF X"]),
         ("b.xls", 1, ["BOROUGH"]), ("c.xls", 0, []), ("c.xls", 1, [None, "BOROUGH"])],
        "source_file string, row_idx bigint, cells array<string>",
    )
    got = {r[0]: r[1] for r in S.locate_header_row(rows).collect()}
    assert got == {"a.xlsx": 2, "b.xls": 0, "c.xls": None}


def test_routing_and_listing(spark):
    files = spark.createDataFrame(
        [("/landing/raw/a.xls", 1), ("/landing/raw/b.xlsx", 2), ("/landing/raw/c.XLS", 3), ("/landing/raw/d.csv", 4),
         ("/landing/raw/rolling_sales/e.xlsx", 5), ("/landing/raw/_f.xls", 0), ("/landing/rawx/g.xls", 1)],
        "path string, size_bytes bigint",
    )
    routed = {r[0]: (r[1], r[2]) for r in route_by_extension(list_source_files(files)).collect()}
    assert routed == {"a.xls": ("xls", False), "b.xlsx": ("xlsx", False), "c.XLS": (None, True), "d.csv": (None, True), "_f.xls": ("xls", False)}


def test_path_parts(spark):
    df = one_col(spark, ["https://h/a/b.xls?v=2", "https://h/a/.hidden", "https://h/a/noext", "https://h/a/x.", "https://h/a/t.tar.gz"])
    name = file_name(F.col("v"))
    got = [tuple(r) for r in df.select(name, suffix(name), stem(name)).collect()]
    assert got == [("b.xls?v=2", ".xls?v=2", "b"), (".hidden", "", ".hidden"), ("noext", "", "noext"), ("x.", "", "x."), ("t.tar.gz", ".gz", "t.tar")]


def test_presets_differ_on_padded_code(spark):
    df = sale_rows(spark, [{"neighborhood": "3004 ", "sale_price": "200000", "sale_date": "2019-01-01", "zip_code": "11216.0"}])
    f = clean_full(df).collect()[0]
    m = clean_market(df).collect()[0]
    assert f["neighborhood"] == "3004 " and m["neighborhood"] == "BATH BEACH"
    assert f["zip_code"] == "11216" and m["zip_code"] == 11216
    assert m["year"] == "2019" and m["residential_units"] == 0 and f["residential_units"] is None


TEXT = st.text(alphabet=st.sampled_from(list("ab ,\t\xa0　x")), max_size=12)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_string_rules_match_python(spark, values):
    df = one_col(spark, values).select(
        rstrip_whitespace(F.col("v")), replace_double_spaces(F.col("v")), strip_commas(F.col("v"))
    )
    got = [tuple(r) for r in df.collect()]
    want = [(v.rstrip(), v.replace("  ", " "), v.replace(",", "")) for v in values]
    assert got == want


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=20))
def test_split_matches_python(spark, values):
    df = spark.createDataFrame([(v, "u") for v in values], "address string, apartment_number string")
    got = [tuple(r) for r in C.split_address(df).collect()]
    want = []
    for v in values:
        if v is not None and "," in v:
            a, b = v.split(",", 1)
            want.append((a, b.replace(",", "")))
        else:
            want.append((v, "u"))
    assert got == want


def test_whitespace_set_is_pythons():
    assert set(WHITESPACE) == {c for c in map(chr, range(0x110000)) if c.isspace()}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_cleaning_ignores_partitioning(spark, parts):
    df = sale_rows(spark, [{"borough": str(i % 6), "sale_price": str(100000 + i * 997), "sale_date": f"{2000 + i % 25}-01-0{1 + i % 9}"} for i in range(60)])
    base = sorted(map(tuple, clean_market(df).collect()), key=repr)
    again = sorted(map(tuple, clean_market(df.repartition(parts)).collect()), key=repr)
    assert base == again


def test_numerals_convert_exactly(spark):
    from deedflow.functions.numbers import to_number

    cases = {
        "9007199254740993": ("bigint", 9007199254740993), "9223372036854775807": ("bigint", 9223372036854775807),
        "9223372036854775808": ("bigint", None), "127.99999999999999999": ("tinyint", 127), "-.5": ("smallint", 0),
        "1.5e3": ("smallint", 1500), "-1.29E2": ("tinyint", None), " 2017.0\t": ("smallint", 2017), "1,250": ("bigint", None),
        "1e40": ("bigint", None), "12d": ("smallint", None), ".": ("smallint", None), "+7": ("tinyint", 7),
    }
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    for kind in {k for k, _ in cases.values()}:
        got = {r["t"]: r["n"] for r in df.select("t", to_number(df["t"], kind).alias("n")).collect()}
        for text, (wanted, value) in cases.items():
            if wanted == kind:
                assert got[text] == value, text
