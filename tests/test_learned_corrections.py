"""Corrections, deals and indexes learned from the sales, against plain versions over whole tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import deedflow.entrypoints as jobs
from deedflow.operators.deals import package_sales
from deedflow.operators.header_binding import bind_by_header, bound_cells, edit_distance
from deedflow.operators.misspellings import misspelled_names
from deedflow.plans.presets import clean_full, clean_market, exported_years
from deedflow.rules import NULL_TOKENS, WHITESPACE
from deedflow.schema import SALE_FIELDS, SALE_HEADERS

from sale_tables import folder

SCALES = ["sf0.01", "odd"]


def lines(spark, scale: str):
    return spark.read.parquet(f"{folder(scale)}/sale_records.parquet")


def market_text(value: str | None) -> str | None:
    value = None if value is None else value.lstrip(" ")
    return None if value in NULL_TOKENS else value


@pytest.mark.parametrize("scale", SCALES)
def test_neighborhood_codes(spark, scale):
    names: dict = defaultdict(Counter)
    coded = Counter()
    placed = jobs.cast_numeric(spark, folder(scale)).select("source_file", "line_no", "borough", "block")
    for r in lines(spark, scale).select("source_file", "line_no", "neighborhood").distinct().join(placed, ["source_file", "line_no"]).collect():
        name = (market_text(r["neighborhood"]) or "").rstrip(WHITESPACE).upper()
        if name and r["borough"] is not None and r["block"] is not None:
            if re.fullmatch("[0-9]{4}", name):
                coded[r["borough"], r["block"], name] += 1
            else:
                names[r["borough"], r["block"]][name] += 1
    got, total = Counter(), Counter()
    for (borough, block, code), n in coded.items():
        near = [b for x, b in names if x == borough]
        if near:
            gap = min(abs(b - block) for b in near)
            votes = sum((names[borough, b] for b in near if abs(b - block) == gap), Counter())
            best = min(votes, key=lambda v: (-votes[v], v))
            got[borough, code, best] += n
            total[borough, code] += n
    want = {k: (n, n / total[k[:2]]) for k, n in got.items()}
    assert {(r["borough"], r["code"], r["neighborhood"]): (r["lines"], r["share"]) for r in jobs.name_neighborhood_codes(spark, folder(scale)).collect()} == want


def test_deals(spark):
    rng = random.Random(5)
    day = dt.datetime(2020, 1, 1)
    rows = [(1, rng.choice([7, None]), day, rng.choice([1e6, 2e6]), rng.choice([*range(1, 9), *range(20, 24)])) for _ in range(60)]
    want = set()
    for key, group in itertools.groupby(sorted(rows, key=str), key=lambda r: r[:4]):
        count = Counter(r[4] for r in group)
        for lot in count:
            if lot - 1 not in count:
                run = list(itertools.takewhile(lambda x: x in count, itertools.count(lot)))
                want.add((*key, run[0], run[-1], len(run), sum(count[x] for x in run)))
    records = spark.createDataFrame([*rows, (1, 7, day, 1e6, None)], "borough int, block int, sale_date timestamp_ntz, sale_price double, lot short")
    assert {tuple(r) for r in package_sales(records).collect()} == want


@pytest.mark.parametrize("scale", SCALES)
def test_repeat_sales_index(spark, scale):
    lots: dict = defaultdict(dict)
    for r in exported_years(clean_market(lines(spark, scale))).collect():
        if None not in (r["borough"], r["block"], r["lot"]):
            years = lots[r["borough"], r["block"], r["lot"]]
            years[r["year"]] = max(years.get(r["year"], (r["sale_date"], 0)), (r["sale_date"], r["sale_price"]))
    pairs = defaultdict(list)
    for (borough, *_), years in lots.items():
        for a, b in itertools.pairwise(sorted(years)):
            pairs[borough].append((a, b, math.log(years[b][1] / years[a][1])))
    rows = jobs.repeat_sales_index(spark, folder(scale)).collect()
    assert {(r["borough"], r["year"]) for r in rows} == {(k, y) for k, p in pairs.items() for x in p for y in x[:2]}
    for borough, own in pairs.items():
        found = {r["year"]: r for r in rows if r["borough"] == borough}
        years = sorted(found)
        # The direct solution over all pairs, with each group's first year held at 0.
        free = [y for y in years if found[y]["base_year"] != y]
        matrix = np.array([[(y == b) - (y == a) for y in free] for a, b, _ in own], float)
        level = np.linalg.lstsq(matrix, np.array([d for *_, d in own]), rcond=None)[0]
        assert np.linalg.matrix_rank(matrix) == len(free)
        for y, x in [*zip(free, level), *((y, 0.0) for y in years if y not in free)]:
            assert math.isclose(found[y]["price_index"], 100 * math.exp(x), rel_tol=1e-9)
            assert found[y]["pairs"] == sum(y in p[:2] for p in own)
        assert all(found[a]["base_year"] == found[b]["base_year"] <= a for a, b, _ in own)


@pytest.mark.parametrize("scale", SCALES)
def test_settled_facts(spark, scale):
    stated = defaultdict(lambda: defaultdict(set))
    for r in clean_full(lines(spark, scale)).collect():
        if None not in (r["borough"], r["block"], r["lot"]):
            for field in ("year_built", "zip_code"):
                if r[field] is not None and str(r[field]) != "0":
                    stated[r["borough"], r["block"], r["lot"], field][str(r[field])].add(r["source_file"])
    number = Counter(f for values in stated.values() for files in values.values() for f in files)
    trust = dict.fromkeys(number, 1.0)
    for _ in range(10):
        won, out = Counter(), {}
        for fact, values in stated.items():
            support = {v: round(sum(trust[f] for f in files), 6) for v, files in values.items()}
            best = min(support, key=lambda v: (-support[v], v))
            won.update(values[best])
            out[fact] = (best, support[best] / sum(support.values()), len(values))
        trust = {f: (won[f] + 1) / (n + 2) for f, n in number.items()}
    rows = jobs.settle_lot_facts(spark, folder(scale)).collect()
    assert {(r["borough"], r["block"], r["lot"], r["field"]): (r["value"], r["candidates"]) for r in rows} == {k: (v[0], v[2]) for k, v in out.items()}
    assert all(math.isclose(r["confidence"], out[r["borough"], r["block"], r["lot"], r["field"]][1], abs_tol=1e-5) for r in rows)


def one_typo(a: str, b: str) -> bool:
    if re.findall("[0-9]+", a) != re.findall("[0-9]+", b):
        return False
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return a != b and (b in swaps or edit_distance(a, b) == 1)


def test_misspelled_names(spark):
    rng = random.Random(6)
    names = {"".join(rng.choice("ab 1é") for _ in range(rng.randrange(1, 7))) for _ in range(250)} | {"untility", "utility", "12 elm lane", "13 elm lane", "A  B", "NA"}
    raw = [(n, " " * rng.randrange(3) + n.upper() + "\t") for n in names for _ in range(rng.randrange(1, 4))]
    plain = lambda t: re.sub(f"[{WHITESPACE}]+", " ", t.strip(WHITESPACE)).lower()
    table = spark.createDataFrame([(None, x, f"{n}, UNIT") for n, x in raw], "building_class_category string, neighborhood string, address string")
    want = set()
    for field, values in (("neighborhood", [x for _, x in raw if market_text(x)]), ("address", [n for n, _ in raw])):
        count = Counter(plain(v) for v in values if plain(v))
        for a, b in itertools.combinations(count, 2):
            if one_typo(a, b):
                common, rare = sorted((a, b), key=lambda v: (-count[v], v))
                want.add((field, rare, common, count[rare], count[common]))
    rows = [tuple(r) for r in misspelled_names(table).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_header_pairs():
    headers = [h.lower().replace(" ", "_") for h in SALE_HEADERS]
    assert bound_cells(headers) == list(range(21))
    assert bound_cells([None, *headers[::-1]]) == list(range(21, 0, -1))
    fields = ("ab", "abc", "x")
    rng = random.Random(7)
    for _ in range(300):
        cells = ["".join(rng.choice("abx") for _ in range(rng.randrange(4))) if rng.random() < 0.8 else None for _ in range(rng.randrange(6))]
        places = [i for i, c in enumerate(cells) if c is not None]
        spare = [None] * max(3 - len(places), 0)
        ways = itertools.permutations([*places, *spare], 3)
        best = min(ways, key=lambda w: (sum(edit_distance(f, cells[i]) for f, i in zip(fields, w) if i is not None), [99 if i is None else i for i in w]))
        assert bound_cells(cells, fields) == list(best)


def test_moved_columns(spark):
    swapped = [*SALE_HEADERS[:7], "EASE-MENT", *SALE_HEADERS[8:]][::-1]
    rows = [("a.xlsx", 0, ["BOROUGH OF QUEENS"]), ("a.xlsx", 1, swapped), ("a.xlsx", 2, [str(i) for i in range(21)]), ("a.xlsx", 3, ["z"]), ("b.xls", 0, ["x"])]
    found = bind_by_header(spark.createDataFrame(rows, "source_file string, row_idx long, cells array<string>")).orderBy("row_idx").collect()
    assert [found[0][f] for f in SALE_FIELDS] == [str(20 - i) for i in range(21)]
    assert len(found) == 2 and found[1]["sale_date"] == "z" and found[1]["borough"] is None
