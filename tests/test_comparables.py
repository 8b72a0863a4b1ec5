"""Sales beside the median price of similar earlier ones, over sales made up for the tests."""

from __future__ import annotations

import datetime
import random
from statistics import median

from deedflow.operators.trends import price_against_comparables

SCHEMA = "source_file string, line_no long, borough string, neighborhood string, building_class_category string, sale_date date, year string, sale_price double"


def sales(n: int) -> list[tuple]:
    rng = random.Random(8)
    rows = []
    for i in range(n):
        day = datetime.date(rng.choice((2010, 2011, 2013)), rng.randrange(1, 13), rng.randrange(1, 29))
        price = float(rng.choice((rng.randrange(125_000, 5_000_000), rng.randrange(500_000, 500_020), 600_000)))
        rows.append(("made.xls", i, rng.choice("123"), rng.choice(("A", "a", None)), rng.choice("01"), day, str(day.year), price))
    return rows


def test_medians_of_earlier_sales(spark):
    rows = sales(600)
    month = lambda r: r[5].year * 12 + r[5].month
    want = {}
    for r in rows:
        found = [x[7] for x in rows if None not in r[2:5] and x[2:5] == r[2:5] and 1 <= month(r) - month(x) <= 12]
        want[r[1]] = (len(found), median(found) if found else None)
    got = price_against_comparables(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and {r["line_no"]: (r["comparables"], r["median_price"]) for r in got} == want


def nodes(plan):
    yield plan
    for i in range(plan.children().size()):
        yield from nodes(plan.children().apply(i))


def test_prices_are_not_repeated_for_later_months(spark):
    plan = price_against_comparables(spark.createDataFrame(sales(5), SCHEMA))._jdf.queryExecution().optimizedPlan()
    repeated = [node.output().mkString(",") for node in nodes(plan) if node.nodeName() == "Generate"]
    assert repeated and not any("sale_price" in columns for columns in repeated)
