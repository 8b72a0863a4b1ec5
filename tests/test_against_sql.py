"""Each job with a DuckDB statement of its result returns exactly those rows."""

from __future__ import annotations

import pytest

import deedflow.entrypoints as jobs
from deedflow.oracles import oracle_queries

from sale_tables import assert_same_rows, duck, folder

NAMES = sorted(oracle_queries())


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    path = folder(scale)
    df = getattr(jobs, name)(spark, path)
    assert_same_rows(df, duck(path), oracle_queries()[name])
