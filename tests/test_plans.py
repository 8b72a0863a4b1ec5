"""Plan shape: cleaning stays narrow and native, scans read only needed columns."""

from __future__ import annotations

from deedflow.operators.trends import sales_trends
from deedflow.plans.presets import clean_full, clean_market

from sale_tables import folder


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_presets_have_no_shuffle_or_python(spark):
    raw = spark.read.parquet(f"{folder('sf0.01')}/sale_records.parquet")
    for df in (clean_full(raw), clean_market(raw)):
        p = plan_of(df)
        assert "Exchange" not in p
        assert "EvalPython" not in p and "PythonUDF" not in p
        assert "WholeStageCodegen" in p or "*(" in p


def test_trends_scan_reads_three_columns(spark):
    raw = spark.read.parquet(f"{folder('sf0.01')}/sale_records.parquet")
    p = plan_of(sales_trends(clean_market(raw)))
    schemas = [line for line in p.split("\n") if "ReadSchema" in line]
    assert schemas and all("struct<borough:string,sale_price:string,sale_date:string>" in s for s in schemas)
