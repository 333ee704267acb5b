"""Physical plans: no row-at-a-time Python, no single-partition windows, pruned scans."""

import pytest
from panelcast.plans import quote_jobs as qj
from panelcast.plans import survey_jobs as sj


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = qj.scan_quotes_range(spark, sf001)
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [" in formatted and "trade_date" in formatted.split("PushedFilters: [", 1)[1][:400]
    body = sj.survey_bmi(spark, sf001)
    read = body._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    schema = read.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "waist" not in schema and "step_count" not in schema
