"""Column jobs against SQL, strict casts, text files and the weight model."""

import math

import numpy as np
import pytest
from frames import assert_matches_sql
from pyspark.sql import functions as F

from panelcast.operators.cleaning import strict_int
from panelcast.plans import column_jobs, lifelog_views

JOBS = [(column_jobs.lifelog_features, column_jobs.LIFELOG_FEATURES_SQL),
        (column_jobs.unmarked_surveys, column_jobs.UNMARKED_SURVEYS_SQL),
        (column_jobs.housing_integers, column_jobs.HOUSING_INTEGERS_SQL),
        (column_jobs.quotes_from_csv, column_jobs.QUOTES_FROM_CSV_SQL),
        (column_jobs.survey_features, column_jobs.SURVEY_FEATURES_SQL)]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)


def test_strict_int_cuts_and_refuses(spark):
    rows = spark.createDataFrame([(68.9,), (-0.5,), (None,), (2147483647.5,)], "x double")
    assert [r[0] for r in rows.select(strict_int("x")).collect()] == [68, 0, None, 2147483647]
    for bad in (math.nan, 2.0 ** 31, -1e12):
        with pytest.raises(Exception, match="is no int"):
            spark.createDataFrame([(bad,)], "x double").select(strict_int("x")).collect()


def test_awkward_symbols_survive_text_files(spark, tmp_path):
    # Made-up symbols with quotes, separators, line breaks and spaces.
    symbols = [' a"b,c ', "x\ny\r\nz", '"', "漢字,", "\\", "", None, "#1"]
    rows = [(s, None, 0.1 + 0.2, math.nan, None, 1e-7, 5.0, n) for n, s in enumerate(symbols)]
    schema = "symbol string, trade_date date, open double, high double, low double, close double, adj_close double, volume long"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "quotes.parquet"))
    got = sorted(column_jobs.quotes_from_csv(spark, str(tmp_path)).collect(), key=lambda r: r["volume"])
    assert [r["symbol"] for r in got] == [s or None for s in symbols]
    assert all(r["open"] == 0.1 + 0.2 and r["high"] is None and r["close"] == 1e-7 for r in got)


def test_class_counts_read_only_their_columns(spark, sf001):
    plan = lifelog_views.class_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<record_id:bigint,uploaded_at:timestamp_ntz,label:int>" in plan
    assert "SortAggregate" not in plan
