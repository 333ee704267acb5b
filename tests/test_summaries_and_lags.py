"""Two-week summaries, the search for a window length, and least squares by QR, against plain computations."""

import math

import numpy as np
import pytest
from frames import assert_matches_sql, duck_rows, spark_rows
from pyspark.sql import functions as F
from panelcast.plans import lag_jobs, summary_jobs
from panelcast.sources.lifelog import current_lifelog
from panelcast.sources.tables import read_table


def test_two_week_summary_matches_sql(spark, sf001):
    assert_matches_sql(summary_jobs.two_week_summary(spark, sf001), summary_jobs.TWO_WEEK_SUMMARY_SQL, sf001)


def test_late_and_corrected_records_give_the_same_table_as_a_rebuild(spark, sf001):
    log = read_table(spark, sf001, "lifelog").filter("person_id % 5 < 2").cache()
    # The early records of some people, and all corrections, arrive late.
    first = log.groupBy("record_id").agg(F.min("uploaded_at").alias("uploaded_at"))
    early = (F.col("person_id") % 10 == 0) & (F.col("collect_datetime") < F.lit("2023-06-01").cast("timestamp_ntz"))
    known = log.join(first, ["record_id", "uploaded_at"], "left_semi").filter(~early)
    # A made-up correction moves a record to another day.
    moved = known.limit(1).withColumns({"collect_datetime": F.col("collect_datetime") - F.expr("INTERVAL 400 DAYS"),
                                        "uploaded_at": F.col("uploaded_at") + F.expr("INTERVAL 900 DAYS")})
    moved = spark.createDataFrame(moved.select(*log.columns).collect(), log.schema)
    uploads = log.exceptAll(known.select(*log.columns)).unionByName(moved)
    everything = known.unionByName(uploads).cache()
    days = summary_jobs.refresh_days(summary_jobs.daily_parts(current_lifelog(known)), uploads, everything)
    fresh = summary_jobs.summarise_periods(days)
    again = summary_jobs.summarise_periods(summary_jobs.daily_parts(current_lifelog(everything)))
    (_, got), (_, want) = spark_rows(fresh), spark_rows(again)
    rounded = lambda rows: sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)
    key = lambda rows: sorted(((r[0], r[1]), *(("-" if v is None else v) for v in r[2:])) for r in rounded(rows))
    assert key(got) == key(want) and len(got) > 100


@pytest.fixture(scope="module")
def bmi_series(sf001):
    _, rows = duck_rows("""SELECT person_id, list(bmi ORDER BY collect_datetime, record_id) FROM (
        SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY uploaded_at DESC) AS rn FROM lifelog)
        WHERE rn = 1 AND bmi IS NOT NULL AND NOT isnan(bmi) GROUP BY person_id""", sf001)
    return [np.array(values) for _, values in rows]


def test_window_length_search_equals_separate_fits(spark, sf001, bmi_series):
    got = {r["window_length"]: r for r in lag_jobs.window_length_search(spark, sf001).collect()}
    errors = {}
    for length in lag_jobs.WINDOW_LENGTHS:
        sides = {True: ([], []), False: ([], [])}
        for values in bmi_series:
            for i in range(60, len(values)):
                x, y = sides[i < math.floor(0.7 * len(values))]
                x.append([1.0, *values[i - length:i]])
                y.append(values[i])
        weights = np.linalg.lstsq(np.array(sides[True][0]), np.array(sides[True][1]), rcond=None)[0]
        errors[length] = float(np.sqrt(np.mean((np.array(sides[False][0]) @ weights - sides[False][1]) ** 2)))
        assert (got[length]["n_train"], got[length]["n_test"]) == (len(sides[True][1]), len(sides[False][1]))
        assert got[length]["test_rmse"] == pytest.approx(errors[length], rel=1e-9)
    assert [n for n, r in got.items() if r["best"]] == [min(errors, key=lambda n: (errors[n], n))]
