"""Model jobs on the stored tables: exact parts against DuckDB or NumPy, learned parts by property."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import data_dir, duck_rows
from panelcast.plans import model_jobs as mj

CURRENT = """WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY uploaded_at DESC) AS rn
                 FROM lifelog) WHERE rn = 1)"""


def test_weight_band_report_matches_numpy_least_squares(spark, sf001):
    cols, rows = duck_rows(CURRENT + """
        SELECT collect_datetime, TRY_CAST(trim(step_count) AS BIGINT) AS steps, burn_calorie, eat_calorie,
               CASE WHEN height < 3 THEN height * 100 ELSE height END AS height, weight
        FROM cur WHERE regexp_matches(trim(step_count), '^[+-]?[0-9]+$')
          AND burn_calorie IS NOT NULL AND NOT isnan(burn_calorie) AND eat_calorie IS NOT NULL AND NOT isnan(eat_calorie)
          AND height IS NOT NULL AND NOT isnan(height) AND weight IS NOT NULL AND NOT isnan(weight)""", sf001)
    import datetime as dt
    cut = dt.datetime(2024, 7, 1)
    train = np.array([[1.0, r[1], r[2], r[3], r[4], r[5]] for r in rows if r[0] < cut])
    test = np.array([[1.0, r[1], r[2], r[3], r[4], r[5]] for r in rows if r[0] >= cut])
    w = np.linalg.lstsq(train[:, :5], train[:, 5], rcond=None)[0]
    pred = test[:, :5] @ w

    def band(v):
        for name, lo, hi in (("A", 10.5, 14.9), ("B", 14.9, 19.3), ("C", 19.3, 23.7), ("D", 23.7, 28.1)):
            if lo <= v < hi:
                return name
        return None
    sq = (test[:, 4] / 100) ** 2
    agree = sum(1 for p, t in zip(pred / sq, test[:, 5] / sq) if band(t) is not None and band(p) == band(t))
    got = mj.weight_band_report(spark, sf001).first()
    assert got["n_test"] == len(test)
    assert math.isclose(got["rmse_kg"], float(np.sqrt(np.mean((pred - test[:, 5]) ** 2))), rel_tol=1e-6)
    assert got["band_agree_count"] == agree
    assert math.isclose(got["band_agree_pct"], 100.0 * agree / len(test), rel_tol=1e-9)


def test_admission_classifier_beats_majority_share(spark, sf001):
    out = mj.admission_classifier(spark, sf001)
    _, want = duck_rows("SELECT count(*) FROM admissions WHERE gre IS NOT NULL AND gpa IS NOT NULL "
                        "AND NOT isnan(gpa) AND rank IS NOT NULL", sf001)
    r = out.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("admit")).cast("double")).alias("acc"),
                F.avg("admit").alias("share"), F.min("probability").alias("lo"), F.max("probability").alias("hi"),
                F.count_if((F.col("probability") >= 0.5) != (F.col("predicted") == 1)).alias("bad")).first()
    assert r["n"] == want[0][0]
    assert r["acc"] >= max(r["share"], 1 - r["share"])
    assert 0.0 <= r["lo"] and r["hi"] <= 1.0 and r["bad"] == 0
    assert out.select("applicant_id").distinct().count() == r["n"]


def test_flower_classifier_accuracy_and_rows(spark, sf001):
    out = mj.flower_classifier(spark, sf001).collect()
    _, want = duck_rows("""
        WITH f AS (SELECT flower_id, CASE lower(trim(species)) WHEN '0' THEN 'setosa' WHEN '1' THEN 'versicolor'
                   WHEN '2' THEN 'virginica' ELSE lower(trim(species)) END AS s, petal_width FROM flowers)
        SELECT flower_id, s FROM f WHERE s IN ('setosa', 'versicolor', 'virginica') AND petal_width IS NOT NULL
          AND NOT isnan(petal_width) AND CAST(('0x' || substr(md5('0:' || flower_id), 1, 8)) AS BIGINT) % 5 = 0""", sf001)
    assert sorted((r["flower_id"], r["species"]) for r in out) == sorted(want)
    assert np.mean([r["species"] == r["predicted"] for r in out]) >= 0.8


def test_digit_classifier_held_out(spark, sf001):
    r = mj.digit_classifier(spark, sf001).first()
    _, want = duck_rows("""SELECT count_if(CAST(('0x' || substr(md5('0:' || image_id), 1, 8)) AS BIGINT) % 7 <> 0),
        count_if(CAST(('0x' || substr(md5('0:' || image_id), 1, 8)) AS BIGINT) % 7 = 0)
        FROM digits WHERE pixels IS NOT NULL AND len(pixels) = 784""", sf001)
    assert (r["n_train"], r["n_test"]) == tuple(want[0])
    assert r["test_accuracy"] > 0.5 and r["test_loss"] > 0


def test_housing_regressor_beats_test_variance(spark, sf001):
    r = mj.housing_regressor(spark, sf001).first()
    _, want = duck_rows("""SELECT count(*), var_pop(medv) FROM housing WHERE rm IS NOT NULL AND NOT isnan(rm)
        AND lstat IS NOT NULL AND NOT isnan(lstat)
        AND CAST(('0x' || substr(md5('0:' || tract_id), 1, 8)) AS BIGINT) % 5 = 0""", sf001)
    assert r["n_test"] == want[0][0]
    assert r["test_mse"] < want[0][1]


def test_bmi_forecast_targets_and_units(spark, sf001):
    out = mj.bmi_forecast(spark, sf001)
    _, want = duck_rows(CURRENT + """,
        c AS (SELECT * FROM cur WHERE height IS NOT NULL AND NOT isnan(height) AND weight IS NOT NULL AND NOT isnan(weight)
              AND burn_calorie IS NOT NULL AND NOT isnan(burn_calorie) AND eat_calorie IS NOT NULL
              AND NOT isnan(eat_calorie) AND sleep IS NOT NULL AND NOT isnan(sleep) AND bmi IS NOT NULL AND NOT isnan(bmi)),
        s AS (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY collect_datetime, record_id) - 1 AS i,
                     count(*) OVER (PARTITION BY person_id) AS n FROM c)
        SELECT record_id, bmi FROM s WHERE i >= floor(n * CAST(0.7 AS DOUBLE)) AND i >= 7""", sf001)
    got = {r["record_id"]: (r["actual"], r["predicted"]) for r in out.collect()}
    assert sorted(got) == sorted(r[0] for r in want)
    assert all(math.isclose(got[rid][0], bmi) for rid, bmi in want)
    assert all(math.isfinite(p) for _, p in got.values())


def test_quote_volume_regression_sides(spark, sf001):
    out = mj.quote_volume_regression(spark, sf001)
    _, want = duck_rows("""WITH q AS (SELECT DISTINCT * FROM quotes WHERE open IS NOT NULL AND high IS NOT NULL
        AND low IS NOT NULL AND close IS NOT NULL AND adj_close IS NOT NULL),
        s AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS i,
                     count(*) OVER (PARTITION BY symbol) AS n FROM q)
        SELECT symbol, trade_date, CASE WHEN i < floor(n * CAST(0.9 AS DOUBLE)) THEN 'train' ELSE 'test' END, volume
        FROM s""", sf001)
    rows = out.collect()
    assert sorted((r["symbol"], r["trade_date"], r["side"], r["actual"]) for r in rows) == sorted(want)
    assert all(math.isfinite(r["predicted"]) for r in rows)


@pytest.mark.parametrize("job", ["fit_lstm_dense", "fit_mlp_binary", "fit_rnn"])
def test_fit_logs_fall(spark, sf001, job):
    rows = getattr(mj, job)(spark, sf001).orderBy("epoch").collect()
    assert [r["epoch"] for r in rows] == list(range(len(rows)))
    assert len({r["n_samples"] for r in rows}) == 1
    assert rows[-1]["loss"] < rows[0]["loss"]


@pytest.mark.parametrize("job", ["fit_mlp_regressor", "fit_mlp_classifier", "fit_lstm_all_steps", "fit_lstm_last_step",
                                 "fit_bilstm", "fit_lstm_classifier", "fit_stacked_lstm", "fit_cnn"])
def test_small_fits_learn_and_store_their_weights(spark, tmp_path, job):
    log = getattr(mj, job)(spark, data_dir("sf0.001"), out_dir=str(tmp_path / job), epochs=5)
    rows = log.orderBy("epoch").collect()
    assert [r["epoch"] for r in rows] == list(range(5))
    assert rows[-1]["loss"] < rows[0]["loss"]
    assert spark.read.parquet(str(tmp_path / job / "weights")).count() > 0


def test_cross_validation_report_is_one_row_of_fractions(spark):
    out = mj.bmi_class_cross_validation(spark, data_dir("sf0.001"))
    rows = out.collect()
    assert len(rows) == 1
    assert out.columns == [f"acc_fold_{j}" for j in range(10)] + ["mean_accuracy", "mean_f1", "mean_precision",
                                                                   "mean_recall"]
    assert all(v is None or 0.0 <= v <= 1.0 for v in rows[0])
