"""Neural model jobs: sample preparation, data-parallel fits, scoring and reports.

Each ``fit_*`` job prepares its samples with DataFrame operators (cleaning,
scaling, windows, rebalancing), trains one network with ``fit_distributed``,
stores the fitted weights table and the loss log under a fresh run folder and
returns the stored loss log: one row per epoch with the samples used and the
mean loss over them.

The end-to-end jobs add splitting, scoring in original units and evaluation.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import all_present, as_timestamp, bmi_band, nan_to_null, normalise_species, \
    SPECIES_BY_CODE
from panelcast.models import zoo
from panelcast.models.network import Network, Optimizer
from panelcast.models.store import WEIGHTS_SCHEMA
from panelcast.models.training import FitResult, FitSpec, fit_distributed, fit_local, predict
from panelcast.operators import metrics, scaling, splits
from panelcast.operators.linear import fit_least_squares, linear_prediction
from panelcast.operators.resampling import smote
from panelcast.operators.series import sequence_index, sliding_windows
from panelcast.plans.lifelog_views import PERSON, SCALED_MEASURES, complete_measures, \
    load_current_lifelog, person_series
from panelcast.plans.linear_jobs import complete_housing
from panelcast.plans.quote_jobs import PRICES, SYMBOL, priced_quotes
from panelcast.plans.tabular_jobs import FLOWER_MEASURES, IMAGE_SIZE, sized_images
from panelcast.session import materialize, run_dir
from panelcast.sources.lifelog import clean_lifelog_values
from panelcast.sources.tables import HOUSING_FEATURES, LIFELOG_MEASURES, read_table

ADMISSION_FEATURES = ["gre", "gpa", "rank"]
WINDOW_FEATURES = ["open", "high", "low", "volume"]  # per-day inputs of the next-close windows
DIGIT_TEST_EVERY = 7
FLOWER_TEST_EVERY = 5
FOLDS = 10
SINGLE = np.float32  # the precision in which networks are usually trained


def _store_fit(spark: SparkSession, result: FitResult, job: str, out_dir: str | None,
               with_group: bool = False) -> tuple[str, DataFrame]:
    """Write the weights table and the loss log of a fit; return the folder and the stored log."""
    base = out_dir or run_dir(spark, job)
    result.weights_frame(spark).write.mode("errorifexists").parquet(f"{base}/weights")
    result.log_frame(spark, with_group).coalesce(1).write.mode("errorifexists").parquet(f"{base}/loss_log")
    return base, spark.read.parquet(f"{base}/loss_log")


def _fit_job(spark: SparkSession, samples: DataFrame, spec: FitSpec, job: str, out_dir: str | None) -> DataFrame:
    result = fit_distributed(samples, spec)
    return _store_fit(spark, result, job, out_dir)[1]


# ---------------------------------------------------------------- samples

def admission_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants with gre, gpa and rank present, features z-scored over those rows."""
    a = read_table(spark, data_dir, "admissions").withColumn("gpa", nan_to_null("gpa"))
    a = a.filter(all_present(ADMISSION_FEATURES))
    z = scaling.apply_standard(a, scaling.fit_standard(a, ADMISSION_FEATURES), ADMISSION_FEATURES)
    return z.select("applicant_id", "admit", F.array(*ADMISSION_FEATURES).cast("array<double>").alias("x"),
                    F.col("admit").cast("double").alias("y"))


def housing_samples(spark: SparkSession, data_dir: str, fit_side: str | None = None) -> DataFrame:
    """Complete tracts with their side; features z-scored with statistics of ``fit_side``
    rows (all rows when None)."""
    h = complete_housing(spark, data_dir)
    basis = h if fit_side is None else h.filter(F.col("side") == fit_side)
    z = scaling.apply_standard(h, scaling.fit_standard(basis, HOUSING_FEATURES), HOUSING_FEATURES)
    return z.select("tract_id", "side", F.array(*HOUSING_FEATURES).cast("array<double>").alias("x"),
                    F.col("medv").alias("y"))


def digit_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid images as pixel values in [0, 1], with label and a seeded-hash side."""
    d = sized_images(spark, data_dir)
    d = splits.hash_split(d, "image_id", DIGIT_TEST_EVERY)
    x = F.transform("pixels", lambda v: v.cast("double") / 255.0)
    return d.select("image_id", "side", x.alias("x"), F.col("label").alias("y"))


def close_windows(spark: SparkSession, data_dir: str, length: int = 5) -> DataFrame:
    """Per symbol, windows of ``length`` days of scaled open, high, low and volume with the
    next day's scaled close as target; scaling is min-max per symbol."""
    cols = ["open", "high", "low", "close", "volume"]
    q = priced_quotes(spark, data_dir).select("symbol", "trade_date", *cols)
    q = scaling.apply_minmax(q, scaling.fit_minmax(q, cols, SYMBOL), cols, SYMBOL)
    s = sequence_index(q, SYMBOL, ["trade_date"], index_col="i")
    w = sliding_windows(s, SYMBOL, "i", WINDOW_FEATURES, length)
    return w.select("symbol", "trade_date", "x", F.col("close").alias("y"))


def volume_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced day as a one-step sequence of its five z-scored prices with its
    min-max scaled volume as target, both scaled per symbol."""
    q = priced_quotes(spark, data_dir).select("symbol", "trade_date", *PRICES, "volume")
    q = scaling.apply_standard(q, scaling.fit_standard(q, PRICES, SYMBOL), PRICES, SYMBOL)
    q = scaling.apply_minmax(q, scaling.fit_minmax(q, ["volume"], SYMBOL), ["volume"], SYMBOL)
    return q.select("symbol", "trade_date", F.array(*PRICES).alias("x"), F.col("volume").alias("y"))


def lifelog_windows(spark: SparkSession, data_dir: str, length: int, features=LIFELOG_MEASURES,
                    scale: str = "minmax", required=LIFELOG_MEASURES) -> DataFrame:
    """Per person, windows of ``length`` complete current rows of ``features``, scaled over
    all kept rows; each window carries its target row's columns."""
    cur = complete_measures(load_current_lifelog(spark, data_dir), required)
    cols = list(dict.fromkeys([*features, "bmi", "weight"]))
    if scale == "minmax":
        cur = scaling.apply_minmax(cur, scaling.fit_minmax(cur, cols), cols)
    else:
        cur = scaling.apply_standard(cur, scaling.fit_standard(cur, cols), cols)
    return sliding_windows(person_series(cur), PERSON, "i", features, length)


# ---------------------------------------------------------------- fits with a loss log

def fit_mlp_binary(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 1000) -> DataFrame:
    """Tanh network with a sigmoid output predicting admission from gre, gpa and rank."""
    spec = FitSpec(zoo.tanh_binary(3), "bce_logits", Optimizer("adam", 1e-3), epochs=epochs, sync_every=100,
                   dtype=SINGLE)
    return _fit_job(spark, admission_samples(spark, data_dir), spec, "fit_mlp_binary", out_dir)


def fit_mlp_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      epochs: int = 1000) -> DataFrame:
    """Batch-normalised swish network predicting median home value from the thirteen features."""
    spec = FitSpec(zoo.batchnorm_swish_regressor(len(HOUSING_FEATURES)), "mse", Optimizer("adam", 1e-2),
                   epochs=epochs, sync_every=100, dtype=SINGLE)
    return _fit_job(spark, housing_samples(spark, data_dir), spec, "fit_mlp_regressor", out_dir)


def fit_mlp_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 5) -> DataFrame:
    """ReLU network with a softmax output classifying digit images; batches of 256."""
    spec = FitSpec(zoo.dense_classifier(IMAGE_SIZE, (128, 256), 10), "ce_logits", Optimizer("adam", 1e-3),
                   epochs=epochs, batch_size=256, sync_every=1, dtype=SINGLE)
    return _fit_job(spark, digit_samples(spark, data_dir), spec, "fit_mlp_classifier", out_dir)


def fit_cnn(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 5) -> DataFrame:
    """Small convolutional network classifying 28 x 28 digit images."""
    spec = FitSpec(zoo.small_cnn(), "ce_logits", Optimizer("adam", 1e-3), epochs=epochs, batch_size=32,
                   sync_every=1, dtype=SINGLE)
    return _fit_job(spark, digit_samples(spark, data_dir), spec, "fit_cnn", out_dir)


def fit_rnn(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 30) -> DataFrame:
    """Two-layer tanh recurrent network predicting the next scaled close from five-day windows."""
    net = zoo.recurrent_all_steps(5, len(WINDOW_FEATURES), hidden=8, depth=2, cell="rnn", sigmoid=True)
    spec = FitSpec(net, "mse", Optimizer("adam", 1e-3), epochs=epochs, batch_size=20, sync_every=5, dtype=SINGLE)
    return _fit_job(spark, close_windows(spark, data_dir), spec, "fit_rnn", out_dir)


def fit_lstm_all_steps(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       epochs: int = 30) -> DataFrame:
    """Two-layer LSTM reading all five steps to predict the next scaled close."""
    net = zoo.recurrent_all_steps(5, len(WINDOW_FEATURES), hidden=8, depth=2, cell="lstm")
    spec = FitSpec(net, "mse", Optimizer("adam", 1e-3), epochs=epochs, batch_size=20, sync_every=5, dtype=SINGLE)
    return _fit_job(spark, close_windows(spark, data_dir), spec, "fit_lstm_all_steps", out_dir)


def fit_lstm_last_step(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       epochs: int = 20) -> DataFrame:
    """LSTM read at its last step predicting the next row's scaled bmi from seven-row windows."""
    w = lifelog_windows(spark, data_dir, 7).select("x", F.col("bmi").alias("y"))
    spec = FitSpec(zoo.recurrent_last_step(7, len(LIFELOG_MEASURES), 10), "mse", Optimizer("adam", 1e-3),
                   epochs=epochs, batch_size=64, sync_every=5, dtype=SINGLE)
    return _fit_job(spark, w, spec, "fit_lstm_last_step", out_dir)


def fit_bilstm(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 20) -> DataFrame:
    """Two-way LSTM predicting the next row's scaled bmi from fifty-row windows."""
    w = lifelog_windows(spark, data_dir, 50).select("x", F.col("bmi").alias("y"))
    spec = FitSpec(zoo.recurrent_last_step(50, len(LIFELOG_MEASURES), 10, bidirectional=True), "mse",
                   Optimizer("adam", 1e-3), epochs=epochs, batch_size=32, sync_every=5, dtype=SINGLE)
    return _fit_job(spark, w, spec, "fit_bilstm", out_dir)


def fit_lstm_dense(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 300) -> DataFrame:
    """One-step LSTM with a dense head predicting same-day scaled volume from five prices."""
    spec = FitSpec(zoo.recurrent_dense_head(1, len(PRICES), 2, 1), "mse", Optimizer("adam", 1e-3),
                   epochs=epochs, sync_every=50, dtype=SINGLE)
    return _fit_job(spark, volume_samples(spark, data_dir), spec, "fit_lstm_dense", out_dir)


def class_windows(spark: SparkSession, data_dir: str, length: int = 6, required=LIFELOG_MEASURES) -> DataFrame:
    """Six-row windows of the five z-scored measures with the next row's class (label - 1)."""
    w = lifelog_windows(spark, data_dir, length, SCALED_MEASURES, "standard", required)
    return w.select("person_id", "record_id", "collect_datetime", "i", "n", "x", (F.col("label") - 1).alias("y"))


def fit_lstm_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        epochs: int = 20) -> DataFrame:
    """LSTM classifier of the next row's body-mass class on rebalanced six-row windows."""
    w = class_windows(spark, data_dir).select("record_id", "y", F.flatten("x").alias("x"))
    balanced = smote(w, "record_id", "y", "x", k=5, seed=0)
    spec = FitSpec(zoo.recurrent_dense_head(6, len(SCALED_MEASURES), 6, 3), "ce_logits", Optimizer("adam", 1e-3),
                   epochs=epochs, batch_size=16, sync_every=5, dtype=SINGLE)
    return _fit_job(spark, balanced.select("x", "y"), spec, "fit_lstm_classifier", out_dir)


def fit_stacked_lstm(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 20) -> DataFrame:
    """Two stacked LSTMs with dropout predicting scaled weight from height and calories,
    each row presented as three steps of one value."""
    cols = ["height", "burn_calorie", "eat_calorie", "weight"]
    cur = complete_measures(load_current_lifelog(spark, data_dir), LIFELOG_MEASURES)
    cur = scaling.apply_minmax(cur, scaling.fit_minmax(cur, cols), cols)
    samples = cur.select(F.array(*cols[:3]).alias("x"), F.col("weight").alias("y"))
    spec = FitSpec(zoo.stacked_dropout_lstm(3, 1), "mse", Optimizer("adam", 1e-3), epochs=epochs, batch_size=32,
                   sync_every=5, dtype=SINGLE)
    return _fit_job(spark, samples, spec, "fit_stacked_lstm", out_dir)


# ---------------------------------------------------------------- end-to-end jobs

def admission_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         epochs: int = 300) -> DataFrame:
    """Admit probability for every complete applicant from a tanh network fitted on all of them."""
    samples = admission_samples(spark, data_dir)
    spec = FitSpec(zoo.tanh_binary(3), "bce_logits", Optimizer("adam", 1e-2), epochs=epochs, sync_every=50,
                   dtype=SINGLE)
    result = fit_distributed(samples, spec)
    _store_fit(spark, result, "admission_classifier", out_dir)
    scored = predict(samples, spec.network, result.params)
    p = 1.0 / (1.0 + F.exp(-F.col("pred")[0]))
    return scored.select("applicant_id", "admit", p.alias("probability"),
                         F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("predicted"))


def housing_regressor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      epochs: int = 1000) -> DataFrame:
    """Train and held-out mean squared error of the batch-normalised regressor of medv."""
    samples = housing_samples(spark, data_dir, fit_side="train")
    spec = FitSpec(zoo.batchnorm_swish_regressor(len(HOUSING_FEATURES)), "mse", Optimizer("adam", 1e-2),
                   epochs=epochs, sync_every=100, dtype=SINGLE)
    result = fit_distributed(samples.filter(F.col("side") == "train"), spec)
    _store_fit(spark, result, "housing_regressor", out_dir)
    scored = predict(samples, spec.network, result.params).withColumn("p", F.col("pred")[0])
    err = F.pow(F.col("p") - F.col("y"), 2)
    return scored.agg(F.count_if(F.col("side") == "train").alias("n_train"),
                      F.count_if(F.col("side") == "test").alias("n_test"),
                      F.avg(F.when(F.col("side") == "train", err)).alias("train_mse"),
                      F.avg(F.when(F.col("side") == "test", err)).alias("test_mse"))


def digit_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     epochs: int = 15) -> DataFrame:
    """Held-out accuracy and cross-entropy of a ReLU digit classifier; invalid images are
    set aside as a side table in the run folder."""
    base = out_dir or run_dir(spark, "digit_classifier")
    d = read_table(spark, data_dir, "digits")
    invalid = d.filter(F.col("pixels").isNull() | (F.size("pixels") != IMAGE_SIZE))
    invalid.select("image_id", "label", F.size("pixels").alias("n_values")).write.parquet(f"{base}/invalid_images")
    samples = digit_samples(spark, data_dir)
    spec = FitSpec(zoo.dense_classifier(IMAGE_SIZE, (128, 256), 10), "ce_logits", Optimizer("adam", 1e-3),
                   epochs=epochs, batch_size=32, sync_every=5, dtype=SINGLE)
    result = fit_distributed(samples.filter(F.col("side") == "train"), spec)
    _store_fit(spark, result, "digit_classifier", base)
    test = predict(samples.filter(F.col("side") == "test"), spec.network, result.params, out_col="logits")
    hit = (F.array_position("logits", F.array_max("logits")) - 1 == F.col("y")).cast("double")
    loss = metrics.log_sum_exp("logits") - F.element_at("logits", F.col("y") + 1)
    n_train = samples.filter(F.col("side") == "train").agg(F.count(F.lit(1)).alias("n_train"))
    stats = test.agg(F.count(F.lit(1)).alias("n_test"), F.avg(hit).alias("test_accuracy"),
                     F.avg(loss).alias("test_loss"))
    return n_train.crossJoin(stats)


def flower_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      epochs: int = 60) -> DataFrame:
    """Species of held-out flowers from a swish network fitted on the other flowers."""
    f = read_table(spark, data_dir, "flowers")
    f = f.withColumns({c: nan_to_null(c) for c in FLOWER_MEASURES}).withColumn("species",
                                                                              normalise_species("species"))
    f = f.filter(F.col("species").isin(*SPECIES_BY_CODE) & all_present(FLOWER_MEASURES))
    f = splits.hash_split(f, "flower_id", FLOWER_TEST_EVERY)
    train = f.filter(F.col("side") == "train")
    z = scaling.apply_standard(f, scaling.fit_standard(train, FLOWER_MEASURES), FLOWER_MEASURES)
    names = F.array(*[F.lit(s) for s in SPECIES_BY_CODE])
    level = (F.array_position(names, F.col("species")) - 1).cast("int")
    samples = z.select("flower_id", "species", "side", F.array(*FLOWER_MEASURES).alias("x"), level.alias("y"))
    spec = FitSpec(zoo.dense_classifier(len(FLOWER_MEASURES), (8, 8, 8), 3, "swish"), "ce_logits",
                   Optimizer("adam", 1e-2), epochs=epochs, batch_size=32, sync_every=5, dtype=SINGLE)
    result = fit_distributed(samples.filter(F.col("side") == "train"), spec)
    _store_fit(spark, result, "flower_classifier", out_dir)
    test = predict(samples.filter(F.col("side") == "test"), spec.network, result.params, out_col="logits")
    best = F.array_position("logits", F.array_max("logits"))
    return test.select("flower_id", "species", F.element_at(names, best.cast("int")).alias("predicted"))


def bmi_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None, epochs: int = 20,
                 length: int = 7, fraction: float = 0.7) -> DataFrame:
    """Next-row bmi of every test target with seven earlier rows, from an LSTM read at its
    last step, in original units. Scaling uses statistics of all people's training rows."""
    cur = complete_measures(load_current_lifelog(spark, data_dir), LIFELOG_MEASURES)
    # Read by the scaler, the fit and the forecast.
    s = materialize(splits.split_fraction(person_series(cur), "i", "n", fraction))
    stats = scaling.fit_minmax(s.filter(F.col("side") == "train"), LIFELOG_MEASURES)
    scaled = scaling.attach_stats(s.withColumn("actual", F.col("bmi")), stats)
    scaled = scaled.withColumns({c: scaling.minmax_expr(c) for c in LIFELOG_MEASURES})
    w = sliding_windows(scaled, PERSON, "i", LIFELOG_MEASURES, length)
    spec = FitSpec(zoo.recurrent_last_step(length, len(LIFELOG_MEASURES), 10), "mse", Optimizer("adam", 1e-3),
                   epochs=epochs, batch_size=64, sync_every=5, dtype=SINGLE)
    result = fit_distributed(w.filter(F.col("side") == "train").select("x", F.col("bmi").alias("y")), spec)
    _store_fit(spark, result, "bmi_forecast", out_dir)
    test = predict(w.filter(F.col("side") == "test"), spec.network, result.params)
    back = scaling.inverse_minmax_expr(F.col("pred")[0], "bmi")
    return test.select("person_id", "record_id", as_timestamp("collect_datetime").alias("collect_datetime"), "actual",
                       back.alias("predicted"))


def weight_band_report(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """Weight predicted by least squares on steps, calories and height; error in kg and
    agreement of the body-mass bands derived from predicted and true weight on later rows."""
    features = ["step_count", "burn_calorie", "eat_calorie", "height"]
    cur = clean_lifelog_values(load_current_lifelog(spark, data_dir))
    cur = cur.filter(all_present(features + ["weight"])).withColumn("step_count", F.col("step_count").cast("double"))
    # Compared as wall-clock time, whatever the time zone of the session or of its driver.
    later = F.col("collect_datetime") >= F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")
    train, test = cur.filter(~later), cur.filter(later)
    weights, bias, _ = fit_least_squares(train, features, "weight")
    scored = test.withColumn("pred_kg", linear_prediction(features, weights, bias))
    sq_m = F.pow(F.col("height") / 100.0, 2)
    scored = scored.withColumns({"band_pred": bmi_band(F.col("pred_kg") / sq_m),
                                 "band_true": bmi_band(F.col("weight") / sq_m)})
    agree = F.count_if(F.col("band_true").isNotNull() & (F.col("band_pred") == F.col("band_true")))
    n = F.count(F.lit(1))
    return scored.agg(n.alias("n_test"), F.sqrt(F.avg(F.pow(F.col("pred_kg") - F.col("weight"), 2))).alias("rmse_kg"),
                      agree.alias("band_agree_count"), (100.0 * agree / n).alias("band_agree_pct"))


_WEIGHT_ROWS = T.StructType([T.StructField("symbol", T.StringType())] + WEIGHTS_SCHEMA.fields)


def _symbol_fitter(spec: FitSpec):
    """Per symbol: fit the volume model on the symbol's training days (one bounded group,
    at most one row per trading day) and emit its weights rows."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        train = pdf[pdf["side"] == "train"]
        x = np.stack(train["x"].to_numpy()) if len(train) else np.zeros((0, len(PRICES)))
        params, _ = fit_local(spec, x.astype(np.float64), train["y"].to_numpy(dtype=np.float64))
        sym = pdf["symbol"].iloc[0]
        return pd.DataFrame({"symbol": [sym] * len(params), "name": list(params),
                             "shape": [list(v.shape) for v in params.values()],
                             "values": [np.ravel(v).tolist() for v in params.values()]})
    return fit


def _symbol_scorer(network: Network):
    def score(rows: pd.DataFrame, weights: pd.DataFrame) -> pd.DataFrame:
        params = {r["name"]: np.asarray(r["values"], dtype=np.float64).reshape(tuple(r["shape"]))
                  for _, r in weights.iterrows()}
        x = np.stack(rows["x"].to_numpy()).astype(np.float64)
        unit = network.predict(params, x).reshape(-1)
        predicted = unit * (rows["volume_max"] - rows["volume_min"]) + rows["volume_min"]
        return pd.DataFrame({"symbol": rows["symbol"], "trade_date": rows["trade_date"], "side": rows["side"],
                             "actual": rows["volume"], "predicted": predicted.astype(float)})
    return score


def quote_volume_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            epochs: int = 300, fraction: float = 0.9) -> DataFrame:
    """Per symbol, a one-step LSTM with a dense head learns same-day volume from the day's
    five prices on its first 90% of days and scores every day in volume units.

    Scalers (z-score for prices, min-max for volume) are fitted per symbol on training
    days and stored beside the per-symbol weights. A symbol's days form a group bounded by
    the trading calendar, so each model trains inside one task.
    """
    base = out_dir or run_dir(spark, "quote_volume_regression")
    q = priced_quotes(spark, data_dir).select("symbol", "trade_date", *PRICES, "volume")
    s = materialize(splits.split_fraction(sequence_index(q, SYMBOL, ["trade_date"], index_col="i", length_col="n"),
                                          "i", "n", fraction))
    # A symbol with a single day has no training days; its scalers come from that day.
    train = s.filter((F.col("side") == "train") | (F.col("n") == 1))
    stats = scaling.fit_standard(train, PRICES, SYMBOL).join(scaling.fit_minmax(train, ["volume"], SYMBOL), SYMBOL)
    stats.write.mode("errorifexists").parquet(f"{base}/scalers")
    stats = spark.read.parquet(f"{base}/scalers")
    joined = scaling.attach_stats(s, stats, SYMBOL)
    samples = joined.select("symbol", "trade_date", "side", "volume", "volume_min", "volume_max",
                            F.array(*[scaling.standard_expr(c) for c in PRICES]).alias("x"),
                            scaling.minmax_expr("volume").alias("y"))
    spec = FitSpec(zoo.recurrent_dense_head(1, len(PRICES), 2, 1), "mse", Optimizer("adam", 1e-2), epochs=epochs)
    weights = samples.groupBy("symbol").applyInPandas(_symbol_fitter(spec), _WEIGHT_ROWS)
    weights.write.mode("errorifexists").parquet(f"{base}/weights")
    weights = spark.read.parquet(f"{base}/weights")
    out_schema = "symbol string, trade_date date, side string, actual bigint, predicted double"
    return (samples.groupBy("symbol").cogroup(weights.groupBy("symbol"))
                   .applyInPandas(_symbol_scorer(spec.network), out_schema))


def _fold_training_windows(windows: DataFrame, k: int) -> DataFrame:
    """Each window once per fold it trains in (every fold but its own test fold)."""
    folds = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda j: F.col("test_fold").isNull() | (j != F.col("test_fold")))
    return windows.withColumn("fold", F.explode(folds))


def bmi_class_cross_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               k: int = FOLDS, epochs: int = 3) -> DataFrame:
    """Ten-fold per-person cross-validation of the next row's class from six-row windows.

    Per person, fold j tests windows j*m .. (j+1)*m - 1 (m = floor(windows / 10)) and
    trains on every other window. Each fold's training windows are rebalanced by SMOTE
    within the fold, a new LSTM classifier is trained per fold (all folds in the same
    data-parallel rounds, one model per fold), and the test windows are scored by
    their fold's model. Writes the per-fold metrics and the one-row report.
    """
    base = out_dir or run_dir(spark, "bmi_class_cross_validation")
    w = class_windows(spark, data_dir, required=SCALED_MEASURES)
    # A series of n rows has n - 6 windows, the first of which ends before position 6.
    w = w.withColumns({"wi": F.col("i") - 6, "wn": F.col("n") - 6})
    w = materialize(w.withColumn("test_fold", splits.test_fold("wi", "wn", k)).select(
        "record_id", "x", "y", "test_fold"))
    train = _fold_training_windows(w, k).select(
        (F.col("record_id") * 64 + F.col("fold")).alias("sid"), (F.col("fold") * 100 + F.col("y")).alias("fy"),
        F.flatten("x").alias("x"))
    # Every fold rebalances its own training windows.
    balanced = smote(train, "sid", "fy", "x", k=5, seed=0).select(
        (F.col("fy") / 100).cast("int").alias("fold"), (F.col("fy") % 100).alias("y"), "x")
    spec = FitSpec(zoo.recurrent_dense_head(6, len(SCALED_MEASURES), 6, 3), "ce_logits", Optimizer("adam", 1e-2),
                   epochs=epochs, batch_size=512, sync_every=1, dtype=SINGLE)
    result = fit_distributed(balanced, spec, group_col="fold")
    _store_fit(spark, result, "bmi_class_cross_validation", base, with_group=True)
    test = predict(w.filter(F.col("test_fold").isNotNull()), spec.network, result.params, out_col="logits",
                   group_col="test_fold")
    test = test.withColumn("pred", F.array_position("logits", F.array_max("logits")) - 1)
    conf = metrics.confusion_counts(test.withColumnRenamed("test_fold", "fold"), "y", "pred", by=["fold"])
    per_fold = metrics.weighted_prf(conf, by=["fold"])
    per_fold.write.mode("errorifexists").parquet(f"{base}/fold_metrics")
    per_fold = spark.read.parquet(f"{base}/fold_metrics")
    accs = [F.max(F.when(F.col("fold") == j, F.col("accuracy"))).alias(f"acc_fold_{j}") for j in range(k)]
    means = [F.avg(m).alias(f"mean_{m}") for m in ("accuracy", "f1", "precision", "recall")]
    per_fold.agg(*accs, *means).write.mode("errorifexists").parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/report")
