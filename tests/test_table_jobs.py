"""Quote, survey and small-table jobs against SQL statements of the same results."""

import datetime as dt

import pytest
from frames import assert_matches_sql

from panelcast.plans import column_jobs as cj
from panelcast.plans import quote_jobs as qj
from panelcast.plans import survey_jobs as sj
from panelcast.plans import tabular_jobs as tj
from panelcast.sources.tables import SCHEMAS

CASES = [
    ("head_rows", qj.head_rows, qj.HEAD_ROWS_SQL),
    ("tail_rows", qj.tail_rows, qj.TAIL_ROWS_SQL),
    ("scan_quotes_range", qj.scan_quotes_range, qj.SCAN_QUOTES_RANGE_SQL),
    ("quotes_ingest", qj.quotes_ingest, qj.QUOTES_INGEST_SQL),
    ("split_at", qj.split_at, qj.SPLIT_AT_SQL),
    ("standard_scale", qj.standard_scale, qj.STANDARD_SCALE_SQL),
    ("coerce_numeric", sj.coerce_numeric, sj.COERCE_NUMERIC_SQL),
    ("body_survey_ingest", sj.body_survey_ingest, sj.BODY_SURVEY_INGEST_SQL),
    ("reverse_series", sj.reverse_series, sj.REVERSE_SERIES_SQL),
    ("round_label", sj.round_label, sj.ROUND_LABEL_SQL),
    ("body_mass_index", sj.survey_bmi, sj.SURVEY_BMI_SQL),
    ("assign_band", sj.assign_band, sj.ASSIGN_BAND_SQL),
    ("pearson", sj.bmi_pearson, sj.BMI_PEARSON_SQL),
    ("band_agreement", sj.band_agreement, sj.BAND_AGREEMENT_SQL),
    ("impute_mean", tj.impute_flower_means, tj.IMPUTE_FLOWER_MEANS_SQL),
    ("index_categories", tj.species_levels, tj.SPECIES_LEVELS_SQL),
    ("one_hot_columns", tj.species_one_hot, tj.SPECIES_ONE_HOT_SQL),
    ("argmax_label", tj.flower_argmax, tj.FLOWER_ARGMAX_SQL),
    ("class_probabilities", tj.flower_probabilities, tj.FLOWER_PROBABILITIES_SQL),
    ("cross_entropy", tj.flower_cross_entropy, tj.FLOWER_CROSS_ENTROPY_SQL),
    ("as_sequence", tj.admission_sequences, tj.ADMISSION_SEQUENCES_SQL),
    ("binary_log_loss", tj.admission_log_loss, tj.ADMISSION_LOG_LOSS_SQL),
    ("column_profile", tj.housing_profile, tj.HOUSING_PROFILE_SQL),
    ("assemble_features", tj.housing_features, tj.HOUSING_FEATURES_SQL),
    ("fit_linear", tj.fit_room_line, tj.FIT_ROOM_LINE_SQL),
    ("validate_images", tj.validate_images, tj.VALIDATE_IMAGES_SQL),
    ("reshape_sample", tj.reshape_images, tj.RESHAPE_IMAGES_SQL),
    ("rescale_pixels", tj.rescale_pixels, tj.RESCALE_PIXELS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001, rel=1e-7)


def test_quotes_ingest_keeps_odd_symbols_and_sets_bad_prices_aside(spark, tmp_path):
    # Made-up quotes: an empty and a missing symbol, a price that is no number, a missing one and a halted day.
    day = dt.date(2020, 1, 2)
    good = (1.0, 2.0, 0.5, 1.5, 1.5)
    rows = [("", day, *good, 5), (None, day, *good, 6), ("A", day, float("nan"), *good[1:], 7), ("B", day, None, *good[1:], 8),
            ("C", day, *good[:3], None, 1.5, 9), ("D", day, *good, 0), ("E", day, 1.0, 0.5, 2.0, 1.5, 1.5, 3), ("F", day, *good, 4)]
    spark.createDataFrame(rows, SCHEMAS["quotes"]).write.parquet(str(tmp_path / "quotes.parquet"))
    got = qj.quotes_ingest(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted((r["symbol"] is None, r["symbol"], r["volume"]) for r in got.collect()) == [
        (False, "", 5), (False, "F", 4), (True, None, 6)]
    aside = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert {(r["symbol"], r["reason"]) for r in aside} == {("A", "bad_price"), ("B", "bad_price"), ("E", "low_above_high")}


def test_features_are_chosen_by_place(spark, tmp_path):
    # A made-up log whose height and weight are stored in the other order.
    names = SCHEMAS["lifelog"].fieldNames()
    names[4], names[5] = names[5], names[4]
    log = spark.createDataFrame([(1, 2, None, None, 170.0, 60.0, "5", 1.0, 2.0, 3.0, 4.0, 1, "x")], SCHEMAS["lifelog"])
    log.select(*names).write.parquet(str(tmp_path / "lifelog.parquet"))
    assert tuple(cj.lifelog_features(spark, str(tmp_path)).first()) == (1, 60.0, 170.0, "5", 1.0, 2.0, 3.0, 1)
