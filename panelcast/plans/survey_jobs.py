"""Jobs over the periodic body-measure survey: parsing, ordering, indices and bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.arrays import round_half_even
from panelcast.functions.columns import (bmi_band, body_mass_index, nan_to_null, parse_double,
                                         parse_whole_number)
from panelcast.operators import metrics
from panelcast.operators.series import sequence_index
from panelcast.session import run_dir
from panelcast.sources.tables import read_table

MISSING_MARK = "-"


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey text measures parsed as doubles (unreadable text gives NULL), NaN as NULL."""
    s = read_table(spark, data_dir, "body_survey")
    return s.select("survey_id", *[nan_to_null(c).alias(c) for c in ("height", "weight", "bmi")],
                    parse_double("waist").alias("waist"), parse_double("step_count").alias("step_count"))


_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
COERCE_NUMERIC_SQL = f"""SELECT survey_id,
  CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
  CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
  CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
  CASE WHEN regexp_matches(trim(waist), {_NUM}) THEN CAST(trim(waist) AS DOUBLE) END AS waist,
  CASE WHEN regexp_matches(trim(step_count), {_NUM}) THEN CAST(trim(step_count) AS DOUBLE) END AS step_count
FROM body_survey"""


def body_survey_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned survey table: rows marked '-' in waist or step_count are dropped,
    waist becomes a double, step_count a whole number, NaN becomes NULL.

    Returns the table as read back from storage.
    """
    s = read_table(spark, data_dir, "body_survey")
    marked = (F.trim("waist") == MISSING_MARK) | (F.trim("step_count") == MISSING_MARK)
    kept = s.filter(~F.coalesce(marked, F.lit(False)))
    clean = kept.select("survey_id", "person_id", "surveyed_on",
                        *[nan_to_null(c).alias(c) for c in ("height", "weight", "bmi")],
                        parse_double("waist").alias("waist"),
                        parse_whole_number("step_count").alias("step_count"))
    target = f"{out_dir or run_dir(spark, 'body_survey_ingest')}/body_survey"
    clean.write.mode("errorifexists").parquet(target)
    return spark.read.schema(clean.schema).parquet(target)


BODY_SURVEY_INGEST_SQL = f"""SELECT survey_id, person_id, surveyed_on,
  CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
  CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
  CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
  CASE WHEN regexp_matches(trim(waist), {_NUM}) THEN CAST(trim(waist) AS DOUBLE) END AS waist,
  CASE WHEN regexp_matches(trim(step_count), '^[+-]?[0-9]+$') THEN CAST(trim(step_count) AS BIGINT) END
    AS step_count
FROM body_survey WHERE coalesce(trim(waist) = '-' OR trim(step_count) = '-', false) = false"""


def reverse_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's surveys numbered oldest first, whatever the stored order."""
    s = read_table(spark, data_dir, "body_survey").select("survey_id", "person_id", "surveyed_on")
    return sequence_index(s, ["person_id"], ["surveyed_on", "survey_id"], index_col="i").select(
        "survey_id", "person_id", "surveyed_on", "i")


REVERSE_SERIES_SQL = """SELECT survey_id, person_id, surveyed_on,
  row_number() OVER (PARTITION BY person_id ORDER BY surveyed_on, survey_id) - 1 AS i FROM body_survey"""


def round_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regression-style output p = bmi / 10 rounded to a class, halves to even."""
    s = read_table(spark, data_dir, "body_survey")
    p = nan_to_null("bmi") / 10.0
    return s.select("survey_id", p.alias("p")).filter(F.col("p").isNotNull()).select(
        "survey_id", "p", round_half_even("p").alias("label"))


ROUND_LABEL_SQL = """SELECT survey_id, bmi / 10 AS p, CAST(round_even(bmi / 10, 0) AS BIGINT) AS label
FROM body_survey WHERE bmi IS NOT NULL AND NOT isnan(bmi)"""


def survey_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded and computed body-mass index of every survey."""
    s = read_table(spark, data_dir, "body_survey")
    return s.select("survey_id", nan_to_null("bmi").alias("bmi_recorded"),
                    body_mass_index("weight", "height").alias("bmi_computed"))


_COMPUTED_BMI = ("CASE WHEN isnan(height) OR isnan(weight) OR height = 0 THEN NULL "
                 "ELSE weight / pow(height / 100, 2) END")
SURVEY_BMI_SQL = f"""SELECT survey_id, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi_recorded,
  {_COMPUTED_BMI} AS bmi_computed FROM body_survey"""


def assign_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each survey's stored body-mass index and its half-open band A to D."""
    s = read_table(spark, data_dir, "body_survey")
    return s.select("survey_id", nan_to_null("bmi").alias("bmi"), bmi_band("bmi").alias("band"))


def _band_sql(x: str) -> str:
    return (f"CASE WHEN {x} >= 10.5 AND {x} < 14.9 THEN 'A' WHEN {x} >= 14.9 AND {x} < 19.3 THEN 'B' "
            f"WHEN {x} >= 19.3 AND {x} < 23.7 THEN 'C' WHEN {x} >= 23.7 AND {x} < 28.1 THEN 'D' END")


ASSIGN_BAND_SQL = f"""SELECT survey_id, b AS bmi, {_band_sql('b')} AS band FROM (
  SELECT survey_id, CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS b FROM body_survey) t"""


def bmi_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of recorded and computed body-mass index over complete surveys."""
    pairs = survey_bmi(spark, data_dir)
    return metrics.pearson(pairs, "bmi_recorded", "bmi_computed")


BMI_PEARSON_SQL = f"""WITH p AS (SELECT bmi AS a, {_COMPUTED_BMI} AS b FROM body_survey
  WHERE bmi IS NOT NULL AND NOT isnan(bmi) AND weight IS NOT NULL AND height IS NOT NULL)
SELECT count(*) AS n, CASE WHEN count(*) >= 2 AND var_pop(a) > 0 AND var_pop(b) > 0 THEN corr(a, b) END AS r
FROM p WHERE b IS NOT NULL"""


def band_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys whose recorded and computed indices fall in the same band: count and percent."""
    s = survey_bmi(spark, data_dir).select(bmi_band("bmi_recorded").alias("a"),
                                           bmi_band("bmi_computed").alias("b"))
    return metrics.band_agreement(s, "a", "b")


BAND_AGREEMENT_SQL = f"""WITH s AS (SELECT {_band_sql('r')} AS a, {_band_sql('c')} AS b FROM (
  SELECT CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS r, {_COMPUTED_BMI} AS c FROM body_survey) t)
SELECT count(*) AS n, count(*) FILTER (WHERE a IS NOT NULL AND a = b) AS agree,
       100.0 * count(*) FILTER (WHERE a IS NOT NULL AND a = b) / count(*) AS pct FROM s"""
