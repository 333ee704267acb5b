"""Jobs that choose, cast and join columns, and that read tables from text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import nan_to_null, parse_double
from panelcast.operators import cleaning
from panelcast.plans.survey_jobs import MISSING_MARK
from panelcast.session import run_dir
from panelcast.sources.tables import DOUBLE_COLUMNS, SCHEMAS, read_table, table_path


def lifelog_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record id, six features and the class of every stored log row, chosen by position.

    Positions are those of the stored files, so the table is read with its own schema.
    """
    return cleaning.select_positions(spark.read.parquet(table_path(data_dir, "lifelog")), [0, slice(4, 10), -2])


LIFELOG_FEATURES_SQL = """SELECT record_id, height, weight, step_count, burn_calorie, eat_calorie, sleep, label
FROM lifelog"""


def unmarked_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys none of whose text measures is the missing marker, all columns unchanged."""
    return cleaning.drop_sentinels(read_table(spark, data_dir, "body_survey"), ["waist", "step_count"], MISSING_MARK)


UNMARKED_SURVEYS_SQL = """SELECT * FROM body_survey
WHERE waist IS DISTINCT FROM '-' AND step_count IS DISTINCT FROM '-'"""


def housing_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Housing columns cast strictly: age, tax and medv to ints cut toward zero, rad to a double."""
    whole = [cleaning.strict_int(c).alias(c) for c in ("age", "tax", "medv")]
    return read_table(spark, data_dir, "housing").select("tract_id", *whole, F.col("rad").cast("double").alias("rad"))


HOUSING_INTEGERS_SQL = """SELECT tract_id, CAST(trunc(age) AS INTEGER) AS age, CAST(trunc(tax) AS INTEGER) AS tax,
  CAST(trunc(medv) AS INTEGER) AS medv, CAST(rad AS DOUBLE) AS rad FROM housing"""

# Quotes are doubled, and white space belongs to the values. An empty field is a missing value.
CSV_OPTIONS = {"header": "true", "escape": '"', "emptyValue": "", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def quotes_from_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the quotes as CSV files with a header and read them back with declared types."""
    path = f"{out_dir or run_dir(spark, 'quotes_from_csv')}/quotes_csv"
    quotes = read_table(spark, data_dir, "quotes")
    quotes = quotes.withColumns({c: nan_to_null(c) for c in DOUBLE_COLUMNS["quotes"]})
    quotes.write.options(**CSV_OPTIONS).csv(path)
    # Values may hold line breaks, so each file is read as one piece.
    return spark.read.schema(SCHEMAS["quotes"]).options(**CSV_OPTIONS, multiLine="true", mode="FAILFAST").csv(path)


QUOTES_FROM_CSV_SQL = """SELECT nullif(symbol, '') AS symbol, trade_date, """ + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in DOUBLE_COLUMNS["quotes"]) + """, volume
FROM quotes"""


def survey_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Surveys without missing markers beside the gender and grade of the person who answered, stored as a table."""
    surveys = read_table(spark, data_dir, "body_survey")
    marked = F.trim("waist").eqNullSafe(MISSING_MARK) | F.trim("step_count").eqNullSafe(MISSING_MARK)
    persons = read_table(spark, data_dir, "persons").select("person_id", "gender", "grade")
    table = surveys.filter(~marked).join(persons, "person_id", "left").select(
        "survey_id", "person_id", "surveyed_on", "gender", "grade", parse_double("waist").alias("waist"),
        parse_double("step_count").alias("step_count"), *[nan_to_null(c).alias(c) for c in ("height", "weight", "bmi")])
    path = f"{out_dir or run_dir(spark, 'survey_features')}/features"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


SURVEY_FEATURES_SQL = """SELECT survey_id, s.person_id, surveyed_on, gender, grade,
  TRY_CAST(trim(waist) AS DOUBLE) AS waist, TRY_CAST(trim(step_count) AS DOUBLE) AS step_count, """ + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ("height", "weight", "bmi")) + """
FROM body_survey s LEFT JOIN persons p ON s.person_id = p.person_id
WHERE trim(waist) IS DISTINCT FROM '-' AND trim(step_count) IS DISTINCT FROM '-'"""
