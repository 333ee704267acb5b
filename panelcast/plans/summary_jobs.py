"""Two-week summaries of every person's log, built from daily partial results.

A period is two weeks counted from a person's first day. A late record can move that
day and with it every period of the person, so sums are kept per day instead: days
never move, and periods are put together from them at the end. New uploads only
change the days that hold a copy of their records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import parse_digits
from panelcast.sources.lifelog import current_lifelog
from panelcast.sources.tables import read_table

SUMMARY_MEASURES = ["height", "weight", "step_count", "burn_calorie", "eat_calorie", "sleep", "bmi"]
DAY = ["person_id", "day"]
PERIOD_DAYS = 14


def daily_parts(log: DataFrame) -> DataFrame:
    """Per person and day of a current log: row count, sum and count of each measure, and the latest label."""
    rows = log.withColumns({"day": F.to_date("collect_datetime"), "step_count": parse_digits("step_count"),
                            "height": F.when(F.col("height") < 3, F.col("height") * 100.0).otherwise(F.col("height"))})
    sums = [f(c).alias(f"{c}_{name}") for c in SUMMARY_MEASURES for name, f in (("sum", F.sum), ("n", F.count))]
    return rows.groupBy(*DAY).agg(F.count(F.lit(1)).alias("n_records"), *sums,
                                  F.max(F.struct("collect_datetime", "record_id", "label")).alias("latest"))


def refresh_days(days: DataFrame, uploads: DataFrame, log: DataFrame) -> DataFrame:
    """``days`` after ``uploads`` have been added to the raw log ``log``, which already holds them.

    Only days that hold any copy of an uploaded record are computed again.
    """
    copies = log.select("record_id", "person_id", F.to_date("collect_datetime").alias("day"))
    touched = copies.join(uploads.select("record_id").distinct(), "record_id", "left_semi").select(*DAY).distinct()
    # Whether a row is a record's current copy depends on all its copies, also those on other days.
    records = copies.join(touched, DAY, "left_semi").select("record_id").distinct()
    fresh = daily_parts(current_lifelog(log.join(records, "record_id", "left_semi"))).join(touched, DAY, "left_semi")
    return days.join(touched, DAY, "left_anti").unionByName(fresh)


def summarise_periods(days: DataFrame, length: int = PERIOD_DAYS) -> DataFrame:
    """Put daily results together into periods of ``length`` days from each person's first day."""
    first = days.groupBy(F.col("person_id").alias("_of")).agg(F.min("day").alias("_first"))
    rows = days.join(first, F.col("person_id").eqNullSafe(F.col("_of")))
    rows = rows.withColumn("period", F.floor(F.datediff("day", "_first") / length).cast("int"))
    means = [F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_n")).alias(c) for c in SUMMARY_MEASURES]
    out = rows.groupBy("person_id", "period").agg(F.min("_first").alias("_first"), F.sum("n_records").alias("n_records"),
                                                  *means, F.max("latest")["label"].alias("label"))
    start = F.date_add("_first", F.col("period") * length)
    return out.select("person_id", "period", start.alias("period_start"), "n_records", *SUMMARY_MEASURES, "label")


def two_week_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person's log condensed to one row per two weeks that hold a record."""
    return summarise_periods(daily_parts(current_lifelog(read_table(spark, data_dir, "lifelog"))))


TWO_WEEK_SUMMARY_SQL = """WITH cur AS (
  SELECT record_id, person_id, collect_datetime, label, CAST(collect_datetime AS DATE) AS day,
         CASE WHEN height < 3 THEN height * 100 ELSE height END AS height, weight, step_count, burn_calorie,
         eat_calorie, sleep, bmi
  FROM (SELECT record_id, person_id, collect_datetime, label,
               CASE WHEN regexp_full_match(trim(step_count), '[0-9]+') THEN CAST(trim(step_count) AS DOUBLE) END AS step_count,
               """ + ", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in SUMMARY_MEASURES
                               if c != "step_count") + """,
               row_number() OVER (PARTITION BY record_id ORDER BY uploaded_at DESC) AS copy
        FROM lifelog) t WHERE copy = 1),
p AS (SELECT *, min(day) OVER (PARTITION BY person_id) AS first FROM cur)
SELECT person_id, CAST((day - first) // 14 AS INTEGER) AS period,
       CAST(min(first) + CAST((day - first) // 14 * 14 AS INTEGER) AS DATE) AS period_start, count(*) AS n_records,
       """ + ", ".join(f"avg({c}) AS {c}" for c in SUMMARY_MEASURES) + """,
       arg_max(label, (collect_datetime, record_id)) AS label
FROM p GROUP BY person_id, (day - first) // 14"""
