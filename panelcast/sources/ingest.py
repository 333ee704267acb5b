"""Idempotent table writes and the lifelog ingest job.

A job output lives in a folder holding data folders and a small commit log.
Each run writes its data to a new folder and then appends a commit row naming
that folder and the state of the input files it was made from: their paths,
sizes and times of change. A rerun over the same input
finds its commit and returns the stored table instead of writing again; a run
that stopped before committing leaves an unreferenced folder behind and never
a half-visible table. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.columns import as_timestamp
from panelcast.session import table_dir
from panelcast.sources.lifelog import clean_lifelog_values, current_lifelog, lifelog_quarantine_reason
from panelcast.sources.tables import read_table

_COMMIT_SCHEMA = T.StructType([T.StructField("inputs", T.StringType()),
                               T.StructField("outputs", T.MapType(T.StringType(), T.StringType()))])


# Part of every commit: raise it when the stored values change for the same input.
RULES_VERSION = 1


def _input_key(df: DataFrame) -> str:
    """A short key of the files behind ``df``, which changes when one is added, replaced or rewritten."""
    files = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    count, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return f"rules {RULES_VERSION}, {count} files, {total}"


def committed_outputs(spark: SparkSession, base: str, inputs: str) -> dict[str, str] | None:
    """Folders of a committed earlier run over the same inputs, if any."""
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{base}/_commits")
    except AnalysisException:
        return None
    row = log.filter(F.col("inputs") == inputs).limit(1).collect()
    return dict(row[0]["outputs"]) if row else None


def write_committed(spark: SparkSession, base: str, source: DataFrame,
                    tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write ``tables`` (name -> DataFrame) under ``base`` once per state of the
    input files of ``source`` and return them as read back from storage."""
    inputs = _input_key(source)
    outputs = committed_outputs(spark, base, inputs)
    if outputs is None:
        attempt = uuid.uuid4().hex[:12]
        outputs = {}
        for name, df in tables.items():
            path = f"{base}/{name}/attempt={attempt}"
            df.write.mode("errorifexists").parquet(path)
            outputs[name] = path
        commit = spark.createDataFrame([(inputs, outputs)], _COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{base}/_commits")
    return {name: spark.read.schema(tables[name].schema).parquet(path) for name, path in outputs.items()}


LIFELOG_CLEAN_COLUMNS = ["record_id", "person_id", "collect_datetime", "uploaded_at", "height", "weight",
                         "step_count", "burn_calorie", "eat_calorie", "sleep", "bmi", "label", "source"]


def lifelog_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the raw lifelog with its declared schema, keep the current copy of every
    record, clean its values and store the clean table; rows with neither weight nor
    height go to a quarantine table with a reason. Rerunning over the same files
    returns the stored table without writing it again, also in a later session with
    the same ``spark.checkpoint.dir``."""
    raw = read_table(spark, data_dir, "lifelog")
    cleaned = clean_lifelog_values(current_lifelog(raw))
    checked = cleaned.withColumn("reason", lifelog_quarantine_reason(cleaned))
    ts = {c: as_timestamp(c).alias(c) for c in ("collect_datetime", "uploaded_at")}
    clean = checked.filter(F.col("reason").isNull()).select(
        *[ts.get(c, F.col(c)) for c in LIFELOG_CLEAN_COLUMNS])
    quarantine = checked.filter(F.col("reason").isNotNull()).select(
        *[ts.get(c, F.col(c)) for c in LIFELOG_CLEAN_COLUMNS], "reason")
    base = out_dir or table_dir(spark, "lifelog_ingest")
    stored = write_committed(spark, base, raw, {"clean": clean, "quarantine": quarantine})
    return stored["clean"]


LIFELOG_INGEST_SQL = """WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY uploaded_at DESC) AS rn
                 FROM lifelog) t WHERE rn = 1),
c AS (SELECT record_id, person_id, collect_datetime, uploaded_at,
        CASE WHEN isnan(height) THEN NULL WHEN height < 3 THEN height * 100 ELSE height END AS height,
        CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
        CASE WHEN regexp_matches(trim(step_count), '^[+-]?[0-9]+$') THEN CAST(trim(step_count) AS BIGINT) END
          AS step_count,
        CASE WHEN isnan(burn_calorie) THEN NULL ELSE burn_calorie END AS burn_calorie,
        CASE WHEN isnan(eat_calorie) THEN NULL ELSE eat_calorie END AS eat_calorie,
        CASE WHEN isnan(sleep) THEN NULL ELSE sleep END AS sleep,
        CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi,
        label, lower(trim(source)) AS source
      FROM cur)
SELECT * FROM c WHERE NOT (weight IS NULL AND height IS NULL)"""
