"""Ingest jobs: the batch lifelog clean-up, the streaming latest-copy table and the scoring of new records."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.columns import as_timestamp
from panelcast.session import run_dir
from panelcast.sources.ingest import LIFELOG_INGEST_SQL, lifelog_ingest
from panelcast.sources.lifelog import current_lifelog
from panelcast.sources.tables import SCHEMAS, read_table, stream_source
from panelcast.streaming import scoring
from panelcast.streaming.upsert import read_target, start_lifelog_upsert

__all__ = ["lifelog_ingest", "LIFELOG_INGEST_SQL", "lifelog_stream_upsert", "LIFELOG_STREAM_UPSERT_SQL",
           "lifelog_stream_scoring"]


def lifelog_stream_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          source: str | None = None) -> DataFrame:
    """Stream the lifelog into a table holding the latest upload of every record and
    return the final table once every available file has passed through.

    Values are copied unchanged (NaN included); late rows are kept.
    """
    base = out_dir or run_dir(spark, "lifelog_stream_upsert")
    query = start_lifelog_upsert(spark, source or stream_source(data_dir, "lifelog"),
                                 f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    table = read_target(spark, f"{base}/table", SCHEMAS["lifelog"])
    return table.withColumns({c: as_timestamp(c) for c in ("collect_datetime", "uploaded_at")}) \
                .select(*SCHEMAS["lifelog"].fieldNames())


LIFELOG_STREAM_UPSERT_SQL = """SELECT record_id, person_id, collect_datetime, uploaded_at, height, weight,
  step_count, burn_calorie, eat_calorie, sleep, bmi, label, source
FROM (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY uploaded_at DESC) AS rn FROM lifelog) t
WHERE rn = 1"""


def lifelog_stream_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Train a model of the body-mass class on the log of 2023, store it, and score later records from a stream.

    Returns the table of scores once every available file has passed through. A model that
    ``out_dir`` already holds is used as it is.
    """
    base = out_dir or run_dir(spark, "lifelog_stream_scoring")
    year = F.year("collect_datetime")
    if not _exists(spark, f"{base}/model"):
        log = current_lifelog(read_table(spark, data_dir, "lifelog"))
        scoring.train_class_model(log.filter(year == 2023), f"{base}/model")
    query = scoring.start_scoring(spark, source or stream_source(data_dir, "lifelog"), f"{base}/model", f"{base}/scores",
                                  f"{base}/checkpoint", year >= 2024, files_per_batch)
    query.awaitTermination()
    return spark.read.schema(scoring.SCORES).parquet(f"{base}/scores")


def _exists(spark: SparkSession, model: str) -> bool:
    try:
        return spark.read.text(f"{model}/metadata") is not None
    except AnalysisException:
        return False
