"""Structured Streaming upsert of lifelog uploads into a latest-copy table.

The target is kept like a log: every micro-batch adds one small folder with its own
newest rows, sorted by key, and touches nothing else. Readers merge the folders and
keep the greatest ``uploaded_at`` per record. Whenever ``fanout`` folders of one level
have come together, they are merged into a single one of the next level. So each row is
rewritten only once per level, and the number of folders to read grows with the
logarithm of the number of batches.

A commit log names the folders that make up the table. A batch replayed after a
restart finds its batch id committed and changes nothing; a batch or a merge that
stopped before committing leaves a folder that no commit names. Batch ids count
within one stream: when its checkpoint is lost, a new stream starts at 0 and its
batches are merged again. There is no watermark, so rows are never dropped for
arriving late. Progress of the source lives in the query's checkpoint folder, so a
stopped job resumes where it left off. One stream at a time may write to a target.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcast.sources.lifelog import latest_per_key
from panelcast.sources.tables import SCHEMAS

# Folders of one level that are merged into one of the next.
DEFAULT_FANOUT = 8

_COMMITS = T.StructType([T.StructField("version", T.LongType()), T.StructField("stream", T.StringType()),
                         T.StructField("batch_id", T.LongType()), T.StructField("level", T.IntegerType()),
                         T.StructField("folder", T.StringType()), T.StructField("replaces", T.ArrayType(T.StringType()))])


def _commits(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMITS).parquet(f"{target}/_commits")
    except AnalysisException:
        return None


def _commit(spark: SparkSession, target: str, *row) -> None:
    spark.createDataFrame([row], _COMMITS).coalesce(1).write.mode("append").parquet(f"{target}/_commits")


def latest_commit(spark: SparkSession, target: str, stream: str) -> tuple[int, int]:
    """The newest version of the target and the newest batch of ``stream`` in it; -1 if there is none."""
    log = _commits(spark, target)
    if log is None:
        return -1, -1
    batch = F.max(F.when(F.col("stream") == stream, F.col("batch_id")))
    return tuple(log.agg(F.coalesce(F.max("version"), F.lit(-1)), F.coalesce(batch, F.lit(-1))).first())


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave to the stream which keeps its progress in ``checkpoint``."""
    return spark.read.schema("id string").json(f"{checkpoint}/metadata").first()["id"]


def live_folders(spark: SparkSession, target: str) -> dict[str, int]:
    """The folders that make up the table, oldest first, with their levels."""
    log = _commits(spark, target)
    if log is None:
        return {}
    replaced = log.select(F.explode("replaces").alias("folder"))
    live = log.filter(F.col("folder").isNotNull()).join(replaced, "folder", "left_anti")
    return {r["folder"]: r["level"] for r in live.orderBy("version").collect()}  # a few per level


def _read(spark: SparkSession, folders: list[str], schema: T.StructType, key: str, version: str) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    return rows if len(folders) == 1 else latest_per_key(rows, key, version).select(*schema.fieldNames())


def read_target(spark: SparkSession, target: str, schema: T.StructType, key: str = "record_id",
                version: str = "uploaded_at") -> DataFrame:
    """The current contents of an upsert target (empty before the first commit)."""
    return _read(spark, list(live_folders(spark, target)), schema, key, version)


def compact(spark: SparkSession, target: str, schema: T.StructType, key: str, version: str,
            fanout: int = DEFAULT_FANOUT) -> None:
    """Merge the folders of every level that holds ``fanout`` of them. Replaced files stay until they are
    cleaned up, since running queries may still read them."""
    level = 0
    while True:
        live = live_folders(spark, target)
        if level > max(live.values(), default=-1):
            return
        same = [folder for folder, of in live.items() if of == level]
        if len(same) >= fanout:
            folder = f"{target}/data/level={level + 1}-{uuid.uuid4().hex[:12]}"
            _read(spark, same, schema, key, version).sortWithinPartitions(key).write.mode("errorifexists").parquet(folder)
            _commit(spark, target, latest_commit(spark, target, "")[0] + 1, None, None, level + 1, folder, same)
        level += 1


def upsert_batch(batch: DataFrame, batch_id: int, target: str, key: str, version: str, stream: str = "",
                 fanout: int = DEFAULT_FANOUT) -> None:
    """Add one micro-batch to the target, at most once per batch id of ``stream``."""
    spark = batch.sparkSession
    head, done = latest_commit(spark, target, stream)
    if done >= batch_id:
        return
    folder = f"{target}/data/batch={batch_id}-{uuid.uuid4().hex[:12]}"
    rows = latest_per_key(batch, key, version).select(*batch.columns)
    rows.sortWithinPartitions(key).write.mode("errorifexists").parquet(folder)
    _commit(spark, target, head + 1, stream, int(batch_id), 0, folder, [])
    compact(spark, target, batch.schema, key, version, fanout)


def start_lifelog_upsert(spark: SparkSession, source: str, target: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream lifelog Parquet files from ``source`` (a folder or glob) into ``target``.

    ``files_per_batch`` bounds each micro-batch; ``available_now`` processes what is
    present and stops, while False keeps the query running on new files.
    """
    reader = spark.readStream.schema(SCHEMAS["lifelog"]).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(source)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, target, "record_id", "uploaded_at",
                     stream=stream_id(batch.sparkSession, checkpoint))

    writer = (stream.writeStream
                    .foreachBatch(merge)
                    .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
