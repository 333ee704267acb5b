"""Score lifelog records with a stored model as they arrive.

The model is an MLlib pipeline, trained once on earlier records and kept in the
shared folder. A stream reads new uploads, drops copies it has seen before, scores
the rest and appends them to a table. What it has read, the keys it has seen and
which output files are complete lie in its checkpoint folder, so a stopped stream
goes on where it was and neither loses nor repeats a row.

Copies may arrive at any time, so the stream remembers the keys of all records for good.
They take about 16 bytes each; the RocksDB state store keeps them on disk.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.columns import all_present, as_timestamp
from panelcast.sources.lifelog import nan_as_null
from panelcast.sources.tables import SCHEMAS

MEASURES = ["height", "weight", "burn_calorie", "eat_calorie", "sleep"]
CLASSES = (1, 2, 3)
SCORES = "record_id long, uploaded_at timestamp, person_id long, label int, probabilities array<double>, predicted int"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Weight by squared height in metres. Some devices send heights in metres already.
BODY_INDEX = f"""SELECT *, try_divide(weight, pow(CASE WHEN height < 3 THEN height ELSE height / 100 END, 2)) AS body_index
FROM __THIS__"""


def complete(df: DataFrame) -> DataFrame:
    """Rows with all five measures."""
    return nan_as_null(df, MEASURES).filter(all_present(MEASURES))


def train_class_model(rows: DataFrame, path: str) -> None:
    """Train a tree that tells the body-mass class from the five measures and store it at ``path``."""
    # The declared classes give every model three probabilities, also if a class has no rows.
    names = {"ml_attr": {"type": "nominal", "name": "target", "vals": [str(c) for c in CLASSES]}}
    target = (F.col("label") - CLASSES[0]).cast("double").alias("target", metadata=names)
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=BODY_INDEX),
        VectorAssembler(inputCols=[*MEASURES, "body_index"], outputCol="features", handleInvalid="keep"),
        DecisionTreeClassifier(labelCol="target", featuresCol="features", maxDepth=6, maxBins=128, seed=0)])
    pipeline.fit(complete(rows).select("*", target)).write().save(path)


def scored(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Class probabilities of complete rows, and the class of the first largest one."""
    out = model.transform(complete(rows)).withColumn("probabilities", vector_to_array("probability"))
    best = F.array_position("probabilities", F.array_max("probabilities")) - 1 + CLASSES[0]
    return out.select("record_id", as_timestamp("uploaded_at").alias("uploaded_at"), "person_id", "label", "probabilities",
                      best.cast("int").alias("predicted"))


def start_scoring(spark: SparkSession, source: str, model_path: str, target: str, checkpoint: str, wanted: Column | None = None,
                  files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream lifelog files from ``source`` through the stored model into the Parquet table ``target``.

    Only rows that meet ``wanted`` are scored. ``available_now`` processes what is present and
    stops, while False keeps the query running on new files.
    """
    reader = spark.readStream.schema(SCHEMAS["lifelog"]).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.load(source)
    rows = rows if wanted is None else rows.filter(wanted)
    fresh = rows.select("record_id", "uploaded_at", "person_id", "label", *MEASURES).dropDuplicates(["record_id", "uploaded_at"])
    writer = (scored(fresh, PipelineModel.load(model_path)).writeStream.format("parquet")
              .option("path", target).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # The provider is fixed when a query starts, and a restarted one keeps that of its checkpoint.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
