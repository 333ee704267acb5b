"""Spark session settings and the shared working folder used by jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing, skew-join
# splitting, broadcast conversion from measured sizes), UTC wall-clock time and
# Arrow transfer for the vectorised Python steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "panelcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and cut long lineages there, so the folder must be on
    storage every executor can reach.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path and spark.sparkContext.master.startswith("local"):
        # In local mode every executor runs on this machine, so a local folder
        # is shared by all of them; on a cluster the folder must be configured.
        path = tempfile.mkdtemp(prefix="panelcast-shared-")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before "
            "running jobs that write tables")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/panelcast-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_dir(spark: SparkSession, job: str) -> str:
    """The folder in which every run of ``job`` finds the tables of earlier ones.

    Spark gives each session a folder of its own below ``spark.checkpoint.dir``;
    this one lies beside them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/panelcast-tables/{job}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    A reliable checkpoint of an uncached plan computes the plan twice (once for
    the job that triggers it, once for the write), so the rows are cached for
    the duration of the write and released afterwards. The result has a short
    lineage and survives the loss of any executor.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written
