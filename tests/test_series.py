"""Numbering of series: positions, skew, what is read and that nothing is written."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelcast.operators.series import sequence_index
from panelcast.plans import lifelog_views as lv
from panelcast.session import shared_dir


def made_up_series():
    # Made-up rows: one key with most of them, uneven times, many equal and some missing times, a missing key.
    start = dt.datetime(2023, 1, 1)
    rows = [(1, start + dt.timedelta(minutes=n * n % 90_001), n) for n in range(3000)]
    rows += [(1, start + dt.timedelta(days=5), 10_000 + n) for n in range(150)] + [(1, None, 20_000 + n) for n in range(9)]
    rows += [(key, start + dt.timedelta(hours=n * 37 % 101), 30_000 + 100 * key + n) for key in range(2, 8) for n in range(key)]
    return rows + [(None, start + dt.timedelta(hours=-n), 40_000 + n) for n in range(250)] + [(9, start, 50_000 + n) for n in range(200)]


def plain_positions(rows, keyed=True):
    series = {}
    for key, at, n in rows:
        series.setdefault(key if keyed else 0, []).append((at is not None, at or dt.datetime.min, n))
    return sorted((n, i, len(s)) for s in series.values() for i, (_, _, n) in enumerate(sorted(s)))


@pytest.mark.parametrize("bucket_rows", [10, 100, 65_536])
@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "double"])
def test_positions_equal_a_plain_sort(spark, bucket_rows, kind):
    rows = made_up_series()
    df = spark.createDataFrame(rows, "k int, at timestamp_ntz, n long")
    df = df.withColumn("at", F.unix_timestamp(F.col("at").cast("timestamp")).cast(kind) if kind == "double" else F.col("at").cast(kind))
    got = sequence_index(df, ["k"], ["at", "n"], "i", "len", bucket_rows)
    assert got.columns == ["k", "at", "n", "len", "i"]
    assert sorted(map(tuple, got.select("n", "i", "len").collect())) == plain_positions(rows)
    whole = sequence_index(df, [], ["at", "n"], "i", "len", bucket_rows).select("n", "i", "len")
    assert sorted(map(tuple, whole.collect())) == plain_positions(rows, keyed=False)
    assert sequence_index(df.limit(0), ["k"], ["at", "n"], "i", "len").count() == 0


def test_a_long_series_spreads_over_tasks(spark):
    df = spark.createDataFrame(made_up_series(), "k int, at timestamp_ntz, n long")
    numbered = sequence_index(df, ["k"], ["at", "n"], bucket_rows=100).filter("k = 1")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = numbered.select("i", F.spark_partition_id().alias("task")).filter("i >= 0")
        sizes = [r["n"] for r in placed.groupBy("task").agg(F.count("i").alias("n"), F.max("i")).collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(sizes) >= 6 and max(sizes) < 3159 / 2


def test_series_are_not_ordered_by_text_first(spark):
    with pytest.raises(TypeError):
        sequence_index(spark.range(3).selectExpr("string(id) AS s"), [], ["s"])


def test_numbering_writes_nothing(spark, sf001):
    files = lambda: sum(len(names) for _, _, names in os.walk(shared_dir(spark).removeprefix("file:")))
    before = files()
    assert lv.row_index(spark, sf001).count() > 0
    assert files() == before


@pytest.mark.parametrize("job,unused", [
    (lv.row_index, ["weight", "sleep", "source", "label"]), (lv.slice_rows, ["height", "label", "source", "bmi"]),
    (lv.split_fraction, ["weight", "label", "source"]), (lv.split_with_context, ["weight", "label", "source"]),
    (lv.blocked_folds, ["weight", "label", "source"]), (lv.sliding_windows_job, ["step_count", "source"]),
    (lv.autoregressive_windows, ["step_count", "source", "label"]), (lv.flatten_sample, ["step_count", "source", "label"])])
def test_only_needed_columns_are_read(spark, sf001, job, unused):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = job(spark, sf001)._jdf.queryExecution().explainString(mode)
    schemas = [part.split("\n", 1)[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and not [c for s in schemas for c in unused if f"{c}:" in s]
