"""Batch ingest and streaming upsert of the lifelog."""

import tempfile

from frames import assert_matches_sql, spark_rows
from pyspark.sql import functions as F

from panelcast.plans import ingest_jobs as ij
from panelcast.sources.tables import read_table
from panelcast.streaming.upsert import live_folders, read_target, start_lifelog_upsert, upsert_batch


def test_lifelog_ingest_matches_sql(spark, sf001):
    assert_matches_sql(ij.lifelog_ingest(spark, sf001), ij.LIFELOG_INGEST_SQL, sf001)


def test_lifelog_ingest_rerun_keeps_one_copy(spark, sf001):
    out = tempfile.mkdtemp(prefix="ingest-")
    first = ij.lifelog_ingest(spark, sf001, out_dir=out)
    second = ij.lifelog_ingest(spark, sf001, out_dir=out)
    assert second.count() == first.count() == first.select("record_id").distinct().count()
    commits = spark.read.parquet(f"{out}/_commits")
    assert commits.count() == 1
    quarantine = spark.read.parquet(commits.first()["outputs"]["quarantine"])
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_lifelog_ingest_keeps_its_place_and_sees_replaced_files(spark, sf001):
    raw = read_table(spark, sf001, "lifelog")
    data = tempfile.mkdtemp(prefix="lifelog-")
    raw.filter("record_id % 2 = 0").write.parquet(f"{data}/lifelog.parquet")
    half = ij.lifelog_ingest(spark, data)
    assert ij.lifelog_ingest(spark, data).inputFiles() == half.inputFiles()
    raw.write.mode("overwrite").parquet(f"{data}/lifelog.parquet")
    assert ij.lifelog_ingest(spark, data).count() > half.count() > 0


def test_stream_upsert_matches_sql(spark, sf001):
    assert_matches_sql(ij.lifelog_stream_upsert(spark, sf001), ij.LIFELOG_STREAM_UPSERT_SQL, sf001)


def test_stream_upsert_resumes_after_stop(spark, sf001):
    """Split the lifelog into several files, stream part of them, stop, add the rest and
    resume from the saved progress: the result equals one uninterrupted run."""
    work = tempfile.mkdtemp(prefix="stream-")
    raw = read_table(spark, sf001, "lifelog")
    parts = raw.withColumn("_part", F.pmod(F.col("record_id"), F.lit(4)))
    for p in range(2):
        parts.filter(F.col("_part") == p).drop("_part").write.parquet(f"{work}/src/p{p}")
    source = f"{work}/src/*"
    first = ij.lifelog_stream_upsert(spark, sf001, out_dir=f"{work}/out", source=source)
    assert first.count() > 0
    for p in range(2, 4):
        parts.filter(F.col("_part") == p).drop("_part").write.parquet(f"{work}/src/p{p}")
    resumed = ij.lifelog_stream_upsert(spark, sf001, out_dir=f"{work}/out", source=source)
    again = ij.lifelog_stream_upsert(spark, sf001, out_dir=f"{work}/out", source=source)
    once = ij.lifelog_stream_upsert(spark, sf001, out_dir=f"{work}/once", source=source)
    rows = sorted(spark_rows(resumed)[1], key=str)
    assert rows == sorted(spark_rows(once)[1], key=str) == sorted(spark_rows(again)[1], key=str)


def test_stream_upsert_goes_on_after_a_lost_checkpoint(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    raw = read_table(spark, sf001, "lifelog")
    raw.filter("record_id % 4 = 0").write.parquet(f"{work}/src/a")
    start_lifelog_upsert(spark, f"{work}/src/*", f"{work}/table", f"{work}/progress").awaitTermination()
    raw.filter("record_id % 4 <> 0").write.parquet(f"{work}/src/b")
    start_lifelog_upsert(spark, f"{work}/src/*", f"{work}/table", f"{work}/new-progress").awaitTermination()
    table = read_target(spark, f"{work}/table", raw.schema)
    assert table.count() == raw.select("record_id").distinct().count()


def test_upsert_keeps_the_latest_upload_and_ignores_replays(spark):
    # Made-up records: two uploads of record 1, one of record 2, then a replay of batch 0.
    schema = "record_id long, uploaded_at long, weight double"
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    b0 = spark.createDataFrame([(1, 10, 50.0), (2, 10, 60.0)], schema)
    upsert_batch(b0, 0, target, "record_id", "uploaded_at")
    b1 = spark.createDataFrame([(1, 20, 51.0), (1, 5, 49.0)], schema)
    upsert_batch(b1, 1, target, "record_id", "uploaded_at")
    upsert_batch(b0, 0, target, "record_id", "uploaded_at")
    assert len(live_folders(spark, target)) == 2
    rows = sorted(tuple(r) for r in read_target(spark, target, b0.schema).collect())
    assert rows == [(1, 20, 51.0), (2, 10, 60.0)]


def test_small_batches_leave_stored_files_alone_until_they_are_merged(spark, sf001):
    raw = read_table(spark, sf001, "lifelog")
    target = tempfile.mkdtemp(prefix="upsert-") + "/t"
    upsert_batch(raw.repartition(16), 0, target, "record_id", "uploaded_at", fanout=4)
    files = lambda: set(read_target(spark, target, raw.schema).inputFiles())
    for number in range(1, 9):
        before = files()
        # Made-up corrections of 300 records.
        batch = raw.filter(F.pmod(F.col("record_id"), F.lit(50)) == number).limit(300).withColumn(
            "uploaded_at", F.col("uploaded_at") + F.expr(f"INTERVAL {900 + number} DAYS"))
        upsert_batch(batch, number, target, "record_id", "uploaded_at", fanout=4)
        if number % 4 != 3:
            assert before < files()
    folders = live_folders(spark, target)
    assert sorted(folders.values()) == [0, 1, 1]
    table = read_target(spark, target, raw.schema)
    assert table.count() == raw.select("record_id").distinct().count()
    assert table.filter(F.col("uploaded_at") > F.lit("2025-05-01").cast("timestamp_ntz")).count() > 1000


def test_scoring_resumes_without_losing_or_repeating_rows(spark, sf001):
    work = tempfile.mkdtemp(prefix="scores-")
    raw = read_table(spark, sf001, "lifelog")
    parts = raw.withColumn("part", F.pmod(F.xxhash64("record_id", "weight"), F.lit(4)))
    write = lambda keep, name: parts.filter(keep).drop("part").coalesce(1).write.parquet(f"{work}/src/{name}")
    write("part = 0", "a")
    write("part = 1", "b")
    run = lambda: ij.lifelog_stream_scoring(spark, sf001, f"{work}/out", f"{work}/src/*", files_per_batch=1)
    first = run().count()
    write("part = 2", "c")
    write("part IN (0, 3)", "d")  # rows of the first file arrive again
    second = run()
    assert 0 < first < second.count() == run().count()
    measures = ["height", "weight", "burn_calorie", "eat_calorie", "sleep"]
    want = raw.filter(F.year("collect_datetime") >= 2024).filter(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in measures))
    want = want.select("record_id", F.col("uploaded_at").cast("timestamp"), "person_id", "label").distinct()
    got = second.select("record_id", "uploaded_at", "person_id", "label")
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    labels = {r["label"]: r["count"] for r in second.groupBy("label").count().collect()}
    right = second.filter("label = predicted").count()
    assert right > max(labels.values()) * 1.05
    odd = second.filter("size(probabilities) <> 3 OR abs(aggregate(probabilities, 0D, (a, p) -> a + p) - 1) > 1e-9 "
                        "OR exists(probabilities, p -> p < 0 OR p > 1)")
    assert odd.count() == 0
