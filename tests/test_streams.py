"""Streams equal their batch counterparts and resume from checkpoints without repeats."""

import os
import tempfile

from pyspark.sql import functions as F
from premia.streaming import jobs
from premia.streaming.logs import batch_path, drain, each_row_once, fresh_rows, log_stream


def request_copies(stream, root):
    def write(rows, batch_id):
        rows.write.mode("overwrite").parquet(batch_path(f"{root}/out", batch_id))

    drain(each_row_once(stream, ["request_id"], "received_at", root, write), f"{root}/_checkpoint")


def test_restart_resumes_without_repeats(spark, small_dir):
    root = tempfile.mkdtemp(prefix="premia-stream-")
    for _ in range(2):  # the second run finds nothing new after the checkpoint
        request_copies(log_stream(spark, small_dir, "quote_requests"), root)
    got = spark.read.parquet(f"{root}/out")
    want = spark.read.parquet(os.path.join(small_dir, "quote_requests.parquet")).select("request_id").distinct()
    assert got.count() == want.count() == got.select("request_id").distinct().count()


def test_a_repeated_micro_batch_gives_the_same_rows(spark):
    root = tempfile.mkdtemp(prefix="premia-seen-")
    rows = spark.createDataFrame([(1, None, "2026-01-01"), (1, None, "2026-01-01"), (2, "x", None), (2, "x", None), (1, None, "2026-01-02")],
                                 "id int, note string, day string").withColumn("at", F.to_timestamp("day"))
    fresh = lambda df, i: sorted(map(str, fresh_rows(df, i, root + "/seen", ["id", "note", "at"], "at").drop("at").collect()))
    first = fresh(rows.limit(4), 0)
    assert len(first) == 2
    second = fresh(rows, 1)
    assert len(second) == 1 and fresh(rows, 1) == second and fresh(rows, 2) == []


def test_windowed_counters_keep_one_state_partition_a_task(spark, small_dir, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.windowed_counters_with_watermark(spark, small_dir, str(tmp_path))
    state = spark.read.format("state-metadata").load(f"{tmp_path}/_checkpoint").collect()
    assert {r.numPartitions for r in state} == {spark.sparkContext.defaultParallelism}
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_keys_of_a_day_lie_in_few_files(spark, tmp_path):
    rows = spark.range(4000).select("id", F.timestamp_seconds(F.col("id") % 10 * 86400).alias("at")).repartition(16)
    assert fresh_rows(rows, 0, str(tmp_path / "seen"), ["id"], "at").count() == 4000
    assert len(list(tmp_path.rglob("*.parquet"))) <= 10 + spark.sparkContext.defaultParallelism


def test_model_refresh_switches_at_a_batch_boundary(spark, small_dir):
    out = jobs.streaming_model_refresh(spark, small_dir)
    versions = {r["model_version"] for r in out.select("model_version").distinct().collect()}
    assert versions == {jobs.SERVED_VERSION, jobs.PROMOTED_VERSION}
    assert out.count() == out.select("request_id").distinct().count()


def test_hourly_monitoring_counts_each_event_once(spark, small_dir):
    h = jobs.service_monitoring_stream(spark, small_dir)
    total = h.agg(F.sum("requests")).first()[0]
    ev = spark.read.parquet(os.path.join(small_dir, "service_events.parquet")).dropDuplicates(["event_id"])
    assert total == ev.where(F.col("kind").isin("prediction", "error")).count()


def test_no_request_is_lost_when_the_log_comes_in_many_files_out_of_order(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "quote_requests.parquet"))
    folder = tempfile.mkdtemp(prefix="premia-log-")
    log.repartition(6, F.xxhash64("request_id", "logged_at")).write.parquet(os.path.join(folder, "quote_requests.parquet"))
    request_copies(log_stream(spark, folder, "quote_requests", files_per_trigger=1), folder)
    found = spark.read.parquet(os.path.join(folder, "out"))
    assert found.count() == found.select("request_id").distinct().count() == log.select("request_id").distinct().count()


def outcomes_of(spark, folder):
    """The full outer join of the two logs as tables."""
    requests = spark.read.parquet(f"{folder}/quote_requests.parquet").dropDuplicates(["request_id"]).select("request_id", "received_at")
    events = spark.read.parquet(f"{folder}/service_events.parquet").dropDuplicates(["event_id"]).where("kind IN ('prediction', 'error')")
    both = requests.join(events.select("request_id", "ts", "kind"), "request_id", "full")
    return {(r.request_id, r.received_at, r.kind, None if r.received_at is None or r.ts is None else (r.ts - r.received_at).total_seconds() * 1000)
            for r in both.collect()}


def test_requests_meet_their_outcomes(spark, small_dir, tmp_path):
    want = outcomes_of(spark, small_dir)
    found = [tuple(r) for r in jobs.request_outcome_stream_join(spark, small_dir).collect()]
    rounded = lambda rows: sorted((i, str(at), k, None if w is None else round(w, 3)) for i, at, k, w in rows)
    assert rounded(found) == rounded(want)
    # outcomes without a request, both logs in many files out of order
    requests = spark.read.parquet(f"{small_dir}/quote_requests.parquet").where("request_id > '3'")
    requests.repartition(4, F.xxhash64("request_id", "logged_at")).write.parquet(f"{tmp_path}/quote_requests.parquet")
    spark.read.parquet(f"{small_dir}/service_events.parquet").repartition(4, F.xxhash64("event_id", "logged_at")).write.parquet(f"{tmp_path}/service_events.parquet")
    found = [tuple(r) for r in jobs.request_outcome_stream_join(spark, str(tmp_path), lateness="400 days", files_per_trigger=1).collect()]
    assert any(at is None for _, at, _, _ in found) and rounded(found) == rounded(outcomes_of(spark, tmp_path))
