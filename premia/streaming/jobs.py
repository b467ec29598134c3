"""Streaming jobs: scoring, feedback log, monitoring, dedup, drift by day, joins, model refresh."""

from __future__ import annotations

import json
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators import drift as drift_ops
from premia.operators import encoding, models, validation
from premia.plans.common import FEATURES, run_of, start, training_batch
from premia.plans.explanations import background
from premia.session import new_run_dir
from premia.sources import tables
from premia.spec import APPLICANTS
from premia.streaming.logs import batch_path, drain, each_row_once, folder_stream, log_stream

SERVED_VERSION = "3"
LATENCY_BUDGET_MS = 200.0
REGISTRY_SCHEMA = "published bigint, model string"
OUTCOME_SCHEMA = ("request_id string, received_at timestamp, status string, errors array<string>, "
                  "prediction double, model_version string")


# ------------------------------------------------------------------ model registry (a table on shared storage)

def publish_linear_model(spark: SparkSession, data_dir: str, version: str, registry: str) -> None:
    """Add a linear run's weights to the registry as its current model."""
    run = run_of(spark, data_dir, version=version)
    w = models.linear_weights(tables.read_table(spark, data_dir, "linear_weights"), run["run_id"])
    doc = {"model_name": run["model_name"], "model_version": run["model_version"], "weights": w}
    row = spark.createDataFrame([(time.time_ns(), json.dumps(doc))], REGISTRY_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(registry)


def current_model(spark: SparkSession, registry: str) -> dict:
    newest = spark.read.schema(REGISTRY_SCHEMA).parquet(registry).agg(F.max_by("model", "published")).first()
    return json.loads(newest[0])


def score_requests(df: DataFrame, model: dict) -> DataFrame:
    """Outcome of each request: 'ok' with a prediction, or 'rejected' with its errors."""
    v = validation.validate_requests(df)
    # one pass, no join: the encoded features are projected next to the validity flag
    enc = v.select("request_id", "received_at", "valid", "errors", *_feature_cols())
    return enc.select("request_id", "received_at",
                      F.when(F.col("valid"), "ok").otherwise("rejected").alias("status"), "errors",
                      F.when(F.col("valid"), models.linear_prediction(model["weights"])).alias("prediction"),
                      F.lit(model["model_version"]).alias("model_version"))


def _score_batch_writer(out_dir: str, registry: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        model = current_model(batch.sparkSession, registry)  # picked up anew at every micro-batch boundary
        scored = score_requests(batch, model).persist()
        scored.write.mode("overwrite").parquet(batch_path(os.path.join(out_dir, "outcomes"), batch_id))
        (scored.where(F.col("status") == "rejected")
         .write.mode("overwrite").parquet(batch_path(os.path.join(out_dir, "rejected"), batch_id)))
        scored.unpersist()
    return write


def score_request_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quote requests as a stream: validate, encode, predict with the served model; one outcome each.

    Copies are dropped whenever they arrive.  Each micro-batch reads
    the registry's current model, writes outcomes and a side output of
    rejected requests under its batch id (a replay rewrites the same folder),
    and the checkpoint lets a stopped run resume without loss or repeats.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "score_stream")
    registry = os.path.join(out_dir, "registry")
    publish_linear_model(spark, data_dir, SERVED_VERSION, registry)
    stream = log_stream(spark, data_dir, "quote_requests")
    drain(each_row_once(stream, ["request_id"], "received_at", out_dir, _score_batch_writer(out_dir, registry)), os.path.join(out_dir, "_checkpoint"))
    return spark.read.schema(OUTCOME_SCHEMA).parquet(os.path.join(out_dir, "outcomes"))


def request_attributions_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored requests of the stream with a feature-to-attribution map (linear model, fixed background)."""
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "attributions_stream")
    run = run_of(spark, data_dir, version=SERVED_VERSION)
    w = models.linear_weights(tables.read_table(spark, data_dir, "linear_weights"), run["run_id"])
    means = background(spark, data_dir).agg(*[F.avg(f).alias(f) for f in FEATURES]).first().asDict()
    shap = [F.lit(w.get(f, 0.0)) * (F.col(f) - F.lit(means[f])) for f in FEATURES]
    sink = os.path.join(out_dir, "attributions")

    def write(batch: DataFrame, batch_id: int) -> None:
        feats = encoding.featurize(validation.validate_requests(batch))
        out = feats.select("request_id", models.linear_prediction(w).alias("prediction"),
                           F.map_from_arrays(F.array(*[F.lit(f) for f in FEATURES]), F.array(*shap)).alias("attributions"))
        out.write.mode("overwrite").parquet(batch_path(sink, batch_id))

    stream = log_stream(spark, data_dir, "quote_requests")
    drain(each_row_once(stream, ["request_id"], "received_at", out_dir, write), os.path.join(out_dir, "_checkpoint"))
    return spark.read.parquet(sink).drop("batch")


def feedback_log_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Feedback appended to an append-only log with its absolute error; invalid rows quarantined with reasons."""
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "feedback_log")
    stream = log_stream(spark, data_dir, "feedback_submissions")
    cols = ["prediction_id", "submitted_at", "actual_charge", "predicted_charge", "input_features"]

    def write(batch: DataFrame, batch_id: int) -> None:
        b = validation.validate_feedback(batch)
        (b.where("valid").select("submitted_at", "prediction_id", "actual_charge", "predicted_charge",
                                 F.abs(F.col("actual_charge") - F.col("predicted_charge")).alias("error"),
                                 "input_features")
         .write.mode("overwrite").parquet(batch_path(os.path.join(out_dir, "log"), batch_id)))
        b.where("NOT valid").write.mode("overwrite").parquet(batch_path(os.path.join(out_dir, "quarantine"), batch_id))

    drain(each_row_once(stream, cols, "submitted_at", out_dir, write), os.path.join(out_dir, "_checkpoint"))
    return spark.read.parquet(os.path.join(out_dir, "log")).drop("batch")


def request_log_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per request id from the request log stream; late rows included."""
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "request_dedup")
    sink = os.path.join(out_dir, "requests")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(sink, batch_id))

    stream = log_stream(spark, data_dir, "quote_requests")
    drain(each_row_once(stream, ["request_id"], "received_at", out_dir, write), os.path.join(out_dir, "_checkpoint"))
    return spark.read.parquet(sink).select("request_id", "received_at", "logged_at", "client_id", "user_agent", "body")


def _hourly_counters(events: DataFrame) -> DataFrame:
    k = F.col("kind")
    return events.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count_if(k.isin("prediction", "error")).alias("requests"), F.count_if(k == "error").alias("failures"),
        F.count_if(k == "feedback").alias("feedback"),
        F.sum(F.when(k == "prediction", F.col("latency_ms"))).alias("latency_ms"),
        F.count(F.when(k == "prediction", F.col("latency_ms"))).alias("timed"))


def service_monitoring_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly service counters and the latency check from the serving log stream.

    Each micro-batch adds its own counts; those of an hour are added up when they are read, late rows included.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "service_monitoring")
    sink = os.path.join(out_dir, "hourly")

    def write(batch: DataFrame, batch_id: int) -> None:
        _hourly_counters(batch).write.mode("overwrite").parquet(batch_path(sink, batch_id))

    stream = log_stream(spark, data_dir, "service_events")
    drain(each_row_once(stream, ["event_id"], "ts", out_dir, write), os.path.join(out_dir, "_checkpoint"))
    counts = ["requests", "failures", "feedback"]
    h = spark.read.parquet(sink).groupBy("hour").agg(*[F.sum(c).alias(c) for c in counts],
                                                     F.try_divide(F.sum("latency_ms"), F.sum("timed")).alias("mean_latency_ms"))
    return h.select("hour", *counts, "mean_latency_ms", (F.col("mean_latency_ms") > LATENCY_BUDGET_MS).alias("latency_breach"))


def windowed_counters_with_watermark(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten-minute request counters in append mode: a window is emitted once the watermark passes it.

    Rows later than the watermark (one hour behind the newest event time)
    are dropped.  Windows still open when the stream ends are not emitted.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "windowed_counters")
    stream = log_stream(spark, data_dir, "service_events", files_per_trigger=1)
    k = F.col("kind")
    counts = (stream.withWatermark("ts", "1 hour").dropDuplicatesWithinWatermark(["event_id"])
              .groupBy(F.window("ts", "10 minutes").alias("w"))
              .agg(F.count_if(k.isin("prediction", "error")).alias("requests"),
                   F.count_if(k == "error").alias("failures"), F.count_if(k == "feedback").alias("feedback")))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "requests", "failures", "feedback")
    sink = os.path.join(out_dir, "counters")
    drain(out.writeStream.format("parquet").option("path", sink).outputMode("append"),
          os.path.join(out_dir, "_checkpoint"), spark)
    return spark.read.parquet(sink)


def drift_by_window(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-day PSI of each request feature against the training histogram, from the request stream.

    Each micro-batch adds its counts by day, feature and bin, late rows in their own day; the index is computed
    from the sums.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "drift_by_window")
    ref = training_batch(spark, data_dir).encoded
    bins = drift_ops.fit_bins(ref, FEATURES)
    ref_counts = drift_ops.reference_counts(ref, bins)
    sink = os.path.join(out_dir, "counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        valid = validation.validate_requests(batch).where("valid").withColumn("day", F.to_date("received_at"))
        counts = drift_ops.bin_counts(valid.select("day", "request_id", *_feature_cols()), bins, group_by=["day"])
        counts.write.mode("overwrite").parquet(batch_path(sink, batch_id))

    stream = log_stream(spark, data_dir, "quote_requests")
    drain(each_row_once(stream, ["request_id"], "received_at", out_dir, write), os.path.join(out_dir, "_checkpoint"))
    c = spark.read.parquet(sink).groupBy("day", "f", "code").agg(F.sum("n").alias("n"))
    return drift_ops.psi_from_counts(c, bins, ref_counts, group_by=["day"]).select(
        "day", "feature", "psi", "rows", "n_out_of_range")


def _feature_cols():
    cols = []
    for c in APPLICANTS.raw_features:
        if c in APPLICANTS.binary:
            cols.append((F.col(c) == APPLICANTS.binary[c][0]).cast("double").alias(c))
        elif c in APPLICANTS.one_hot:
            cols.extend((F.col(c) == lvl).cast("double").alias(f"{c}_{lvl}") for lvl in APPLICANTS.one_hot[c][1:])
        else:
            cols.append(F.col(c).cast("double").alias(c))
    return cols



PROMOTED_VERSION = "6"


def streaming_model_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score a running request stream and switch models at a micro-batch boundary without stopping.

    The request log is replayed into a landing folder in two deliveries
    (before and after the middle of its time span).  One continuously
    running query scores the first delivery with the served model; then a
    newer run is promoted in the registry and the second delivery arrives.
    The next micro-batch reads the registry and scores with the new model.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "model_refresh")
    registry = os.path.join(out_dir, "registry")
    landing = os.path.join(out_dir, "landing")
    publish_linear_model(spark, data_dir, SERVED_VERSION, registry)
    log = tables.read_table(spark, data_dir, "quote_requests")
    mid = log.agg(F.max("received_at").alias("hi"), F.min("received_at").alias("lo")).select(
        F.timestamp_seconds((F.unix_seconds("hi") + F.unix_seconds("lo")) / 2).alias("mid")).first()["mid"]
    first, second = log.where(F.col("received_at") < F.lit(mid)), log.where(F.col("received_at") >= F.lit(mid))
    first.write.mode("errorifexists").parquet(landing)
    stream = folder_stream(spark, landing, "quote_requests", files_per_trigger=1000)
    q = (each_row_once(stream, ["request_id"], "received_at", out_dir, _score_batch_writer(out_dir, registry))
         .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
         .trigger(processingTime="1 second").start())
    try:
        q.processAllAvailable()
        publish_linear_model(spark, data_dir, PROMOTED_VERSION, registry)
        second.write.mode("append").parquet(landing)
        q.processAllAvailable()
    finally:
        q.stop()
    return spark.read.schema(OUTCOME_SCHEMA).parquet(os.path.join(out_dir, "outcomes"))


#: An outcome belongs to a request if it comes this long before or after it, at most.
JOIN_BEFORE, JOIN_AFTER = "1 hour", "1 day"


def request_outcome_stream_join(spark: SparkSession, data_dir: str, out_dir: str | None = None, lateness: str = "4 days",
                                files_per_trigger: int = 100) -> DataFrame:
    """Each request with its outcome, from the request log and the serving log read as streams; either may lack the other.

    Rows wait for their counterpart in the join's state until the event time of both logs has moved on by ``lateness``.
    That must exceed the delay with which rows reach the logs, since later ones are dropped.  What still waits when the logs
    end is read from the state and added, so that every request and every outcome has its row.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "request_outcomes")
    requests = (log_stream(spark, data_dir, "quote_requests", files_per_trigger).withWatermark("received_at", lateness)
                .dropDuplicatesWithinWatermark(["request_id"]).select(F.col("request_id").alias("asked"), "received_at"))
    outcomes = (log_stream(spark, data_dir, "service_events", files_per_trigger).where(F.col("kind").isin("prediction", "error"))
                .withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["event_id"])
                .select(F.col("request_id").alias("served"), "ts", F.col("kind").alias("outcome_kind")))
    near = F.expr(f"asked = served AND ts >= received_at - INTERVAL {JOIN_BEFORE} AND ts <= received_at + INTERVAL {JOIN_AFTER}")
    sink, checkpoint = os.path.join(out_dir, "joined"), os.path.join(out_dir, "_checkpoint")
    joined = requests.join(outcomes, near, "full_outer")
    drain(joined.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    done = spark.read.schema(joined.schema).parquet(sink)
    operator = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'symmetricHashJoin'").first()["operatorId"]

    def waiting(side: str, key: str) -> DataFrame:
        state = spark.read.format("statestore").option("operatorId", operator).option("joinSide", side).load(checkpoint)
        return state.select("value.*").join(done.select(key), key, "left_anti")

    rows = done.unionByName(waiting("left", "asked"), allowMissingColumns=True).unionByName(waiting("right", "served"), allowMissingColumns=True)
    wait = (F.unix_micros("ts") - F.unix_micros("received_at")) / 1000.0
    return rows.select(F.coalesce("asked", "served").alias("request_id"), "received_at", "outcome_kind", wait.alias("wait_ms"))
