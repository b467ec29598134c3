"""Serving-log and feedback jobs: counters, histograms, budgets, error trends, joins of the logs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.functions.payloads import mapping_as_json
from premia.operators import models, validation
from premia.plans.common import run_of, start, with_prediction
from premia.session import new_run_dir
from premia.sources import tables
from premia.spec import APPLICANTS

# Cumulative bucket bounds of the service histograms.
LATENCY_BOUNDS_S = ["0.001", "0.005", "0.01", "0.025", "0.05", "0.1", "0.2", "0.5", "1"]
PREDICTION_BOUNDS = ["1000", "5000", "10000", "20000", "30000", "50000", "100000"]
# Risk bands of a predicted charge: below the first cut Low, below the second Medium.
RISK_CUTS = (8000.0, 20000.0)
LATENCY_BUDGET_MS = 200.0
DEGRADATION_PCT = 10.0


def risk_band_expr(pred) -> F.Column:
    lo, hi = RISK_CUTS
    return F.when(pred < lo, "Low Risk").when(pred < hi, "Medium Risk").when(pred.isNotNull(), "High Risk")


def _predictions(spark, data_dir):
    return tables.events(spark, data_dir, F.col("kind") == "prediction")


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / Medium / High risk label of every served prediction."""
    start(spark)
    return _predictions(spark, data_dir).select("event_id", "predicted_charge",
                                                risk_band_expr(F.col("predicted_charge")).alias("band"))


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals over the whole serving log (each event once)."""
    start(spark)
    k = F.col("kind")
    return tables.events(spark, data_dir).agg(
        F.count_if(k.isin("prediction", "error")).alias("requests"), F.count_if(k == "error").alias("failures"),
        F.count_if(k == "feedback").alias("feedback"), F.count_if(k == "model_reload").alias("reloads"))


def cumulative_histogram(df: DataFrame, x, bounds: list[str]) -> DataFrame:
    """(le, count, value): cumulative counts of x <= bound, '+Inf', then 'sum' and 'count' rows; one pass."""
    aggs = [F.count_if(x <= F.lit(float(b))).alias(f"b{i}") for i, b in enumerate(bounds)]
    aggs += [F.count(x).alias("n"), F.sum(x).alias("s")]
    wide = df.where(x.isNotNull()).agg(*aggs)
    rows = [F.struct(F.lit(b).alias("le"), F.col(f"b{i}").cast("bigint").alias("count"),
                     F.lit(None).cast("double").alias("value")) for i, b in enumerate(bounds)]
    rows.append(F.struct(F.lit("+Inf").alias("le"), F.col("n").cast("bigint").alias("count"),
                         F.lit(None).cast("double").alias("value")))
    rows.append(F.struct(F.lit("sum").alias("le"), F.lit(None).cast("bigint").alias("count"),
                         F.col("s").cast("double").alias("value")))
    rows.append(F.struct(F.lit("count").alias("le"), F.col("n").cast("bigint").alias("count"),
                         F.col("n").cast("double").alias("value")))
    return wide.select(F.inline(F.array(*rows)))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative latency histogram of successful predictions, in seconds."""
    start(spark)
    return cumulative_histogram(_predictions(spark, data_dir), F.col("latency_ms") / 1000.0, LATENCY_BOUNDS_S)


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative histogram of predicted charges."""
    start(spark)
    return cumulative_histogram(_predictions(spark, data_dir), F.col("predicted_charge"), PREDICTION_BOUNDS)


def latency_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean latency per UTC day and model version against the 200 ms budget."""
    start(spark)
    p = _predictions(spark, data_dir).where(F.col("latency_ms").isNotNull())
    g = p.groupBy(F.to_date("ts").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("latency_ms").alias("mean_latency_ms"))
    return g.withColumn("breach", F.col("mean_latency_ms") > LATENCY_BUDGET_MS)


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p95, p99 latency per day (mergeable sketches, rank error well within 1%)."""
    start(spark)
    p = _predictions(spark, data_dir).where(F.col("latency_ms").isNotNull())
    g = p.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], 10000).alias("q"))
    return g.select("day", "rows", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms"))


def valid_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_feedback(tables.feedback(spark, data_dir)).where("valid").drop("valid", "errors")


def feedback_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute and signed error of each distinct valid submission, features re-rendered as JSON."""
    start(spark)
    fb = valid_feedback(spark, data_dir)
    d = F.col("actual_charge") - F.col("predicted_charge")
    return fb.select("prediction_id", "submitted_at", F.abs(d).alias("error"), d.alias("signed_error"),
                     mapping_as_json(F.col("input_features")).alias("features_json"))


def feedback_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feedback whose features parse into all six raw features, as applicant-format rows."""
    fb = valid_feedback(spark, data_dir)
    v = F.try_parse_json(mapping_as_json(F.col("input_features")))
    typed = {}
    for c, t in APPLICANTS.columns:
        if c == APPLICANTS.label:
            continue
        typed[c] = F.try_variant_get(v, f"$.{c}", "string" if t == "string" else t)
    out = fb.select("prediction_id", *[e.alias(c) for c, e in typed.items()],
                    F.col("actual_charge").alias("charges"), "submitted_at")
    complete = F.lit(True)
    for c in typed:
        complete = complete & F.col(c).isNotNull()
    return out.where(complete)


def feedback_to_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feedback as a new raw applicant batch (written), for drift checks and retraining."""
    start(spark)
    out_dir = new_run_dir(spark, "feedback_rows")
    feedback_training_rows(spark, data_dir).write.parquet(os.path.join(out_dir, "batch"))
    return spark.read.parquet(os.path.join(out_dir, "batch"))


def feedback_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (ISO Monday, UTC) RMSE, MAE and bias of served predictions against feedback."""
    start(spark)
    fb = valid_feedback(spark, data_dir)
    e = F.col("actual_charge") - F.col("predicted_charge")
    return fb.groupBy(F.to_date(F.date_trunc("week", "submitted_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"),
        F.avg(e).alias("bias"))


def feedback_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of predictions that receive feedback, and feedback ids naming no prediction.

    A full outer join of the two distinct id sets on the id (shuffled on
    the key; ids are unique on each side, so no key is hot), then one
    aggregate of flags.
    """
    start(spark)
    preds = _predictions(spark, data_dir).select(F.col("request_id").alias("id")).where("id IS NOT NULL").distinct().withColumn("p", F.lit(True))
    fb = (tables.read_table(spark, data_dir, "feedback_submissions").where(F.col("prediction_id").isNotNull())
          .select(F.col("prediction_id").alias("id")).distinct().withColumn("f", F.lit(True)))
    j = preds.join(fb, "id", "full_outer")
    a = j.agg(F.count_if(F.col("p")).alias("predictions"), F.count_if(F.col("p") & F.col("f")).alias("with_feedback"),
              F.count_if(F.col("f")).alias("feedback_ids"), F.count_if(F.col("f") & F.col("p").isNull()).alias("orphan_ids"))
    return a.withColumn("match_rate", F.try_divide(F.col("with_feedback").cast("double"), F.col("predictions")))


def failure_rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, failures and failure rate per served model version and client."""
    start(spark)
    ev = tables.events(spark, data_dir, F.col("kind").isin("prediction", "error"))
    g = ev.groupBy("model_version", "client_id").agg(F.count(F.lit(1)).alias("requests"),
                                                     F.count_if(F.col("kind") == "error").alias("failures"))
    return g.withColumn("failure_rate", F.col("failures") / F.col("requests"))


def labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feedback joined to its distinct prediction event (sort-merge join on the unique request id)."""
    fb = valid_feedback(spark, data_dir)
    ev = _predictions(spark, data_dir).select(F.col("request_id").alias("prediction_id"), "model_version",
                                              F.col("predicted_charge").alias("served_charge"))
    return fb.join(ev, "prediction_id")


def live_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served versions compared on labelled live traffic, ranked by RMSE."""
    start(spark)
    lab = labelled_predictions(spark, data_dir)
    m = models.regression_metrics(lab, "actual_charge", "served_charge", by=["model_version"]).drop("r2")
    # ranking the per-version result, not the data
    w = Window.partitionBy(F.lit(1)).orderBy("rmse", "model_version")
    return m.withColumn("rank", F.row_number().over(w))


def rmse_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per served version: RMSE on labelled traffic against the run's recorded test RMSE."""
    start(spark)
    lab = labelled_predictions(spark, data_dir)
    m = models.regression_metrics(lab, "actual_charge", "served_charge", by=["model_version"])
    runs = tables.read_table(spark, data_dir, "model_runs").select("model_version", F.col("test_rmse").alias("baseline_rmse"))
    j = m.join(runs, "model_version", "left")
    pct = F.when(F.col("baseline_rmse") != 0,
                 (F.col("rmse") - F.col("baseline_rmse")) / F.col("baseline_rmse") * 100)
    return j.select("model_version", "rows", "rmse", "baseline_rmse", pct.alias("degradation_pct"),
                    F.coalesce(pct > DEGRADATION_PCT, F.lit(False)).alias("degraded"))


def segment_error_report(spark: SparkSession, data_dir: str, version: str = "5") -> DataFrame:
    """Production-model error on labelled feedback by smoker and region (lower-cased, trimmed).

    Events that lack their prediction have no error and aren't counted.
    """
    start(spark)
    lab = labelled_predictions(spark, data_dir).where((F.col("model_version") == version) & F.col("served_charge").isNotNull())
    v = F.try_parse_json(mapping_as_json(F.col("input_features")))
    seg = lab.select(F.lower(F.trim(F.try_variant_get(v, "$.smoker", "string"))).alias("smoker"),
                     F.lower(F.trim(F.try_variant_get(v, "$.region", "string"))).alias("region"),
                     "actual_charge", "served_charge").where(F.col("smoker").isNotNull() & F.col("region").isNotNull())
    e = F.col("actual_charge") - F.col("served_charge")
    return seg.groupBy("smoker", "region").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(e * e)).alias("rmse"),
                                               F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"))


def daily_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: traffic, failures, latency, share of high-risk predictions and feedback error."""
    start(spark)
    k = F.col("kind")
    ev = tables.events(spark, data_dir).groupBy(F.to_date("ts").alias("day")).agg(
        F.count_if(k.isin("prediction", "error")).alias("requests"), F.count_if(k == "error").alias("failures"),
        F.avg(F.when(k == "prediction", F.col("latency_ms"))).alias("mean_latency_ms"),
        F.try_divide(F.count_if((k == "prediction") & (F.col("predicted_charge") >= RISK_CUTS[1])).cast("double"),
                     F.count_if(k == "prediction")).alias("high_risk_share"))
    fb = valid_feedback(spark, data_dir).groupBy(F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("feedback_rows"),
        F.avg(F.abs(F.col("actual_charge") - F.col("predicted_charge"))).alias("feedback_mae"))
    j = ev.join(fb, "day", "full_outer")
    return j.select("day", F.coalesce("requests", F.lit(0)).alias("requests"),
                    F.coalesce("failures", F.lit(0)).alias("failures"), "mean_latency_ms", "high_risk_share",
                    F.coalesce("feedback_rows", F.lit(0)).alias("feedback_rows"), "feedback_mae")


def client_traffic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client per UTC day and each client's share of the day.

    The day totals come from a window partitioned by day over the
    aggregated (day, client) rows, never over raw requests, so the dominant
    client only ever adds one row per day.
    """
    start(spark)
    q = tables.requests(spark, data_dir)
    g = q.groupBy(F.to_date("received_at").alias("day"), "client_id").agg(F.count(F.lit(1)).alias("requests"))
    return g.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy("day")))


def batch_score_applicants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record scored by the production trees and banded, written partitioned by batch.

    Dynamic partition overwrite: a rerun replaces only the batches it writes.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "batch_scores")
    run = run_of(spark, data_dir, alias="production")
    raw = tables.applicants(spark, data_dir)
    scored = (with_prediction(spark, data_dir, encode_keep_batch(raw), run)
              .select("record_id", "batch", "prediction", risk_band_expr(F.col("prediction")).alias("band"),
                      F.lit(run["model_version"]).alias("model_version")))
    (scored.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(os.path.join(out_dir, "scores")))
    return spark.read.parquet(os.path.join(out_dir, "scores")).select(
        "record_id", "batch", "prediction", "band", "model_version")


def encode_keep_batch(raw: DataFrame) -> DataFrame:
    from premia.plans.drift import encode_keep
    return encode_keep(raw, "batch")


# ------------------------------------------------------------------ reference SQL (DuckDB)

_EVENTS = "(SELECT DISTINCT ON (event_id) * FROM service_events)"
_PRED = f"(SELECT * FROM {_EVENTS} WHERE kind = 'prediction')"
_VALID_FEEDBACK = """(SELECT DISTINCT * FROM feedback_submissions WHERE prediction_id IS NOT NULL AND prediction_id <> ''
  AND actual_charge >= 0 AND predicted_charge >= 0 AND input_features IS NOT NULL)"""


def _utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


RISK_BAND_SQL = f"""SELECT event_id, predicted_charge,
  CASE WHEN predicted_charge < 8000 THEN 'Low Risk' WHEN predicted_charge < 20000 THEN 'Medium Risk'
       WHEN predicted_charge IS NOT NULL THEN 'High Risk' END AS band FROM {_PRED}"""

REQUEST_COUNTERS_SQL = f"""SELECT count(*) FILTER (WHERE kind IN ('prediction', 'error')) AS requests,
  count(*) FILTER (WHERE kind = 'error') AS failures, count(*) FILTER (WHERE kind = 'feedback') AS feedback,
  count(*) FILTER (WHERE kind = 'model_reload') AS reloads FROM {_EVENTS}"""


def _histogram_sql(x: str, bounds: list[str], where: str) -> str:
    parts = [f"SELECT '{b}' AS le, count(*) FILTER (WHERE x <= {float(b)!r}) AS count, NULL::DOUBLE AS value FROM v"
             for b in bounds]
    parts += ["SELECT '+Inf', count(*), NULL FROM v", "SELECT 'sum', NULL, sum(x) FROM v",
              "SELECT 'count', count(*), count(*)::DOUBLE FROM v"]
    return f"WITH v AS (SELECT {x} AS x FROM {_PRED} WHERE {where})\n" + "\nUNION ALL\n".join(parts)


LATENCY_HISTOGRAM_SQL = _histogram_sql("latency_ms / 1000.0", LATENCY_BOUNDS_S, "latency_ms IS NOT NULL")
PREDICTION_HISTOGRAM_SQL = _histogram_sql("predicted_charge", PREDICTION_BOUNDS, "predicted_charge IS NOT NULL")

LATENCY_BUDGET_SQL = f"""SELECT {_utc_day('ts')} AS day, model_version, count(*) AS rows, avg(latency_ms) AS mean_latency_ms,
  avg(latency_ms) > 200 AS breach FROM {_PRED} WHERE latency_ms IS NOT NULL GROUP BY ALL"""

FEEDBACK_ERROR_TREND_SQL = f"""SELECT CAST(date_trunc('week', timezone('UTC', submitted_at)) AS DATE) AS week, count(*) AS rows,
  sqrt(avg((actual_charge - predicted_charge) ^ 2)) AS rmse, avg(abs(actual_charge - predicted_charge)) AS mae,
  avg(actual_charge - predicted_charge) AS bias FROM {_VALID_FEEDBACK} GROUP BY ALL"""

FEEDBACK_MATCH_RATE_SQL = f"""WITH p AS (SELECT DISTINCT request_id AS id FROM {_PRED} WHERE request_id IS NOT NULL),
f AS (SELECT DISTINCT prediction_id AS id FROM feedback_submissions WHERE prediction_id IS NOT NULL)
SELECT (SELECT count(*) FROM p) AS predictions, (SELECT count(*) FROM p SEMI JOIN f USING (id)) AS with_feedback,
  (SELECT count(*) FROM f) AS feedback_ids, (SELECT count(*) FROM f ANTI JOIN p USING (id)) AS orphan_ids,
  (SELECT count(*) FROM p SEMI JOIN f USING (id)) / (SELECT count(*) FROM p) AS match_rate"""

FAILURE_RATE_BY_VERSION_SQL = f"""SELECT model_version, client_id, count(*) AS requests,
  count(*) FILTER (WHERE kind = 'error') AS failures, count(*) FILTER (WHERE kind = 'error') / count(*) AS failure_rate
FROM {_EVENTS} WHERE kind IN ('prediction', 'error') GROUP BY ALL"""

_LABELLED = f"""(SELECT f.*, e.model_version, e.predicted_charge AS served_charge FROM {_VALID_FEEDBACK} f
  JOIN {_PRED} e ON f.prediction_id = e.request_id)"""

LIVE_MODEL_COMPARISON_SQL = f"""SELECT model_version, count(*) AS rows, sqrt(avg((actual_charge - served_charge) ^ 2)) AS rmse,
  avg(abs(actual_charge - served_charge)) AS mae,
  row_number() OVER (ORDER BY sqrt(avg((actual_charge - served_charge) ^ 2)), model_version) AS rank
FROM {_LABELLED} GROUP BY model_version"""

RMSE_DEGRADATION_SQL = f"""WITH m AS (SELECT model_version, count(*) AS rows, sqrt(avg((actual_charge - served_charge) ^ 2)) AS rmse
  FROM {_LABELLED} GROUP BY model_version)
SELECT m.model_version, rows, rmse, r.test_rmse AS baseline_rmse,
  CASE WHEN r.test_rmse <> 0 THEN (rmse - r.test_rmse) / r.test_rmse * 100 END AS degradation_pct,
  coalesce(CASE WHEN r.test_rmse <> 0 THEN (rmse - r.test_rmse) / r.test_rmse * 100 END > 10, false) AS degraded
FROM m LEFT JOIN model_runs r USING (model_version)"""

DAILY_SERVICE_REPORT_SQL = f"""WITH e AS (SELECT {_utc_day('ts')} AS day,
    count(*) FILTER (WHERE kind IN ('prediction', 'error')) AS requests, count(*) FILTER (WHERE kind = 'error') AS failures,
    avg(latency_ms) FILTER (WHERE kind = 'prediction') AS mean_latency_ms,
    count(*) FILTER (WHERE kind = 'prediction' AND predicted_charge >= 20000)
      / nullif(count(*) FILTER (WHERE kind = 'prediction'), 0) AS high_risk_share
  FROM {_EVENTS} GROUP BY ALL),
f AS (SELECT {_utc_day('submitted_at')} AS day, count(*) AS feedback_rows,
    avg(abs(actual_charge - predicted_charge)) AS feedback_mae FROM {_VALID_FEEDBACK} GROUP BY ALL)
SELECT coalesce(e.day, f.day) AS day, coalesce(requests, 0) AS requests, coalesce(failures, 0) AS failures,
  mean_latency_ms, high_risk_share, coalesce(feedback_rows, 0) AS feedback_rows, feedback_mae
FROM e FULL OUTER JOIN f ON e.day = f.day"""

CLIENT_TRAFFIC_BY_DAY_SQL = """WITH q AS (SELECT DISTINCT ON (request_id) * FROM quote_requests),
g AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, client_id, count(*) AS requests FROM q GROUP BY ALL)
SELECT day, client_id, requests, requests / sum(requests) OVER (PARTITION BY day) AS share FROM g"""

SERVICE_MONITORING_STREAM_SQL = f"""SELECT date_trunc('hour', timezone('UTC', ts)) AS hour,
  count(*) FILTER (WHERE kind IN ('prediction', 'error')) AS requests, count(*) FILTER (WHERE kind = 'error') AS failures,
  count(*) FILTER (WHERE kind = 'feedback') AS feedback, avg(latency_ms) FILTER (WHERE kind = 'prediction') AS mean_latency_ms,
  avg(latency_ms) FILTER (WHERE kind = 'prediction') > 200 AS latency_breach
FROM {_EVENTS} GROUP BY ALL"""

REQUEST_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM quote_requests"

FEEDBACK_LOG_STREAM_SQL = f"""SELECT submitted_at, prediction_id, actual_charge, predicted_charge,
  abs(actual_charge - predicted_charge) AS error, input_features FROM {_VALID_FEEDBACK}"""
