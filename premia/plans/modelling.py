"""Model jobs: fit the five kinds, score saved models, measure, compare and retrain."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premia.operators import boosting, explain, models, moments, profile, scaling, splits
from premia.plans.common import (FEATURES, clean_batch, encode_raw, linear_prediction_strict, with_prediction,
                                 run_of, all_runs, start, training_batch)
from premia.plans.drift import encode_keep
from premia.plans.preparation import (HOLDOUT, SEED, TEST_SIZE, raw_holdout_split_job, split_and_scale, with_split,
                                      write_ingested, write_scaled)
from premia.session import new_run_dir
from premia.sources import reports, tables
from premia.sources.ledger import Ledger
from premia.spec import APPLICANTS

# Configured hyper-parameters of each model kind.
KIND_PARAMS = {
    "linear_regression": {},
    "ridge": {"alpha": 1.0},
    "lasso": {"alpha": 1.0},
    "random_forest": {"n_estimators": 100, "max_depth": 5, "random_state": 42},
    "xgboost": {"n_estimators": 300, "learning_rate": 0.05, "max_depth": 6, "subsample": 0.8,
                "colsample_bytree": 0.8, "min_child_weight": 3, "random_state": 42},
}
ACTIVE_KIND = "lasso"
LATENCY_BUDGET_MS = 200.0
NEW_BATCH = "weekly-25"
ENCODED_COLUMNS = ["record_id", *FEATURES, "charges"]


def _prepared(spark, data_dir):
    """(split frame of unscaled encoded rows, scaler fitted on its train part)."""
    return split_and_scale(training_batch(spark, data_dir).encoded)


def save_fit(train: DataFrame, scaler: dict, kind: str, out_dir: str, params: dict | None = None):
    """A model of any kind, fitted on ``train`` and saved with its scaler; it scores unscaled rows.

    A boosted fit that was stopped goes on where it was when called again with the same ``out_dir``.
    """
    params = KIND_PARAMS[kind] | (params or {})
    path = os.path.join(out_dir, "model", kind)
    if kind == "xgboost":
        nodes = boosting.fit(train, FEATURES, "charges", "record_id", boosting.Settings.of(params), path)
        model = models.Ensemble(nodes, "model")
    else:
        model = models.fit_model(train, FEATURES, "charges", kind, params, scaler)
        model.write().save(path)
    scaling.scaler_table(train.sparkSession, scaler).write.mode("errorifexists").parquet(os.path.join(out_dir, "scaler", kind))
    return model


def _fit(spark, split, scaler, kind, out_dir, params=None):
    return save_fit(split.where(F.col("split") == "train").drop("split"), scaler, kind, out_dir, params)


def _weights_frame(spark, model):
    w = models.fitted_weights(model, FEATURES)
    return spark.createDataFrame(list(w.items()), "term string, weight double")


def _fit_linear_kind(spark, data_dir, kind):
    start(spark)
    out_dir = new_run_dir(spark, f"fit_{kind}")
    split, scaler = _prepared(spark, data_dir)
    model = _fit(spark, split, scaler, kind, out_dir)
    return _weights_frame(spark, model)


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with intercept on the scaled train split; (term, weight); saved with its scaler."""
    return _fit_linear_kind(spark, data_dir, "linear_regression")


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge, alpha 1 (SSE + alpha*|w|^2), on the scaled train split."""
    return _fit_linear_kind(spark, data_dir, "ridge")


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso, alpha 1 (SSE/(2n) + alpha*|w|_1), on the scaled train split."""
    return _fit_linear_kind(spark, data_dir, "lasso")


def _fit_tree_kind(spark, data_dir, kind):
    start(spark)
    out_dir = new_run_dir(spark, f"fit_{kind}")
    split, scaler = _prepared(spark, data_dir)
    model = _fit(spark, split, scaler, kind, out_dir)
    fp = profile.dataset_fingerprint(split.where(F.col("split") == "train").drop("split"), ENCODED_COLUMNS).first()
    record = {"kind": kind, "params": KIND_PARAMS[kind], "rows": fp["rows"], "digest_sum": str(fp["digest_sum"])}
    spark.createDataFrame([(json.dumps(record),)], "record string").write.text(os.path.join(out_dir, "run"))
    test = split.where(F.col("split") == "test").drop("split")
    return model.transform(test).select("record_id", F.col("prediction").cast("double"))


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bagged regression trees (100 trees, depth 5, all features per split); test-row predictions."""
    return _fit_tree_kind(spark, data_dir, "random_forest")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (300 rounds, rate 0.05, depth 6, row and column sampling); test predictions.

    What the trees leave over is saved every few rounds, so that a stopped fit can go on.
    """
    return _fit_tree_kind(spark, data_dir, "xgboost")


def train_active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the configured kind (lasso, alpha 1) and record kind, parameters, rows and data fingerprint."""
    start(spark)
    out_dir = new_run_dir(spark, "train_active_model")
    split, scaler = _prepared(spark, data_dir)
    model = _fit(spark, split, scaler, ACTIVE_KIND, out_dir)
    train = split.where(F.col("split") == "train").drop("split")
    fp = profile.dataset_fingerprint(train, ENCODED_COLUMNS).first()
    record = {"kind": ACTIVE_KIND, "params": KIND_PARAMS[ACTIVE_KIND], "rows": fp["rows"],
              "digest_sum": str(fp["digest_sum"])}
    spark.createDataFrame([(json.dumps(record),)], "record string").write.text(os.path.join(out_dir, "run"))
    return _weights_frame(spark, model)


def _linear_run(spark, data_dir, version):
    run = run_of(spark, data_dir, version=version)
    w = models.linear_weights(tables.read_table(spark, data_dir, "linear_weights"), run["run_id"])
    return run, w


def score_linear(spark: SparkSession, data_dir: str, version: str = "3") -> DataFrame:
    """Every record, encoded from raw values (not capped), scored by a saved linear model."""
    start(spark)
    run, w = _linear_run(spark, data_dir, version)
    enc = encode_raw(tables.applicants(spark, data_dir))
    return enc.select("record_id", linear_prediction_strict(w).alias("prediction"),
                      F.lit(run["model_name"]).alias("model_name"), F.lit(run["model_version"]).alias("model_version"))


def score_tree_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record scored by the production tree ensemble (null when a tested feature is null)."""
    start(spark)
    run = run_of(spark, data_dir, alias="production")
    enc = encode_raw(tables.applicants(spark, data_dir))
    return with_prediction(spark, data_dir, enc, run).select("record_id", "prediction", F.lit(run["model_version"]).alias("model_version"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R^2 of the linear scores against charges, overall and per raw region value."""
    start(spark)
    run, w = _linear_run(spark, data_dir, "3")
    raw = tables.applicants(spark, data_dir)
    enc = encode_keep(raw.withColumn("grp", F.col("region")), "grp")
    scored = enc.select("grp", "charges", linear_prediction_strict(w).alias("prediction")).where(
        F.col("prediction").isNotNull() & F.col("charges").isNotNull())
    # one pass: each row counts in its region group (null included) and in 'all'
    both = scored.select(F.explode(F.array(F.lit("all"), F.col("grp"))).alias("grp"), "charges", "prediction")
    m = models.regression_metrics(both, "charges", "prediction", by=["grp"])
    return m.select("grp", "rows", "rmse", "mae", "r2")


def _score_runs(spark, data_dir, rows: DataFrame, runs: list[dict]) -> DataFrame:
    """Long (run_id, model_version, kind, actual, prediction) for every run over the same rows."""
    wide = rows
    for i, r in enumerate(runs):
        wide = with_prediction(spark, data_dir, wide, r, f"p{i}")
    cells = F.array(*[F.struct(F.lit(r["run_id"]).alias("run_id"), F.lit(r["model_version"]).alias("model_version"),
                               F.lit(r["kind"]).alias("kind"), F.col(f"p{i}").alias("prediction"))
                      for i, r in enumerate(runs)])
    return wide.select("charges", F.inline(cells))


def ranked(metrics: DataFrame, order_cols) -> DataFrame:
    # ranking the per-model result (one row per model), not the data
    w = Window.partitionBy(F.lit(1)).orderBy(*order_cols)
    return metrics.withColumn("rank", F.row_number().over(w))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved run scored on the clean newest batch, ranked by (rmse, version)."""
    start(spark)
    rows = clean_batch(tables.applicants(spark, data_dir, batch=NEW_BATCH))
    long = _score_runs(spark, data_dir, rows, all_runs(spark, data_dir))
    m = models.regression_metrics(long, "charges", "prediction", by=["run_id", "model_version"])
    r = ranked(m, ["rmse", "model_version"])
    return r.select("run_id", "model_version", "rmse", "mae", "r2", "rank", (F.col("rank") == 1).alias("best"))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved run scored on the unscaled test split; the lowest RMSE is chosen and recorded."""
    start(spark)
    out_dir = new_run_dir(spark, "select_best_model")
    split = with_split(training_batch(spark, data_dir).encoded)
    test = split.where(F.col("split") == "test")
    long = _score_runs(spark, data_dir, test, all_runs(spark, data_dir))
    m = models.regression_metrics(long, "charges", "prediction", by=["run_id", "model_version", "kind"])
    r = ranked(m, ["rmse", "model_version"]).select("run_id", "model_version", "kind", "rmse", "rank",
                                                     (F.col("rank") == 1).alias("chosen"))
    reports.write_report(r, os.path.join(out_dir, "ranking"))
    back = spark.read.schema("run_id string, model_version string, kind string, rmse double, rank int, chosen boolean").json(
        os.path.join(out_dir, "ranking"))
    back.where("chosen").write.json(os.path.join(out_dir, "promote"))
    return back


def evaluate_model(spark: SparkSession, data_dir: str, version: str = "3") -> DataFrame:
    """A saved linear run measured on the unscaled test split, with per-row attributions and the latency check."""
    start(spark)
    out_dir = new_run_dir(spark, "evaluate_model")
    run, w = _linear_run(spark, data_dir, version)
    enc = training_batch(spark, data_dir).encoded.persist()
    test = with_split(enc).where(F.col("split") == "test")
    scored = test.withColumn("prediction", models.linear_prediction(w))
    m = models.regression_metrics(scored, "charges", "prediction").select(
        F.lit(run["run_id"]).alias("run_id"), "rows", "rmse", "mae", "r2")
    lat = (tables.events(spark, data_dir, (F.col("kind") == "prediction") & (F.col("model_version") == version))
           .agg(F.avg("latency_ms").alias("mean_latency_ms")))
    record = m.join(lat.withColumn("run_id", F.lit(run["run_id"])), "run_id", "left").withColumn(
        "latency_warning", F.coalesce(F.col("mean_latency_ms") > LATENCY_BUDGET_MS, F.lit(False)))
    reports.write_report(record, os.path.join(out_dir, "metrics"))
    bg = splits.smallest_keys(enc, "record_id", 50, SEED, "background")
    means = bg.agg(*[F.avg(f).alias(f) for f in FEATURES]).first().asDict()
    explain.linear_background_shap(test, "record_id", w, means, FEATURES).write.parquet(
        os.path.join(out_dir, "attributions"))
    enc.unpersist()
    return spark.read.json(os.path.join(out_dir, "metrics")).select(
        "run_id", F.col("rows").cast("bigint"), "rmse", "mae", "r2")


def _kind_metrics(spark, split, scaler, kind, out_dir):
    model = _fit(spark, split, scaler, kind, out_dir)
    test = split.where(F.col("split") == "test").drop("split")
    scored = model.transform(test).select("charges", "prediction")
    return models.regression_metrics(scored, "charges", "prediction").withColumn("kind", F.lit(kind))


def train_all_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five kinds fitted on one split with their configured parameters, ranked by test RMSE."""
    start(spark)
    out_dir = new_run_dir(spark, "train_all_kinds")
    split, scaler = _prepared(spark, data_dir)
    parts = [_kind_metrics(spark, split, scaler, k, out_dir).collect()[0] for k in KIND_PARAMS]
    m = spark.createDataFrame([(p["kind"], p["rmse"], p["mae"], p["r2"]) for p in parts],
                              "kind string, rmse double, mae double, r2 double")
    reports.write_report(m, os.path.join(out_dir, "metrics"))
    return ranked(m, ["rmse", "kind"])


METRICS = "rows_train bigint, rows_test bigint, rmse double, mae double, r2 double"


def train_from_raw(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw batch to evaluated model: holdout split, ingest, split and scale, fit lasso, measure.

    Each stage is written and entered in a ledger under the fingerprint of the raw rows and its parameters.  A call
    with the ``out_dir`` of a run that was stopped goes on after the last finished stage; changed rows start anew.
    """
    start(spark)
    ledger = Ledger(spark, out_dir or new_run_dir(spark, "train_from_raw"))
    raw = tables.applicants(spark, data_dir, batch="initial")
    data = profile.dataset_fingerprint(raw, ["record_id", *APPLICANTS.column_names]).first()
    about = f"{data['rows']} rows {data['digest_sum']}"
    parts = ledger.run(f"holdout {HOLDOUT} seed {SEED} of {about}", lambda to: raw_holdout_split_job(spark, data_dir, to))
    source = os.path.join(parts, "initial")
    ingested = ledger.run(f"ingest of {about}", lambda to: write_ingested(spark.read.parquet(source), to, source))
    prepared = ledger.run(f"scale {TEST_SIZE} seed {SEED} of {about}", lambda to: write_scaled(spark.read.parquet(os.path.join(ingested, "encoded")), to))
    rows = spark.read.parquet(os.path.join(prepared, "scaled"))

    def fit(to: str) -> None:
        sums = moments.moments(rows.where("split = 'train'"), FEATURES, "charges")[()]
        weights = moments.fit_linear(sums, FEATURES, ACTIVE_KIND, KIND_PARAMS[ACTIVE_KIND]["alpha"]).unscaled()
        spark.createDataFrame(list(weights.items()), "term string, weight double").write.parquet(os.path.join(to, "weights"))
        spark.read.parquet(os.path.join(prepared, "scaler")).write.parquet(os.path.join(to, "scaler"))

    model = ledger.run(f"fit {ACTIVE_KIND} {KIND_PARAMS[ACTIVE_KIND]} of {about}", fit)

    def measure(to: str) -> None:
        weights = {r.term: r.weight for r in spark.read.parquet(os.path.join(model, "weights")).collect()}
        test = rows.where("split = 'test'").withColumn("prediction", models.linear_prediction(weights))
        n = rows.where("split = 'train'").count()
        found = models.regression_metrics(test, "charges", "prediction")
        reports.write_report(found.select(F.lit(n).alias("rows_train"), F.col("rows").alias("rows_test"), "rmse", "mae", "r2"), os.path.join(to, "metrics"))

    return reports.read_report(spark, os.path.join(ledger.run(f"measure {ACTIVE_KIND} {KIND_PARAMS[ACTIVE_KIND]} of {about}", measure), "metrics"), METRICS)


def retrain_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso on the training table alone and on it plus valid feedback rows, measured on the newest batch."""
    from premia.plans.monitoring import feedback_training_rows
    start(spark)
    out_dir = new_run_dir(spark, "retrain_from_feedback")
    base = training_batch(spark, data_dir).encoded.withColumn("record_id", F.col("record_id").cast("string"))
    fb = feedback_training_rows(spark, data_dir)
    fb = fb.where(F.size(_batch_rule_errors(fb)) == 0)
    fb_enc = clean_batch(fb.withColumn("record_id", F.concat(F.lit("feedback:"), F.col("prediction_id"),
                                                             F.lit(":"), F.col("submitted_at").cast("string"))))
    enlarged = base.unionByName(fb_enc.select(*base.columns))
    enlarged.write.parquet(os.path.join(out_dir, "enlarged"))
    enlarged = spark.read.parquet(os.path.join(out_dir, "enlarged"))
    profile.dataset_fingerprint(enlarged, ENCODED_COLUMNS).write.json(os.path.join(out_dir, "fingerprint"))
    new = clean_batch(tables.applicants(spark, data_dir, batch=NEW_BATCH))
    out = []
    for name, table in (("current", base), ("retrained", enlarged)):
        split, scaler = split_and_scale(table)
        model = _fit(spark, split, scaler, ACTIVE_KIND, os.path.join(out_dir, name))
        n_train = split.where(F.col("split") == "train").count()
        rmse = models.regression_metrics(model.transform(new.withColumn("record_id", F.col("record_id").cast("string"))),
                                         "charges", "prediction").first()["rmse"]
        out.append((name, n_train, rmse))
    return spark.createDataFrame(out, "model string, rows_train bigint, rmse double")


def _batch_rule_errors(df: DataFrame):
    """Exact batch domains and inclusive ranges (the ingest rules plus the range checks)."""
    from premia.functions.columns import errors_array, missing, out_of_domain, out_of_range
    checks = [(c, missing(df, c)) for c in APPLICANTS.column_names]
    checks += [(c, out_of_domain(c, a)) for c, a in APPLICANTS.domains.items()]
    checks += [(c, out_of_range(df, c, lo, hi)) for c, (lo, hi) in APPLICANTS.ranges.items()]
    return errors_array(checks)


# ------------------------------------------------------------------ reference SQL (DuckDB)

def _linear_sql(version: str, rows: str) -> str:
    """A saved linear run's prediction over encoded rows: intercept + sum weight * feature."""
    terms = " + ".join(f"coalesce((SELECT weight FROM w WHERE term = '{f}'), 0) * {f}" for f in FEATURES)
    return f"""w AS (SELECT term, weight FROM linear_weights JOIN model_runs USING (run_id) WHERE model_version = '{version}'),
scored AS (SELECT *, (SELECT weight FROM w WHERE term = 'intercept') + {terms} AS prediction FROM ({rows}))"""


def _score_linear_sql() -> str:
    from premia.plans.drift import _encoded_batch_sql
    rows = _encoded_batch_sql("true")
    return f"""WITH {_linear_sql('3', rows)}
SELECT record_id, prediction, (SELECT model_name FROM model_runs WHERE model_version = '3') AS model_name, '3' AS model_version
FROM scored"""


SCORE_LINEAR_SQL = _score_linear_sql()


def _regression_metrics_sql() -> str:
    from premia.plans.drift import _encoded_batch_sql
    rows = _encoded_batch_sql("true", keep="region AS grp,")
    return f"""WITH {_linear_sql('3', rows)},
s AS (SELECT grp, charges, prediction FROM scored WHERE prediction IS NOT NULL AND charges IS NOT NULL),
g AS (SELECT 'all' AS grp, charges, prediction FROM s UNION ALL SELECT grp, charges, prediction FROM s)
SELECT grp, count(*) AS rows, sqrt(avg((charges - prediction) ^ 2)) AS rmse, avg(abs(charges - prediction)) AS mae,
  CASE WHEN var_pop(charges) * count(*) > 0 THEN 1 - sum((charges - prediction) ^ 2) / (var_pop(charges) * count(*))
       WHEN sum((charges - prediction) ^ 2) = 0 THEN 1.0 ELSE 0.0 END AS r2
FROM g GROUP BY grp"""


REGRESSION_METRICS_SQL = _regression_metrics_sql()


def _evaluate_model_sql() -> str:
    from premia.plans.preparation import ENCODED_TRAINING_SQL
    rows = f"""SELECT * FROM (SELECT *, row_number() OVER (ORDER BY md5('42:train_test:' || record_id::VARCHAR), record_id) AS rn,
      count(*) OVER () AS n FROM ({ENCODED_TRAINING_SQL})) WHERE rn <= ceil(0.2 * n)"""
    return f"""WITH {_linear_sql('3', rows)}
SELECT (SELECT run_id FROM model_runs WHERE model_version = '3') AS run_id, count(*) AS rows,
  sqrt(avg((charges - prediction) ^ 2)) AS rmse, avg(abs(charges - prediction)) AS mae,
  1 - sum((charges - prediction) ^ 2) / (var_pop(charges) * count(*)) AS r2 FROM scored"""


EVALUATE_MODEL_SQL = _evaluate_model_sql()
