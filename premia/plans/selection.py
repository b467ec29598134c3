"""Choosing a model: every recorded kind and parameters under cross-validation, the best one fitted on all rows."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators import boosting, models, moments, profile, scaling
from premia.plans.common import FEATURES, all_runs, encoded_copy, start
from premia.plans.modelling import ENCODED_COLUMNS, KIND_PARAMS, ranked, save_fit
from premia.plans.preparation import SEED
from premia.session import new_run_dir
from premia.sources import reports

FOLDS = 5
LABEL, KEY = "charges", "record_id"


def with_folds(rows: DataFrame, key: str = KEY, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """A repeatable ``fold`` from 0 to ``folds`` - 1 for every row, by its key alone."""
    digest = F.md5(F.concat(F.lit(f"{seed}:fold:"), F.col(key).cast("string")))
    return rows.withColumn("fold", (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % folds).cast("int"))


def cross_validate(rows: DataFrame, runs: list[dict], path: str, folds: int = FOLDS) -> DataFrame:
    """(run_id, rows, rmse, mae, r2): each run's predictions of rows that its models never saw, measured together.

    ``rows`` are encoded and have a ``fold``; a run has ``run_id``, ``kind`` and ``params``.  Linear runs of any number
    share one pass: the sums of a fold are taken from those of all rows.  The boosted models of all folds grow side by side.
    """
    linear = [r for r in runs if r["kind"] in models.LINEAR_KINDS]
    parts = []
    if linear:
        sums = moments.moments(rows, FEATURES, LABEL, by=["fold"])
        total = moments.add_up(list(sums.values()))
        cells = []
        for run in linear:
            by_fold = F.lit(None).cast("double")
            for (fold,), own in sums.items():
                if total.rows > own.rows:
                    fit = moments.fit_linear(total - own, FEATURES, run["kind"], float(run["params"].get("alpha", 1.0)))
                    by_fold = F.when(F.col("fold") == fold, fit.prediction()).otherwise(by_fold)
            cells.append(F.struct(F.lit(run["run_id"]).alias("run_id"), by_fold.alias("prediction")))
        parts.append(rows.select(LABEL, F.inline(F.array(*cells))).select("run_id", LABEL, "prediction"))
    for run in runs:
        if run["kind"] == "xgboost":
            names = [str(i) for i in range(folds)]
            nodes = boosting.fit(rows, FEATURES, LABEL, KEY, boosting.Settings.of(run["params"]), os.path.join(path, run["run_id"]), names, "fold")
            fitted = [models.Ensemble(nodes, name) for name in names]
        elif run["kind"] == "random_forest":
            fitted = []
            for i in range(folds):
                others = rows.where(F.col("fold") != i).drop("fold")
                fitted.append(models.fit_model(others, FEATURES, LABEL, run["kind"], run["params"], scaling.scaler_fit(others, FEATURES)))
        else:
            continue
        for i, model in enumerate(fitted):
            own = model.transform(rows.where(F.col("fold") == i).drop("fold"))
            parts.append(own.select(F.lit(run["run_id"]).alias("run_id"), LABEL, "prediction"))
    predicted = parts[0]
    for part in parts[1:]:
        predicted = predicted.union(part)
    return models.regression_metrics(predicted, LABEL, "prediction", by=["run_id"])


def cross_validate_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every recorded run's kind and parameters under five-fold validation, ranked by error.

    The best is fitted on all rows and saved with its scaler, parameters, errors and the data's fingerprint.
    Parameters that a run doesn't record are the configured ones of its kind.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "cross_validation")
    rows = encoded_copy(spark, data_dir, os.path.join(out_dir, "encoded"))
    runs = [r | {"params": KIND_PARAMS[r["kind"]] | json.loads(r["params"])} for r in all_runs(spark, data_dir)]
    found = cross_validate(with_folds(rows), runs, os.path.join(out_dir, "folds"))
    about = spark.createDataFrame([(r["run_id"], r["model_version"], r["kind"]) for r in runs], "run_id string, model_version string, kind string")
    order = ranked(about.join(found, "run_id"), ["rmse", "model_version", "run_id"])
    schema = "run_id string, model_version string, kind string, rows bigint, rmse double, mae double, r2 double, rank int, chosen boolean"
    path = os.path.join(out_dir, "ranking")
    reports.write_report(order.select("run_id", "model_version", "kind", "rows", "rmse", "mae", "r2", "rank", (F.col("rank") == 1).alias("chosen")), path)
    back = reports.read_report(spark, path, schema)
    best = back.where("chosen").first()
    if best:
        run = next(r for r in runs if r["run_id"] == best.run_id)
        save_fit(rows, scaling.scaler_fit(rows, FEATURES), run["kind"], os.path.join(out_dir, "chosen"), run["params"])
        data = profile.dataset_fingerprint(rows, ENCODED_COLUMNS).first()
        record = {"run_id": run["run_id"], "kind": run["kind"], "params": run["params"], "rmse": best.rmse, "mae": best.mae, "r2": best.r2,
                  "rows": data["rows"], "digest_sum": str(data["digest_sum"])}
        spark.createDataFrame([(json.dumps(record),)], "record string").write.text(os.path.join(out_dir, "chosen", "run"))
    return back
