"""Keeping the model up to date: the weekly loop of checks and refits, and how much history to train on."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators import cleaning, models, profile, splits
from premia.operators import drift as drift_ops
from premia.operators.moments import LinearFit, Moments, add_up, fit_linear, moments
from premia.plans.common import FEATURES, checked_records, start
from premia.plans.drift import DEGRADATION_PCT, PSI_THRESHOLD, encode_keep
from premia.plans.preparation import SEED, TEST_SIZE
from premia.session import new_run_dir
from premia.sources import reports, tables
from premia.spec import APPLICANTS, CAPPED, IQR_K

FIRST = "initial"
LABEL = APPLICANTS.label
ALPHA = 1.0
HISTORIES = ("4", "12", "all")


def batch_history(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, list[str]]:
    """(all accepted rows, encoded and capped at the fences of the first batch; batch names in order).

    The raw table is read once.  Its rows are kept under ``records``, those refused apart from the others and with
    their reasons.  Encoded rows also have the ``key`` of their split and its first two digits as ``slice``; files are
    sorted by it, so that a slice can be read alone.
    """
    kept = checked_records(tables.applicants(spark, data_dir), os.path.join(out_dir, "records"))
    names = sorted(r.batch for r in kept.select("batch").distinct().collect())
    accepted = kept.where("NOT refused").drop("reasons", "refused")
    fences = cleaning.fit_fences(accepted.where(F.col("batch") == FIRST), list(CAPPED), IQR_K)
    spark.createDataFrame([(c, *map(f.get, ("q1", "q3", "lower", "upper"))) for c, f in fences.items()],
                          "column string, q1 double, q3 double, lower double, upper double").write.json(os.path.join(out_dir, "fences"))
    rows = encode_keep(cleaning.iqr_cap(accepted, fences), "batch").withColumn("key", splits.split_key(APPLICANTS.id_col, SEED, "train_test"))
    rows = rows.withColumn("slice", F.conv(F.substring("key", 1, 2), 16, 10).cast("int"))
    path = os.path.join(out_dir, "encoded")
    rows.sortWithinPartitions("slice").write.parquet(path)
    return spark.read.parquet(path), [n for n in names if n == FIRST] + [n for n in names if n != FIRST]


class TrainingTable:
    """A table that grows by whole batches, with its seeded split, known by sums instead of rows."""

    def __init__(self, rows: DataFrame, sums: dict[tuple, Moments]):
        self.all_rows, self.sums, self.batches = rows, sums, []

    def append(self, batch: str) -> None:
        self.batches.append(batch)

    @property
    def rows(self) -> int:
        return sum(m.rows for (batch, _), m in self.sums.items() if batch in self.batches)

    def split(self) -> tuple[Moments, Moments]:
        """Moments of the train and the test part.

        The test rows are those with the smallest keys.  Whole slices of keys are added up; only the one with the cut
        is read, about one row in 256.
        """
        slices: dict[int, list[Moments]] = {}
        for (batch, slice_), m in self.sums.items():
            if batch in self.batches:
                slices.setdefault(slice_, []).append(m)
        total = add_up([m for part in slices.values() for m in part])
        left = math.ceil(TEST_SIZE * total.rows)
        test = Moments(total.around, np.zeros_like(total.sums))
        for slice_ in sorted(slices):
            part = add_up(slices[slice_])
            if part.rows <= left:
                test, left = test + part, left - part.rows
                continue
            if left:
                rows = self.all_rows.where((F.col("slice") == slice_) & F.col("batch").isin(*self.batches))
                key, ident = splits.nth_key(rows.select("key", APPLICANTS.id_col), APPLICANTS.id_col, left)
                before = (F.col("key") < key) | ((F.col("key") == key) & (F.col(APPLICANTS.id_col) <= ident))
                test = test + moments(rows.where(before), FEATURES, LABEL, around=total.around)[()]
            break
        return total - test, test


class Histograms:
    """Counts of every batch in the bins of the training table.

    They add up as the table grows.  All batches are counted together, anew only when the table's range widens.
    """

    def __init__(self, rows: DataFrame):
        self.rows, self.bins, self.counts = rows, None, {}
        ends = [F.struct(F.min(c).cast("double"), F.max(c).cast("double")).alias(c) for c in FEATURES]
        self.ranges = {r["batch"]: {c: tuple(r[c]) for c in FEATURES} for r in rows.groupBy("batch").agg(*ends).collect()}

    def scores(self, reference: list[str], batch: str) -> dict[str, float]:
        """Feature -> stability index of ``batch`` against the batches of ``reference``."""
        known = [self.ranges[b] for b in reference if b in self.ranges]
        if not known or batch not in self.ranges:
            return {}
        bins = {}
        for c in FEATURES:
            lo, hi = min(r[c][0] for r in known), max(r[c][1] for r in known)
            bins[c] = (lo, hi) if lo < hi else (lo - 0.5, hi + 0.5)
        if bins != self.bins:
            self.bins, self.counts = bins, {}
            for r in drift_ops.bin_counts(self.rows, bins, ["batch"]).where("f >= 0 AND code >= 0").collect():
                self.counts.setdefault(r["batch"], np.zeros((len(bins), drift_ops.BINS), np.int64))[r["f"], r["code"]] = r["n"]
        none = np.zeros((len(bins), drift_ops.BINS), np.int64)
        then, now = sum(self.counts.get(b, none) for b in reference), self.counts.get(batch, none)
        return {c: drift_ops.psi_of(then[i].tolist(), now[i].tolist()) for i, c in enumerate(bins)}


DECISIONS = ("batch string, max_psi double, drifted boolean, rmse double, baseline_rmse double, degraded boolean, retrain boolean, "
             "rows_before bigint, rows_after bigint, scores map<string,double>, reasons array<string>, decided_at timestamp")


def weekly_retrain_cycle(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every weekly batch in turn: check drift and error; on either, append it, refit, and go on with the new model.

    A batch is compared with the training table and the model as they stand then.  All batches are read together a
    fixed number of times; the loop itself works on their sums and histograms.  Written besides the decisions: refused
    rows with their reasons, fences, and for every training table the batches it consists of, the model with its
    scaler, and a profile.  A batch without accepted rows has no score, no error and causes nothing.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "weekly_retrain")
    rows, names = batch_history(spark, data_dir, out_dir)
    sums = moments(rows, FEATURES, LABEL, by=["batch", "slice"])
    histograms, table = Histograms(rows), TrainingTable(rows, sums)
    fits: list[tuple[str, list[str], LinearFit]] = []
    fit, baseline = None, None

    def refit(batch: str) -> tuple[LinearFit | None, float | None]:
        table.append(batch)
        if not table.rows:
            return None, None
        train, test = table.split()
        new = fit_linear(train if train.rows else test, FEATURES, "lasso", ALPHA)
        fits.append((batch, list(table.batches), new))
        return new, math.sqrt(test.squared_error(new) / test.rows)

    if FIRST in names:
        fit, baseline = refit(FIRST)
    decisions = []
    for batch in names:
        if batch == FIRST:
            continue
        scores, before = histograms.scores(table.batches, batch), table.rows
        worst = max(scores.values(), default=None)
        own = [m for (b, _), m in sums.items() if b == batch]
        rmse = math.sqrt(add_up(own).squared_error(fit) / add_up(own).rows) if own and fit else None
        drifted = worst is not None and worst >= PSI_THRESHOLD
        degraded = rmse is not None and rmse > baseline * (1 + DEGRADATION_PCT / 100)
        met = baseline
        if drifted or degraded:
            fit, baseline = refit(batch)
        reasons = [r for r, holds in (("drift", drifted), ("error", degraded)) if holds]
        decisions.append((batch, worst, drifted, rmse, met, degraded, bool(reasons), before, table.rows, scores, reasons, dt.datetime.now(dt.timezone.utc)))
    _save_fits(spark, rows, sums, fits, data_dir, out_dir)
    path = os.path.join(out_dir, "decisions")
    reports.write_report(spark.createDataFrame(decisions, DECISIONS), path)
    return reports.read_report(spark, path, DECISIONS).drop("scores", "reasons", "decided_at")


def _save_fits(spark: SparkSession, rows: DataFrame, sums: dict[tuple, Moments], fits: list, data_dir: str, out_dir: str) -> None:
    """Models with their scalers, the batches of each training table, and its profile."""
    terms = [(batch, *term) for batch, _, fit in fits for term in fit.terms()]
    spark.createDataFrame(terms, "since string, term string, weight double, mean double, scale double").write.parquet(os.path.join(out_dir, "models"))
    parts = spark.createDataFrame([(since, b) for since, batches, _ in fits for b in batches], "since string, batch string")
    parts.write.parquet(os.path.join(out_dir, "training"))
    found = profile.merged_profiles(profile.sketches(rows, [*FEATURES, LABEL], ["batch"]), parts, [*FEATURES, LABEL], "batch", "since")
    profile.profile_record(found, tables.table_path(data_dir, "applicant_records"), dt.datetime.now(dt.timezone.utc)).write.json(os.path.join(out_dir, "profiles"))


def training_table(spark: SparkSession, out_dir: str, since: str) -> DataFrame:
    """The rows that the model in use since batch ``since`` was trained and tested on, from a run of the weekly loop."""
    parts = spark.read.parquet(os.path.join(out_dir, "training")).where(F.col("since") == since)
    return spark.read.parquet(os.path.join(out_dir, "encoded")).join(parts, "batch", "left_semi").drop("key", "slice")


def training_history_backtest(spark: SparkSession, data_dir: str, histories: tuple[str, ...] = HISTORIES, out_dir: str | None = None) -> DataFrame:
    """Every weekly batch predicted by models of the last few batches before it, or of all ('all').

    One pass gives the sums that all fits are made from, and one more measures them.  The best history over all batches
    is written to ``choice``.  Errors are null where there was nothing to train on or to predict.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "history_backtest")
    rows, names = batch_history(spark, data_dir, out_dir)
    sums = moments(rows, FEATURES, LABEL, by=["batch"])
    fits = []
    for i, batch in enumerate(names):
        for history in histories if batch != FIRST else ():
            past = [sums[(b,)] for b in (names[:i] if history == "all" else names[max(0, i - int(history)): i]) if (b,) in sums]
            weights = fit_linear(add_up(past), FEATURES, "lasso", ALPHA).unscaled() if past else {}
            fits.append((batch, history, sum(m.rows for m in past), [weights[t] for t in ("intercept", *FEATURES)] if past else None))
    # one row for each batch and history, however large the batches are
    models_ = spark.createDataFrame(fits, "batch string, history string, rows_train bigint, weights array<double>")
    prediction = F.col("weights")[0]
    for i, f in enumerate(FEATURES):
        prediction = prediction + F.col("weights")[i + 1] * F.col(f).cast("double")
    scored = rows.join(F.broadcast(models_), "batch").withColumn("prediction", prediction)
    measured = models.regression_metrics(scored, LABEL, "prediction", by=["batch", "history"]).select("batch", "history", "rows", "rmse", "mae")
    out = models_.drop("weights").join(measured, ["batch", "history"], "left").select(
        "batch", "history", "rows_train", F.coalesce("rows", F.lit(0)).alias("rows_test"), "rmse", "mae")
    path = os.path.join(out_dir, "errors")
    reports.write_report(out, path)
    back = reports.read_report(spark, path, "batch string, history string, rows_train bigint, rows_test bigint, rmse double, mae double")
    together = back.where("rmse IS NOT NULL").groupBy("history").agg(F.sqrt(F.sum(F.col("rmse") ** 2 * F.col("rows_test")) / F.sum("rows_test")).alias("rmse"))
    reports.write_report(together.orderBy("rmse", "history").limit(1), os.path.join(out_dir, "choice"))
    return back
