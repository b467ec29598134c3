"""Profiling, drift and retrain-decision jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators import drift as drift_ops
from premia.operators import models, profile
from premia.plans.common import FEATURES, encode_raw, run_of, start, training_batch, with_prediction
from premia.session import new_run_dir
from premia.sources import reports, tables
from premia.spec import APPLICANTS

PSI_THRESHOLD = 0.01   # threshold in effect for the retrain decision
DEGRADATION_PCT = 10.0  # RMSE worse than the recorded baseline by more than this
NEW_BATCH = "weekly-25"
ENCODED_COLUMNS = ["record_id", *FEATURES, "charges"]


def _reference_and_current(spark, data_dir):
    ref = training_batch(spark, data_dir).encoded
    cur = encode_raw(tables.applicants(spark, data_dir, batch=NEW_BATCH))
    return ref, cur


def baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature statistics of the encoded training table, plus the row count as '_meta'."""
    start(spark)
    return profile.baseline_profile(training_batch(spark, data_dir).encoded, FEATURES)


def approx_baseline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile over all batches with approximate quartiles, for tables too large for exact ones."""
    start(spark)
    enc = encode_raw(tables.applicants(spark, data_dir))
    return profile.approx_profile(enc, FEATURES)


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent identity of the encoded training table."""
    start(spark)
    return profile.dataset_fingerprint(training_batch(spark, data_dir).encoded, ENCODED_COLUMNS)


def reference_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and newest-batch counts in ten equal-width bins over the training range."""
    start(spark)
    ref, cur = _reference_and_current(spark, data_dir)
    return drift_ops.histogram(ref, cur, drift_ops.fit_bins(ref, FEATURES))


def psi_by_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and out-of-range count of each feature, newest batch against the training table."""
    start(spark)
    ref, cur = _reference_and_current(spark, data_dir)
    bins = drift_ops.fit_bins(ref, FEATURES)
    return drift_ops.psi_table(cur, bins, drift_ops.reference_counts(ref, bins)).drop("rows")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift verdict of the newest batch over the shared features, with bands."""
    start(spark)
    ref, cur = _reference_and_current(spark, data_dir)
    return drift_ops.drift_report(ref, cur, PSI_THRESHOLD, exclude=(APPLICANTS.label, APPLICANTS.id_col))


def drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every feature for every weekly batch against the training table, in one grouped pass."""
    start(spark)
    ref = training_batch(spark, data_dir).encoded
    bins = drift_ops.fit_bins(ref, FEATURES)
    weekly = tables.applicants(spark, data_dir, where=F.col("batch") != "initial")
    cur = encode_keep(weekly, "batch")
    out = drift_ops.psi_table(cur, bins, drift_ops.reference_counts(ref, bins), group_by=["batch"])
    return out.select("batch", "feature", "psi", "n_out_of_range", (F.col("psi") >= PSI_THRESHOLD).alias("drifted"))


def encode_keep(df: DataFrame, keep: str, clean: bool = False) -> DataFrame:
    """Encode raw rows while carrying one extra column through."""
    from premia.operators import encoding
    from premia.functions.columns import nan_to_null
    if clean:
        from premia.plans.common import rejection_reasons
        df = df.where(F.size(rejection_reasons(df)) == 0)
    cleaned = df.select(keep, *[nan_to_null(df, c).alias(c) for c in [APPLICANTS.id_col, *APPLICANTS.column_names]])
    out = encoding.binary_encode(cleaned, APPLICANTS.binary)
    for c, levels in APPLICANTS.one_hot.items():
        out = encoding.one_hot(out, c, levels)
    return out.select(keep, APPLICANTS.id_col, *FEATURES, APPLICANTS.label)


def _batch_errors(spark, data_dir, batches: DataFrame, run: dict) -> dict[str, dict]:
    """RMSE of a run on each batch (rows with a prediction and a label), one grouped pass."""
    scored = with_prediction(spark, data_dir, batches, run).where(
        F.col("prediction").isNotNull() & F.col("charges").isNotNull())
    m = models.regression_metrics(scored, "charges", "prediction", by=["batch"]).collect()
    return {r["batch"]: r.asDict() for r in m}


def _degradation(rmse, baseline):
    if rmse is None or baseline is None or baseline == 0:
        return None, False
    pct = (rmse - baseline) / baseline * 100
    return pct, pct > DEGRADATION_PCT


def retrain_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per weekly batch: drift against the training table or RMSE degradation of the production model.

    Each batch is judged alone against the same training table.  Writes the
    drift report of every batch, the decision records, and one new training
    table holding the training rows plus every batch whose decision is to
    retrain (partitioned by batch, so each decision's table is a partition set).
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "retrain_check")
    ref = training_batch(spark, data_dir).encoded.persist()
    bins = drift_ops.fit_bins(ref, FEATURES)
    ref_counts = drift_ops.reference_counts(ref, bins)
    rows_before = ref.count()
    weekly = encode_keep(tables.applicants(spark, data_dir, where=F.col("batch") != "initial"), "batch", clean=True).persist()
    psi = drift_ops.psi_table(weekly, bins, ref_counts, group_by=["batch"])
    reports.write_report(psi, os.path.join(out_dir, "drift"))
    per_batch = (spark.read.json(os.path.join(out_dir, "drift"))
                 .groupBy("batch").agg(F.max("psi").alias("max_psi"), F.max("rows").alias("rows")).collect())
    run = run_of(spark, data_dir, alias="production")
    errs = _batch_errors(spark, data_dir, weekly, run)
    decisions = []
    for r in sorted(per_batch, key=lambda r: r["batch"]):
        rmse = errs.get(r["batch"], {}).get("rmse")
        pct, degraded = _degradation(rmse, run["test_rmse"])
        drifted = r["max_psi"] is not None and r["max_psi"] >= PSI_THRESHOLD
        retrain = drifted or degraded
        decisions.append((r["batch"], r["max_psi"], drifted, rmse, pct, degraded, retrain, rows_before,
                          rows_before + (r["rows"] if retrain else 0)))
    schema = ("batch string, max_psi double, drifted boolean, rmse double, degradation_pct double, "
              "degraded boolean, retrain boolean, rows_before bigint, rows_after bigint")
    out = spark.createDataFrame(decisions, schema)
    reports.write_report(out, os.path.join(out_dir, "decisions"))
    chosen = [d[0] for d in decisions if d[6]]
    grown = ref.withColumn("batch", F.lit("initial")).unionByName(
        weekly.where(F.col("batch").isin(*chosen)) if chosen else weekly.limit(0))
    grown.write.mode("errorifexists").partitionBy("batch").parquet(os.path.join(out_dir, "training"))
    weekly.unpersist()
    ref.unpersist()
    return reports.read_report(spark, os.path.join(out_dir, "decisions"), schema)


def retrain_over_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retrain checks in batch order, each positive decision growing the table later checks use.

    Bins and reference counts come from the grown table T at each step.
    T is stored once: the training rows, plus one partition per appended
    batch written at its step, so each grown table is a new path set
    without copying earlier rows.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "retrain_over_batches")
    base_path = os.path.join(out_dir, "training", "step=000")
    training_batch(spark, data_dir).encoded.write.mode("errorifexists").parquet(base_path)
    weekly = encode_keep(tables.applicants(spark, data_dir, where=F.col("batch") != "initial"), "batch", clean=True)
    weekly_path = os.path.join(out_dir, "weekly")
    weekly.write.mode("errorifexists").partitionBy("batch").parquet(weekly_path)
    weekly = spark.read.parquet(weekly_path)
    run = run_of(spark, data_dir, alias="production")
    errs = _batch_errors(spark, data_dir, weekly, run)
    names = sorted(r["batch"] for r in weekly.select("batch").distinct().collect())
    parts = [base_path]
    rows_t = spark.read.parquet(base_path).count()
    grown = drift_ops.GrowingReference(lambda: spark.read.parquet(*parts), FEATURES)
    decisions = []
    for step, name in enumerate(names, start=1):
        cur = weekly.where(F.col("batch") == name)
        psi = drift_ops.psi_table(cur, grown.bins, grown.counts).collect()
        max_psi = max((r["psi"] for r in psi), default=None)
        n_batch = psi[0]["rows"] if psi else 0
        drifted = max_psi is not None and max_psi >= PSI_THRESHOLD
        _, degraded = _degradation(errs.get(name, {}).get("rmse"), run["test_rmse"])
        retrain = drifted or degraded
        before = rows_t
        if retrain:
            p = os.path.join(out_dir, "training", f"step={step:03d}")
            cur.drop("batch").write.mode("errorifexists").parquet(p)
            parts.append(p)
            grown.add(spark.read.parquet(p))
            rows_t += n_batch
        decisions.append((name, max_psi, drifted, degraded, retrain, before, rows_t))
    schema = ("batch string, max_psi double, drifted boolean, degraded boolean, retrain boolean, "
              "rows_before bigint, rows_after bigint")
    out = spark.createDataFrame(decisions, schema)
    reports.write_report(out, os.path.join(out_dir, "decisions"))
    return reports.read_report(spark, os.path.join(out_dir, "decisions"), schema)


REPORT_SCHEMA = "feature string, psi double, drifted boolean, n_out_of_range bigint, psi_map map<string,double>"


def report_json_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The drift report written as JSON and reloaded with a declared schema, unchanged.

    A row for each feature, and one named 'psi_map' with the scores of all features as one map.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "reports")
    path = os.path.join(out_dir, "drift")
    reports.write_report(drift_report(spark, data_dir).select("feature", "psi", F.col("drifted_feature").alias("drifted"), "n_out_of_range"), path)
    back = reports.read_report(spark, path, REPORT_SCHEMA)
    # one entry for each feature
    scores = back.agg(F.lit("psi_map").alias("feature"), F.map_from_entries(F.collect_list(F.struct("feature", "psi"))).alias("psi_map"))
    reports.write_report(scores, os.path.join(out_dir, "scores"))
    return back.unionByName(reports.read_report(spark, os.path.join(out_dir, "scores"), REPORT_SCHEMA))


# ------------------------------------------------------------------ reference SQL (DuckDB)

def _encoded_batch_sql(where: str, keep: str = "") -> str:
    """Encoded raw rows (not validated or capped), one per record, NaN as null."""
    return f"""SELECT DISTINCT ON (record_id) {keep} record_id, age::DOUBLE AS age,
      (CASE sex WHEN 'female' THEN 1 WHEN 'male' THEN 0 END)::DOUBLE AS sex,
      CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS bmi, children::DOUBLE AS children,
      (CASE smoker WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE AS smoker,
      (CASE WHEN region = 'northwest' THEN 1 ELSE 0 END)::DOUBLE AS region_northwest,
      (CASE WHEN region = 'southeast' THEN 1 ELSE 0 END)::DOUBLE AS region_southeast,
      (CASE WHEN region = 'southwest' THEN 1 ELSE 0 END)::DOUBLE AS region_southwest,
      CASE WHEN isnan(charges) THEN NULL ELSE charges END AS charges
    FROM applicant_records WHERE {where}"""


def _histogram_sql(cur_sql: str, group: str = "") -> str:
    from premia.plans.preparation import ENCODED_TRAINING_SQL
    g = f"{group}, " if group else ""
    gsel = f"c.{group}, " if group else ""
    feats = ", ".join(FEATURES)
    casts = ", ".join(f"{f}::DOUBLE AS {f}" for f in FEATURES)
    return f"""
WITH ref AS (SELECT {casts} FROM ({ENCODED_TRAINING_SQL})),
cur AS (SELECT {g}{casts} FROM ({cur_sql})),
rl AS (SELECT feature, x FROM ref UNPIVOT (x FOR feature IN ({feats}))),
cl AS (SELECT {g}feature, x FROM cur UNPIVOT (x FOR feature IN ({feats}))),
rng AS (SELECT feature, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM rl GROUP BY feature),
edges AS (SELECT feature, k, CASE WHEN k = 10 THEN hi ELSE lo + k * ((hi - lo) / 10) END AS e FROM rng, range(0, 11) t(k)),
rb AS (SELECT rl.feature, (SELECT count(*) FROM edges WHERE edges.feature = rl.feature AND k BETWEEN 1 AND 9 AND rl.x >= e) AS bin
       FROM rl),
cb AS (SELECT {g}cl.feature, (SELECT count(*) FROM edges WHERE edges.feature = cl.feature AND k BETWEEN 1 AND 9 AND cl.x >= e) AS bin
       FROM cl JOIN rng USING (feature) WHERE cl.x BETWEEN rng.lo AND rng.hi),
outs AS (SELECT {g}cl.feature, count(*) FILTER (WHERE NOT cl.x BETWEEN rng.lo AND rng.hi) AS n_out_of_range
         FROM cl JOIN rng USING (feature) GROUP BY ALL),
groups AS (SELECT DISTINCT {g}1 AS one FROM cur),
grid AS (SELECT {gsel}e1.feature, e1.k AS bin, e1.e AS lo_edge, e2.e AS hi_edge
         FROM edges e1 JOIN edges e2 ON e1.feature = e2.feature AND e2.k = e1.k + 1, groups c),
hist AS (SELECT grid.*,
           (SELECT count(*) FROM rb WHERE rb.feature = grid.feature AND rb.bin = grid.bin) AS ref_count,
           (SELECT count(*) FROM cb WHERE cb.feature = grid.feature AND cb.bin = grid.bin
              {f"AND cb.{group} = grid.{group}" if group else ""}) AS cur_count
         FROM grid),
norm AS (SELECT *, CASE WHEN ref_count = 0 THEN 0.001 ELSE ref_count END AS e0,
                   CASE WHEN cur_count = 0 THEN 0.001 ELSE cur_count END AS a0 FROM hist),
psi AS (SELECT {g}feature, sum((a0 / sa - e0 / se) * ln((a0 / sa) / (e0 / se))) AS psi
        FROM (SELECT *, sum(e0) OVER (PARTITION BY {g}feature) AS se, sum(a0) OVER (PARTITION BY {g}feature) AS sa FROM norm)
        GROUP BY ALL)
"""


_CUR25 = _encoded_batch_sql("batch = 'weekly-25'")

REFERENCE_HISTOGRAM_SQL = _histogram_sql(_CUR25) + "SELECT feature, bin::INT AS bin, lo_edge, hi_edge, ref_count, cur_count FROM hist"

PSI_BY_FEATURE_SQL = _histogram_sql(_CUR25) + """SELECT psi.feature, psi.psi, coalesce(outs.n_out_of_range, 0) AS n_out_of_range
FROM psi LEFT JOIN outs USING (feature)"""

DRIFT_REPORT_SQL = _histogram_sql(_CUR25) + """SELECT psi.feature, round_even(psi.psi, 6) AS psi,
  CASE WHEN psi.psi < 0.1 THEN 'stable' WHEN psi.psi < 0.2 THEN 'moderate' ELSE 'significant' END AS band,
  psi.psi >= 0.01 AS drifted_feature, bool_or(psi.psi >= 0.01) OVER () AS drift,
  coalesce(outs.n_out_of_range, 0) AS n_out_of_range
FROM psi LEFT JOIN outs USING (feature)"""

DRIFT_BY_BATCH_SQL = _histogram_sql(_encoded_batch_sql("batch <> 'initial'", keep="batch,"), group="batch") + """
SELECT psi.batch, psi.feature, psi.psi, coalesce(outs.n_out_of_range, 0) AS n_out_of_range, psi.psi >= 0.01 AS drifted
FROM psi LEFT JOIN outs USING (batch, feature)"""


def _profile_sql() -> str:
    from premia.plans.preparation import ENCODED_TRAINING_SQL
    parts = []
    for f in FEATURES:
        parts.append(f"""SELECT '{f}' AS feature, avg({f}) AS mean, var_samp({f}) AS variance, stddev_samp({f}) AS std,
  min({f})::DOUBLE AS min, max({f})::DOUBLE AS max, quantile_cont({f}, 0.25)::DOUBLE AS p25,
  quantile_cont({f}, 0.5)::DOUBLE AS p50, quantile_cont({f}, 0.75)::DOUBLE AS p75, count({f}) AS count FROM e""")
    parts.append("SELECT '_meta', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*) FROM e")
    return f"WITH e AS ({ENCODED_TRAINING_SQL})\n" + "\nUNION ALL\n".join(parts)


BASELINE_PROFILE_SQL = _profile_sql()


def _fingerprint_sql() -> str:
    from premia.plans.preparation import ENCODED_TRAINING_SQL
    dbl = {"bmi", "charges"}
    parts = [f"coalesce(round({c} * 1e6)::HUGEINT::VARCHAR, '\\N')" if c in dbl else f"coalesce({c}::VARCHAR, '\\N')"
             for c in ENCODED_COLUMNS]
    text = " || '|' || ".join(parts)
    return f"""WITH e AS ({ENCODED_TRAINING_SQL})
SELECT count(*) AS rows, sum(('0x' || substr(md5({text}), 1, 15))::BIGINT)::DECIMAL(38,0) AS digest_sum FROM e"""


DATASET_FINGERPRINT_SQL = _fingerprint_sql()
