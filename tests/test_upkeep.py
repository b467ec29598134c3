"""The weekly loop, the choice of history and cross-validation against plain versions over pandas tables."""

import hashlib
import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from premia.plans import selection, upkeep
from premia.plans.common import FEATURES

SETS = {"sex": {"male", "female"}, "smoker": {"yes", "no"}, "region": {"northeast", "northwest", "southeast", "southwest"}}


def raw(folder):
    return pd.read_parquet(os.path.join(folder, "applicant_records.parquet")).drop_duplicates("record_id")


def encoded(folder):
    """Accepted rows of all batches, capped at the fences of the first."""
    t = raw(folder).dropna(subset=["age", "sex", "bmi", "children", "smoker", "region", "charges"])
    for c, allowed in SETS.items():
        t = t[t[c].isin(allowed)]
    t = t.copy()
    for c in ("bmi", "charges"):
        q1, q3 = np.quantile(t[c][t.batch == "initial"], [0.25, 0.75])
        t[c] = t[c].clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    t["sex"], t["smoker"] = (t.sex == "female").astype(int), (t.smoker == "yes").astype(int)
    for level in ("northwest", "southeast", "southwest"):
        t[f"region_{level}"] = (t.region == level).astype(int)
    return t[["batch", "record_id", *FEATURES, "charges"]]


def digest(text):
    return hashlib.md5(text.encode()).hexdigest()


def lasso(train, alpha=1.0):
    """A function that predicts rows, by coordinate descent on the rows themselves."""
    x, y = train[FEATURES].to_numpy(float), train.charges.to_numpy(float)
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale == 0] = 1.0
    z, r, w = (x - mean) / scale, y - y.mean(), np.zeros(len(FEATURES))
    for _ in range(2000):
        for j in range(len(w)):
            if z[:, j].any():
                r = r + z[:, j] * w[j]
                pull = z[:, j] @ r / len(y)
                w[j] = math.copysign(max(abs(pull) - alpha, 0), pull) / (z[:, j] @ z[:, j] / len(y))
                r = r - z[:, j] * w[j]
    return lambda t: (t[FEATURES].to_numpy(float) - mean) / scale @ w + y.mean()


def error(model, t):
    return math.sqrt(np.mean((t.charges.to_numpy() - model(t)) ** 2))


def psi(then, now):
    worst = 0.0
    for f in FEATURES:
        lo, hi = then[f].min(), then[f].max()
        lo, hi = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
        edges = [lo + i * ((hi - lo) / 10) for i in range(10)] + [hi]
        e, a = (np.histogram(t[f][(t[f] >= lo) & (t[f] <= hi)], edges)[0].astype(float) for t in (then, now))
        e[e == 0], a[a == 0] = 0.001, 0.001
        worst = max(worst, float(((a / a.sum() - e / e.sum()) * np.log((a / a.sum()) / (e / e.sum()))).sum()))
    return worst


def refit(table):
    table = table.assign(key=[digest(f"42:train_test:{i}") for i in table.record_id]).sort_values(["key", "record_id"])
    cut = math.ceil(0.2 * len(table) - 1e-9)
    model = lasso(table[cut:])
    return model, error(model, table[:cut])


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("upkeep") / "run")


def test_weekly_loop_equals_a_plain_one(spark, odd_dir, out_dir):
    rows = encoded(odd_dir)
    table = rows[rows.batch == "initial"]
    model, baseline = refit(table)
    found = {r.batch: r for r in upkeep.weekly_retrain_cycle(spark, odd_dir, out_dir).collect()}
    names = sorted(set(raw(odd_dir).batch) - {"initial"})
    assert sorted(found) == names
    appended = 0
    for name in names:
        batch, r = rows[rows.batch == name], found[name]
        assert r.rows_before == len(table) and r.baseline_rmse == pytest.approx(baseline, rel=1e-6)
        assert r.max_psi == pytest.approx(psi(table, batch), rel=1e-6) and r.rmse == pytest.approx(error(model, batch), rel=1e-6)
        assert r.drifted == (r.max_psi >= 0.01) and r.degraded == (r.rmse > 1.1 * baseline) and r.retrain == (r.drifted or r.degraded)
        if r.retrain:
            appended += 1
            table = pd.concat([table, batch])
            model, baseline = refit(table)
        assert r.rows_after == len(table)
    assert appended


def test_weekly_loop_leaves_its_tables(spark, odd_dir, out_dir):
    models = spark.read.parquet(f"{out_dir}/models")
    newest = models.agg({"since": "max"}).first()[0]
    table = upkeep.training_table(spark, out_dir, newest).toPandas()
    profile = {r.feature: r for r in spark.read.json(f"{out_dir}/profiles").where(f"since = '{newest}'").collect()}
    assert profile["_meta"]["count"] == len(table) and profile["age"].source and profile["age"].computed_at
    for f in (*FEATURES, "charges"):
        x, p = np.sort(table[f].to_numpy(float)), profile[f]
        assert (p["mean"], p.variance, p["min"], p["max"]) == pytest.approx((x.mean(), x.var(ddof=1), x[0], x[-1]), rel=1e-9)
        for share, q in ((0.25, p.p25), (0.5, p.p50), (0.75, p.p75)):
            near = max(1, 0.002 * len(x))
            assert np.searchsorted(x, q, "left") - near <= share * (len(x) - 1) <= np.searchsorted(x, q, "right") + near
    refused = spark.read.parquet(f"{out_dir}/records").where("refused = 'true'")
    assert refused.count() == len(raw(odd_dir)) - len(encoded(odd_dir)) and refused.where("size(reasons) = 0").count() == 0
    decision = spark.read.json(f"{out_dir}/decisions").where("retrain").first()
    assert decision.reasons and decision.decided_at and decision.scores


def test_batches_without_accepted_rows(spark, tmp_path):
    good = [(i, "initial", 20 + i % 50, "male", 20.0 + i % 9, 1, "no", "northeast", 1000.0 + 31 * (i % 50)) for i in range(100)]
    bad = [(1000 + i, "weekly-01", None, "male", 20.0, 1, "no", "northeast", 5.0) for i in range(5)]
    schema = "record_id long, batch string, age int, sex string, bmi double, children int, smoker string, region string, charges double"
    spark.createDataFrame(good + bad, schema).selectExpr("*", "timestamp'2026-01-01' AS received_at").write.parquet(f"{tmp_path}/d/applicant_records.parquet")
    (r,) = upkeep.weekly_retrain_cycle(spark, f"{tmp_path}/d").collect()
    assert (r.max_psi, r.rmse, r.drifted, r.degraded, r.retrain, r.rows_before, r.rows_after) == (None, None, False, False, False, 100, 100)
    found = upkeep.training_history_backtest(spark, f"{tmp_path}/d", ("1", "all")).collect()
    assert {(r.history, r.rows_train, r.rows_test, r.rmse) for r in found} == {("1", 100, 0, None), ("all", 100, 0, None)}


def test_history_backtest_equals_plain_fits(spark, odd_dir):
    rows = encoded(odd_dir)
    names = ["initial", *sorted(set(raw(odd_dir).batch) - {"initial"})]
    found = {(r.batch, r.history): r for r in upkeep.training_history_backtest(spark, odd_dir).collect()}
    assert len(found) == 3 * (len(names) - 1)
    for i in (1, 5, len(names) - 1):
        for history, past in (("4", names[max(0, i - 4): i]), ("12", names[max(0, i - 12): i]), ("all", names[:i])):
            train, test, r = rows[rows.batch.isin(past)], rows[rows.batch == names[i]], found[names[i], history]
            model = lasso(train)
            assert (r.rows_train, r.rows_test) == (len(train), len(test))
            assert (r.rmse, r.mae) == pytest.approx((error(model, test), float(np.abs(test.charges - model(test)).mean())), rel=1e-5)


def test_cross_validation(spark, odd_dir, tmp_path):
    rows = encoded(odd_dir)
    rows = rows[rows.batch == "initial"]
    fold = np.array([int(digest(f"42:fold:{i}")[:8], 16) % 5 for i in rows.record_id])
    found = {r.model_version: r for r in selection.cross_validate_runs(spark, odd_dir, str(tmp_path / "cv")).collect()}
    runs = pd.read_parquet(os.path.join(odd_dir, "model_runs.parquet"))
    assert len(found) == len(runs) and {r.rows for r in found.values()} == {len(rows)}
    for run in runs[runs.kind == "lasso"].itertuples():
        wrong = np.concatenate([rows[fold == f].charges - lasso(rows[fold != f], json.loads(run.params)["alpha"])(rows[fold == f]) for f in range(5)])
        assert (found[run.model_version].rmse, found[run.model_version].mae) == pytest.approx((math.sqrt((wrong**2).mean()), np.abs(wrong).mean()), rel=1e-5)
    ranked = sorted(found.values(), key=lambda r: (r.rmse, r.model_version, r.run_id))
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and [r.chosen for r in ranked] == [True] + [False] * (len(ranked) - 1)
    saved = json.loads(spark.read.text(str(tmp_path / "cv/chosen/run")).first()[0])
    assert saved["run_id"] == ranked[0].run_id and saved["rows"] == len(rows)
