"""Feedback and drift jobs over whole tables against plain versions."""

import json

import numpy as np
import pandas as pd
import pytest

import plain
from premia.plans import drift, monitoring
from premia.plans.common import FEATURES


def bins(values):
    lo, hi = float(values.min()), float(values.max())
    lo, hi = (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)
    return [lo + i * ((hi - lo) / 10) for i in range(10)] + [hi]


def psi(then, now, edges):
    """Drift score and the number of values outside the edges."""
    now = now.dropna()
    inside = now[(now >= edges[0]) & (now <= edges[-1])]
    e, a = (np.histogram(t, edges)[0].astype(float) for t in (then, inside))
    e[e == 0], a[a == 0] = 0.001, 0.001
    e, a = e / e.sum(), a / a.sum()
    return float(((a - e) * np.log(a / e)).sum()), len(now) - len(inside)


def test_feedback_errors_and_features(spark, odd_dir):
    want = plain.valid_feedback(odd_dir)
    got = monitoring.feedback_errors(spark, odd_dir).toPandas()
    key = lambda ids, times, signed: sorted(zip(ids, times.astype(str), np.round(signed, 6)))
    assert key(got.prediction_id, got.submitted_at, got.signed_error) == key(
        want.prediction_id, want.submitted_at.dt.tz_localize(None), want.actual_charge - want.predicted_charge)
    assert np.allclose(got.error, got.signed_error.abs())
    number = lambda f: json.loads(json.dumps(f), parse_int=float)  # 35 and 35.0 are one number
    texts = lambda ids, found: sorted((i, json.dumps(number(f), sort_keys=True)) for i, f in zip(ids, found))
    assert texts(got.prediction_id, [json.loads(t) if isinstance(t, str) else None for t in got.features_json]) == texts(
        want.prediction_id, [plain.mapping(t) for t in want.input_features])


def test_feedback_becomes_raw_rows(spark, odd_dir):
    want = []
    for r in plain.valid_feedback(odd_dir).itertuples():
        found = plain.mapping(r.input_features) or {}
        if all(found.get(c) is not None for c in plain.RAW):
            want.append((r.prediction_id, *[found[c] for c in plain.RAW], r.actual_charge))
    got = monitoring.feedback_to_training_rows(spark, odd_dir)
    assert sorted(tuple(r)[:-1] for r in got.collect()) == sorted(want) and want


def test_segments_of_labelled_traffic(spark, odd_dir):
    served = plain.table(odd_dir, "service_events").drop_duplicates().query("kind == 'prediction' and model_version == '5'")
    both = plain.valid_feedback(odd_dir).merge(served, left_on="prediction_id", right_on="request_id", suffixes=("", "_served"))
    found = [plain.mapping(t) or {} for t in both.input_features]
    both["smoker"], both["region"] = ([f[c].strip().lower() if isinstance(f.get(c), str) else None for f in found] for c in ("smoker", "region"))
    both["e"] = both.actual_charge - both.predicted_charge_served
    want = {k: g for k, g in both.dropna(subset=["smoker", "region", "e"]).groupby(["smoker", "region"]).e}
    got = {(r.smoker, r.region): r for r in monitoring.segment_error_report(spark, odd_dir).collect()}
    assert sorted(got) == sorted(want) and want
    for k, e in want.items():
        assert (got[k]["rows"], got[k].rmse, got[k].mae, got[k].bias) == pytest.approx((len(e), np.sqrt((e ** 2).mean()), e.abs().mean(), e.mean()))


@pytest.mark.parametrize("growing", [False, True], ids=["alone", "in_turn"])
def test_retraining_is_decided_batch_by_batch(spark, medium_dir, growing):
    training = plain.training_rows(medium_dir)
    raw = plain.table(medium_dir, "applicant_records").drop_duplicates("record_id")
    run = next(plain.table(medium_dir, "model_runs").query("alias == 'production'").itertuples())
    job = drift.retrain_over_batches if growing else drift.retrain_check
    got = {r.batch: r for r in job(spark, medium_dir).collect()}
    assert sorted(got) == sorted(set(raw.batch.dropna()) - {"initial"})
    for name in sorted(got):
        r, rows = got[name], plain.encode(raw[raw.batch == name])
        score = max(psi(training[f], rows[f], bins(training[f]))[0] for f in FEATURES)
        error = np.sqrt(np.mean((rows.charges - plain.predict(medium_dir, run, rows)) ** 2))
        assert r.max_psi == pytest.approx(score, rel=1e-6)
        assert r.drifted == (score >= 0.01) and r.degraded == (error > 1.1 * run.test_rmse) and r.retrain == (r.drifted or r.degraded)
        assert (r.rows_before, r.rows_after) == (len(training), len(training) + (len(rows) if r.retrain else 0))
        if not growing:
            assert (r.rmse, r.degradation_pct) == pytest.approx((error, (error / run.test_rmse - 1) * 100))
        elif r.retrain:
            training = pd.concat([training, rows[training.columns]])
