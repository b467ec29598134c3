"""Fitted and saved models over whole tables against plain versions."""

import numpy as np
import pytest

import plain
from premia.plans import modelling
from premia.plans.common import FEATURES


@pytest.fixture(scope="module")
def scaled(medium_dir):
    rows = plain.scaled_rows(medium_dir).set_index("record_id").sort_index()
    return rows[rows.split == "train"], rows[rows.split == "test"]


def weights(df):
    found = {r.term: r.weight for r in df.collect()}
    assert list(sorted(found)) == sorted(["intercept", *FEATURES])
    return np.array([found[t] for t in ("intercept", *FEATURES)])


def rmse(actual, predicted):
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


@pytest.mark.parametrize("job,alpha", [(modelling.fit_linear, 0.0), (modelling.fit_ridge, 1.0)], ids=["linear", "ridge"])
def test_squares_are_least(spark, medium_dir, scaled, job, alpha):
    x, y = scaled[0][FEATURES].to_numpy(float), scaled[0].charges.to_numpy()
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + alpha * np.eye(len(FEATURES)), centred.T @ (y - y.mean()))
    found = weights(job(spark, medium_dir))
    assert found == pytest.approx(np.append(y.mean() - x.mean(axis=0) @ w, w), rel=1e-6, abs=1e-5)
    assert abs(np.sum(y - found[0] - x @ found[1:])) < 1e-6 * np.abs(y).sum()


@pytest.mark.parametrize("job", [modelling.fit_lasso, modelling.train_active_model], ids=["lasso", "active"])
def test_lasso_is_at_its_optimum(spark, medium_dir, scaled, job):
    x, y = scaled[0][FEATURES].to_numpy(float), scaled[0].charges.to_numpy()
    w, rest = np.zeros(len(FEATURES)), y - y.mean()
    for _ in range(3000):
        for j in range(len(w)):
            pull = x[:, j] @ rest / len(y) + w[j] * (x[:, j] @ x[:, j]) / len(y)
            new = np.sign(pull) * max(abs(pull) - 1.0, 0.0) / (x[:, j] @ x[:, j] / len(y))
            rest, w[j] = rest - x[:, j] * (new - w[j]), new
    assert weights(job(spark, medium_dir)) == pytest.approx(np.append(y.mean() - x.mean(axis=0) @ w, w), rel=1e-4, abs=1e-3)


def test_forest_beats_the_line_and_repeats(spark, medium_dir, scaled):
    train, test = scaled
    errors = []
    for _ in range(2):
        got = modelling.fit_random_forest(spark, medium_dir).toPandas().set_index("record_id").sort_index()
        assert list(got.index) == list(test.index)
        rounding = 1e-12 * train.charges.max()  # of the means over leaves and trees
        assert got.prediction.between(train.charges.min() - rounding, train.charges.max() + rounding).all()
        errors.append(rmse(test.charges, got.prediction))
    x = np.column_stack([np.ones(len(train)), train[FEATURES].to_numpy(float)])
    w = np.linalg.lstsq(x, train.charges.to_numpy(), rcond=None)[0]
    assert errors[0] < rmse(test.charges, w[0] + test[FEATURES].to_numpy(float) @ w[1:])
    assert errors[1] == pytest.approx(errors[0], rel=0.01)


@pytest.mark.parametrize("job", [modelling.compare_models, modelling.select_best_model], ids=["newest_batch", "test_split"])
def test_saved_models_are_ranked_by_their_error(spark, medium_dir, scaled, job):
    if job is modelling.compare_models:
        raw = plain.table(medium_dir, "applicant_records").query("batch == 'weekly-25'").drop_duplicates("record_id")
        rows = plain.encode(raw)
    else:
        rows = plain.training_rows(medium_dir)
        rows = rows[rows.record_id.isin(scaled[1].index)]
    runs = plain.table(medium_dir, "model_runs").drop_duplicates()
    want = sorted((rmse(rows.charges, plain.predict(medium_dir, r, rows)), r.model_version, r.run_id) for r in runs.itertuples())
    got = sorted(job(spark, medium_dir).collect(), key=lambda r: r["rank"])
    assert [(r.model_version, r.run_id) for r in got] == [w[1:] for w in want]
    assert [r.rmse for r in got] == pytest.approx([w[0] for w in want], rel=1e-9)
    best = [r["best" if "best" in r else "chosen"] for r in got]
    assert best == [True] + [False] * (len(got) - 1) and [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_whole_batches_are_scored_and_banded(spark, medium_dir):
    from premia.plans import monitoring
    got = monitoring.batch_score_applicants(spark, medium_dir).toPandas().set_index("record_id").sort_index()
    raw = plain.table(medium_dir, "applicant_records").drop_duplicates("record_id").set_index("record_id").sort_index()
    assert list(got.index) == list(raw.index) and list(got.batch) == list(raw.batch)
    rows = plain.encode(raw.dropna())
    rows = rows.dropna(subset=FEATURES)
    run = next(plain.table(medium_dir, "model_runs").query("alias == 'production'").itertuples())
    assert np.allclose(got.prediction[rows.index].astype(float), plain.predict(medium_dir, run, rows))
    for r in got.itertuples():
        none = r.prediction is None or np.isnan(r.prediction)
        assert r.band == (None if none else "Low Risk" if r.prediction < 8000 else "Medium Risk" if r.prediction < 20000 else "High Risk")
