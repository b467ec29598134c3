"""Boosted trees: a stopped fit, many rows against few, folds, and what the trees learn."""

import dataclasses
import random

import pytest

from premia.operators import boosting, models

SETTINGS = boosting.Settings(rounds=12, rate=0.3, depth=3, columns=1.0)


@pytest.fixture(scope="module")
def rows(spark):
    draw = random.Random(1)
    made = []
    for i in range(600):
        a, b = draw.randint(0, 40), draw.random()
        made.append((i, a, b, (100.0 if a > 20 and b > 0.5 else 10.0) + draw.random(), i % 3))
    made += [(1000, None, 0.5, 1.0, 0), (1001, 5, 0.5, None, 1)]
    return spark.createDataFrame(made, "id long, a int, b double, y double, fold int").repartition(4).persist()


def fit(rows, path, settings=SETTINGS, **more):
    nodes = boosting.fit(rows, ["a", "b"], "y", "id", settings, str(path), **more)
    return sorted((r.run_id, r.tree_id, r.node_id, r.feature or "", r.threshold or 0.0, round(r.value, 6), r.cover) for r in nodes.collect())


def rmse(rows, path, name="model"):
    nodes = boosting.fit(rows, ["a", "b"], "y", "id", SETTINGS, str(path))
    return models.regression_metrics(models.Ensemble(nodes, name).transform(rows.dropna()), "y", "prediction").first().rmse


def test_learns_an_interaction_with_falling_error(rows, tmp_path):
    errors = []
    for n in (1, 4, 12):
        nodes = boosting.fit(rows, ["a", "b"], "y", "id", dataclasses.replace(SETTINGS, rounds=n), str(tmp_path))
        errors.append(models.regression_metrics(models.Ensemble(nodes, "model").transform(rows.dropna()), "y", "prediction").first().rmse)
    assert errors == sorted(errors, reverse=True) and errors[-1] < 8


def test_many_rows_give_the_same_trees(rows, tmp_path, monkeypatch):
    few = fit(rows, tmp_path / "a")
    monkeypatch.setattr(boosting, "LOCAL_ROWS", 0)
    assert fit(rows, tmp_path / "b") == few
    monkeypatch.setattr(boosting, "LOCAL_ROWS", 200)
    assert fit(rows, tmp_path / "c") == few


def test_jobs_do_not_grow_with_the_rounds_of_a_small_table(spark, rows, tmp_path):
    jobs = []
    for n in (4, 12):
        spark.sparkContext.setJobGroup(f"{n} rounds", "")
        boosting.fit(rows, ["a", "b"], "y", "id", dataclasses.replace(SETTINGS, rounds=n), str(tmp_path / str(n)))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n} rounds")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_a_stopped_fit_goes_on(rows, tmp_path, monkeypatch):
    whole, grow, calls = fit(rows, tmp_path / "a", save_every=5), boosting._Fit.grow, []

    def stops(self, done, size):
        calls.append(done)
        if len(calls) == 8:
            raise KeyboardInterrupt
        return grow(self, done, size)

    monkeypatch.setattr(boosting._Fit, "grow", stops)
    with pytest.raises(KeyboardInterrupt):
        fit(rows, tmp_path / "b", save_every=5)
    assert fit(rows, tmp_path / "b", save_every=5) == whole
    assert calls == [*range(8), *range(5, 12)]
    assert fit(rows, tmp_path / "b", save_every=5) == whole and len(calls) == 15


def test_folds_grow_side_by_side(rows, tmp_path):
    together = fit(rows, tmp_path / "all", names=["0", "1", "2"], fold="fold")
    alone = fit(rows.where("fold <> 1"), tmp_path / "one")
    mine = [n[1:] for n in together if n[0] == "1"]
    # bins are those of all rows, so thresholds may differ by a value; what they separate is alike
    assert [n[0] for n in mine][-1] == 12 and abs(len(mine) - len(alone)) < 60 and mine[0][-1] == alone[0][-1]


def test_unknown_parameters_and_no_rows(rows, tmp_path):
    with pytest.raises(ValueError):
        boosting.Settings.of({"gamma": 1})
    with pytest.raises(ValueError):
        fit(rows.limit(0), tmp_path)
