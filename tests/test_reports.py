"""Reports, profiles and the staged training job."""

import numpy as np
import pytest

from premia.plans import drift, modelling, preparation
from premia.plans.common import FEATURES
from premia.sources.ledger import Ledger


def test_report_comes_back_with_its_scores_as_a_map(spark, odd_dir):
    rows = {r.feature: r for r in drift.report_json_roundtrip(spark, odd_dir).collect()}
    report = {r.feature: r for r in drift.drift_report(spark, odd_dir).collect()}
    scores = rows.pop("psi_map")
    assert (scores.psi, scores.drifted, scores.n_out_of_range) == (None, None, None)
    assert set(rows) == set(FEATURES) and scores.psi_map == {f: r.psi for f, r in rows.items()}
    assert all((r.psi, r.drifted, r.n_out_of_range, r.psi_map) == (report[f].psi, report[f].drifted_feature, report[f].n_out_of_range, None) for f, r in rows.items())


def test_approximate_profile_of_all_records(spark, odd_dir):
    rows = {r.feature: r for r in drift.approx_baseline_profile(spark, odd_dir).collect()}
    raw = spark.read.parquet(f"{odd_dir}/applicant_records.parquet").dropDuplicates(["record_id"]).toPandas()
    assert rows["_meta"]["count"] == len(raw) and rows["_meta"]["mean"] is None and set(rows) == {*FEATURES, "_meta"}
    bmi, r = np.sort(raw.bmi.dropna()), rows["bmi"]
    assert (r["count"], r["min"], r["max"]) == (len(bmi), bmi[0], bmi[-1]) and r.std == pytest.approx(bmi.std(ddof=1), rel=1e-9)
    for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
        near = max(1, 0.001 * len(bmi))
        assert np.searchsorted(bmi, q, "left") - near <= p * (len(bmi) - 1) <= np.searchsorted(bmi, q, "right") - 1 + near


def test_training_goes_on_after_the_last_finished_stage(spark, odd_dir, tmp_path, monkeypatch):
    whole = modelling.train_from_raw(spark, odd_dir).collect()
    assert whole[0].r2 > 0.5
    calls, run = [], Ledger.run

    def stops(self, stage, write):
        def counted(to):
            calls.append(stage.split()[0])
            if calls.count("fit") == 1 and stage.startswith("fit"):
                raise KeyboardInterrupt
            write(to)
        return run(self, stage, counted)

    monkeypatch.setattr(Ledger, "run", stops)
    with pytest.raises(KeyboardInterrupt):
        modelling.train_from_raw(spark, odd_dir, str(tmp_path))
    assert modelling.train_from_raw(spark, odd_dir, str(tmp_path)).collect() == whole
    assert calls == ["holdout", "ingest", "scale", "fit", "fit", "measure"]
    assert modelling.train_from_raw(spark, odd_dir, str(tmp_path)).collect() == whole and len(calls) == 6


def test_ingest_leaves_its_reports(spark, odd_dir, tmp_path):
    out = str(tmp_path / "ingest")
    encoded = preparation.ingest_training_batch(spark, odd_dir, out)
    profile = {r.feature: r for r in spark.read.json(f"{out}/profile").collect()}
    assert profile["_meta"]["count"] == encoded.count() and profile["charges"].source.endswith("applicant_records.parquet") and profile["age"].computed_at
    records = spark.read.parquet(f"{out}/records")
    assert records.where("refused = 'true'").count() == records.count() - encoded.count() > 0
