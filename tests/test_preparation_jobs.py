"""Preparation jobs over whole tables against plain versions."""

import json

import numpy as np
import pandas as pd
import pytest

import plain
from helpers import norm, same_rows
from premia.plans import preparation
from premia.plans.common import FEATURES


def by_id(df, key="record_id"):
    return df.toPandas().set_index(key).sort_index()


def test_features_and_label(spark, odd_dir):
    want = plain.training_rows(odd_dir).set_index("record_id").sort_index()
    got = by_id(preparation.features_and_label(spark, odd_dir))
    assert list(got.index) == list(want.index)
    assert np.allclose(np.stack(got.features), want[FEATURES].to_numpy(float)) and np.allclose(got.label, want.charges)


def test_scaler_sees_train_rows_only(spark, odd_dir):
    rows = plain.training_rows(odd_dir).set_index("record_id").sort_index()
    part = plain.scaled_rows(odd_dir).set_index("record_id").split
    train = rows[part.reindex(rows.index) == "train"][FEATURES].astype(float)
    scaler = by_id(preparation.scaler_fit(spark, odd_dir), "feature").loc[FEATURES]
    assert np.allclose(scaler["mean"], train.mean()) and np.allclose(scaler["scale"], train.std(ddof=0).replace(0, 1))
    scaled = by_id(preparation.scaler_apply(spark, odd_dir))
    assert list(scaled.columns) == [*FEATURES, "charges"] and np.allclose(scaled.charges, rows.charges)
    assert np.allclose(scaled[FEATURES], (rows[FEATURES] - train.mean()) / train.std(ddof=0).replace(0, 1))


def test_capping_keeps_every_record(spark, odd_dir):
    raw = plain.table(odd_dir, "applicant_records").drop_duplicates("record_id").set_index("record_id").sort_index()
    got = by_id(preparation.iqr_cap(spark, odd_dir))
    assert len(got) == len(raw)
    for c in ("bmi", "charges"):
        q1, q3 = np.nanquantile(raw[c], [0.25, 0.75])
        assert np.allclose(got[c], raw[c].clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)), equal_nan=True)


def test_a_batch_is_appended_whole(spark, odd_dir):
    base = plain.training_rows(odd_dir)
    raw = plain.table(odd_dir, "applicant_records").query("batch == 'weekly-25'").drop_duplicates("record_id")
    want = pd.concat([base, plain.encode(raw, strict=False)[base.columns]]).astype(float)
    got = preparation.append_batch(spark, odd_dir)
    assert got.columns == list(base.columns)
    rows = lambda t: [tuple(None if pd.isna(v) else float(v) for v in r) for r in t]
    ok, a, b = same_rows(rows(map(tuple, got.collect())), rows(want.itertuples(index=False)))
    assert ok, (a, b)


def test_holdout_job_splits_raw_records_once(spark, odd_dir, tmp_path):
    got = preparation.raw_holdout_split_job(spark, odd_dir, str(tmp_path / "run")).toPandas()
    raw = plain.table(odd_dir, "applicant_records").query("batch == 'initial'")
    assert sorted(got.record_id) == sorted(set(raw.record_id))
    order = sorted(set(raw.record_id), key=lambda i: (plain.digest(f"42:holdout:{i}"), i))
    assert set(got.record_id[got.side == "holdout"]) == set(order[: -(-len(order) // 5)])
    with pytest.raises(FileExistsError):
        preparation.raw_holdout_split_job(spark, odd_dir, str(tmp_path / "run"))


def test_copies_are_removed_once_for_all_passes_over_the_training_batch(spark, tmp_path, capsys):
    from premia.plans.common import training_batch
    rows = [(i, "initial", 20 + i, "male", 25.0 + i, 1, "no", "northwest", 1000.0 * i) for i in (1, 2, 3, 3)]
    made = spark.createDataFrame(rows, "record_id long, batch string, age int, sex string, bmi double, children int, smoker string, region string, charges double")
    made.write.parquet(str(tmp_path / "applicant_records.parquet"))
    encoded = training_batch(spark, str(tmp_path)).encoded
    capsys.readouterr()
    encoded.explain()
    assert "Aggregate" not in capsys.readouterr().out
    assert sorted(r.record_id for r in encoded.collect()) == [1, 2, 3]
