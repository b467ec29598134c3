"""Plain pandas and Python versions of what the jobs compute, for comparison."""

import ast
import hashlib
import json

import pandas as pd

from conftest import duck
from premia.plans.common import FEATURES
from premia.plans.preparation import ENCODED_TRAINING_SQL, PREPARE_TRAIN_TEST_SQL

SETS = {"sex": {"male", "female"}, "smoker": {"yes", "no"}, "region": {"northeast", "northwest", "southeast", "southwest"}}
RAW = ["age", "sex", "bmi", "children", "smoker", "region"]


def digest(text):
    return hashlib.md5(text.encode()).hexdigest()


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def training_rows(folder):
    return duck(folder).execute(ENCODED_TRAINING_SQL).df()


def scaled_rows(folder):
    return duck(folder).execute(PREPARE_TRAIN_TEST_SQL).df()


def encode(rows, strict=True):
    """Raw rows as model features; ``strict`` leaves out those with a missing or unknown value."""
    if strict:
        rows = rows.dropna(subset=[*RAW, "charges"])
        for c, allowed in SETS.items():
            rows = rows[rows[c].isin(allowed)]
    rows = rows.copy()
    rows["sex"] = rows.sex.map({"female": 1, "male": 0})
    rows["smoker"] = rows.smoker.map({"yes": 1, "no": 0})
    for level in ("northwest", "southeast", "southwest"):
        rows[f"region_{level}"] = (rows.region == level).astype(int)
    return rows


def request_features(body):
    """The eight features in a valid request body."""
    b = json.loads(body)
    word = {c: b[c].strip().lower() for c in ("sex", "smoker", "region")}
    levels = [float(word["region"] == r) for r in ("northwest", "southeast", "southwest")]
    return [float(b["age"]), float(word["sex"] == "female"), float(b["bmi"]), float(b["children"]), float(word["smoker"] == "yes"), *levels]


def mapping(text):
    """The object in a JSON or single-quoted mapping text, else None."""
    for read in (json.loads, ast.literal_eval):
        try:
            found = read(text)
        except (ValueError, SyntaxError, TypeError):
            continue
        return found if isinstance(found, dict) else None
    return None


def valid_feedback(folder):
    """Distinct submissions with an id, features and two amounts that aren't negative."""
    t = table(folder, "feedback_submissions").drop_duplicates()
    return t[t.prediction_id.fillna("").ne("") & (t.actual_charge >= 0) & (t.predicted_charge >= 0) & t.input_features.notna()]


def predict(folder, run, rows):
    """Predictions of a saved run, a row and a tree at a time."""
    if run.kind in ("linear_regression", "ridge", "lasso"):
        w = table(folder, "linear_weights").query("run_id == @run.run_id").drop_duplicates("term").set_index("term").weight
        return w["intercept"] + sum(rows[f] * w.get(f, 0.0) for f in FEATURES)
    nodes = table(folder, "tree_nodes").query("run_id == @run.run_id").drop_duplicates(["tree_id", "node_id"])
    trees = [{n.node_id: n for n in t.itertuples()} for _, t in nodes.groupby("tree_id")]

    def one(row):
        total = 0.0
        for tree in trees:
            at = tree[0]
            while isinstance(at.feature, str):
                at = tree[int(at.left_id if row[at.feature] <= at.threshold else at.right_id)]
            total += at.tree_weight * at.value
        return total

    return pd.Series([one(r) for r in rows[FEATURES].to_dict("records")], index=rows.index, dtype=float)
