"""Models: fit with MLlib, score saved linear and tree models as column expressions, measure.

A saved linear model is a (term, weight) table and a saved tree ensemble a
node table (tree, node, feature, threshold, children, value, cover,
weight).  Both are small and bounded by model size, not data size, so they
are read once on the driver: a linear model becomes a Catalyst expression,
trees are broadcast and walked in NumPy.  An ensemble of any size is scored
in blocks of trees, so that no task holds more than one block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from premia.operators.scaling import scaler_sql
from premia.session import new_run_dir

#: Most nodes that are broadcast at once; a single tree is never divided.
MAX_TREE_NODES = 200_000
LINEAR_KINDS = ("linear_regression", "ridge", "lasso")
TREE_KINDS = ("random_forest", "xgboost")


# ---------------------------------------------------------------- saved models

def linear_weights(weights: DataFrame, run_id: str) -> dict[str, float]:
    rows = weights.where(F.col("run_id") == run_id).select("term", "weight").limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError("linear model with more than 10000 terms")
    return {r["term"]: r["weight"] for r in rows}


def linear_prediction(weights: dict[str, float], intercept_term: str = "intercept") -> Column:
    """intercept + sum weight*feature; null when any used feature is null."""
    expr = F.lit(float(weights.get(intercept_term, 0.0)))
    for term, w in weights.items():
        if term != intercept_term:
            expr = expr + F.lit(float(w)) * F.col(term).cast("double")
    return expr


@dataclass
class Tree:
    weight: float
    feature: list  # per node id: feature name or None for a leaf
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray


def load_ensemble(nodes: DataFrame, run_id: str) -> list[Tree]:
    """The trees of one run, read once on the driver after a size check; ``score_ensemble`` takes larger ones."""
    rows = _nodes_of(nodes, run_id).limit(MAX_TREE_NODES + 1).collect()
    if len(rows) > MAX_TREE_NODES:
        raise ValueError(f"ensemble has more than {MAX_TREE_NODES} nodes")
    return _trees(rows)


def _nodes_of(nodes: DataFrame, run_id: str) -> DataFrame:
    return nodes.where(F.col("run_id") == run_id).dropDuplicates(["tree_id", "node_id"])


def _trees(rows: list) -> list[Tree]:
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(r["tree_id"], []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rs = by_tree[tid]
        size = max(r["node_id"] for r in rs) + 1
        feat = [None] * size
        thr, left, right = np.full(size, np.nan), np.full(size, -1), np.full(size, -1)
        val, cov = np.zeros(size), np.zeros(size)
        for r in rs:
            i = r["node_id"]
            feat[i] = r["feature"]
            thr[i] = r["threshold"] if r["threshold"] is not None else np.nan
            left[i] = r["left_id"] if r["left_id"] is not None else -1
            right[i] = r["right_id"] if r["right_id"] is not None else -1
            val[i], cov[i] = r["value"], r["cover"]
        trees.append(Tree(float(rs[0]["tree_weight"]), feat, thr, left, right, val, cov))
    return trees


def ensemble_prediction(trees: list[Tree], so_far: Column | None = None) -> Column:
    """Sum over trees of weight * value of the leaf reached (left when feature <= threshold), added to ``so_far``.

    A vectorised pandas UDF: the model (size-checked when loaded) is
    broadcast once, and each Arrow batch walks all its rows through every
    tree level by level in NumPy.  A null feature on a row's path gives a
    null prediction, and so does a null in ``so_far``.
    """
    names = sorted(ensemble_features(trees))
    spark = _active_session()
    model = spark.sparkContext.broadcast(trees)

    @pandas_udf("double")
    def predict(x: pd.DataFrame) -> pd.Series:
        values = x.to_numpy(dtype=float, na_value=np.nan)
        return pd.Series(ensemble_predict_numpy(model.value, values[:, 1:], names, null_on_missing=True, so_far=values[:, 0]))

    begin = F.lit(0.0) if so_far is None else so_far
    return predict(F.struct(begin.alias("so far"), *[F.col(n).cast("double").alias(n) for n in names]))


def score_ensemble(df: DataFrame, nodes: DataFrame, run_id: str, column: str = "prediction", most: int = MAX_TREE_NODES) -> DataFrame:
    """``df`` with the prediction of a saved ensemble of any size.

    Trees are taken in order, in blocks of at most ``most`` nodes.  Between blocks the rows lie in the work folder
    with the sum so far, so only one block is held at a time and the result doesn't depend on how trees are dealt.
    An ensemble without trees predicts 0.
    """
    sizes = nodes.where(F.col("run_id") == run_id).groupBy("tree_id").count().orderBy("tree_id").collect()
    blocks: list[list[int]] = []  # first tree, last tree, nodes
    for tree, count in sizes:
        if blocks and blocks[-1][2] + count <= most:
            blocks[-1][1:] = [tree, blocks[-1][2] + count]
        else:
            blocks.append([tree, tree, count])
    so_far = F.lit(0.0)
    for i, (first, last, _) in enumerate(blocks):
        if i:
            path = new_run_dir(df.sparkSession, "partly-scored")
            df.write.parquet(path)
            df, so_far = df.sparkSession.read.schema(df.schema).parquet(path), F.col(column)
        trees = _trees(_nodes_of(nodes, run_id).where(F.col("tree_id").between(first, last)).collect())
        df = df.withColumn(column, ensemble_prediction(trees, so_far))
    return df if blocks else df.withColumn(column, so_far)


@dataclass
class Ensemble:
    """A saved tree ensemble, used like a fitted MLlib model."""

    nodes: DataFrame
    run_id: str

    def transform(self, df: DataFrame) -> DataFrame:
        return score_ensemble(df, self.nodes, self.run_id)


def _active_session():
    from pyspark.sql import SparkSession
    return SparkSession.getActiveSession()


def ensemble_features(trees: list[Tree]) -> set[str]:
    return {f for t in trees for f in t.feature if f is not None}


def ensemble_predict_numpy(trees: list[Tree], X: np.ndarray, names: list[str],
                           null_on_missing: bool = False, so_far: np.ndarray | None = None) -> np.ndarray:
    """Vectorised traversal of all rows of X (rows x features) through every tree.

    With ``null_on_missing`` a NaN tested on a row's path makes its result NaN.  The sum begins with ``so_far``.
    """
    col = {n: i for i, n in enumerate(names)}
    out = np.zeros(X.shape[0]) if so_far is None else so_far.copy()
    rows = np.arange(X.shape[0])
    bad = np.zeros(X.shape[0], dtype=bool)
    for t in trees:
        fidx = np.array([col[f] if f is not None else -1 for f in t.feature])
        idx = np.zeros(X.shape[0], dtype=np.int64)
        while True:
            f = fidx[idx]
            # a node without a threshold or a child is where the path ends
            internal = (f >= 0) & (t.left[idx] >= 0) & (t.right[idx] >= 0) & ~np.isnan(t.threshold[idx])
            if not internal.any():
                break
            xv = X[rows, np.where(f >= 0, f, 0)]
            if null_on_missing:
                bad |= internal & np.isnan(xv)
            go_left = xv <= t.threshold[idx]
            nxt = np.where(go_left, t.left[idx], t.right[idx])
            idx = np.where(internal, nxt, idx)
        out += t.weight * t.value[idx]
    if null_on_missing:
        out[bad] = np.nan
    return out


# ---------------------------------------------------------------- metrics

def regression_metrics(df: DataFrame, actual: str, predicted: str, by: list[str] = ()) -> DataFrame:
    """(by..., rows, rmse, mae, r2) in one aggregate pass.

    ``rows`` counts all rows; the errors are over those with both values.  r2 = 1 - SSE/SST with SST around the group mean; a constant actual
    gives 1 for a perfect fit and 0 otherwise.
    """
    e = F.col(actual) - F.col(predicted)
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg(e * e).alias("__sse"), F.avg(F.abs(e)).alias("mae"),
            F.var_pop(F.when(e.isNotNull(), F.col(actual))).alias("__sst")]
    g = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    r2 = (F.when(F.col("__sst") > 0, 1 - F.col("__sse") / F.col("__sst"))
           .when(F.col("__sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return g.select(*by, F.col("rows").cast("bigint").alias("rows"),
                    F.sqrt("__sse").alias("rmse"), "mae", r2.alias("r2"))


# ---------------------------------------------------------------- fitting

def linear_estimator(kind: str, alpha: float, n: int, label_std: float) -> LinearRegression:
    """MLlib least squares for the three linear kinds on (already scaled) features.

    MLlib minimises SSE/(2n) + regParam*penalty and standardises the label
    internally; ``standardization=False`` keeps features as given.
    lasso: SSE/(2n) + alpha*|w|_1 maps to regParam = alpha.
    ridge: SSE + alpha*|w|^2 maps to regParam = alpha*std(label)/n because
    MLlib applies the L2 term on the standardised label.
    """
    common = dict(featuresCol="features", labelCol="label", standardization=False,
                  fitIntercept=True, maxIter=1000, tol=1e-12, solver="normal")
    if kind == "linear_regression":
        return LinearRegression(regParam=0.0, elasticNetParam=0.0, **common)
    if kind == "ridge":
        return LinearRegression(regParam=alpha * label_std / n, elasticNetParam=0.0, **common)
    if kind == "lasso":
        return LinearRegression(regParam=alpha, elasticNetParam=1.0, **common)
    raise ValueError(kind)


def tree_estimator(kind: str, params: dict, checkpoint_interval: int = 10):
    if kind == "random_forest":
        return RandomForestRegressor(featuresCol="features", labelCol="label",
                                     numTrees=int(params.get("n_estimators", 100)),
                                     maxDepth=int(params.get("max_depth", 5)),
                                     featureSubsetStrategy="all", maxBins=256,
                                     seed=int(params.get("random_state", 42)),
                                     checkpointInterval=checkpoint_interval)
    raise ValueError(kind)


def fit_model(train: DataFrame, features: list[str], label: str, kind: str, params: dict,
              scaler: dict[str, tuple[float, float]]) -> PipelineModel:
    """Fit one kind as a pipeline: scaler (SQL), vector assembly, estimator.

    The scaler is a stage of the saved model, so the model scores unscaled
    encoded rows the same way in batch, stream and serving.
    """
    keep = [c for c in train.columns if c not in scaler]
    scale = SQLTransformer(statement=scaler_sql(scaler, keep))
    assemble = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    lab = SQLTransformer(statement=f"SELECT *, CAST(`{label}` AS DOUBLE) AS label FROM __THIS__")
    if kind in LINEAR_KINDS:
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("s")).first()
        est = linear_estimator(kind, float(params.get("alpha", 1.0)), stats["n"], stats["s"] or 1.0)
    else:
        est = tree_estimator(kind, params)
    return Pipeline(stages=[scale, assemble, lab, est]).fit(train)


def fitted_weights(model: PipelineModel, features: list[str]) -> dict[str, float]:
    lr = model.stages[-1]
    out = {"intercept": float(lr.intercept)}
    out.update({f: float(w) for f, w in zip(features, lr.coefficients.toArray())})
    return out
