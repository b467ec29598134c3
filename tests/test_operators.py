"""Operators on small rows built here, odd rows included."""

import math

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.operators import cleaning, encoding, models, profile, quantiles, splits, validation
from premia.session import new_run_dir
from premia.spec import APPLICANTS

RAW = "record_id long, age int, sex string, bmi double, children int, smoker string, region string, charges double"


def raw_rows(spark):
    rows = [
        (1, 18, "female", 10.0, 10, "yes", "northeast", 0.0),
        (2, 100, "female", 60.0, 0, "yes", "northwest", 21480.5),
        (3, 71, "male", 17.3, 7, "yes", "southwest", 9117.25),
        (4, 19, "male", 53.1, 0, "no", "southwest", 1642.75),
        (5, 130, "Male", float("nan"), -1, "Yes", "North East", 250000.5),
        (6, None, " male", 95.0, 12, None, None, None),
        (7, 40, "", 8.5, 0, "y", "invalid", -50.0),
    ]
    return spark.createDataFrame(rows, RAW)


def test_null_range_domain_counts(spark):
    df = raw_rows(spark)
    nulls = {r["column"]: r["missing"] for r in validation.null_counts(df).collect()}
    assert nulls["bmi"] == 1 and nulls["age"] == 1 and nulls["charges"] == 1 and nulls["sex"] == 0
    ranges = {r["column"]: r["violations"] for r in validation.range_violations(df, APPLICANTS.ranges).collect()}
    assert ranges == {"age": 1, "bmi": 2, "children": 2, "charges": 2}
    dom = {(r["column"], r["value"]): r["rows"] for r in validation.domain_violations(df, APPLICANTS.domains).collect()}
    assert dom[("sex", "Male")] == 1 and dom[("sex", " male")] == 1 and dom[("sex", "")] == 1
    assert ("smoker", None) not in dom and dom[("region", "North East")] == 1


def test_validate_table_gate(spark):
    rep = validation.validate_table(raw_rows(spark)).collect()
    by = {(r["check"], r["column"]): r for r in rep}
    assert by[("rows", None)]["violations"] == 7
    assert by[("range", "age")]["severity"] == "warn"
    assert all(r["passed"] is False for r in rep)
    clean = raw_rows(spark).where("record_id <= 4")
    assert all(r["passed"] for r in validation.validate_table(clean).collect())


def test_validate_table_missing_column_fails(spark):
    rep = validation.validate_table(raw_rows(spark).drop("region")).collect()
    assert any(r["check"] == "columns" and r["column"] == "region" and r["violations"] == 1 for r in rep)
    src = {r["column"]: r for r in validation.validate_source(raw_rows(spark).drop("region")).collect()}
    assert src["region"]["present"] is False and src["region"]["severity"] == "fail"


def test_validate_requests_rules(spark):
    # request bodies made up for the test: edges of the ranges, spellings of numbers, and text that is not JSON
    bodies = [
        ("a", '{"region": "southeast", "smoker": "yes", "children": 0, "bmi": 10, "sex": "female", "age": 100}'),
        ("b", '{"age": "61", "sex": " FEMALE ", "bmi": "19.7", "children": 4.0, "smoker": "Yes", "region": "SouthWest", "x": "y"}'),
        ("c", '{"age": 35.5, "sex": "m", "bmi": 72.5, "children": 14, "smoker": "no", "region": "northeast"}'),
        ("d", '{"age": "thirty-five", "sex": "male", "bmi": "n/a", "children": -2, "smoker": null, "region": "north"}'),
        ("e", '{"age": 35, "sex": "male"'),
        ("f", ""),
        ("h", "{'age': 100}"),
        ("i", '{"age": 100} and more'),
        ("j", '{"age": 100}, {}'),
        ("k", '{"region": "southeast", "smoker": "yes", "children": "0d", "bmi": 10, "sex": "female", "age": "100d"}'),
        ("g", '{"sex": "male", "bmi": 20, "children": 0, "smoker": "no", "region": "northeast"}'),
    ]
    df = spark.createDataFrame(bodies, "request_id string, body string")
    out = {r["request_id"]: r for r in validation.validate_requests(df).collect()}
    assert out["a"]["valid"] and out["a"]["age"] == 100
    assert out["b"]["valid"] and out["b"]["sex"] == "female" and out["b"]["region"] == "southwest"
    assert out["b"]["children"] == 4
    assert out["c"]["errors"] == ["age", "bmi", "children", "sex"]
    assert out["d"]["errors"] == ["age", "bmi", "children", "region", "smoker"]
    assert out["e"]["errors"] == ["body"] and out["f"]["errors"] == ["body"]
    assert out["h"]["errors"] == out["i"]["errors"] == out["j"]["errors"] == ["body"]
    assert out["k"]["errors"] == ["age", "children"]
    assert out["g"]["errors"] == ["age"] and out["g"]["sex"] is None


def test_exact_quantiles_match_numpy(spark):
    """Long tails, ties, a 0/1 column that changes just at a quartile, one value, infinities, no value."""
    rng = np.random.default_rng(7)
    n = 4001
    columns = {"x": np.concatenate([rng.lognormal(9, 3, n - 500), np.full(500, 1234.5)]), "flag": (np.arange(n) >= 1001).astype(float),
               "one": np.full(n, 3.25), "wide": np.concatenate([[-np.inf, np.inf, 1e300, -1e300], rng.normal(size=n - 4)])}
    rows = [(*map(float, r), None) for r in zip(*columns.values())]
    df = spark.createDataFrame(rows, "x double, flag double, one double, wide double, none double").repartition(5)
    found = quantiles.exact_quantiles(df, {c: [0.25, 0.5, 0.75] for c in df.columns})
    for c, values in columns.items():
        for p in (0.25, 0.5, 0.75):
            assert math.isclose(found[c]["q"][p], float(np.quantile(values, p)), rel_tol=1e-12, abs_tol=1e-12), (c, p)
    assert found["none"] == {"n": 0, "q": {0.25: None, 0.5: None, 0.75: None}}


def test_quartiles_of_a_long_tail_take_three_scans(spark):
    read = spark.sparkContext.accumulator(0)
    n = 200_000

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    x = F.exp(F.randn(3) * 4)
    path = new_run_dir(spark, "long-tail")
    spark.range(0, n, 1, 4).select(x.alias("x")).write.parquet(path)
    df = spark.read.parquet(path)
    found = quantiles.exact_quantiles(df.mapInArrow(counted, "x double"), {"x": [0.25, 0.5, 0.75]})["x"]["q"]
    values = df.toPandas()["x"]
    assert all(math.isclose(found[p], np.quantile(values, p), rel_tol=1e-12) for p in found)
    assert 2 * n <= read.value <= 3 * n


def test_misplaced_ranks_are_still_found(spark):
    df = spark.range(1000).select(F.col("id").cast("double").alias("x"))
    assert quantiles._order_statistics(df, {"x": {3, 500, 998}}, {"x": [(400.0, 410.0), (405.0, 420.0), (700.0, 700.0)]}) == {
        ("x", 3): 3.0, ("x", 500): 500.0, ("x", 998): 998.0}


def test_errors_leave_out_rows_without_a_prediction(spark):
    rows = spark.createDataFrame([(10.0, 13.0), (20.0, 16.0), (30.0, None), (None, 5.0)], "actual double, predicted double")
    m = models.regression_metrics(rows, "actual", "predicted").first()
    assert m["rows"] == 4 and m["rmse"] == math.sqrt(12.5) and m["mae"] == 3.5 and m["r2"] == 0.5


def test_iqr_cap_keeps_rows_and_is_idempotent(spark):
    df = raw_rows(spark)
    fences = cleaning.fit_fences(df, ["bmi", "charges"])
    once = cleaning.iqr_cap(df, fences)
    twice = cleaning.iqr_cap(once, fences)
    assert once.count() == df.count()
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    row5 = once.where("record_id = 5").first()
    assert row5["bmi"] is None and row5["charges"] == fences["charges"]["upper"]


def test_encodings(spark):
    enc = encoding.encode(raw_rows(spark)).collect()
    by = {r["record_id"]: r for r in enc}
    assert by[2]["sex"] == 1 and by[2]["smoker"] == 1 and by[2]["region_northwest"] == 1
    assert by[5]["sex"] is None and by[5]["smoker"] is None
    assert (by[6]["region_northwest"], by[6]["region_southeast"], by[6]["region_southwest"]) == (0, 0, 0)
    only_ne = encoding.one_hot(raw_rows(spark).where("record_id = 1"), "region", APPLICANTS.one_hot["region"])
    assert {"region_northwest", "region_southeast", "region_southwest"} <= set(only_ne.columns)


def test_split_is_exact_disjoint_and_partition_free(spark):
    ids = spark.range(1, 1338).withColumnRenamed("id", "record_id")
    a = splits.seeded_holdout(ids.repartition(1), "record_id", 0.2, 42, "holdout")
    b = splits.seeded_holdout(ids.repartition(7), "record_id", 0.2, 42, "holdout")
    ha = {r["record_id"] for r in a.where("held_out").collect()}
    hb = {r["record_id"] for r in b.where("held_out").collect()}
    assert ha == hb and len(ha) == math.ceil(0.2 * 1337)
    assert a.count() == 1337


def test_regression_metrics_constant_label(spark):
    df = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "y double, p double")
    assert models.regression_metrics(df, "y", "p").first()["r2"] == 1.0
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "y double, p double")
    assert models.regression_metrics(df, "y", "p").first()["r2"] == 0.0


def test_fingerprint_ignores_order_and_sees_changes(spark):
    df = encoding.encode(raw_rows(spark).where("record_id <= 4"))
    cols = df.columns
    a = profile.dataset_fingerprint(df.repartition(3), cols).first()
    b = profile.dataset_fingerprint(df.orderBy(F.desc("record_id")).coalesce(1), cols).first()
    c = profile.dataset_fingerprint(df.withColumn("bmi", F.col("bmi") + 0.001), cols).first()
    assert a == b and a["digest_sum"] != c["digest_sum"]


def _tiny_tree():
    # root splits on bmi, left child on smoker; covers add up
    return models.Tree(weight=1.0, feature=["bmi", "smoker", None, None, None],
                       threshold=np.array([30.0, 0.5, np.nan, np.nan, np.nan]),
                       left=np.array([1, 3, -1, -1, -1]), right=np.array([2, 4, -1, -1, -1]),
                       value=np.array([11.8, 5.6, 18.0, 4.0, 12.0]), cover=np.array([10.0, 5.0, 5.0, 4.0, 1.0]))


def test_ensembles_in_blocks_score_equally(spark):
    rng = np.random.default_rng(8)
    nodes = []
    for t in range(7):
        a, b, c = map(float, rng.normal(size=3))
        nodes += [("r", t, 0, "x", a, 1, 2, 0.0, 9.0, 0.1 + t), ("r", t, 1, None, None, None, None, b, 4.0, 0.1 + t),
                  ("r", t, 2, None, None, None, None, c, 5.0, 0.1 + t)]
    nodes = spark.createDataFrame(nodes, "run_id string, tree_id int, node_id int, feature string, threshold double, left_id int, "
                                         "right_id int, value double, cover double, tree_weight double")
    df = spark.createDataFrame([(i, float(x)) for i, x in enumerate(rng.normal(size=50))] + [(50, None)], "id int, x double")
    whole, parts = (sorted(map(tuple, models.score_ensemble(df, nodes, "r", most=most).collect())) for most in (1000, 6))
    assert whole == parts and len(whole) == 51 and whole[-1] == (50, None, None)
    assert [r.prediction for r in models.score_ensemble(df, nodes, "unknown").take(2)] == [0.0, 0.0]


def test_request_bodies_are_parsed_once(spark, capsys):
    from premia.operators import encoding, validation
    requests = spark.createDataFrame([("a", "{}")], "request_id string, body string")
    encoding.featurize(validation.validate_requests(requests)).explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1 and plan.count("parseJson(") == 1


def test_each_number_of_a_request_is_read_once(spark, capsys):
    from premia.operators import encoding, validation
    requests = spark.createDataFrame([("a", "{}")], "request_id string, body string")
    encoding.featurize(validation.validate_requests(requests)).explain()
    assert capsys.readouterr().out.count("RLIKE") == 3  # age, bmi and children
