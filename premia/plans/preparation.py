"""Cleaning, encoding, splitting and scaling jobs that prepare the training data."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.operators import cleaning, encoding, profile, scaling, splits, validation
from premia.plans.common import FEATURES, checked_records, encode_raw, start, training_batch
from premia.session import exists, new_run_dir
from premia.sources import tables
from premia.spec import APPLICANTS, CAPPED, IQR_K

SEED = 42
TEST_SIZE = 0.2
HOLDOUT = 0.2

IQR_FENCES_SQL = """
WITH d AS (SELECT DISTINCT ON (record_id) * FROM applicant_records),
v AS (SELECT 'bmi' AS col, bmi AS x FROM d WHERE bmi IS NOT NULL AND NOT isnan(bmi)
      UNION ALL SELECT 'charges', charges FROM d WHERE charges IS NOT NULL AND NOT isnan(charges)),
q AS (SELECT col, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v GROUP BY col)
SELECT q.col AS "column", q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM v WHERE v.col = q.col AND (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))) AS outside
FROM q
"""

BINARY_ENCODE_SQL = """
SELECT DISTINCT record_id,
  CASE sex WHEN 'female' THEN 1 WHEN 'male' THEN 0 END AS sex,
  CASE smoker WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS smoker
FROM applicant_records
"""

ONE_HOT_REGION_SQL = """
SELECT DISTINCT record_id,
  CASE WHEN region = 'northwest' THEN 1 ELSE 0 END AS region_northwest,
  CASE WHEN region = 'southeast' THEN 1 ELSE 0 END AS region_southeast,
  CASE WHEN region = 'southwest' THEN 1 ELSE 0 END AS region_southwest
FROM applicant_records
"""

HOLDOUT_SPLIT_SQL = """
WITH ids AS (SELECT DISTINCT record_id FROM applicant_records),
r AS (SELECT record_id, row_number() OVER (ORDER BY md5('42:holdout:' || record_id::VARCHAR), record_id) AS rn,
             count(*) OVER () AS n FROM ids)
SELECT record_id, rn <= ceil(0.2 * n) AS held_out FROM r
"""

# The encoded training batch: 'initial' rows, one per record, refused when any
# value is missing or a category is outside its exact set, then bmi and charges
# capped at IQR fences fitted on the accepted rows, then encoded.
ENCODED_TRAINING_SQL = """
WITH d AS (SELECT DISTINCT ON (record_id) * FROM applicant_records WHERE batch = 'initial'),
a AS (SELECT * FROM d WHERE age IS NOT NULL AND sex IS NOT NULL AND bmi IS NOT NULL AND NOT isnan(bmi)
      AND children IS NOT NULL AND smoker IS NOT NULL AND region IS NOT NULL AND charges IS NOT NULL
      AND NOT isnan(charges) AND sex IN ('male', 'female') AND smoker IN ('yes', 'no')
      AND region IN ('northeast', 'northwest', 'southeast', 'southwest')),
f AS (SELECT quantile_cont(bmi, 0.25) AS b1, quantile_cont(bmi, 0.75) AS b3,
             quantile_cont(charges, 0.25) AS c1, quantile_cont(charges, 0.75) AS c3 FROM a)
SELECT record_id, age, CASE WHEN sex = 'female' THEN 1 ELSE 0 END AS sex,
  least(greatest(bmi, b1 - 1.5 * (b3 - b1)), b3 + 1.5 * (b3 - b1)) AS bmi, children,
  CASE WHEN smoker = 'yes' THEN 1 ELSE 0 END AS smoker,
  CASE WHEN region = 'northwest' THEN 1 ELSE 0 END AS region_northwest,
  CASE WHEN region = 'southeast' THEN 1 ELSE 0 END AS region_southeast,
  CASE WHEN region = 'southwest' THEN 1 ELSE 0 END AS region_southwest,
  least(greatest(charges, c1 - 1.5 * (c3 - c1)), c3 + 1.5 * (c3 - c1)) AS charges
FROM a, f
"""

INGEST_TRAINING_BATCH_SQL = f"SELECT * FROM ({ENCODED_TRAINING_SQL})"

TRAIN_TEST_SPLIT_SQL = f"""
WITH e AS ({ENCODED_TRAINING_SQL}),
r AS (SELECT record_id, row_number() OVER (ORDER BY md5('42:train_test:' || record_id::VARCHAR), record_id) AS rn,
             count(*) OVER () AS n FROM e)
SELECT record_id, CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""

PREPARE_TRAIN_TEST_SQL = f"""
WITH e AS ({ENCODED_TRAINING_SQL}),
r AS (SELECT *, row_number() OVER (ORDER BY md5('42:train_test:' || record_id::VARCHAR), record_id) AS rn,
             count(*) OVER () AS n FROM e),
s AS (SELECT *, CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r),
m AS (SELECT avg(age) ma, coalesce(nullif(stddev_pop(age), 0), 1) sa, avg(sex) ms, coalesce(nullif(stddev_pop(sex), 0), 1) ss,
             avg(bmi) mb, coalesce(nullif(stddev_pop(bmi), 0), 1) sb, avg(children) mc, coalesce(nullif(stddev_pop(children), 0), 1) sc,
             avg(smoker) mk, coalesce(nullif(stddev_pop(smoker), 0), 1) sk,
             avg(region_northwest) m1, coalesce(nullif(stddev_pop(region_northwest), 0), 1) s1,
             avg(region_southeast) m2, coalesce(nullif(stddev_pop(region_southeast), 0), 1) s2,
             avg(region_southwest) m3, coalesce(nullif(stddev_pop(region_southwest), 0), 1) s3
      FROM s WHERE split = 'train')
SELECT record_id, split, (age - ma) / sa AS age, (sex - ms) / ss AS sex, (bmi - mb) / sb AS bmi,
       (children - mc) / sc AS children, (smoker - mk) / sk AS smoker,
       (region_northwest - m1) / s1 AS region_northwest, (region_southeast - m2) / s2 AS region_southeast,
       (region_southwest - m3) / s3 AS region_southwest, charges
FROM s, m
"""


def _all_records(spark, data_dir):
    return tables.applicants(spark, data_dir)


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and 1.5*IQR fences of bmi and charges over all records, with the count outside."""
    start(spark)
    df = _all_records(spark, data_dir)
    return cleaning.fences_table(df, cleaning.fit_fences(df, list(CAPPED), IQR_K))


def iqr_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """bmi and charges of every record clamped to the fences; no row dropped."""
    start(spark)
    df = _all_records(spark, data_dir)
    fences = cleaning.fit_fences(df, list(CAPPED), IQR_K)
    return cleaning.iqr_cap(df, fences).select("record_id", "bmi", "charges")


def binary_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """sex and smoker as exact, case-sensitive 0/1 codes (anything else null)."""
    start(spark)
    return encoding.binary_encode(_all_records(spark, data_dir), APPLICANTS.binary).select("record_id", "sex", "smoker")


def one_hot_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region indicators with the levels fixed on the training batch (northeast dropped)."""
    start(spark)
    df = encoding.one_hot(_all_records(spark, data_dir), "region", APPLICANTS.one_hot["region"])
    return df.select("record_id", "region_northwest", "region_southeast", "region_southwest")


def featurize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quote requests as the model's eight double features."""
    start(spark)
    return encoding.featurize(validation.validate_requests(tables.requests(spark, data_dir)))


def encoded_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return training_batch(spark, data_dir).encoded


def features_and_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded training rows as (record_id, features array, label), id and time columns left out."""
    start(spark)
    enc = encoded_training(spark, data_dir)
    return enc.select("record_id", F.array(*[F.col(f).cast("double") for f in FEATURES]).alias("features"),
                      F.col("charges").alias("label"))


def with_split(encoded: DataFrame) -> DataFrame:
    held = splits.seeded_holdout(encoded, "record_id", TEST_SIZE, SEED, "train_test", "__test")
    return held.withColumn("split", F.when(F.col("__test"), "test").otherwise("train")).drop("__test")


def split_and_scale(encoded: DataFrame):
    """(split frame, scaler): the seeded 80/20 split and a scaler fitted on its train part."""
    split = with_split(encoded).persist()
    stats = scaling.scaler_fit(split.where(F.col("split") == "train"), FEATURES)
    return split, stats


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the encoded training rows (salt 'train_test')."""
    start(spark)
    return with_split(encoded_training(spark, data_dir)).select("record_id", "split")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of all raw record ids (salt 'holdout')."""
    start(spark)
    ids = tables.read_table(spark, data_dir, "applicant_records").select("record_id").distinct()
    return splits.seeded_holdout(ids, "record_id", HOLDOUT, SEED, "holdout")


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each feature over the train rows only."""
    start(spark)
    _, stats = split_and_scale(encoded_training(spark, data_dir))
    return scaling.scaler_table(spark, stats)


def scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encoded training row standardised with the train-fitted scaler; label unchanged."""
    start(spark)
    split, stats = split_and_scale(encoded_training(spark, data_dir))
    return scaling.scaler_apply(split.drop("split"), stats)


def prepare_train_test(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split 80/20, fit the scaler on train, scale both parts; writes the tables and the scaler."""
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "prepare_train_test")
    return write_scaled(encoded_training(spark, data_dir), out_dir)


def write_scaled(encoded: DataFrame, out_dir: str) -> DataFrame:
    """Split encoded rows and standardise both parts by the train part; below ``out_dir``: ``scaled`` and ``scaler``."""
    spark = encoded.sparkSession
    split, stats = split_and_scale(encoded)
    scaled = scaling.scaler_apply(split, stats).select("record_id", "split", *FEATURES, "charges")
    scaled.write.mode("errorifexists").partitionBy("split").parquet(os.path.join(out_dir, "scaled"))
    scaling.scaler_table(spark, stats).write.mode("errorifexists").parquet(os.path.join(out_dir, "scaler"))
    split.unpersist()
    return spark.read.parquet(os.path.join(out_dir, "scaled")).select("record_id", "split", *FEATURES, "charges")


def raw_holdout_split_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the raw initial batch into a modelling set and a 20% holdout, never overwriting a split.

    Reads with the declared raw schema, runs the source check (missing
    columns fail, nulls warn), and writes the two sides and the report.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "raw_holdout_split")
    sides = {s: os.path.join(out_dir, s) for s in ("initial", "holdout")}
    for p in sides.values():
        if exists(spark, p):
            raise FileExistsError(f"split output {p} already exists")
    path = tables.table_path(data_dir, "applicant_records")
    # a declared schema would read an absent column as nulls
    absent = set(APPLICANTS.column_names) - set(spark.read.parquet(path).columns)
    if absent:
        raise ValueError(f"source lacks required columns: {sorted(absent)}")
    schema = ", ".join(["record_id bigint", "batch string", "received_at timestamp"] +
                       [f"{c} {t}" for c, t in APPLICANTS.columns])
    raw = spark.read.schema(schema).parquet(path)
    raw = tables.distinct_by_key(raw.where(F.col("batch") == "initial"), ["record_id"])
    report = validation.validate_source(raw)
    if report.where(F.col("severity") == "fail").limit(1).count():
        raise ValueError("source lacks required columns")
    report.write.mode("errorifexists").json(os.path.join(out_dir, "source_report"))
    split = splits.seeded_holdout(raw, "record_id", HOLDOUT, SEED, "holdout")
    split = split.withColumn("side", F.when(F.col("held_out"), "holdout").otherwise("initial"))
    out = split.select("record_id", "side", *APPLICANTS.column_names).persist()
    for side, p in sides.items():
        out.where(F.col("side") == side).drop("side").write.mode("errorifexists").parquet(p)
    out.unpersist()
    return spark.read.parquet(sides["initial"]).withColumn("side", F.lit("initial")).unionByName(
        spark.read.parquet(sides["holdout"]).withColumn("side", F.lit("holdout"))
    ).select("record_id", "side", *APPLICANTS.column_names)


def ingest_training_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          batch: str = "initial") -> DataFrame:
    """Validate, quarantine refused rows, cap at IQR fences, encode and profile the training batch.

    Writes the validation report, the refused rows with their reasons, the
    fences, the encoded table and its baseline profile with time and source;
    returns the encoded table as written.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "ingest")
    return write_ingested(tables.applicants(spark, data_dir, batch=batch), out_dir, tables.table_path(data_dir, "applicant_records"))


def write_ingested(raw: DataFrame, out_dir: str, source: str) -> DataFrame:
    """Raw rows checked, capped, encoded and profiled; ``source`` is named in the profile.

    Below ``out_dir``: ``records`` with the refused rows apart, ``validation``, ``fences``, ``encoded`` and ``profile``.
    """
    kept = checked_records(raw, os.path.join(out_dir, "records"))
    validation.validate_table(kept.drop("reasons", "refused")).write.mode("errorifexists").json(os.path.join(out_dir, "validation"))
    accepted = kept.where("NOT refused").drop("reasons", "refused")
    fences = cleaning.fit_fences(accepted, list(CAPPED), IQR_K)
    cleaning.fences_table(accepted, fences).write.mode("errorifexists").json(os.path.join(out_dir, "fences"))
    encoding.encode(cleaning.iqr_cap(accepted, fences), APPLICANTS).write.mode("errorifexists").parquet(os.path.join(out_dir, "encoded"))
    enc = raw.sparkSession.read.parquet(os.path.join(out_dir, "encoded"))
    found = profile.baseline_profile(enc, [*FEATURES, APPLICANTS.label])
    profile.profile_record(found, source, dt.datetime.now(dt.timezone.utc)).write.mode("errorifexists").json(os.path.join(out_dir, "profile"))
    return enc


def append_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 batch: str = "weekly-25") -> DataFrame:
    """The training table followed by an encoded new batch, aligned by name, duplicates kept.

    The batch is encoded like the training rows but neither validated nor
    capped; the result goes to a new path, never over the input.
    """
    start(spark)
    out_dir = out_dir or new_run_dir(spark, "append_batch")
    base = encoded_training(spark, data_dir)
    new = encode_raw(tables.applicants(spark, data_dir, batch=batch))
    both = base.unionByName(new, allowMissingColumns=True)
    both.write.mode("errorifexists").parquet(os.path.join(out_dir, "training"))
    return spark.read.parquet(os.path.join(out_dir, "training"))

