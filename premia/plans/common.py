"""Shared stages of the jobs: the encoded training table and model lookups."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.functions.columns import errors_array, missing, nan_to_null, out_of_domain
from premia.operators import cleaning, encoding, models
from premia.session import new_run_dir, use_utc
from premia.sources import tables
from premia.spec import APPLICANTS, CAPPED, IQR_K, TableSpec

FEATURES = APPLICANTS.features


def start(spark: SparkSession) -> None:
    use_utc(spark)


def rejection_reasons(df: DataFrame, spec: TableSpec = APPLICANTS) -> Column:
    """Why a raw batch row is refused: missing values and exact out-of-domain categories."""
    checks = [(f"null:{c}", missing(df, c)) for c in spec.column_names]
    checks += [(f"domain:{c}", out_of_domain(c, allowed)) for c, allowed in spec.domains.items()]
    return errors_array(checks)


def checked_records(raw: DataFrame, path: str) -> DataFrame:
    """Raw rows with the ``reasons`` to refuse them, written to ``path`` and read back; those ``refused`` lie apart.

    All later steps start from this copy, so the source is read, and its repeated rows removed, once.
    """
    flagged = raw.withColumn("reasons", rejection_reasons(raw)).withColumn("refused", F.size("reasons") > 0)
    flagged.write.partitionBy("refused").parquet(path)
    return raw.sparkSession.read.schema(flagged.schema).parquet(path)


@dataclass
class Ingested:
    raw: DataFrame
    accepted: DataFrame
    rejected: DataFrame
    fences: dict
    encoded: DataFrame


def ingest(raw: DataFrame, spec: TableSpec = APPLICANTS) -> Ingested:
    """Refuse rows with missing or out-of-domain values, cap at IQR fences fitted on the rest, encode."""
    flagged = raw.withColumn("reasons", rejection_reasons(raw, spec))
    accepted = flagged.where(F.size("reasons") == 0).drop("reasons")
    rejected = flagged.where(F.size("reasons") > 0)
    fences = cleaning.fit_fences(accepted, list(CAPPED), IQR_K)
    capped = cleaning.iqr_cap(accepted, fences)
    return Ingested(raw, accepted, rejected, fences, encoding.encode(capped, spec))


def training_batch(spark: SparkSession, data_dir: str, batch: str = "initial") -> Ingested:
    """The batch, ingested from a copy in the work folder, so that its repeated rows are removed once, not in each later pass."""
    raw, path = tables.applicants(spark, data_dir, batch=batch), new_run_dir(spark, "training_batch")
    raw.write.parquet(path)
    return ingest(spark.read.schema(raw.schema).parquet(path))


def encoded_copy(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """The encoded training batch written to ``path`` and read back, for jobs that read it many times."""
    training_batch(spark, data_dir).encoded.write.parquet(path)
    return spark.read.parquet(path)


def encode_raw(df: DataFrame, spec: TableSpec = APPLICANTS) -> DataFrame:
    """Encode without validating or capping; NaN becomes null so it cannot reach a model."""
    clean = df.select(*[nan_to_null(df, c).alias(c) if c in spec.column_names else F.col(c) for c in df.columns])
    return encoding.encode(clean, spec)


def clean_batch(df: DataFrame, spec: TableSpec = APPLICANTS) -> DataFrame:
    """Rows with no missing and no out-of-domain value (exact match), encoded, not capped."""
    return encoding.encode(df.where(F.size(rejection_reasons(df, spec)) == 0), spec)


def run_of(spark: SparkSession, data_dir: str, *, version: str | None = None,
           alias: str | None = None) -> dict:
    runs = tables.read_table(spark, data_dir, "model_runs")
    if version is not None:
        runs = runs.where(F.col("model_version") == version)
    if alias is not None:
        runs = runs.where(F.col("alias") == alias)
    rows = runs.orderBy(F.col("trained_at").desc()).limit(1).collect()
    if not rows:
        raise LookupError(f"no model run with version={version} alias={alias}")
    return rows[0].asDict()


def all_runs(spark: SparkSession, data_dir: str) -> list[dict]:
    rows = tables.read_table(spark, data_dir, "model_runs").limit(10_001).collect()
    if len(rows) > 10_000:
        raise ValueError("more than 10000 model runs")
    return [r.asDict() for r in rows]


def with_prediction(spark: SparkSession, data_dir: str, rows: DataFrame, run: dict, column: str = "prediction") -> DataFrame:
    """Encoded rows with the prediction of a saved run of any kind and size."""
    if run["kind"] in models.LINEAR_KINDS:
        w = models.linear_weights(tables.read_table(spark, data_dir, "linear_weights"), run["run_id"])
        return rows.withColumn(column, models.linear_prediction(w))
    return models.score_ensemble(rows, tables.read_table(spark, data_dir, "tree_nodes"), run["run_id"], column)


def linear_prediction_strict(weights: dict) -> Column:
    """Linear prediction that is null when any feature is null."""
    pred = models.linear_prediction(weights)
    anynull = F.lit(False)
    for f in FEATURES:
        anynull = anynull | F.col(f).isNull()
    return F.when(~anynull, pred)
