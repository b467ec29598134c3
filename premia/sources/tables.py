"""Named Parquet tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Unique keys of the log tables: rows sharing the key are identical copies.
COPY_KEYS = {
    "applicant_records": ["record_id"],
    "quote_requests": ["request_id"],
    "service_events": ["event_id"],
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def distinct_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key where rows sharing a key are copies.

    ``dropDuplicates`` shuffles on the key only, with a map-side partial step.
    """
    return df.dropDuplicates(keys)


def applicants(spark: SparkSession, base_dir: str, batch: str | None = None,
               distinct: bool = True, where: Column | None = None) -> DataFrame:
    """Applicant rows, filtered before copies are dropped, so that the filter reaches the scan."""
    df = read_table(spark, base_dir, "applicant_records")
    if where is not None:
        df = df.filter(where)
    if batch is not None:
        df = df.filter(F.col("batch") == batch)
    return distinct_by_key(df, ["record_id"]) if distinct else df


def requests(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, base_dir, "quote_requests")
    return distinct_by_key(df, ["request_id"]) if distinct else df


def events(spark: SparkSession, base_dir: str, where: Column | None = None, distinct: bool = True) -> DataFrame:
    """Serving events, filtered before copies are dropped, so that the filter reaches the scan."""
    df = read_table(spark, base_dir, "service_events")
    if where is not None:
        df = df.filter(where)
    return distinct_by_key(df, ["event_id"]) if distinct else df


def feedback(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    df = read_table(spark, base_dir, "feedback_submissions")
    return df.distinct() if distinct else df
