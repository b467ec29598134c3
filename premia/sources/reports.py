"""JSON reports (profiles, drift, metrics, decisions): written once, reloaded with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_report(df: DataFrame, path: str) -> None:
    """JSON lines; doubles are written in shortest round-trip form, so they reload exactly."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
