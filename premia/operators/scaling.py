"""Standardisation with population deviation, fitted on training rows only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scaler_fit(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """feature -> (mean, scale): mean and population deviation (divide by n); 0 becomes 1.

    One aggregate pass; the driver receives two numbers per feature.
    """
    row = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        s = row[f"s_{i}"]
        out[c] = (row[f"m_{i}"], 1.0 if (s is None or s == 0) else s)
    return out


def scaler_table(spark: SparkSession, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return spark.createDataFrame([(k, float(m), float(s)) for k, (m, s) in stats.items()],
                                 "feature string, mean double, scale double")


def scaler_from_table(df: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["feature"]: (r["mean"], r["scale"]) for r in df.collect()}


def scaler_apply(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """``(x - mean)/scale`` for each fitted feature as double; other columns unchanged."""
    return df.select(*[((F.col(c).cast("double") - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c)
                       if c in stats else F.col(c) for c in df.columns])


def scaler_sql(stats: dict[str, tuple[float, float]], passthrough: list[str]) -> str:
    """The scaler as a ``SQLTransformer`` statement, so it is saved inside a pipeline."""
    cols = [f"`{c}`" for c in passthrough] + [
        f"(CAST(`{c}` AS DOUBLE) - {m!r}) / {s!r} AS `{c}`" for c, (m, s) in stats.items()]
    return "SELECT " + ", ".join(cols) + " FROM __THIS__"
