"""IQR fences and capping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.functions.columns import missing, nan_to_null
from premia.operators.quantiles import exact_quantiles


def fit_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> dict[str, dict[str, float]]:
    """Quartiles and fences ``q1 - k*iqr``, ``q3 + k*iqr`` per column (nulls and NaN left out)."""
    qs = exact_quantiles(df, {c: [0.25, 0.75] for c in cols})
    fences = {}
    for c in cols:
        q1, q3 = qs[c]["q"][0.25], qs[c]["q"][0.75]
        if q1 is None:
            fences[c] = {"q1": None, "q3": None, "lower": None, "upper": None}
            continue
        iqr = q3 - q1
        fences[c] = {"q1": q1, "q3": q3, "lower": q1 - k * iqr, "upper": q3 + k * iqr}
    return fences


def fences_table(df: DataFrame, fences: dict[str, dict[str, float]]) -> DataFrame:
    """(column, q1, q3, lower, upper, outside) with the count strictly outside, in one pass."""
    aggs = []
    for c, f in fences.items():
        x = F.col(c)
        if f["lower"] is None:
            aggs.append(F.lit(0).cast("bigint").alias(c))
        else:
            aggs.append(F.count_if(~missing(df, c) & ((x < F.lit(f["lower"])) | (x > F.lit(f["upper"])))).alias(c))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"),
                     *[F.lit(f[k]).cast("double").alias(k) for k in ("q1", "q3", "lower", "upper")],
                     F.col(c).cast("bigint").alias("outside")) for c, f in fences.items()]
    return wide.select(F.inline(F.array(*rows)))


def iqr_cap(df: DataFrame, fences: dict[str, dict[str, float]]) -> DataFrame:
    """Clamp each fenced column to [lower, upper]; NaN becomes null, null stays null, no row dropped."""
    out = df
    for c, f in fences.items():
        x = nan_to_null(df, c)
        if f["lower"] is None:
            capped = x
        else:
            lo, hi = F.lit(f["lower"]), F.lit(f["upper"])
            capped = F.when(x < lo, lo).when(x > hi, hi).otherwise(x)
        out = out.withColumn(c, capped.cast(df.schema[c].dataType))
    return out
