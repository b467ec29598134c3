"""Per-feature profiles (the drift baseline) and an order-independent data fingerprint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from premia.functions.columns import missing
from premia.operators.quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)
#: Values that a quantile sketch keeps on its top level: ranks are right to about 0.1%.
SKETCH_SIZE = 4096


def _stats_aggs(df: DataFrame, cols: list[str]):
    aggs = []
    for i, c in enumerate(cols):
        x = F.when(~missing(df, c), F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"mean{i}"), F.var_samp(x).alias(f"var{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}"), F.count(x).alias(f"n{i}")]
    return aggs


def _profile_rows(cols, quantile_cols):
    rows = []
    for i, c in enumerate(cols):
        rows.append(F.struct(F.lit(c).alias("feature"), F.col(f"mean{i}").alias("mean"),
                             F.col(f"var{i}").alias("variance"), F.col(f"std{i}").alias("std"),
                             F.col(f"min{i}").alias("min"), F.col(f"max{i}").alias("max"),
                             *[quantile_cols(i, c, p).cast("double").alias(n)
                               for p, n in zip(QUARTILES, ("p25", "p50", "p75"))],
                             F.col(f"n{i}").cast("bigint").alias("count")))
    return rows


def _total_row():
    """The row '_meta' of a profile: the number of all rows."""
    empty = [F.lit(None).cast("double").alias(n) for n in ("mean", "variance", "std", "min", "max", "p25", "p50", "p75")]
    return F.struct(F.lit("_meta").alias("feature"), *empty, F.col("rows__").cast("bigint").alias("count"))


def baseline_profile(df: DataFrame, cols: list[str], meta: bool = True) -> DataFrame:
    """(feature, mean, variance, std, min, max, p25, p50, p75, count) with divisor n-1.

    Quartiles interpolate linearly at p*(n-1) (exact, bounded memory);
    the other statistics come from one aggregate pass.  A ``_meta`` row
    carries the total row count.
    """
    qs = exact_quantiles(df, {c: list(QUARTILES) for c in cols})
    wide = df.agg(*_stats_aggs(df, cols), F.count(F.lit(1)).alias("rows__"))
    rows = _profile_rows(cols, lambda i, c, p: F.lit(qs[c]["q"][p]))
    if meta:
        rows.append(_total_row())
    return wide.select(F.inline(F.array(*rows)))


def approx_profile(df: DataFrame, cols: list[str], accuracy: int = 10_000) -> DataFrame:
    """The profile with ``percentile_approx`` quartiles (rank error at most n/accuracy) and the ``_meta`` row; one pass."""
    aggs = [*_stats_aggs(df, cols), F.count(F.lit(1)).alias("rows__")]
    for i, c in enumerate(cols):
        x = F.when(~missing(df, c), F.col(c).cast("double"))
        aggs.append(F.percentile_approx(x, list(QUARTILES), accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    rows = _profile_rows(cols, lambda i, c, p: F.col(f"q{i}")[QUARTILES.index(p)])
    return wide.select(F.inline(F.array(*rows, _total_row())))


def sketches(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """(by..., c0, c1, ...): for each column its moments, ends and a quantile sketch, all of which merge."""
    stats = []
    for i, c in enumerate(cols):
        x = F.when(~missing(df, c), F.col(c).cast("double"))
        stats.append(F.struct(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("spread"), F.min(x).alias("min"),
                              F.max(x).alias("max"), F.kll_sketch_agg_double(x, SKETCH_SIZE).alias("sketch")).alias(f"c{i}"))
    return df.groupBy(*by).agg(*stats, F.count(F.lit(1)).alias("rows"))


def merged_profiles(parts: DataFrame, members: DataFrame, cols: list[str], part: str, whole: str) -> DataFrame:
    """Profiles of tables made up of parts: (whole, feature, ...), from the ``sketches`` of the parts.

    ``members`` says which ``part`` belongs to which ``whole``.  Quartiles are values of the column within about 0.1%
    of their rank; the rest is exact.  The rows of the parts are not read again.
    """
    long = parts.select(part, "rows", F.posexplode(F.array(*[F.col(f"c{i}") for i in range(len(cols))])).alias("at", "s"))
    joined = members.join(long, part).select(whole, "rows", F.col("at"), "s.*")
    n, mean = F.sum("n"), F.sum(F.col("n") * F.col("mean")) / F.sum("n")
    merged = joined.groupBy(whole, "at").agg(n.alias("count"), mean.alias("mean"), F.sum(F.col("n") * F.col("spread")).alias("within"),
                                             F.collect_list(F.struct("n", F.col("mean").alias("m"))).alias("means"), F.min("min").alias("min"),
                                             F.max("max").alias("max"), F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("rows").alias("rows"))
    between = F.aggregate("means", F.lit(0.0), lambda a, x: a + F.coalesce(x["n"] * (x["m"] - F.col("mean")) ** 2, F.lit(0.0)))
    variance = F.when(F.col("count") > 1, (F.col("within") + between) / (F.col("count") - 1))
    quartiles = [F.when(F.col("count") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(c) for p, c in zip(QUARTILES, ("p25", "p50", "p75"))]
    features = merged.select(whole, F.element_at(F.array(*map(F.lit, cols)), F.col("at") + 1).alias("feature"), "mean", variance.alias("variance"),
                             F.sqrt(variance).alias("std"), "min", "max", *quartiles, "count")
    total = merged.where("at = 0").select(whole, F.lit("_meta").alias("feature"), F.col("rows").alias("count"))
    return features.unionByName(total, allowMissingColumns=True)


def profile_record(profile: DataFrame, source: str, computed_at: dt.datetime) -> DataFrame:
    """The profile with the time it was computed and the source it describes."""
    return profile.withColumn("computed_at", F.lit(computed_at)).withColumn("source", F.lit(source))


def row_digest_text(df: DataFrame, cols: list[str]):
    """A row as text: values joined by '|', doubles as round(x*1e6), null as \\N."""
    parts = []
    for c in cols:
        t = df.schema[c].dataType
        if isinstance(t, (DoubleType, FloatType)):
            v = F.round(F.col(c) * F.lit(1e6)).cast("decimal(38,0)").cast("string")
        else:
            v = F.col(c).cast("string")
        parts.append(F.coalesce(v, F.lit("\\N")))
    return F.concat_ws("|", *parts)


def dataset_fingerprint(df: DataFrame, cols: list[str]) -> DataFrame:
    """(rows, digest_sum): count and decimal sum of a 60-bit md5 prefix per row.

    Addition is order-free, so the fingerprint ignores row order and
    partitioning; it is one aggregate pass with partial sums.
    """
    digest = F.conv(F.substring(F.md5(row_digest_text(df, cols)), 1, 15), 16, 10).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(digest).cast("decimal(38,0)").alias("digest_sum"))
