"""Exact quantiles (linear interpolation at p*(n-1)) with bounded memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive a column of billions of distinct values.
Here a mergeable sketch first tells about where each wanted rank lies.  That
range is cut into slices; rows are counted per slice together with the
smallest and largest value in it, and the slice with the rank becomes the next
range, until its smallest and largest value are the same.  Every step is a
grouped count of fixed size, whatever the number of rows, ties or the shape of
the distribution, and a rank that the sketch misplaced is still found.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.functions.columns import missing

SLICES = 4096
#: Size of the sketch, and the part of all ranks by which it may be wrong; about twice its usual error.
SKETCH, MARGIN = 4096, 0.002


def _slice(x: Column, lo: float, hi: float) -> Column:
    """Slice of a value between lo < hi; these two are never in the same one, so each step narrows the range."""
    share = (x / SLICES - F.lit(lo) / SLICES) / (F.lit(hi) / SLICES - F.lit(lo) / SLICES)
    inner = F.least(F.floor(F.nanvl(share, F.lit(0.5)) * SLICES), F.lit(SLICES - 1)).cast("int")
    return F.when(x == F.lit(lo), 0).when(x == F.lit(hi), SLICES).otherwise(inner)


def _apart(ranges: list[tuple[float, float]]) -> list[tuple[float, float]]:
    """The same ranges in order, with those that touch made one."""
    out: list[tuple[float, float]] = []
    for lo, hi in sorted(ranges):
        if out and lo <= out[-1][1]:
            out[-1] = (out[-1][0], max(hi, out[-1][1]))
        else:
            out.append((lo, hi))
    return out


def _first_slice(x: Column, ranges: list[tuple[float, float]]) -> Column:
    """Number of a value's slice, in order: before the first range, its slices, between it and the next, and so on."""
    number = F.lit(len(ranges) * (SLICES + 2))
    for i, (lo, hi) in reversed(list(enumerate(ranges))):
        inside = _slice(x, lo, hi) if lo < hi else F.lit(0)
        number = F.when(x < lo, i * (SLICES + 2)).when(x <= hi, inside + (i * (SLICES + 2) + 1)).otherwise(number)
    return number


def _order_statistics(df: DataFrame, wanted: dict[str, set[int]],
                      likely: dict[str, list[tuple[float, float]]]) -> dict[tuple[str, int], float]:
    """Values of 0-based ranks per column, over non-missing values; they are probably in the ``likely`` ranges."""
    cells = [F.when(~missing(df, c), F.struct(F.lit(i).alias("column"), _first_slice(F.col(c).cast("double"), _apart(likely[c])).alias("slice"),
                                              F.col(c).cast("double").alias("x"))) for i, c in enumerate(wanted)]
    counts = (df.select(F.explode(F.array_compact(F.array(*cells))).alias("c")).groupBy("c.column", "c.slice")
              .agg(F.count(F.lit(1)).alias("n"), F.min("c.x").alias("lo"), F.max("c.x").alias("hi")).collect())
    # range that holds each (column, rank), and the rows below it
    state = {}
    for i, (c, ranks) in enumerate(wanted.items()):
        below = 0
        for row in sorted((r for r in counts if r["column"] == i), key=lambda r: r["slice"]):
            state |= {(c, r): (row["lo"], row["hi"], below) for r in ranks if below <= r < below + row["n"]}
            below += row["n"]
    while any(lo != hi for lo, hi, _ in state.values()):
        ranges = sorted({(c, lo, hi) for (c, _), (lo, hi, _) in state.items() if lo != hi})
        cells = []
        for i, (c, lo, hi) in enumerate(ranges):
            x = F.col(c).cast("double")
            cells.append(F.when(~missing(df, c) & x.between(lo, hi),
                                F.struct(F.lit(i).alias("range"), _slice(x, lo, hi).alias("slice"), x.alias("x"))))
        counts = (df.select(F.explode(F.array_compact(F.array(*cells))).alias("c")).groupBy("c.range", "c.slice")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("c.x").alias("lo"), F.max("c.x").alias("hi")).collect())
        slices = {key: [] for key in ranges}
        for row in sorted(counts, key=lambda r: r["slice"]):
            slices[ranges[row["range"]]].append(row)
        for (c, r), (lo, hi, below) in list(state.items()):
            for row in slices.get((c, lo, hi), []):
                if r < below + row["n"]:
                    state[(c, r)] = (row["lo"], row["hi"], below)
                    break
                below += row["n"]
    return {key: lo for key, (lo, _, _) in state.items()}


def exact_quantiles(df: DataFrame, probs: dict[str, list[float]]) -> dict[str, dict[str, object]]:
    """Per column: ``n`` (non-missing count) and ``q`` (prob -> value, None if empty)."""
    cols = list(probs)
    aggs = []
    for i, c in enumerate(cols):
        x = F.when(~missing(df, c), F.col(c).cast("double"))
        aggs += [F.count(x).alias(f"n{i}"), F.kll_sketch_agg_double(x, F.lit(SKETCH)).alias(f"sketch{i}")]
    around = {c: [min(max(p + d, 0.0), 1.0) for p in probs[c] for d in (-MARGIN, MARGIN)] for c in cols}
    row = df.agg(*aggs).select(*[f"n{i}" for i in range(len(cols))], *[
        F.when(F.col(f"n{i}") > 0, F.kll_sketch_get_quantile_double(f"sketch{i}", F.array(*map(F.lit, around[c])))).alias(f"q{i}")
        for i, c in enumerate(cols)]).first()
    counts = {c: row[f"n{i}"] for i, c in enumerate(cols)}
    likely = {c: list(zip(row[f"q{i}"][::2], row[f"q{i}"][1::2])) for i, c in enumerate(cols) if counts[c]}
    wanted: dict[str, set[int]] = {}
    for c in cols:
        n = counts[c]
        if n == 0:
            continue
        for p in probs[c]:
            pos = p * (n - 1)
            wanted.setdefault(c, set()).update({math.floor(pos), math.ceil(pos)})
    values = _order_statistics(df, wanted, likely) if wanted else {}
    out = {}
    for c in cols:
        n = counts[c]
        q = {}
        for p in probs[c]:
            if n == 0:
                q[p] = None
                continue
            pos = p * (n - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            vlo, vhi = values[(c, lo)], values[(c, hi)]
            q[p] = vlo + (pos - lo) * (vhi - vlo)
        out[c] = {"n": n, "q": q}
    return out
