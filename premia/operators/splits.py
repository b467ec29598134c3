"""Seeded, repeatable splits by id, exact in size, without a global sort.

A row's key is ``md5('<seed>:<salt>:<id>')`` (lower-case hex).  The rows
with the ``m = ceil(fraction*n)`` smallest ``(key, id)`` pairs are held out.
The m-th pair is found by counting rows per key prefix, three hex digits
(4096 buckets) at a time: the bucket holding the cut is refined until it
holds few rows, and only that bucket is ranked.  The driver sees at most
4096 counts per round, and the final labelling is a projection against a
literal threshold, so no shuffle touches the full table.  The result does
not depend on row order or partitioning.  Ids must be unique and non-null.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_STEP = 3
RANK_LIMIT = 2_000_000


def split_key(id_col: str, seed: int, salt: str) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:{salt}:"), F.col(id_col).cast("string")))


def nth_key(keys: DataFrame, id_col: str, m: int):
    """The m-th smallest (key, id) pair, 1-based, of a (key, id) frame."""
    prefix = ""
    before = 0
    cur = keys
    while True:
        width = len(prefix) + PREFIX_STEP
        counts = (cur.groupBy(F.substring("key", 1, width).alias("p")).count()
                     .orderBy("p").collect())
        need = m - before
        acc = 0
        chosen = None
        for row in counts:
            if acc + row["count"] >= need:
                chosen = row
                break
            acc += row["count"]
        before += acc
        prefix = chosen["p"]
        cur = cur.where(F.substring("key", 1, len(prefix)) == prefix)
        if chosen["count"] <= RANK_LIMIT or len(prefix) >= 32:
            break
    rank = m - before
    w = Window.orderBy("key", id_col)
    hit = (cur.withColumn("rn", F.row_number().over(w))
              .where(F.col("rn") == rank).select("key", id_col).first())
    return hit["key"], hit[id_col]


def seeded_holdout(df: DataFrame, id_col: str, fraction: float = 0.2, seed: int = 42,
                   salt: str = "holdout", flag: str = "held_out") -> DataFrame:
    """Adds boolean ``flag``: true for the ceil(fraction*n) rows with the smallest keys."""
    keyed = df.withColumn("__key", split_key(id_col, seed, salt))
    n = df.count()
    m = math.ceil(Fraction(str(fraction)) * n)
    if m <= 0:
        return df.withColumn(flag, F.lit(False))
    if m >= n:
        return df.withColumn(flag, F.lit(True))
    key, ident = nth_key(keyed.select(F.col("__key").alias("key"), id_col), id_col, m)
    k = F.col("__key")
    held = (k < F.lit(key)) | ((k == F.lit(key)) & (F.col(id_col) <= F.lit(ident)))
    return keyed.withColumn(flag, held).drop("__key")


def smallest_keys(df: DataFrame, id_col: str, count: int, seed: int = 42, salt: str = "background") -> DataFrame:
    """The ``count`` rows with the smallest keys: a seeded sample of fixed size (top-k, no global sort)."""
    return (df.withColumn("__key", split_key(id_col, seed, salt))
              .orderBy("__key", id_col).limit(count).drop("__key"))
