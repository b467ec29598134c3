"""Nearest neighbours by cosine from balanced posting lists.

Lists are leaves of a tree that halves a sample of the vectors again and again, so they hold about equally many.
Vectors near a border are put in several lists.  A query finds its lists by walking a graph of the lists' centres,
which every task holds in memory, and keeps those whose distance is within a ratio of the nearest.  So it reads few
lists where vectors form clusters and many where they don't.  Lists are searched exactly, in blocks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that the lists are fitted on, at most; every vector is indexed.
SAMPLE = 20_000
LIST_SIZE = 400
MOST_LISTS = 2_048
COPIES = 4
BORDER = 1.12
#: A query reads lists up to this many times as far as the nearest one.
REACH = 1.12
BLOCK = 20_000


@dataclass
class Lists:
    """Centres of the lists, and for each the numbers of its nearest others."""

    centres: np.ndarray
    near: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, lists: int) -> Lists:
        leaves = [sample]
        while len(leaves) < lists and max(map(len, leaves)) > 1:
            halves = []
            for leaf in leaves:
                if len(leaf) < 2:
                    halves.append(leaf)
                    continue
                a = leaf[0]
                for _ in range(4):  # the direction in which the leaf is widest, about
                    b = leaf[np.argmin(leaf @ a)]
                    a, b = b, a
                side = leaf @ (a - b)
                for _ in range(4):
                    upper = side >= np.median(side)
                    if upper.all() or not upper.any():
                        break
                    side = leaf @ (leaf[upper].mean(axis=0) - leaf[~upper].mean(axis=0))
                order = np.argsort(side, kind="stable")
                halves += [leaf[order[: len(leaf) // 2]], leaf[order[len(leaf) // 2:]]]
            leaves = halves
        centres = np.stack([leaf.mean(axis=0) for leaf in leaves])
        far = _distances(centres, centres)
        links = min(16, len(centres))
        near = np.argsort(far, axis=1, kind="stable")[:, :links]
        ring = (np.arange(len(centres))[:, None] + [1, max(1, len(centres) // 2)]) % len(centres)  # keeps the graph connected
        return Lists(centres, np.concatenate([near, ring], axis=1))

    def walk(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(vector, list, distance relative to the nearest) for lists within ``reach``, over the graph."""
        n, m = len(vectors), len(self.centres)
        far = np.full((n, m), np.inf)
        open_ = np.zeros((n, m), dtype=bool)
        open_[:, np.linspace(0, m - 1, min(m, 8)).astype(int)] = True
        while open_.any():
            row, place = np.nonzero(open_)
            far[row, place] = np.sqrt(np.maximum(((vectors[row] - self.centres[place]) ** 2).sum(axis=1), 1e-12))
            worth = far[row, place] <= far.min(axis=1)[row] * max(reach, 1.3)
            open_[:] = False
            open_[np.repeat(row[worth], self.near.shape[1]), self.near[place[worth]].ravel()] = True
            open_ &= np.isinf(far)
        ratio = far / far.min(axis=1, keepdims=True)
        row, place = np.nonzero(ratio <= reach)
        return row, place, ratio[row, place]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T, 0)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Neither null nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding", reach: float = REACH) -> DataFrame:
    """(query_id, rank, key, score): the ``k`` rows nearest to each row for which ``queries`` holds, itself left out.

    The score is the cosine in double precision; ties go to the smaller key.  Vectors that are null, zero or hold
    anything but finite numbers take no part.  Of equal vectors only the k + 1 smallest keys are searched, since no
    other can be among the nearest.  All vectors must have one length, and keys must be unique.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.transform(vector, lambda x: x.cast("double") + 0.0).alias("v"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(usable(F.col("v")))
    total = rows.count()
    sample = rows.select("v").where(F.pmod(F.xxhash64("v"), F.lit(1 << 20)) < (1 << 20) * min(1.0, 0.9 * SAMPLE / max(total, 1))).limit(SAMPLE).toArrow()
    out = "query_id long, rank int, id long, score double"
    if not total:
        return spark.createDataFrame([], out).withColumnRenamed("id", key)
    points = _matrix(sample.column("v").combine_chunks()) if sample.num_rows else _matrix(rows.select("v").limit(1).toArrow().column("v").combine_chunks())
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    lists = min(MOST_LISTS, max(1, total // LIST_SIZE))
    index = spark.sparkContext.broadcast(Lists.fit(points, lists))
    blocks = -(-total * COPIES // (lists * BLOCK))

    def place(most: int, within: float):
        def run(batches):
            for batch in batches:
                for at in range(0, len(batch), 1024):
                    part = batch.slice(at, 1024)
                    points = _matrix(part.column(1))
                    row, where, ratio = index.value.walk(points / np.linalg.norm(points, axis=1, keepdims=True), within)
                    if most:
                        order = np.lexsort((where, ratio, row))
                        row, where = row[order], where[order]
                        turn = np.arange(len(row)) - np.searchsorted(row, row)
                        row, where = row[turn < most], where[turn < most]
                    yield pa.RecordBatch.from_arrays([pa.array(where), part.column(0).take(pa.array(row)), part.column(1).take(pa.array(row))], names=["list", "id", "v"])
        return run

    placed = "list long, id long, v array<double>"
    smallest = Window.partitionBy("v").orderBy("id")
    stored = rows.withColumn("turn", F.row_number().over(smallest)).where(F.col("turn") <= k + 1).select("id", "v")
    postings = stored.mapInArrow(place(COPIES, BORDER), placed).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    probes = rows.where("asks").groupBy("v").agg(F.min("id").alias("id"))
    asked = probes.select("id", "v").mapInArrow(place(0, reach), placed).withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, found = right.column("id").to_numpy(), {"probe": [], "id": [], "score": []}
        if left.num_rows and right.num_rows:
            stored = _matrix(right.column("v").combine_chunks())
            norms = np.sqrt((stored * stored).sum(axis=1))
            unit = stored / norms[:, None]
            asked, probes = _matrix(left.column("v").combine_chunks()), left.column("id").to_numpy()
            for at in range(0, len(asked), 256):
                some = asked[at: at + 256]
                scores = (some / np.linalg.norm(some, axis=1, keepdims=True)) @ unit.T
                bar = np.partition(scores, -min(k + 1, len(ids)), axis=1)[:, -min(k + 1, len(ids))]
                row, hit = np.nonzero(scores >= bar[:, None] - 1e-9)
                exact = (some[row] * stored[hit]).sum(axis=1) / (np.sqrt((some * some).sum(axis=1))[row] * norms[hit])
                order = np.lexsort((ids[hit], -exact, row))
                order = order[np.arange(len(row)) - np.searchsorted(row[order], row[order]) <= k]
                found["probe"].append(probes[at + row[order]])
                found["id"].append(ids[hit[order]])
                found["score"].append(exact[order])
        return pa.table({c: np.concatenate(x) if x else pa.array([], pa.float64() if c == "score" else pa.int64()) for c, x in found.items()})

    near = asked.groupBy("list", "block").cogroup(postings.groupBy("list", "block")).applyInArrow(search, "probe long, id long, score double")
    best = Window.partitionBy("probe").orderBy(F.desc("score"), "id")
    near = near.groupBy("probe", "id").agg(F.max("score").alias("score")).withColumn("turn", F.row_number().over(best)).where(F.col("turn") <= k + 1)
    asking = rows.where("asks").select(F.col("id").alias("query_id"), "v").join(probes.select("v", F.col("id").alias("probe")), "v").select("query_id", "probe")
    own = Window.partitionBy("query_id").orderBy("turn")
    ranked = asking.join(near, "probe").where("query_id <> id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
