"""Gradient-boosted regression trees with squared loss, on tables of any size.

Each tree is fitted to what the trees before it leave over.  Splits are found from counts and sums for each bin of each
feature, a level of the tree at a time.  Of a large table every task holds a part in memory and sends only these sums; a
small one is held by one task, which grows many trees in one go.  Several models that leave out different rows (the folds of
a cross-validation) grow side by side in the same passes.

Residuals are saved every few rounds, so that a fit that was stopped goes on from there.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.sources.ledger import Ledger

BINS = 256
#: Rows, counted for each model, up to which one task grows the trees alone.
LOCAL_ROWS = 500_000
#: Rows that are worked on at once, and most rows that are dealt to a task.
BLOCK_ROWS, TASK_ROWS = 100_000, 4_000_000
SAVE_EVERY = 50
NODES = ("run_id string, tree_id int, node_id int, feature string, threshold double, left_id int, right_id int, value double, "
         "cover double, tree_weight double")


@dataclass(frozen=True)
class Settings:
    rounds: int = 300
    rate: float = 0.05
    depth: int = 6
    rows: float = 0.8  # share of the rows that a tree is fitted on
    columns: float = 0.8  # share of the features that a tree may use
    least: float = 3.0  # rows on each side of a split
    pull: float = 1.0  # rows of residual 0 that every leaf's mean is taken with
    seed: int = 42

    @staticmethod
    def of(params: dict) -> Settings:
        names = {"n_estimators": "rounds", "learning_rate": "rate", "max_depth": "depth", "subsample": "rows", "colsample_bytree": "columns",
                 "min_child_weight": "least", "reg_lambda": "pull", "random_state": "seed"}
        unknown = set(params) - set(names)
        if unknown:
            raise ValueError(f"unknown parameters of boosted trees: {sorted(unknown)}")
        return Settings(**{names[k]: v for k, v in params.items()})


class Tree:
    """Nodes by number: those below node i are 2i + 1 and 2i + 2.  ``feature`` is -1 where a path ends."""

    def __init__(self, depth: int):
        self.depth, size = depth, (2 << depth) - 1
        self.feature, self.cut = np.full(size, -1), np.zeros(size, np.int64)
        self.value, self.cover = np.zeros(size), np.zeros(size)

    def walk(self, codes: np.ndarray) -> np.ndarray:
        """The node where each row's path ends; ``codes`` has a line for each feature."""
        ends = self.feature < 0
        line = np.where(ends, 0, self.feature) * codes.shape[1]
        cut, below = np.where(ends, BINS, self.cut), np.where(ends, np.arange(len(ends)), 2 * np.arange(len(ends)) + 1)
        at, rows, cells = np.zeros(codes.shape[1], np.int64), np.arange(codes.shape[1]), codes.ravel()
        while not ends[at].all():
            at = below[at] + (cells[line[at] + rows] > cut[at])
        return at

    def split(self, nodes: np.ndarray, columns: np.ndarray, counts: np.ndarray, sums: np.ndarray, s: Settings) -> None:
        """Give each node its best split, if one lowers the error; counts and sums are by node, column and bin."""
        n, r = counts.cumsum(axis=2), sums.cumsum(axis=2)
        all_n, all_r = n[:, :1, -1:], r[:, :1, -1:]
        self.value[nodes], self.cover[nodes] = (all_r / (all_n + s.pull))[:, 0, 0], all_n[:, 0, 0]
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = r**2 / (n + s.pull) + (all_r - r) ** 2 / (all_n - n + s.pull) - all_r**2 / (all_n + s.pull)
        gain[(n < max(s.least, 1)) | (all_n - n < max(s.least, 1))] = -np.inf
        best = gain.reshape(len(nodes), -1).argmax(axis=1)
        row, column, cut = np.arange(len(nodes)), best // BINS, best % BINS
        good = gain[row, column, cut] > 1e-9 * np.maximum((all_r**2)[:, 0, 0], 1e-9)
        row, column, cut, nodes = row[good], column[good], cut[good], nodes[good]
        self.feature[nodes], self.cut[nodes] = columns[column], cut
        for side, count, total in ((1, n[row, column, cut], r[row, column, cut]), (2, (all_n[row, 0, 0] - n[row, column, cut]), all_r[row, 0, 0] - r[row, column, cut])):
            self.cover[2 * nodes + side], self.value[2 * nodes + side] = count, total / (count + s.pull)


@dataclass
class Block:
    """Some rows of the table, lying column by column."""

    codes: np.ndarray  # by feature
    left: np.ndarray  # by model: what its trees leave over so far
    drawn: np.ndarray  # by round until the next save: a bit for each row that the round's trees are fitted on
    fold: np.ndarray

    def less(self, trees: list[Tree], rate: float) -> Block:
        """The same rows after one more tree of every model."""
        return replace(self, left=np.stack([left - rate * tree.value[tree.walk(self.codes)] for left, tree in zip(self.left, trees)]))

    def sums(self, trees: list[Tree], level: int, columns: np.ndarray, turn: int) -> np.ndarray:
        """Counts of rows, and sums of what is left, by model, node of ``level``, column and bin."""
        first, places = (1 << level) - 1, 1 << level
        drawn = np.unpackbits(self.drawn[turn], count=len(self.fold)).astype(bool)
        out = np.zeros((2, len(trees), places, len(columns), BINS))
        for m, tree in enumerate(trees):
            at = tree.walk(self.codes)
            some = np.flatnonzero(drawn & (self.fold != m) & (at >= first))
            start, left = (at[some] - first) * BINS, self.left[m, some]
            for i, c in enumerate(columns):
                cell = start + self.codes[c, some]
                out[0, m, :, i] = np.bincount(cell, minlength=places * BINS).reshape(places, BINS)
                out[1, m, :, i] = np.bincount(cell, weights=left, minlength=places * BINS).reshape(places, BINS)
        return out


def _added(blocks: Iterable[Block], trees: list[Tree], level: int, columns: np.ndarray, turn: int) -> np.ndarray:
    total = np.zeros((2, len(trees), 1 << level, len(columns), BINS))
    for block in blocks:
        total += block.sums(trees, level, columns, turn)
    return total


def _grown(models: int, done: int, width: int, s: Settings, add_up: Callable[[list[Tree], int, np.ndarray], np.ndarray]) -> list[Tree]:
    """The tree of every model that follows ``done`` others; ``add_up`` gives the sums of a level over all rows."""
    draw = np.random.default_rng([s.seed, done])
    columns = np.sort(draw.choice(width, max(1, int(s.columns * width)), replace=False))
    trees = [Tree(s.depth) for _ in range(models)]
    for level in range(s.depth):
        counts, sums = add_up(trees, level, columns)
        first = (1 << level) - 1
        for tree, n, r in zip(trees, counts, sums):
            places = np.flatnonzero(n[:, 0].sum(axis=1))
            if len(places):
                tree.split(first + places, columns, n[places], r[places], s)
        if all((tree.feature[first:2 * first + 1] < 0).all() for tree in trees):
            break
    return trees


def _edges(values: DataFrame, width: int) -> list[np.ndarray]:
    """For each place in ``x`` up to 255 of its values, which cut it into bins of about equal size."""
    shares = [(i + 1) / BINS for i in range(BINS - 1)]
    row = values.agg(*[F.percentile_approx(F.col("x")[i], shares, 10_000).alias(f"e{i}") for i in range(width)]).first()
    return [np.unique(np.array(x if x else [0.0])) for x in row]


class _Fit:
    def __init__(self, features: list[str], names: list[str], edges: list[np.ndarray], s: Settings):
        self.features, self.names, self.edges, self.s = features, names, edges, s

    def begin(self, rows: DataFrame, done: int, until: int) -> None:
        """Go on from saved rows, up to the next save after ``until`` rounds."""
        self.close()
        self.rows, self.first, self.until = rows, done, until
        self.pending: list[list[Tree]] = []
        self.ready: list[list[Tree]] = []

    def close(self) -> None:
        for blocks in (getattr(self, "blocks", None), getattr(self, "before", None)):
            if blocks is not None:
                blocks.unpersist()
        self.blocks: RDD | None = None
        self.before: RDD | None = None

    def _blocks(self, tasks: int) -> RDD:
        """The rows in blocks, dealt evenly to ``tasks`` tasks."""
        drawn = [F.pmod(F.xxhash64("id", F.lit(self.s.seed), F.lit(done)), F.lit(1 << 20)) < int(self.s.rows * (1 << 20)) for done in range(self.first, self.until)]

        def block(parts: list[tuple]) -> bytes:
            codes, left, drawn, fold = (np.concatenate(x, axis=-1) for x in zip(*parts))
            return pickle.dumps(Block(codes, left, np.packbits(drawn, axis=1), fold), protocol=5)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, rows = [], 0
            for batch in batches:
                if batch.num_rows:
                    codes, fitted, label, fold, drawn = batch.columns
                    parts.append((_matrix(codes).T.astype(np.uint8), label.to_numpy() - _matrix(fitted).T, _matrix(drawn).T, fold.to_numpy()))
                    rows += batch.num_rows
                if rows >= BLOCK_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array([block(parts)], pa.binary())], names=["block"])
                    parts, rows = [], 0
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array([block(parts)], pa.binary())], names=["block"])

        dealt = self.rows.repartition(tasks).select("codes", "fitted", "label", "fold", F.array(*drawn).alias("drawn"))
        return dealt.mapInArrow(pack, "block binary").rdd.map(lambda row: pickle.loads(row.block))

    def grow(self, done: int, size: float) -> list[Tree]:
        """The next tree of every model; ``size`` is the number of rows that each is fitted on."""
        if size * len(self.names) <= LOCAL_ROWS:
            if not self.ready:
                self.ready = self._grow_alone(done)
            return self.ready.pop(0)
        return self._grow_together(done, size)

    def _grow_alone(self, done: int) -> list[list[Tree]]:
        """All trees until the next save, grown by one task."""
        models, width, s, first, until = len(self.names), len(self.features), self.s, self.first, self.until

        def run(blocks: Iterator[Block]) -> Iterator[list[Tree]]:
            held = list(blocks)
            for i in range(done, until):
                trees = _grown(models, i, width, s, lambda *level: _added(held, *level, i - first))
                held = [b.less(trees, s.rate) for b in held]
                yield trees

        return self._blocks(1).mapPartitions(run).collect()

    def _grow_together(self, done: int, size: float) -> list[Tree]:
        """One tree, from sums that all tasks add up; each keeps its rows in memory, or on its disk."""
        s, turn = self.s, done - self.first
        if self.blocks is None:
            tasks = self.rows.sparkSession.sparkContext.defaultParallelism
            self.blocks = self._blocks(tasks * max(1, round(size / s.rows / tasks / TASK_ROWS))).persist(StorageLevel.MEMORY_AND_DISK)
        blocks = self.blocks
        bins = np.arange(BINS) <= np.array([len(e) for e in self.edges])[:, None]

        def add_up(trees: list[Tree], level: int, columns: np.ndarray) -> np.ndarray:
            used = bins[columns]
            parts = blocks.mapPartitions(lambda held: [_added(held, trees, level, columns, turn)[..., used]])
            total = np.zeros((2, len(trees), 1 << level, *used.shape))
            total[..., used] = parts.treeReduce(np.add, depth=1 if parts.getNumPartitions() <= 64 else 2)
            return total

        trees = _grown(len(self.names), done, len(self.features), s, add_up)
        if self.before is not None:
            self.before.unpersist()
        self.before, self.blocks = blocks, blocks.map(lambda b: b.less(trees, s.rate)).persist(StorageLevel.MEMORY_AND_DISK)
        return trees

    def fitted(self) -> DataFrame:
        """The rows with the trees grown since the last save added to what they are fitted by."""
        pending, rate = self.pending, self.s.rate

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes, so_far = np.ascontiguousarray(_matrix(batch.column(1)).T), _matrix(batch.column(2)).copy()
                for trees in pending:
                    for m, tree in enumerate(trees):
                        so_far[:, m] += rate * tree.value[tree.walk(codes)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), _lists(so_far), batch.column(3), batch.column(4)], names=batch.schema.names)

        return self.rows.select("id", "codes", "fitted", "label", "fold").mapInArrow(run, self.rows.select("id", "codes", "fitted", "label", "fold").schema)

    def table(self, trees: list[Tree], number: int) -> list[tuple]:
        """The nodes of one round's trees as rows of a saved ensemble."""
        out = []
        for name, tree in zip(self.names, trees):
            for i in np.flatnonzero((tree.cover > 0) | (np.arange(len(tree.cover)) == 0)).tolist():
                f = int(tree.feature[i])
                split = (self.features[f], float(self.edges[f][tree.cut[i]]), 2 * i + 1, 2 * i + 2) if f >= 0 else (None,) * 4
                out.append((name, number, i, *split, float(tree.value[i]), float(tree.cover[i]), self.s.rate))
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def _lists(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(np.ascontiguousarray(matrix).ravel()))


def fit(rows: DataFrame, features: list[str], label: str, key: str, settings: Settings, path: str, names: list[str] = ("model",),
        fold: str | None = None, save_every: int = SAVE_EVERY) -> DataFrame:
    """The nodes of one model for each of ``names``, in the layout of saved ensembles.

    With ``fold``, a column of numbers, model i is fitted on the rows of all folds but i; without it there is one
    model, fitted on all.  ``key`` decides which rows a tree is fitted on, so the order of rows doesn't matter.  Rows
    with a null in a feature or the label are left out.  A call with the ``path`` of a fit that was stopped goes on
    after its last save, if it has the same features and settings; the rows must be the same too.
    """
    spark = rows.sparkSession
    if len(names) > 1 and fold is None:
        raise ValueError("several models need a column of folds")
    ledger, ground = Ledger(spark, path), f"{replace(settings, rounds=0)} {features} {names}"
    finished = ledger.finished()
    done = max((r for r in range(0, settings.rounds, save_every) if f"{r} rounds of {ground}" in finished), default=0)
    first = ledger.run(f"0 rounds of {ground}", lambda folder: _start(rows.dropna(subset=[*features, label]), features, label, key, folder, names, fold))
    folder = first if done == 0 else finished[f"{done} rounds of {ground}"]
    edges = [np.array(r.edges) for r in spark.read.json(f"{first}/bins").orderBy("at").collect()]
    job = _Fit(features, list(names), edges, settings)
    job.begin(spark.read.parquet(f"{folder}/rows"), done, min(done + save_every, settings.rounds))
    size = job.rows.count()
    if not size:
        raise ValueError("no complete rows to fit trees on")

    def save(to: str) -> None:
        if done < settings.rounds:
            job.fitted().write.parquet(f"{to}/rows")
        old = spark.read.schema(NODES).parquet(f"{folder}/trees")
        old.union(spark.createDataFrame(table, NODES)).coalesce(1).write.parquet(f"{to}/trees")

    last = f"all {settings.rounds} rounds of {ground}"
    table: list[tuple] = []
    while done < settings.rounds and last not in finished:
        trees = job.grow(done, size * settings.rows)
        job.pending.append(trees)
        done += 1
        table += job.table(trees, done)
        if done % save_every == 0 and done < settings.rounds:
            folder = ledger.run(f"{done} rounds of {ground}", save)
            job.begin(spark.read.parquet(f"{folder}/rows"), done, min(done + save_every, settings.rounds))
            table = []
    job.close()
    return spark.read.schema(NODES).parquet(f"{ledger.run(last, save)}/trees")


def _start(rows: DataFrame, features: list[str], label: str, key: str, path: str, names: list[str], fold: str | None) -> None:
    """Bins of the features, and the rows as bin numbers, fitted by the mean label of each model's rows."""
    spark = rows.sparkSession
    part = F.lit(-1) if fold is None else F.col(fold).cast("int")
    # kept while they are read three times: what they come from may be long
    values = rows.select(F.col(key).cast("string").alias("id"), F.array(*[F.col(f).cast("double") for f in features]).alias("x"),
                         F.col(label).cast("double").alias("label"), part.alias("fold")).persist(StorageLevel.MEMORY_AND_DISK)
    edges = _edges(values, len(features))
    spark.createDataFrame([(i, e.tolist()) for i, e in enumerate(edges)], "at int, edges array<double>").write.json(f"{path}/bins")
    sums = values.groupBy("fold").agg(F.sum("label").alias("y"), F.count(F.lit(1)).alias("n")).collect()
    means = []
    for m in range(len(names)):
        used = [r for r in sums if r.fold != m]
        means.append(sum(r.y for r in used) / max(sum(r.n for r in used), 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1))
            codes = np.stack([np.minimum(np.searchsorted(e, x[:, i]), BINS - 1) for i, e in enumerate(edges)], axis=1).astype(np.int16)
            fitted = np.tile(np.array(means), (len(x), 1))
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(codes), _lists(fitted), batch.column(2), batch.column(3)],
                                             names=["id", "codes", "fitted", "label", "fold"])

    values.mapInArrow(run, "id string, codes array<smallint>, fitted array<double>, label double, fold int").write.parquet(f"{path}/rows")
    values.unpersist()
    first = [(name, 0, 0, None, None, None, None, float(mean), float(sum(r.n for r in sums if r.fold != m)), 1.0) for m, (name, mean) in enumerate(zip(names, means))]
    spark.createDataFrame(first, NODES).coalesce(1).write.parquet(f"{path}/trees")
