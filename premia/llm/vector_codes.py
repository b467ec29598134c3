"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest entry of a codebook.

Codebooks are fitted on all vectors by a few passes of nearest entry and mean.  The nearest entry is found by equal
averages: entries are sorted by the sum of their components, and from a part's own sum the search goes outward.  The
squared gap of two sums, over the number of components, is never more than the squared distance, so it ends as soon as
that bound exceeds the best distance found.  All arithmetic is on whole numbers, so results don't depend on how the
vectors are dealt out.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Components of a part of one component may be as large as this, those of a longer part less in proportion, so that
#: squared sums fit in 64 bits.
LARGEST = 1 << 20
PARTS, ENTRIES, PASSES = 4, 256, 4
#: Parts with similar sums that search together, and the entries they look at in one step.
TOGETHER, STEP = 512, 16


def usable(vector: Column, largest: float = sys.float_info.max) -> Column:
    """Not null, and every component a number up to ``largest``."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) <= largest))


@dataclass
class Codebook:
    """Entries of one part position."""

    entries: np.ndarray

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) for each row of ``points``; equal distances go to the smaller entry."""
        sums = self.entries.sum(axis=1)
        rank = np.argsort(sums, kind="stable")
        entries, sums = self.entries[rank], sums[rank]
        own = points.sum(axis=1)
        order = np.argsort(own, kind="stable")
        entry, best = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        size = max(int(np.abs(points).max(initial=0)), int(np.abs(entries).max(initial=0)))
        # doubles are faster, and exact while every sum stays below 2**53
        kind = np.float64 if 4 * points.shape[1] * size * size < 1 << 53 else np.int64
        for at in range(0, len(order), TOGETHER):
            rows = order[at: at + TOGETHER]
            entry[rows], best[rows] = _outward(points[rows].astype(kind), own[rows], entries.astype(kind), sums, rank)
        return entry, best


def _outward(points: np.ndarray, own: np.ndarray, entries: np.ndarray, sums: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Search from the sums ``own``, which are sorted, to both sides until no closer entry can follow.

    ``entries`` are sorted by ``sums``; ``rank`` has their places in the codebook.
    """
    width = points.shape[1]
    squares, lengths = (points * points).sum(axis=1), (entries * entries).sum(axis=1)
    low = high = int(np.searchsorted(sums, own[len(own) // 2]))
    entry, best = np.full(len(own), len(sums)), np.full(len(own), np.iinfo(np.int64).max)
    while True:
        # the next entry on either side has the smallest gap of all that follow there
        below = low > 0 and bool((np.maximum(own - sums[low - 1], 0) ** 2 <= _bound(best, width)).any())
        above = high < len(sums) and bool((np.maximum(sums[high] - own, 0) ** 2 <= _bound(best, width)).any())
        if not below and not above:
            return entry, best
        spans = ([(max(low - STEP, 0), low)] if below else []) + ([(high, min(high + STEP, len(sums)))] if above else [])
        for start, end in spans:
            far = (squares[:, None] + lengths[start:end] - 2 * (points @ entries[start:end].T)).astype(np.int64)
            least = far.min(axis=1)
            first = np.where(far == least[:, None], rank[start:end], len(sums)).min(axis=1)
            closer = (least < best) | ((least == best) & (first < entry))
            entry, best = np.where(closer, first, entry), np.where(closer, least, best)
        low, high = (spans[0][0] if below else low), (spans[-1][1] if above else high)


def _bound(best: np.ndarray, width: int) -> np.ndarray:
    """``best`` times ``width``, without going over the largest number."""
    most = np.iinfo(np.int64).max
    return np.where(best > most // width, most, best * width)


def _parts(column: pa.Array, size: int) -> list[np.ndarray]:
    """Whole-number components of a column of vectors of ``size`` components, cut into equal parts."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), size)
    return np.split(np.floor(values * SCALE).astype(np.int64), PARTS, axis=1)


def _pass(rows: DataFrame, books: list[Codebook]) -> list[Codebook]:
    """Each entry becomes the mean of its parts, rounded down; an entry without parts stays.

    A task sends at most one row for each entry.
    """
    width = books[0].entries.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS, len(books[0].entries), width + 1), np.int64)
        for batch in batches:
            for i, points in enumerate(_parts(batch.column(0), PARTS * width)):
                entry, _ = books[i].nearest(points)
                order = np.argsort(entry, kind="stable")
                used, first = np.unique(entry[order], return_index=True)
                if len(used):
                    sums[i, used, :width] += np.add.reduceat(points[order], first)
                    sums[i, used, width] += np.diff(np.append(first, len(entry)))
        part, entry = np.nonzero(sums[:, :, width])
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)],
                                         names=["part", "entry", *[f"s{i}" for i in range(width + 1)]])

    names = [f"s{i}" for i in range(width + 1)]
    found = rows.select("v").mapInArrow(run, ", ".join(f"{c} long" for c in ["part", "entry", *names]))
    after = [book.entries.copy() for book in books]
    for row in found.groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in names]).collect():
        after[row.part][row.entry] = [total // row[-1] for total in row[2:-1]]
    return [Codebook(entries) for entries in after]


@dataclass
class Compressed:
    """``rows``: the kept columns, ``code`` (two hex digits for each part) and ``error`` (squared distance)."""

    rows: DataFrame
    books: list[Codebook]


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", carry: list[str] | None = None) -> Compressed:
    """Fit codebooks on ``vectors`` and encode them.

    A codebook begins as its part of the vectors with the ``ENTRIES`` smallest keys; if there are fewer vectors, it is
    shorter.  Vectors that are null or hold a component that is null or not finite are left out; so are those with
    another length than that with the smallest key, or a component too large to be squared (see ``LARGEST``).  The
    length must be a multiple of ``PARTS``.
    """
    carried = [key] if carry is None else carry
    usable_rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("kept"), F.col(key).alias("k"),
                                 F.transform(vector, lambda x: x.cast("double")).alias("v")).where(usable(F.col("v")))
    first = usable_rows.orderBy("k", "v").select("v").limit(1).collect()
    size = len(first[0].v) if first else 0
    if size % PARTS:
        raise ValueError(f"vectors of {size} components can't be cut into {PARTS} equal parts")
    rows = usable_rows.where((F.size("v") == size) & usable(F.col("v"), LARGEST * PARTS / max(size, 1)))
    schema = vectors.select(*[f"`{c}`" for c in carried]).schema.add("code", "string").add("error", "long")
    if not size:
        return Compressed(vectors.sparkSession.createDataFrame([], schema), [])
    start = rows.orderBy("k", "v").select("v").limit(ENTRIES).toArrow().column("v").combine_chunks()
    books = [Codebook(points) for points in _parts(start, size)]
    for _ in range(PASSES):
        books = _pass(rows, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [books[i].nearest(points) for i, points in enumerate(_parts(batch.column(1), size))]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            text = [code.tobytes().hex() for code in codes]
            yield pa.RecordBatch.from_arrays([*batch.column(0).flatten(), pa.array(text, pa.string()), pa.array(sum(far for _, far in found))],
                                             names=schema.fieldNames())

    return Compressed(rows.select("kept", "v").mapInArrow(encode, schema), books)
