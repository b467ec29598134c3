"""Vector codes against a plain search of every entry."""

import math
import random

import numpy as np

from premia.llm import vector_codes as codes


def plain_codes(rows):
    """(codebooks, {key: (code, error)}) with whole numbers of any size."""
    kept = sorted((k, [math.floor(1024 * x) for x in v]) for k, v in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    part = lambda v, i: v[i * width: (i + 1) * width]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books = [[part(v, i) for _, v in kept[:256]] for i in range(4)]
    pick = lambda v, i: min((far(part(v, i), e), j) for j, e in enumerate(books[i]))
    for _ in range(4):
        after = []
        for i in range(4):
            members = [[] for _ in books[i]]
            for _, v in kept:
                members[pick(v, i)[1]].append(part(v, i))
            after.append([[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, books[i])])
        books = after
    out = {}
    for k, v in kept:
        best = [pick(v, i) for i in range(4)]
        out[k] = ("".join(f"{j:02x}" for _, j in best), sum(d for d, _ in best))
    return books, out


def compare(spark, rows):
    found = codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3))
    books, coded = plain_codes(rows)
    assert [b.entries.tolist() for b in found.books] == books
    assert {r.vec_id: (r.code, r.error) for r in found.rows.collect()} == coded


def test_equals_plain_search(spark):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(8)]) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(200)]  # a hot vector
    rows += [(2000, None), (2001, [None] * 8), (2002, [math.nan] + [0.0] * 7), (2003, [math.inf] + [0.0] * 7), (2004, [0.0] * 8), (-1, [-0.5] * 8)]
    compare(spark, rows)


def test_few_and_equal_vectors(spark):
    compare(spark, [(3, [1.0, 2.0, 3.0, 4.0])])
    compare(spark, [(i, [float(i % 3), 1.0, -1.0, 0.25]) for i in range(20)])


def test_large_components_stay_exact(spark):
    draw = random.Random(6)
    compare(spark, [(i, [draw.uniform(-90_000, 90_000) for _ in range(8)]) for i in range(50)])


def test_no_usable_vector(spark):
    for rows in ([], [(1, None)], [(1, [math.nan] * 4)]):
        assert codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).rows.count() == 0


def test_nearest_entry_with_ties():
    draw = np.random.default_rng(1)
    entries, points = draw.integers(-3, 3, (200, 4)), draw.integers(-4, 4, (3000, 4))
    far = ((points[:, None] - entries) ** 2).sum(axis=2)
    entry, best = codes.Codebook(entries).nearest(points)
    assert (entry == far.argmin(axis=1)).all() and (best == far.min(axis=1)).all()
