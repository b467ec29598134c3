"""Ranked search against a plain count of every term of every document."""

import math
import re

from premia.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, queries, k):
    """{query: [(doc, score), ...]} by the definition of the score."""
    held = [(i, terms(t)) for i, t in docs]
    count, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    holders = {}
    for _, t in held:
        for w in set(t):
            holders[w] = holders.get(w, 0) + 1
    asked = {}
    for q, t in queries:
        asked.setdefault(q, set()).update(terms(t))
    out = {}
    for q, wanted in asked.items():
        scores = []
        for i, t in held:
            score = 0
            for w in wanted & set(t):
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders[w] + 1)))
                damp = 50 + 50 * len(t) * count // total
                score += weight * (1_000_000_000 * t.count(w) // (1000 * t.count(w) + 20 * damp))
            if score > 0 and i is not None:
                scores.append((i, score))
        ranked = sorted(scores, key=lambda x: (-x[1], x[0]))[:k]
        if ranked:
            out[q] = ranked
    return out


def found(spark, docs, queries, k=3):
    d = spark.createDataFrame(docs, "doc_id long, text string")
    q = spark.createDataFrame(queries, "item_id long, text string")
    out = {}
    for r in sorted(search.search(d, q, k).collect(), key=lambda r: (str(r.item_id), r["rank"])):
        out.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(out[r.item_id])
    return out


DOCS = [(1, "the cat sat on the mat"), (2, "The CAT! the cat, the cat"), (3, None), (4, ""), (5, "... --"), (6, "dog dog dog 42 été"),
        (7, "dog 42"), (8, "dog 42"), (9, "dog 42"), (10, "x" * 50_000 + " cat"), (11, "cat " * 30_000), (None, "cat dog"), (12, "ÉTÉ été")]
QUERIES = [(1, "cat"), (2, "Dog 42 42"), (3, None), (4, "?!"), (5, "nowhere"), (6, "the mat été"), (7, "cat"), (7, "dog"), (None, "mat"), (1, "cat")]


def test_equals_plain_search(spark):
    for k in (1, 3, 50):
        assert found(spark, DOCS, QUERIES, k) == plain_search(DOCS, QUERIES, k)


def test_several_passes_and_tiles(spark, monkeypatch):
    monkeypatch.setattr(search, "PAIRS", 4)
    monkeypatch.setattr(search, "TILE_QUERIES", 2)
    assert found(spark, DOCS, QUERIES) == plain_search(DOCS, QUERIES, 3)


def test_tiles_of_few_terms_add_up():
    import numpy as np
    query, term = np.array([0, 0, 0, 1]), np.array([0, 1, 2, 2])
    small, search.TILE_TERMS = search.TILE_TERMS, 2
    try:
        (tiles,) = search._tiles(query, term, 2, np.array([5, 7, 11]))
    finally:
        search.TILE_TERMS = small
    assert [t.weights.sum() for t in tiles] == [12, 22]


def test_equal_scores_go_to_the_smaller_id(spark):
    docs = [(i, "same words here") for i in range(500, 0, -1)] + [(1000, "other")]
    assert [i for i, _ in found(spark, docs, [(1, "words")], 50)[1]] == list(range(1, 51))


def test_nothing_to_search(spark):
    assert found(spark, [], QUERIES) == {} and found(spark, DOCS, []) == {}
