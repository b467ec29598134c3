"""Ranked lexical search: score every document for a set of queries, in dense tiles of whole numbers.

The queries' terms form a small vocabulary.  Tiles of it, with a weight for each query and term, are multiplied by
tiles of documents, with the impact of each term in each document.  All factors are whole numbers, and a tile is so
narrow that its sums stay below 2**53, where doubles are exact; sums of several tiles are added as integers.  Every
task keeps only the best documents of each query, so what is shuffled doesn't grow with the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from premia.llm.bytewords import TEXT_SEPARATORS, pieces, text_bytes, words_of

#: Pairs of query and term that are sent to the tasks at once; more are searched in further passes.
PAIRS = 1 << 15
#: Queries, terms and documents of a tile.  An impact is below 10**6 and a weight below 45,000 for any number of
#: documents that a long can count, so a product of 2,048 terms is below 2**47.
TILE_QUERIES, TILE_TERMS, TILE_DOCS = 256, 2048, 2048
#: Documents weigh the same up to this share of their length; the rest counts in proportion to the mean length.
LENGTH_SHARE = 50
#: Groups in which the best documents of the tasks are ranked before they meet.
ROUNDS = 64


@dataclass
class Statistics:
    """Over all documents: those with a term, their terms, and how many hold each term of the vocabulary."""

    docs: int
    terms: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        return np.array([math.floor(1000 * math.log((2 * self.docs + 2) / (2 * int(n) + 1))) for n in self.holders], np.int64)

    def spread(self, length: np.ndarray) -> np.ndarray:
        """How much a document's length dampens its terms: 100 for one of mean length."""
        factor = LENGTH_SHARE * self.docs
        wide = len(length) and int(length.max()) * factor >= 1 << 63
        part = (length.astype(object) if wide else length) * factor // max(self.terms, 1)
        return 100 - LENGTH_SHARE + part.astype(np.int64)


def _occurrences(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, times) for each vocabulary term in each text, in order, and the number of terms of every text."""
    words = words_of(*text_bytes(texts), TEXT_SEPARATORS)
    length = np.diff(words.first)
    slot = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
    at = np.flatnonzero(vocabulary[slot] == words.hash)
    row = np.repeat(np.arange(len(length)), length)[at]
    cells, times = np.unique(row * len(vocabulary) + slot[at], return_counts=True)
    return cells // len(vocabulary), cells % len(vocabulary), times, length


def _count(docs: DataFrame, text: str, vocabulary: np.ndarray) -> Statistics:
    """One pass over the texts; every task sends at most one number for each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders, totals = np.zeros(len(vocabulary), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for part in pieces(batch, text, 2 << 20):
                _, term, _, length = _occurrences(part.column(0), vocabulary)
                holders += np.bincount(term, minlength=len(vocabulary))
                totals += [np.count_nonzero(length), length.sum()]
        counts = np.concatenate([holders, totals])
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["term", "n"])

    counts = np.zeros(len(vocabulary) + 2, np.int64)
    for row in docs.select(text).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row.term] = row.n
    return Statistics(int(counts[-2]), int(counts[-1]), counts[:-2])


@dataclass
class Tile:
    """Weights of some queries (from ``first`` on) for some terms: ``column`` of a vocabulary term, or -1."""

    first: int
    column: np.ndarray
    weights: np.ndarray


def _tiles(query: np.ndarray, term: np.ndarray, queries: int, weights: np.ndarray) -> list[list[Tile]]:
    """For each run of queries, the tiles that hold all of their terms."""
    out = []
    for first in range(0, queries, TILE_QUERIES):
        inside = (query >= first) & (query < first + TILE_QUERIES)
        used = np.unique(term[inside])
        tiles = []
        for at in range(0, len(used), TILE_TERMS):
            terms = used[at: at + TILE_TERMS]
            column = np.full(len(weights), -1)
            column[terms] = np.arange(len(terms))
            pairs = inside & (column[term] >= 0)
            matrix = np.zeros((min(TILE_QUERIES, queries - first), len(terms)))
            matrix[query[pairs] - first, column[term[pairs]]] = weights[term[pairs]]
            tiles.append(Tile(first, column, matrix))
        out.append(tiles)
    return out


class Best:
    """The ``k`` best documents of each query so far; equal scores go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.bar = k, np.ones(queries, np.int64)
        self.query, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, first: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` of queries from ``first`` on (rows) for ``docs`` (columns)."""
        bar = self.bar[first: first + len(scores)]
        if scores.shape[1] > self.k:  # equal ones of the last place all stay in
            bar = np.maximum(bar, np.partition(scores, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero(scores >= bar[:, None])
        if not len(row):
            return
        query = np.concatenate([self.query, row + first])
        doc, score = np.concatenate([self.doc, docs[column]]), np.concatenate([self.score, scores[row, column]])
        order = np.lexsort((doc, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        kept = order[place < self.k]
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]
        last = order[place == self.k - 1]
        self.bar[query[last]] = score[last]


def search(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", query: str = "item_id",
           query_text: str = "text") -> DataFrame:
    """(query, rank, key, score): the ``k`` documents with the highest scores above 0 for every query.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z as a-z.  A rare term weighs more, and a
    further occurrence in a document adds less, the longer the document is the less.  A query's terms count once each.
    Equal scores are ranked by ascending key.  ``key`` must be a whole number.

    Null and empty texts have no terms: such queries have no rows, and such documents don't count.  Queries that share
    an id, null included, are one query with the terms of all.  Documents without a key count in the statistics but
    are not returned; of documents that share one, each has a rank of its own.
    """
    spark = docs.sparkSession
    kind = StructField("query", queries.schema[query].dataType)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "t", 2 << 20):
                words = words_of(*text_bytes(part.column(1)), TEXT_SEPARATORS)
                row = np.repeat(np.arange(len(part)), np.diff(words.first))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(words.hash.view(np.int64))], names=["query", "term"])

    pairs = (queries.select(F.col(query).alias("query"), F.col(query_text).alias("t"))
             .mapInArrow(spell, StructType([kind, StructField("term", LongType())])).distinct())
    passes = max(1, -(-pairs.count() // PAIRS))
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("t"))
    result = StructType([kind, StructField("doc", LongType()), StructField("score", LongType()), StructField("round", LongType())])
    found = spark.createDataFrame([], result)
    for i in range(passes):
        some = pairs.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i).toArrow()
        if some.num_rows:
            names = some.column("query").combine_chunks().dictionary_encode("encode")
            hashes = some.column("term").to_numpy().view(np.uint64)
            found = found.union(_scored(texts, names, hashes, k, result))
    order = [F.desc("score"), "doc"]
    near = found.withColumn("rank", F.row_number().over(Window.partitionBy("query", "round").orderBy(*order))).where(F.col("rank") <= k)
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias(query), "rank", F.col("doc").alias(key), "score")


def _scored(texts: DataFrame, names: pa.DictionaryArray, hashes: np.ndarray, k: int, result: StructType) -> DataFrame:
    """The best documents of each task for the queries ``names``, which have the terms ``hashes``."""
    vocabulary, term = np.unique(hashes, return_inverse=True)
    statistics = _count(texts, "t", vocabulary)
    number = names.indices.to_numpy()
    tiles = texts.sparkSession.sparkContext.broadcast(_tiles(number, term, len(names.dictionary), statistics.weights()))
    ids = names.dictionary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(ids), k)
        for batch in batches:
            for part in pieces(batch, "t", 2 << 20, TILE_DOCS):
                row, at, times, length = _occurrences(part.column(1), vocabulary)
                known = part.column(0).is_valid().to_numpy(zero_copy_only=False)
                docs = part.column(0).fill_null(0).to_numpy()
                impact = 1_000_000_000 * times // (1000 * times + 20 * statistics.spread(length)[row])
                for run_of_queries in tiles.value:
                    scores = np.zeros((len(run_of_queries[0].weights), len(part)), np.int64)
                    for tile in run_of_queries:
                        column = tile.column[at]
                        inside = column >= 0
                        dense = np.zeros((tile.weights.shape[1], len(part)))
                        dense[column[inside], row[inside]] = impact[inside]
                        scores += (tile.weights @ dense).astype(np.int64)
                    best.add(run_of_queries[0].first, docs[known], scores[:, known])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(best.query)), pa.array(best.doc), pa.array(best.score),
             pa.array(np.full(len(best.doc), TaskContext.get().partitionId() % ROUNDS))], names=result.fieldNames())

    return texts.mapInArrow(run, result)
