"""Find and remove training documents that repeat passages of a benchmark.

Every few megabytes of training text get a suffix array over words, and every suffix of the benchmark is
binary-searched in it.  The array holds only suffixes that can match at all: those that go on for a whole
window with word pairs the benchmark has.  Documents are read once and never shuffled; the benchmark is
sent to the tasks in blocks of a fixed size, one pass over the documents for each block.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from premia.llm.arrow import with_arrays
from premia.llm.bytewords import TEXT_SEPARATORS, Words, mix, text_bytes, words_of

#: Words of a benchmark item that must occur in a row; a shorter item must occur whole.
WINDOW = 10
#: Bytes of benchmark text sent to the tasks at once.
BLOCK_BYTES = 8 << 20

_SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
_MATCH = StructType([StructField("item", StringType()), StructField("start", IntegerType()),
                     StructField("words", IntegerType())])
FIELDS = [StructField("n_words", LongType()), StructField("hit_spans", ArrayType(_SPAN)),
          StructField("matches", ArrayType(_MATCH))]


def _pairs(ids: np.ndarray) -> np.ndarray:
    """A number for each word and its successor; the last has none."""
    return (ids[:-1].astype(np.int64) << 32) | ids[1:]


def _keys(ids: np.ndarray, at: np.ndarray, length: np.ndarray, fill: int) -> np.ndarray:
    """Leading words of suffixes as byte strings that sort like the word sequences."""
    steps = np.arange(WINDOW)
    rows = ids[np.minimum(at[:, None] + steps, max(len(ids) - 1, 0))].astype(np.uint32)
    rows = np.where(steps < length[:, None], rows, np.uint32(fill))
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * WINDOW}").ravel()


@dataclass
class Suffixes:
    """Benchmark suffixes of one block: distinct windows in order, and the places that have each."""

    names: np.ndarray
    vocabulary: np.ndarray
    pairs: np.ndarray
    short_starts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray
    place_first: np.ndarray
    places: np.ndarray
    place_item: np.ndarray

    @staticmethod
    def of(names: list[str | None], texts: list[str | None]) -> Suffixes:
        raw, offsets = text_bytes(pa.array(texts, pa.string()))
        words = words_of(raw, offsets, TEXT_SEPARATORS)
        vocabulary, ids = np.unique(words.hash, return_inverse=True)
        ids = ids.astype(np.int64) + 1  # 0: a word that the benchmark lacks
        counts = np.diff(words.first)
        item = np.repeat(np.arange(len(counts)), counts)
        left = words.first[1:][item] - np.arange(len(ids))
        whole = np.minimum(WINDOW, counts[item])
        at = np.flatnonzero(left >= whole)
        length = whole[at]
        low = _keys(ids, at, length, 0)
        distinct, first, which = np.unique(low, return_index=True, return_inverse=True)
        order = np.argsort(which, kind="stable")
        same_item = item[:-1] == item[1:] if len(item) else np.zeros(0, bool)
        return Suffixes(np.array(names, dtype=object), vocabulary,
                        np.unique(_pairs(ids)[same_item]) if len(ids) else np.zeros(0, np.int64),
                        np.unique(ids[at[length < WINDOW]]), distinct,
                        _keys(ids, at[first], length[first], 0xFFFFFFFF), length[first],
                        np.searchsorted(which[order], np.arange(len(distinct) + 1)), at[order], item)


def _candidates(ids: np.ndarray, words: Words, tests: Suffixes) -> np.ndarray:
    """Suffixes that hold a whole window of linked benchmark words, or begin as a short item does."""
    n = len(ids)
    linked = np.zeros(n, dtype=bool)
    pairs = _pairs(ids)
    both = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0))
    slot = np.minimum(np.searchsorted(tests.pairs, pairs[both]), max(len(tests.pairs) - 1, 0))
    if len(tests.pairs):
        linked[both] = tests.pairs[slot] == pairs[both]
    ends = words.first[1:][words.first[1:] > 0] - 1
    linked[ends] = False  # no pair crosses the end of a document
    stops = np.flatnonzero(~linked)
    run = stops[np.searchsorted(stops, np.arange(n))] - np.arange(n) + 1
    return np.flatnonzero((run >= WINDOW) | (np.isin(ids, tests.short_starts) if len(tests.short_starts) else False))


def _expand(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and members of the ranges first .. first + count."""
    rows = np.repeat(np.arange(len(first)), count)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)


def _search(words: Words, tests: Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word position in the documents, distinct benchmark window) that match."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(words.hash) or not len(tests.low):
        return none
    slot = np.minimum(np.searchsorted(tests.vocabulary, words.hash), len(tests.vocabulary) - 1)
    ids = np.where(tests.vocabulary[slot] == words.hash, slot + 1, 0)
    at = _candidates(ids, words, tests)
    if not len(at):
        return none
    document_end = words.first[np.searchsorted(words.first, at, side="right")]
    keys = _keys(ids, at, document_end - at, 0)
    order = np.argsort(keys, kind="stable")
    array, keys = at[order], keys[order]  # the suffix array of this text
    low, high = np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right")
    window, member = _expand(low, np.maximum(high - low, 0))
    return array[member], window


def _lists(rows: np.ndarray, n: int, columns: dict[str, pa.Array]) -> pa.Array:
    """One list of structs for each of n rows; ``rows`` is sorted."""
    offsets = np.searchsorted(rows, np.arange(n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(list(columns.values()), list(columns)))


def _matcher(tests: Suffixes):
    def compute(column: pa.Array) -> list:
        n = len(column)
        words = words_of(*text_bytes(column), TEXT_SEPARATORS)
        at, window = _search(words, tests)
        # words inside any match
        depth = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + tests.length[window], -1)
        hit = np.concatenate([[False], np.cumsum(depth)[:-1] > 0, [False]]).astype(np.int8)
        cuts = words.first[(words.first > 0) & (words.first < len(words.hash))]
        edge = np.diff(hit)
        start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        inner = cuts[(hit[cuts] > 0) & (hit[cuts + 1] > 0)]  # a span that runs on into the next document
        start, end = np.sort(np.concatenate([start, inner])), np.sort(np.concatenate([end, inner]))
        row = np.searchsorted(words.first, start, side="right") - 1
        base = words.first[row]
        spans = _lists(row, n, {"start": pa.array((start - base).astype(np.int32)), "end": pa.array((end - base).astype(np.int32))})
        # longest verbatim match of each item: windows that follow one another in both texts
        pair, member = _expand(tests.place_first[window], np.diff(tests.place_first)[window])
        place, p = tests.places[member], at[pair]
        row, item = np.searchsorted(words.first, p, side="right") - 1, tests.place_item[place]
        order = np.lexsort((p, place - p, item, row))
        row, item, p, place, size = row[order], item[order], p[order], place[order], tests.length[window[pair]][order]
        new = np.ones(len(p), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (place[1:] != place[:-1] + 1) | (p[1:] != p[:-1] + 1)
        heads = np.flatnonzero(new)
        run = np.diff(np.append(heads, len(p))) - 1 + size[heads]
        row, item, p = row[heads], item[heads], p[heads]
        order = np.lexsort((p, -run, item, row))
        row, item, p, run = row[order], item[order], p[order], run[order]
        best = np.ones(len(p), dtype=bool)
        best[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
        row, item, p, run = row[best], item[best], p[best], run[best]
        matches = _lists(row, n, {"item": pa.array(tests.names[item].tolist(), pa.string()),
                                  "start": pa.array((p - words.first[row]).astype(np.int32)),
                                  "words": pa.array(run.astype(np.int32))})
        return [pa.array(np.diff(words.first)), spans, matches]

    return compute


def _covered(spans):
    """Words under a sorted list of spans that may overlap."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    step = lambda a, s: F.struct(
        (a["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["reach"]))).alias("total"),
        F.greatest(a["reach"], s["end"]).alias("reach"))
    return F.aggregate(spans, start, step, lambda a: a["total"].cast("long"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
               item_text: str = "text", carry: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the benchmark passages that each one repeats.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z as a-z.  A passage is ``WINDOW``
    words of an item in a row, or the whole of a shorter one.  New columns: ``n_words``; ``n_hit``, words inside
    any passage; ``hit_spans``, their ranges; ``matches``, for each item its longest verbatim match with the
    word position where it starts, the first of equals.

    Null and empty texts have no words and no hits; so have all documents when the benchmark has no words.
    Items that share an id, or have none, count by their texts; equal texts are all reported.  Columns of
    ``docs`` with the names of the new ones are replaced.
    """
    items = benchmark.select(F.col(item).cast("string").alias("name"), F.col(item_text).alias("body"))
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    carried = [c for c in (docs.columns if carry is None else carry)
               if c.lower() not in {"n_words", "n_hit", "hit_spans", "matches"}]
    part = docs
    for i in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("name", "body"), F.lit(blocks)) == i).collect()
        tests = Suffixes.of([r.name for r in rows], [r.body for r in rows])
        keep = list(dict.fromkeys([*carried, text])) if i < blocks - 1 else carried
        found = with_arrays(part, text, FIELDS, _matcher(tests), keep + ([] if i == 0 else ["spans_before", "matches_before"]))
        if i:
            found = (found.withColumn("hit_spans", F.concat("spans_before", "hit_spans"))
                     .withColumn("matches", F.concat("matches_before", "matches")).drop("spans_before", "matches_before"))
        part = found if i == blocks - 1 else found.withColumnsRenamed({"hit_spans": "spans_before", "matches": "matches_before"})
    return part.withColumn("hit_spans", F.array_sort("hit_spans")).withColumn("n_hit", _covered(F.col("hit_spans")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that repeat no passage of the benchmark, with their columns as they were."""
    marked = docs.withColumn("leak_words", F.lit(0)).drop("leak_words")
    names = marked.columns
    inner = marked.toDF(*[f"c{i}" for i in range(len(names))])
    clean = find_leaks(inner, benchmark, f"c{names.index(text)}").where("n_hit = 0")
    return clean.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)])
