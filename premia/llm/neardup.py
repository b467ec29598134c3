"""Near-duplicate documents: MinHash bands propose pairs, odd sketches sift them, full shingle sets decide.

An odd sketch folds the MinHash samples of a document into a bitmap of parities.  The bits in which two sketches
differ tell how many samples differ, most precisely for similar documents, at 256 bytes a document.

Documents with equal shingle sets are one class from the start.  Every class is first compared with a few others:
of the classes in its band buckets, those that meet most others.  So a large group of copies costs a few
comparisons a member.  Classes which that leaves apart are then compared wherever they share a bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from premia.llm.arrow import with_arrays
from premia.llm.bytewords import BLANKS, mix, text_bytes, words_of
from premia.llm.components import components
from premia.llm.stored import stored

WORDS = 5
PERCENT = 80
BAND = 5
#: Bits of an odd sketch.
BITS = 2048
#: MinHash samples in a sketch; the first of them also make the bands.
SAMPLES = 1440
#: Central classes that each class is compared with at first; this saves later work and leaves out nothing.
CENTRES = 4
#: Chance to miss a pair that is just similar enough.
MISS = 1e-6


def bands_for(percent: int) -> int:
    return math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND))


def sketch_limit(percent: int) -> int:
    """Most bits in which the sketches of similar documents differ, but for a chance of about MISS."""
    s = percent / 100
    differ = 2 * SAMPLES * (1 - s)
    spread = math.exp(-2 * differ / BITS)
    variance = BITS / 4 * (1 - spread**2) + 4 * SAMPLES * s * (1 - s) * spread**2
    return math.ceil(BITS / 2 * (1 - spread) + 4.8 * math.sqrt(variance))


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of each text, sorted, and each text's first (n+1 numbers)."""
    found = words_of(*text_bytes(column), BLANKS)
    counts = np.diff(found.first)
    n = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
    row = np.repeat(np.arange(len(n)), n)
    at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + found.first[row]
    end = found.first[row + 1]
    h = np.zeros(len(at), np.uint64)
    with np.errstate(over="ignore"):
        for i in range(words):
            inside = at + i < end
            word = np.where(inside, found.hash[np.minimum(at + i, max(len(found.hash) - 1, 0))], np.uint64(i + 1))
            h = mix(h * np.uint64(0x9DDFEA08EB382D69) + word)
    keys = np.sort((h >> np.uint64(16)) | (row.astype(np.uint64) << np.uint64(48)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    first = np.searchsorted(keys, np.arange(len(n) + 1, dtype=np.uint64) << np.uint64(48))
    return keys & np.uint64((1 << 48) - 1), first


def _lists(values: np.ndarray, width: int, rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values.reshape(-1)))


def _signer(words: int, bands: int):
    rng = np.random.default_rng(11)
    factors = rng.integers(0, 1 << 32, max(SAMPLES, bands * BAND), np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, max(SAMPLES, bands * BAND), np.uint32)

    def compute(column: pa.Array) -> list:
        sets, first = shingle_sets(column, words)
        size = np.diff(first)
        some = np.flatnonzero(size)
        low = np.zeros((len(factors), len(size)), np.uint32)
        sums = np.zeros((2, len(size)), np.int64)
        if len(some):
            x, starts = (sets >> np.uint64(16)).astype(np.uint32), first[:-1][some]
            for i, (a, b) in enumerate(zip(factors, shifts)):
                low[i, some] = np.minimum.reduceat(x * a + b, starts)
            with np.errstate(over="ignore"):
                sums[0, some] = np.add.reduceat(mix(sets), starts).view(np.int64)
                sums[1, some] = np.add.reduceat(mix(sets ^ np.uint64(0x5555)), starts).view(np.int64)
        with np.errstate(over="ignore"):
            tagged = mix(low.astype(np.uint64) + (np.arange(len(factors), dtype=np.uint64) << np.uint64(32))[:, None])
            keys = np.zeros((bands, len(size)), np.uint64)
            for i in range(BAND):
                keys = mix(keys * np.uint64(31) + tagged[i: bands * BAND: BAND])
        cells = (tagged[:SAMPLES] % np.uint64(BITS)).astype(np.int64) + np.arange(len(size)) * BITS
        odd = (np.bincount(cells.ravel(), minlength=len(size) * BITS) & 1).astype(np.uint8)
        sketch = np.packbits(odd).view(np.int64)
        return [pa.array(size), _lists(np.ascontiguousarray(sums.T), 2, len(size)),
                _lists(np.ascontiguousarray(keys.T).view(np.int64), bands, len(size)), _lists(sketch, BITS // 64, len(size))]

    return compute


def _apart(a: str, b: str) -> Column:
    """Bits in which two sketches differ."""
    return sum((F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(1, BITS // 64)), F.bit_count(F.col(a)[0].bitwiseXOR(F.col(b)[0])))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for each row of ``docs``.

    Words end at ASCII blanks, with A-Z as a-z.  A document's set holds its distinct runs of ``words`` words, or all
    words as one run if there are fewer.  Two documents are linked when their sets share at least ``percent`` per
    cent of their union; ``component_id`` is the smallest key reachable over links, itself included.

    Null, empty and blank texts have no shingles and no links.  Rows with the same key count as one document with
    links of its own each.  Keys must be whole numbers and not null.
    """
    bands, long_list = bands_for(percent), ArrayType(LongType())
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("body"))
    fields = [StructField("n", LongType()), StructField("same", long_list), StructField("bands", long_list), StructField("sketch", long_list)]
    signed = stored(with_arrays(rows, "body", fields, _signer(words, bands), ["id"], 1 << 20, 1 << 11), "signatures")

    classes = signed.where("n > 0").groupBy("same", "n").agg(F.min("id").alias("first"), F.min_by(F.struct("bands", "sketch"), "id").alias("s"))
    classes = stored(classes.select("same", "n", F.col("first").alias("id"), "s.bands", "s.sketch"), "classes")
    members = classes.select("id", F.posexplode("bands").alias("band", "key")).select("id", "band", F.xxhash64("band", "key").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1")
    members = stored(members.join(shared, "bucket"), "members")
    meetings = members.groupBy("id").agg(F.sum("count").alias("meetings"))
    live = stored(meetings.join(classes.select("id", "bands", "sketch"), "id"), "live")
    wanted = rows.join(live.select("id"), "id", "left_semi").dropDuplicates(["id"])

    def full(column: pa.Array) -> list:
        sets, first = shingle_sets(column, words)
        return [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(sets.view(np.int64)))]

    sets = stored(with_arrays(wanted, "body", [StructField("shingles", long_list)], full, ["id"], 1 << 20), "shingles")

    def linked(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) whose full sets are similar enough."""
        left, right = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
        both = F.size(F.array_intersect("set_a", "set_b"))
        enough = 100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)
        return pairs.join(left, "a").join(right, "b").where(enough).select("a", "b")

    near = _apart("sketch_a", "sketch_b") <= sketch_limit(percent)
    met = members.select("bucket", "id").join(meetings, "id")
    centres = met.groupBy("bucket").agg(F.max(F.struct("meetings", (-F.col("id")).alias("place"))).alias("centre"))
    reached = met.select("bucket", "id").join(centres, "bucket").groupBy("id").agg(F.sort_array(F.collect_set("centre"), asc=False).alias("centres"))
    best = reached.select(F.col("id").alias("b"), F.explode(F.slice("centres", 1, CENTRES)).alias("centre"))
    stars = best.select("b", (-F.col("centre")["place"]).alias("a")).where("a <> b")
    first_links = stored(linked(stars), "links")
    groups = components(first_links)

    placed = members.select("bucket", "band", "id").join(groups, "id", "left").select("bucket", "band", "id", F.coalesce("component", "id").alias("group"))
    # the largest group of a bucket need not be compared with itself
    main = placed.groupBy("bucket", "group").count().groupBy("bucket").agg(F.max_by("group", "count").alias("main"), F.count("*").alias("groups")).where("groups > 1")
    placed = stored(placed.join(main, "bucket").join(live.drop("meetings"), "id"), "mixed")
    rest, others = (placed.select("bucket", "band", "main", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "group", "bands", "sketch")]) for x in "ab")
    once = (F.col("group_b") == F.col("main")) | (F.col("id_a") < F.col("id_b"))
    # a pair counts in the first bucket that it shares
    first_met = F.array_position(F.zip_with("bands_a", "bands_b", lambda a, b: a == b), True) == F.col("band") + 1
    crossed = rest.where("group_a <> main").join(others.drop("main", "band"), "bucket").where((F.col("group_a") != F.col("group_b")) & once & near & first_met)
    more = stored(linked(crossed.select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()), "links")
    final = components(first_links.union(more)) if more.limit(1).count() else groups

    class_of = classes.select("same", "id").join(final, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    return (signed.select("id", "n", "same").join(class_of, "same", "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id")))
