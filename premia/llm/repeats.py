"""Remove long passages that occur more than once in a corpus, to the byte.

A suffix array of the whole corpus would be many times its size, so only some suffixes are sorted.  Every
stretch of ``LENGTH`` bytes picks one place by its contents alone: the smallest hash among its substrings of half
that length.  Equal stretches pick the same place, so the sorted suffixes from picked places bring all repeats together.

Sampled splitters deal the suffixes to ranges by their leading bytes.  Each range is sorted by multikey quicksort:
by the leading bytes, then by hashes of half a stretch and of all bytes that count, which stand for the rest of the text.
Neighbours are compared, also across the ends of ranges.  That tells which places repeat with everything around
them; places where a repeat begins or ends go on to a comparison stretch by stretch.

Lengths can also be counted in words: then a hash of each word takes the place of a byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from premia.llm.bytewords import BLANKS, FACTOR, INVERSE, LOWER, _power_table, mix, pieces, text_bytes, words_of
from premia.llm.stored import stored

LENGTH = 400
#: Bytes of text whose suffixes are sorted in one range, about.
RANGE_BYTES = 128 << 20
_RUNS = "head long, lead long, span long, id long, mark long, start int, size int, folded boolean"
_JUDGED = "id long, mark long, start int, size int, state int, place long, lead long, span long"
#: What is known of a run of stretches: compare each one; all repeat; all repeat, and others compare with them.
OPEN, REPEATED, LENDING = 1, 2, 3
#: The first and the last suffix of a range: it has no match there; it is judged already, and others compare with it.
ALONE, MET = 4, 5


class _Hashes:
    """Hashes of any substring of some bytes, from prefix sums."""

    def __init__(self, raw: np.ndarray):
        with np.errstate(over="ignore"):
            self.sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power_table("up", FACTOR, len(raw)), out=self.sums[1:])
        self.down = _power_table("down", INVERSE, len(raw) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def all(self, size: int) -> np.ndarray:
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def _words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, and each row's first; characters of scripts without blanks are words."""
    found = words_of(raw, offsets, BLANKS)
    after = np.append(raw[1:], 0)
    lone = ((raw >= 0xE3) & (raw <= 0xE9)) | ((raw == 0xE2) & (after >= 0xBA)) | ((raw == 0xE0) & (after >= 0xB8) & (after <= 0xBB))
    if not lone.any():
        return found.start, found.end, found.hash, found.first
    start = np.union1d(found.start, np.flatnonzero(lone))
    end = np.minimum(np.append(start[1:], len(raw)), found.end[np.searchsorted(found.start, start, side="right") - 1])
    return start, end, _Hashes(LOWER[raw]).of(start, end), np.searchsorted(start, offsets)


def _units(column: pa.Array, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """Bytes, or hashes of words, with each row's first (n+1 numbers)."""
    raw, offsets = text_bytes(column)
    return _words(raw, offsets)[2:] if words else (raw, offsets)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Smallest of x[i : i + width] for each i."""
    n = len(x)
    blocks = np.full(-(-n // width) * width, np.iinfo(x.dtype).max, x.dtype)
    blocks[:n] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1: n])


def _leading(raw: np.ndarray, at: np.ndarray, most: int) -> np.ndarray:
    """Numbers in the order of the suffixes there: from up to eight leading bytes, or from the first word's hash."""
    if raw.dtype != np.uint8:
        return raw[at].view(np.int64)
    head = np.zeros(len(at), np.uint64)
    for i in range(min(8, most)):
        head |= raw[at + i].astype(np.uint64) << np.uint64(56 - 8 * i)
    return (head ^ np.uint64(1 << 63)).view(np.int64)


def _runs(raw: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Neighbouring stretches that pick the same place, with the hash there and that of all their bytes."""
    empty = {k: np.zeros(0, np.int64) for k in ("head", "lead", "span", "row", "start", "size", "folded")}
    size = np.diff(offsets) - length + 1
    if not (size > 0).any():
        return empty
    hashes, half = _Hashes(raw), length // 2
    grams = hashes.all(half)
    bits = np.uint64(max(24, len(grams).bit_length()))
    places = np.arange(len(grams), dtype=np.uint64)
    low = (np.uint64(1) << bits) - np.uint64(1)
    high = grams & ~low
    first = _sliding_min(high | places, length - half + 1) & low
    last = low - (_sliding_min(high | (low - places), length - half + 1) & low)
    rows = np.flatnonzero(size > 0)
    inside = np.zeros(len(first) + 1, np.int8)
    np.add.at(inside, offsets[rows], 1)
    np.add.at(inside, offsets[rows] + size[rows], -1)
    valid = np.flatnonzero(np.cumsum(inside[:-1]))
    picked = first[valid].astype(np.int64)
    heads = np.flatnonzero(np.concatenate([[True], (picked[1:] != picked[:-1]) | (valid[1:] != valid[:-1] + 1)]))
    start, count = valid[heads], np.diff(np.append(heads, len(valid)))
    row = np.searchsorted(offsets, start, side="right") - 1
    return {"head": _leading(raw, picked[heads], half), "lead": grams[picked[heads]].view(np.int64), "span": hashes.of(start, start + count - 1 + length).view(np.int64), "row": row,
            "start": start - offsets[row], "size": count, "folded": np.logical_or.reduceat(first[valid] != last[valid], heads)}


def _scan(length: int, words: bool):
    def run(batches):
        for batch in batches:
            for part in pieces(batch, "body", 1 << 20):
                found = _runs(*_units(part.column(2), words), length)
                at = pa.array(found["row"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found["head"]), pa.array(found["lead"]), pa.array(found["span"]), part.column(0).take(at), part.column(1).take(at),
                     pa.array(found["start"].astype(np.int32)), pa.array(found["size"].astype(np.int32)), pa.array(found["folded"].astype(bool))],
                    names=["head", "lead", "span", "id", "mark", "start", "size", "folded"])

    return run


def multikey_quicksort(keys: list[np.ndarray], small: int = 1 << 12) -> np.ndarray:
    """Order of rows by several keys: parted in three around a pivot, and what equals it goes on with the next key."""
    out, todo = [], [(np.arange(len(keys[0])), 0)]
    while todo:
        part, depth = todo.pop()
        if depth == len(keys) or len(part) < 2:
            out.append(part)
        elif len(part) <= small:
            out.append(part[np.lexsort([k[part] for k in reversed(keys[depth:])])])
        else:
            x = keys[depth][part]
            some = np.sort(x[:: -(-len(x) // 64)])
            pivot = some[len(some) // 2]
            todo += [(part[x > pivot], depth), (part[x == pivot], depth + 1), (part[x < pivot], depth)]
    return np.concatenate(out)


def _judge(batches):
    """Sort the suffixes of a range and compare neighbours; the first and the last also go out to meet other ranges."""
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    order = multikey_quicksort([table.column(c).to_numpy() for c in ("head", "lead", "span")])
    lead, span, folded = (table.column(c).to_numpy()[order] for c in ("lead", "span", "folded"))
    new_lead = np.concatenate([[True], lead[1:] != lead[:-1]])
    new_span = new_lead | np.concatenate([[True], span[1:] != span[:-1]])
    group, same = np.cumsum(new_lead) - 1, np.cumsum(new_span) - 1
    members, copies, kinds = np.bincount(group), np.bincount(same), np.bincount(group[new_span])
    at_edge = (group == 0) | (group == group[-1])
    state = np.where(copies[same] > 1, np.where((new_span & ((kinds[group] > 1) | at_edge)) | folded, LENDING, REPEATED),
                     np.where((members[group] > 1) | folded, OPEN, 0))
    ends = np.unique([0, len(order) - 1])
    known, places = np.flatnonzero(state), 2 * TaskContext.get().partitionId() + np.arange(len(ends))
    for at, code, edge in ((known, state[known], False), (ends, np.where(state[ends] == 0, ALONE, MET), True)):
        out = table.select(["id", "mark", "start", "size"]).take(pa.array(order[at])).append_column("state", pa.array(code.astype(np.int32)))
        for name, values in (("place", places), ("lead", lead[ends]), ("span", span[ends])):
            out = out.append_column(name, pa.array(values) if edge else pa.nulls(len(at), pa.int64()))
        yield from out.combine_chunks().to_batches()


def _across_ranges(judged: DataFrame) -> DataFrame:
    """What ``_judge`` found, with suffixes that are alone in their range judged by the ends of the ranges beside it."""
    order = Window.partitionBy(F.lit(1)).orderBy("place")  # at most two rows for each range
    same = lambda c: F.lag(c).over(order).eqNullSafe(F.col(c)) | F.lead(c).over(order).eqNullSafe(F.col(c))
    ends = judged.where(F.col("state").isin(ALONE, MET)).withColumns({"copied": same("span"), "met": same("lead")})
    told = ends.where((F.col("state") == ALONE) & F.col("met")).withColumn("state", F.when(F.col("copied") & F.col("met"), LENDING).otherwise(OPEN))
    columns = ["id", "mark", "start", "size", "state"]
    return judged.where(~F.col("state").isin(ALONE, MET)).select(columns).union(told.select(columns))


def _stretches(length: int, words: bool):
    """Hashes of single stretches in the runs that are open or lend theirs."""

    def run(batches):
        for batch in batches:
            for part in pieces(batch, "body", 1 << 20):
                raw, offsets = _units(part.column(2), words)
                hashes, runs = _Hashes(raw), part.column(3)
                row = np.repeat(np.arange(len(part)), np.diff(runs.offsets.to_numpy()))
                start, size, state = (runs.flatten().field(i).to_numpy() for i in range(3))
                which = np.repeat(np.arange(len(row)), size)
                at = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + start[which]
                place = at + offsets[row[which]]
                take = pa.array(row[which])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.of(place, place + length).view(np.int64)), part.column(0).take(take), part.column(1).take(take),
                     pa.array(at.astype(np.int32)), pa.array(state[which] == OPEN)], names=["stretch", "id", "mark", "at", "open"])

    return run


def _covered(start: np.ndarray, end: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any of the ranges."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, start, 1)
    np.add.at(depth, end, -1)
    return np.cumsum(depth[:-1]) > 0


def remove_repeats(docs: DataFrame, text: str = "text", carry: list[str] | None = None, length: int = LENGTH, words: bool = False) -> DataFrame:
    """The columns in ``carry`` (all but the text), and what is left of each text.

    A byte goes if any ``length`` bytes around it occur elsewhere, in the same text or another; so all copies go,
    not all but one.  New columns: ``n_bytes`` of the text in UTF-8, ``n_removed``, ``n_spans`` removed in one piece
    each, and ``kept``, the other bytes in order, which may begin or end inside a character.

    With ``words``, ``length`` counts words: they end at ASCII blanks, with A-Z as a-z, and Chinese, Japanese, Thai and
    Lao characters count as one each.  Whole words go then, with the blanks between them.

    Null texts are empty; texts shorter than ``length`` are kept whole.  Repeated rows are copies of each other.
    The texts are read several times and must be the same each time, as a stored table is.
    """
    new = ["n_bytes", "n_removed", "n_spans", "kept"]
    carry = [c for c in (docs.columns if carry is None else carry) if c != text and c not in new]
    body = F.coalesce(F.col(text), F.lit(""))
    marks = [F.xxhash64(*[F.col(c) for c in docs.columns if c in carry], body).alias("id"), F.crc32(body.cast("binary")).alias("mark")]
    rows = docs.select(*marks, body.alias("body"))
    long_enough = rows.where(F.octet_length("body") >= length)

    size = long_enough.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES + 1)
    suffixes = long_enough.mapInArrow(_scan(length, words), _RUNS)
    dealt = suffixes.repartitionByRange(ranges, "head", "lead", "span", "id", "start")
    judged = _across_ranges(stored(dealt.mapInArrow(_judge, _JUDGED), "repeats"))

    unclear = judged.where(F.col("state") != REPEATED).distinct()
    lists = unclear.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "size", "state")).alias("runs"))
    singles = long_enough.join(lists, ["id", "mark"]).select("id", "mark", "body", "runs").mapInArrow(
        _stretches(length, words), "stretch long, id long, mark long, at int, open boolean")
    singles = stored(singles, "stretches")
    twice = singles.groupBy("stretch").count().where("count > 1")
    more = singles.where("open").join(twice, "stretch", "left_semi").select("id", "mark", F.col("at").alias("start"), F.lit(1).alias("size"))
    removed = judged.where(F.col("state") != OPEN).select("id", "mark", "start", "size").union(more)
    removed = removed.groupBy("id", "mark").agg(F.collect_list(F.struct("start", "size")).alias("runs"))

    schema = StructType([docs.schema[c] for c in carry] + [StructField(c, LongType()) for c in new[:3]] + [StructField("kept", BinaryType())])

    def cut(batches):
        for batch in batches:
            for part in pieces(batch, "body", 2 << 20):
                raw, offsets = text_bytes(part.column(len(carry)))
                runs = part.column(len(carry) + 1)
                runs = runs.fill_null([]) if runs.null_count else runs
                row = np.repeat(np.arange(len(part)), np.diff(runs.offsets.to_numpy()))
                start, size = (runs.flatten().field(i).to_numpy() for i in range(2))
                begin, end, _, first = _words(raw, offsets) if words else (None, None, None, offsets)
                gone = _covered(first[row] + start, first[row] + start + size - 1 + length, first[-1])
                if words:  # from the first to the last word of each piece
                    edge = np.zeros(len(gone) + 1, dtype=bool)
                    edge[first] = True
                    heads = gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]]))
                    tails = gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))
                    gone = _covered(begin[heads], end[tails], len(raw))
                heads = gone.copy()
                heads[1:] &= ~gone[:-1]
                firsts = offsets[:-1][offsets[:-1] < len(raw)]
                heads[firsts] = gone[firsts]
                count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
                n_bytes, n_gone = np.diff(offsets), count(gone)
                ends = np.concatenate([[0], np.cumsum(n_bytes - n_gone)]).astype(np.int32)
                kept = pa.BinaryArray.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(raw[~gone].tobytes())])
                yield pa.RecordBatch.from_arrays([*part.columns[: len(carry)], pa.array(n_bytes), pa.array(n_gone), pa.array(count(heads)), kept],
                                                 names=schema.fieldNames())

    whole = docs.select(*marks, *[F.col(c).alias(f"in_{c}") for c in carry], body.alias("body"))
    return whole.join(removed, ["id", "mark"], "left").drop("id", "mark").mapInArrow(cut, schema)
