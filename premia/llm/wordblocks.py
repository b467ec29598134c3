"""Look up a value for every word of every text without moving words one by one.

Texts are packed into blocks of bounded size.  A block holds each of its distinct words once and the texts
as numbers of those words, compressed.  The distinct words go to buckets by hash, where every word meets its
copies from all other blocks; the values found there go back to the blocks.  No word is hot, since a block
sends it once however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.llm.bytewords import Words, mix, pieces

#: Bytes of text in a block, about.
BLOCK_BYTES = 10 << 20
PACKED = "block long, rows binary, packs array<struct<bucket: int, words: binary>>"


def _squeeze(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, byte plane by byte plane, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4")).view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), codec="zstd", asbytes=True) if len(numbers) else b""


def _expand(data: bytes, n: int) -> np.ndarray:
    if not n:
        return np.zeros(0, np.uint32)
    planes = np.frombuffer(pa.decompress(data, decompressed_size=4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


def to_bytes(columns: dict[str, pa.Array]) -> bytes:
    batch = pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> pa.Table:
    with pa.ipc.open_stream(data) as stream:
        return stream.read_all()


@dataclass
class Block:
    """Texts as word numbers, with the kept columns, and for each word its hash."""

    kept: pa.Table
    counts: np.ndarray
    tokens: np.ndarray
    hashes: np.ndarray
    id: int | None = None

    @property
    def first(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(self.counts)])


def unpack(data: bytes) -> Block:
    table = from_bytes(data)
    meta = from_bytes(table.column("kept")[0].as_py())
    n_tokens, n_words = table.column("n_tokens")[0].as_py(), table.column("n_words")[0].as_py()
    counts = meta.column(meta.num_columns - 1).to_numpy()
    hashes = np.frombuffer(table.column("hashes")[0].as_py(), np.uint16)
    assert len(hashes) == n_words
    return Block(meta.drop_columns([meta.column_names[-1]]), counts, _expand(table.column("tokens")[0].as_py(), n_tokens), hashes)


def pack(docs: DataFrame, text: str, carry: list[str], split: Callable[[pa.Array], tuple[np.ndarray, Words]],
         buckets: int, spell: Callable[..., dict[str, pa.Array]],
         slots: int = 1 << 12) -> DataFrame:
    """Blocks of ``docs``: ``rows`` for unpack(), ``packs`` with the distinct words of each bucket.

    ``split`` finds the words of a column.  ``spell(bytes, words, at, which, batch)`` gives what a bucket needs to
    know about the distinct words: ``at`` has a place of each, ``which`` the distinct word at each place.  ``Block.hashes`` keeps each word's hash modulo ``slots``, of which
    the bucket is the remainder by ``buckets``.
    """

    def close(number: int, parts: list) -> pa.RecordBatch:
        hashes, at, which = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_inverse=True)
        spelled = pa.concat_tables([pa.table(p[1]) for p in parts]).combine_chunks()
        shifts = np.cumsum([0] + [len(p[0]) for p in parts])
        tokens = np.concatenate([which[shifts[i]:][p[2]] for i, p in enumerate(parts)])
        often = np.bincount(tokens, minlength=len(hashes))
        order = np.argsort(-often, kind="stable")  # frequent words get small numbers
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        if "n" in spelled.column_names:  # a count for each word: add up the slices
            n = np.bincount(which, weights=spelled.column("n").to_numpy(), minlength=len(hashes)).astype(np.int64)
            spelled = spelled.take(pa.array(at)).drop_columns(["n"]).append_column("n", pa.array(n))
        else:
            spelled = spelled.take(pa.array(at))
        spelled, slot = spelled.take(pa.array(order)), (hashes[order] % np.uint64(slots)).astype(np.uint16)
        bucket = slot % buckets
        packs = []
        for b in np.unique(bucket):
            part = spelled.filter(pa.array(bucket == b)).combine_chunks()
            packs.append({"bucket": int(b), "words": to_bytes({c: part.column(c).combine_chunks() for c in part.column_names})})
        kept = pa.concat_tables([p[3] for p in parts])
        rows = to_bytes({"kept": pa.array([to_bytes({str(i): kept.column(i).combine_chunks() for i in range(kept.num_columns)})]),
                         "tokens": pa.array([_squeeze(rank[tokens])]), "n_tokens": pa.array([len(tokens)]),
                         "hashes": pa.array([slot.tobytes()]), "n_words": pa.array([len(slot)])})
        # the id covers the contents, so that words of one reading never meet texts of another
        seed = np.array([hash((TaskContext.get().partitionId(), number, len(tokens)))], np.int64).view(np.uint64)
        with np.errstate(over="ignore"):
            block = mix(seed + np.sum(hashes * (often.astype(np.uint64) * np.uint64(2) + np.uint64(1)), dtype=np.uint64)).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(block), pa.array([rows], pa.binary()),
             pa.array([packs], pa.list_(pa.struct([("bucket", pa.int32()), ("words", pa.binary())])))],
            names=["block", "rows", "packs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, number = [], 0, 0
        for batch in batches:
            for piece in pieces(batch, text, 2 << 20):
                column = piece.column(piece.schema.get_field_index(text))
                raw, words = split(column)
                hashes, at, which = np.unique(words.hash, return_index=True, return_inverse=True)
                counts = np.diff(words.first)
                kept = pa.Table.from_arrays([piece.column(piece.schema.get_field_index(c)) for c in carry] + [pa.array(counts)],
                                            names=[str(i) for i in range(len(carry) + 1)])
                parts.append((hashes, spell(raw, words, at, which, piece), which, kept))
                size += len(raw)
                if size >= BLOCK_BYTES:
                    yield close(number, parts)
                    parts, size, number = [], 0, number + 1
        if parts:
            yield close(number, parts)

    needed = list(dict.fromkeys([*carry, text]))
    return docs.select(*[f"`{c}`" for c in needed]).mapInArrow(run, PACKED)


def look_up(packed: DataFrame, answer: Callable[[list[pa.Table]], list[bytes]]) -> DataFrame:
    """``answer`` gets all packs of a bucket and returns what to send back for each: (block, bucket, answer).

    One answer more than there are packs is a summary of the bucket; its block is null.
    """

    def run(group: pa.Table) -> pa.Table:
        packs = [from_bytes(x) for x in group.column("words").to_pylist()]
        answers = answer(packs)
        return pa.table({"block": pa.array(group.column("block").to_pylist() + [None] * (len(answers) - len(packs)), pa.int64()),
                         "bucket": pa.array([group.column("bucket")[0].as_py()] * len(answers), pa.int32()),
                         "answer": pa.array(answers, pa.binary())})

    packs = packed.select("block", F.explode("packs").alias("p")).select("block", "p.bucket", "p.words")
    return packs.groupBy("bucket").applyInArrow(run, "block long, bucket int, answer binary")


def reassemble(packed: DataFrame, answers: DataFrame, buckets: int, finish: Callable[[Block, dict[int, tuple[np.ndarray, bytes]]], pa.Table],
               schema) -> DataFrame:
    """Join answers back to their blocks; ``finish(block, {bucket: (word numbers, answer)})`` makes the rows."""

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows != 1:
            raise ValueError("the texts changed between two readings; store them as a table first")
        block = unpack(left.column("rows")[0].as_py())
        block.id = left.column("block")[0].as_py()
        bucket = block.hashes % buckets
        found = dict(zip(right.column("bucket").to_pylist(), right.column("answer").to_pylist()))
        if len(found) != len(np.unique(bucket)):
            raise ValueError("the texts changed between two readings; store them as a table first")
        return finish(block, {b: (np.flatnonzero(bucket == b), data) for b, data in found.items()})

    return packed.select("block", "rows").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(run, schema)
