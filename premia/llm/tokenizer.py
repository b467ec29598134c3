"""Byte-level BPE encoding and decoding of whole tables with a published vocabulary.

Encoding splits texts into pieces, sends each distinct piece of a block to the bucket of its hash, encodes it
there once for all blocks, joins the ids back and puts them in the order of the text.  Decoding joins ids
with the table of token bytes, whose size is that of the vocabulary.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from premia.llm.bytewords import Words, pieces, text_bytes
from premia.llm.pretokens import pretokens
from premia.llm.wordblocks import from_bytes, look_up, pack, reassemble, to_bytes

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encoders: dict[int, tiktoken.Encoding] = {}


def load_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary file: a token in base 64 and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_ranks_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encoder(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    if id(ranks) not in _encoders:
        _encoders.clear()
        _encoders[id(ranks)] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encoders[id(ranks)]


def _slices(data: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """data[first : first + size] of each pair, one after another."""
    ends = np.cumsum(size)
    return data[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - size), size)]


def _spelling(raw: np.ndarray, words: Words, at: np.ndarray, *_) -> dict[str, pa.Array]:
    size = words.end[at] - words.start[at]
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    data = _slices(raw, words.start[at], size)
    return {"word": pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes()))}


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns in ``carry`` (all but the text) and ``ids``: token ids as little-endian 32-bit integers.

    Null and empty texts have no ids.  Text is ordinary text throughout; nothing in it is a special token.
    The texts are read twice and must be the same each time, as a stored table is; otherwise the job fails.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c not in (text, "ids")]
    spark = docs.sparkSession
    buckets = min(1 << 12, 3 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    vocabulary = spark.sparkContext.broadcast(ranks)
    packed = pack(docs, text, carry, pretokens, buckets, _spelling)

    def answer(packs: list[pa.Table]) -> list[bytes]:
        encoder, known, out = _encoder(vocabulary.value), {}, []
        for table in packs:
            words = table.column("word").to_pylist()
            for word in words:
                if word not in known:
                    known[word] = encoder.encode_ordinary(word)
            ids = [known[w] for w in words]
            out.append(to_bytes({"n": pa.array([np.array([len(x) for x in ids], np.uint32)]),
                                 "ids": pa.array([np.array([i for x in ids for i in x], np.uint32)])}))
        return out

    names = carry + ["ids"]

    def finish(block, answers) -> pa.Table:
        size, flat, first, total = np.zeros(len(block.hashes), np.int64), [], np.zeros(len(block.hashes), np.int64), 0
        for numbers, data in answers.values():
            table = from_bytes(data)
            n, ids = (table.column(c)[0].values.to_numpy() for c in ("n", "ids"))
            size[numbers] = n
            first[numbers] = total + np.cumsum(n, dtype=np.int64) - n
            total += len(ids)
            flat.append(ids)
        flat = np.concatenate(flat or [np.zeros(0, np.uint32)])
        sizes = size[block.tokens]
        ids = _slices(flat, first[block.tokens], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])[block.first[1:]]
        return pa.Table.from_arrays([*block.kept.columns, _binary(ids.astype("<u4"), ends * 4)], names=names)

    schema = StructType([docs.schema[c] for c in carry] + [StructField("ids", BinaryType())])
    return reassemble(packed, look_up(packed, answer), buckets, finish, schema)


@dataclass
class TokenBytes:
    """The bytes of every token, one after another, by id."""

    data: np.ndarray
    first: np.ndarray
    size: np.ndarray

    @staticmethod
    def of(ranks: dict[bytes, int]) -> TokenBytes:
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        size = np.array([len(t) for t in table])
        return TokenBytes(np.frombuffer(b"".join(table), np.uint8), np.cumsum(size) - size, size)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ids stand for; no ids give no bytes."""
    table = encoded.sparkSession.sparkContext.broadcast(TokenBytes.of(ranks))
    kept = [c for c in encoded.columns if c != "decoded"]
    schema = StructType([encoded.schema[c] for c in kept] + [StructField("decoded", BinaryType())])

    def run(batches):
        tokens = table.value
        for batch in batches:
            for part in pieces(batch, ids, 1 << 20):
                raw, offsets = text_bytes(part.column(part.schema.get_field_index(ids)))
                numbers = np.frombuffer(raw.tobytes(), "<u4")
                size = tokens.size[numbers]
                ends = np.concatenate([[0], np.cumsum(size)])[offsets[1:] // 4]
                decoded = _binary(_slices(tokens.data, tokens.first[numbers], size), ends)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=schema.fieldNames())

    return encoded.select(*[f"`{c}`" for c in kept]).mapInArrow(run, schema)
