"""Write pages as WARC archives in parallel, and read them back.

Records are range-sorted by key, in ranges cut by exact counts, so the same pages always give the same archives.  Each task fills one archive
after another, each record a gzip member of its own, and begins a new one when the compressed size is reached.
An archive is written under a temporary name and renamed when complete; the manifest, written last, names the
archives that count.  A task that is run again writes the same bytes under the same names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed bytes after which a new archive begins.
ROLL_BYTES = 64 << 20
#: Payloads of fewer bytes are stored each time; longer ones once.
SHARED_BYTES = 0
#: Ranges of keys that are counted at once to cut shards.
SLICES = 4096
MANIFEST = "archive string, records long, bytes long, sha256 string, first_key long, last_key long"
RECORDS = "key long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


def _key(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def record(key: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record with headers made anew; ``first`` is the key of the equal payload that is stored, if another."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_name(key)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe='%/:=&?~#+!$,;@()*[]' + chr(39))}",
            f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}"]
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {_name(first)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def shard_starts(keys: DataFrame, shards: int) -> list[int]:
    """The first key of every shard but the first, with about equally many rows of ``keys`` (key) in each.

    Rows are counted by range of keys, and again within ranges that are too full for a shard.  Nothing is sampled, so
    equal keys give equal shards however they are dealt out.
    """
    total, low, high = keys.agg(F.count("key"), F.min("key"), F.max("key")).first()
    share, full, cells = -(-total // shards), [(low, high)] if total else [], []
    while full:
        place = F.coalesce(*[F.when(F.col("key").between(lo, hi), F.struct(F.lit(i).alias("range"), F.expr(f"key div {(hi - lo) // SLICES + 1}L").alias("slice")))
                             for i, (lo, hi) in enumerate(full)])
        found = keys.groupBy(place.alias("at")).agg(F.count("*").alias("n"), F.min("key").alias("lo"), F.max("key").alias("hi")).where("at IS NOT NULL").collect()
        full = [(r.lo, r.hi) for r in found if r.n > share and r.lo < r.hi]
        cells += [(r.lo, r.n) for r in found if r.n <= share or r.lo == r.hi]
    starts, rows = [], 0
    for first, n in sorted(cells):
        if rows and rows + n > share:
            starts, rows = [*starts, first], 0
        rows += n
    return starts


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; Spark's names for S3 are understood."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", partitions: int | None = None,
                   roll_bytes: int = ROLL_BYTES, shared_bytes: int = SHARED_BYTES, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` to ``folder``, which must be shared and new, and return the manifest that it now holds.

    Of rows with equal payloads the one with the smallest key is stored, the others refer to it.  A null payload
    is empty, a null url ``about:blank``.  Rows with the same key and payload are stored each.  An empty table
    gives an empty manifest.
    """
    spark = pages.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    firsts = rows.where(F.octet_length("payload") >= shared_bytes).groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = rows.select("key", "digest").join(firsts, "digest").where("key > first").select("key", "digest", "first").distinct()
    # Marks travel among the pages, each just before the rows that it is about, so payloads are shuffled only once.
    marks = again.select("key", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "first")
    starts = np.array(shard_starts(rows.select("key"), partitions), np.int64)

    @F.pandas_udf("int")
    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, keys.to_numpy(), side="right"))

    sorted_rows = (rows.withColumn("first", F.lit(None).cast("long")).union(marks)
                   .withColumn("shard", shard(F.coalesce("key", F.lit(-(1 << 63)))))
                   .repartitionById(len(starts) + 1, "shard").drop("shard").sortWithinPartitions("key", "digest", F.col("first").asc_nulls_last(), "url"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        part, number, out, mark = TaskContext.get().partitionId(), 0, None, (None, None, None)

        def close() -> pa.RecordBatch:
            out.close()
            store.move(temporary, f"{base}/{name}")
            return pa.RecordBatch.from_pylist([{"archive": name, "records": len(keys), "bytes": size, "sha256": check.hexdigest(),
                                                "first_key": keys[0], "last_key": keys[-1]}], schema=manifest_schema)

        for batch in batches:
            for k, u, data, digest, first in zip(*batch.columns):
                if first.is_valid:
                    mark = k.as_py(), digest.as_py(), first.as_py()
                    continue
                earlier = mark[2] if mark[:2] == (k.as_py(), digest.as_py()) else None
                if out is None:
                    name = f"pages-{part:05d}-{number:05d}.warc.gz"
                    temporary = f"{base}/{name}.{uuid.uuid4().hex}.tmp"
                    out, size, check, keys = store.open_output_stream(temporary), 0, hashlib.sha256(), []
                member = gzip.compress(record(k.as_py(), u.as_py(), data.as_py(), earlier, date), 6, mtime=0)
                out.write(member)
                check.update(member)
                size += len(member)
                keys.append(k.as_py())
                if size >= roll_bytes:
                    yield close()
                    out, number = None, number + 1
        if out is not None:
            yield close()

    manifest_schema = pa.schema([("archive", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("sha256", pa.string()),
                                 ("first_key", pa.int64()), ("last_key", pa.int64())])
    sorted_rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def _records(stream, check) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each gzip member."""
    unpack, parts = zlib.decompressobj(31), []
    data = stream.read(1 << 20)
    while data:
        check.update(data)
        while data:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
                headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
                yield headers, rest[: int(headers["Content-Length"])]
                unpack, parts = zlib.decompressobj(31), []
        data = stream.read(1 << 20)
    if parts:
        raise ValueError("an archive ends inside a record")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in the manifest; a revisit has no payload of its own.

    Payload digests and archive checksums are computed again; a difference is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        for batch in batches:
            for name, expected in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                check, rows, size = hashlib.sha256(), [], 0
                with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for headers, block in _records(stream, check):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        stored = headers["WARC-Type"] == "response"
                        if stored and _digest(payload) != digest:
                            raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} was changed")
                        rows.append({"key": _key(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
                                     "refers_to": None if stored else _key(headers["WARC-Refers-To"]),
                                     "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
                                     "payload": payload if stored and payloads else None})
                        size += len(block)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                if check.hexdigest() != expected:
                    raise ValueError(f"{name}: the archive was changed")
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("key", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("archive", "sha256")
    return manifest.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "archive").mapInArrow(read, RECORDS)
