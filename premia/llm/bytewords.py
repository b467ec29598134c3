"""Words of whole columns of text, found and hashed with array operations instead of a loop over rows.

A column is laid out as one byte array.  Separator bytes come from a table of 256 flags, a word is a
maximal run of other bytes, and A-Z count as a-z.  Words get a 64-bit polynomial hash whose prefix
sums are shared by all of them, so the cost is a few passes over the bytes whatever the words are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))

#: Word characters are digits, letters and everything beyond ASCII.
TEXT_SEPARATORS = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])
#: Words end at blanks only: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept and grown by doubling."""
    table = _powers.get(name)
    if table is None:
        table = np.ones(1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        while len(table) < n:
            step = np.multiply(table[-1], base, dtype=np.uint64)
            table = np.concatenate([table, table * step])
    _powers[name] = table
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection, so different hashes stay different)."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
        return h ^ (h >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n+1 row offsets; null rows are empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0]: ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


@dataclass
class Words:
    """Words of a column in order: byte range, 64-bit hash, and each row's first word (n+1 numbers)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def words_of(raw: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Split lower-cased bytes into words that never cross a row's end."""
    n = len(raw)
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(separators[raw], out=inside[:n])
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    cuts = offsets[:-1][offsets[:-1] < n]
    begins[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    stops = inside[:n].copy()
    stops[:-1] &= ~inside[1:n]
    lasts = offsets[1:][offsets[1:] > 0] - 1
    stops[lasts] = inside[lasts]
    end = np.flatnonzero(stops) + 1
    with np.errstate(over="ignore"):
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((LOWER[raw].astype(np.uint64) + np.uint64(1)) * _power_table("up", FACTOR, n), out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * _power_table("down", INVERSE, n + 1)[start])
    return Words(start, end, hashes, np.searchsorted(start, offsets))


def pieces(batch: pa.RecordBatch, text: str, max_bytes: int = 8 << 20, max_rows: int = 1 << 15):
    """Cut a batch into slices of at most max_bytes of text, or one row, so that arrays stay small."""
    column = batch.column(batch.schema.get_field_index(text))
    _, offsets = text_bytes(column)
    at = 0
    while at < len(batch):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1)
        to = min(to, at + max_rows)
        yield batch.slice(at, to - at)
        at = to
