"""Split text into the pieces that a byte-level tokenizer encodes separately, with array operations.

The pieces are those of the widely used pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each character gets one of four classes; a piece begins where the class changes, one blank earlier if a
space stands there, at the last character of white space before other text, and after a short ending.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa

from premia.llm.bytewords import FACTOR, INVERSE, Words, _power_table, mix, text_bytes

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = "\t\n\v\f\r \u0085                 　"

_classes: list[np.ndarray] = []


def _class_table() -> np.ndarray:
    if not _classes:
        kinds = {"L": LETTER, "N": NUMBER}
        table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
        table[[ord(c) for c in WHITE_SPACE]] = SPACE
        _classes.append(table)
    return _classes[0]


def _begins(chars: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Where pieces begin; ``rows`` flags the first character of each row, with one flag more at the end."""
    n = len(chars)
    kind = _class_table()[chars]
    change = rows[:n].copy()
    change[1:] |= kind[1:] != kind[:-1]
    blank_before = np.zeros(n, dtype=bool)
    blank_before[1:] = (chars[:-1] == 32) & ~rows[1:n]
    begins = change & ((kind == SPACE) | ~blank_before)
    before_text = np.zeros(n, dtype=bool)
    before_text[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~rows[1:n]
    begins |= before_text
    # endings after an apostrophe that begins a piece
    at = np.flatnonzero((chars == 39) & begins)
    at = at[(at + 1 < n) & ~rows[np.minimum(at + 1, n)]]
    one = chars[at + 1]
    second = np.minimum(at + 2, n - 1)
    two = np.where((at + 2 < n) & ~rows[np.minimum(at + 2, n)], chars[second], 0)
    single = np.isin(one, [ord(c) for c in "stmd"])
    double = ((two == ord("e")) & ((one == ord("r")) | (one == ord("v")))) | ((one == ord("l")) & (two == ord("l")))
    size = np.where(single, 1, np.where(double, 2, 0))
    at, size = at[size > 0], size[size > 0]
    begins[at + 1] = False
    rest = at + 1 + size
    rest = rest[(rest < n) & ~rows[np.minimum(rest, n)]]
    begins[rest[kind[rest] == LETTER]] = True
    return begins


def pretokens(column: pa.Array) -> tuple[np.ndarray, Words]:
    """The column's bytes and its pieces in order; together they cover every byte."""
    raw, offsets = text_bytes(column)
    lead = np.flatnonzero((raw & 0xC0) != 0x80)
    chars = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    rows = np.zeros(len(chars) + 1, dtype=bool)
    rows[np.searchsorted(lead, offsets)] = True
    start = lead[np.flatnonzero(_begins(chars, rows))]
    end = np.append(start[1:], len(raw))[: len(start)]
    with np.errstate(over="ignore"):
        sums = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _power_table("up", FACTOR, len(raw)), out=sums[1:])
        hashes = mix((sums[end] - sums[start]) * _power_table("down", INVERSE, len(raw) + 1)[start])
    return raw, Words(start, end, hashes, np.searchsorted(start, offsets))
