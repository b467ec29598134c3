"""Language identification: multinomial naive Bayes over hashed character trigrams.

Counts are gathered by Spark from labelled rows; the log-probability matrix, whose size has a fixed
bound, goes to every task; texts are scored in numpy, a few megabytes at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from premia.llm.arrow import with_arrays
from premia.llm.bytewords import pieces

#: Labelled rows of each language that the model is fitted on, about; all if there are fewer.
ROWS_PER_LANGUAGE = 5_000
#: Cells of the log-probability matrix, languages times buckets: 32 MB in single precision.
CELLS = 1 << 23
UNKNOWN = "und"

_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0]


def trigrams(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams around every letter, lower-cased, and each row's first (n+1 numbers)."""
    text = pc.binary_join_element_wise(pc.utf8_lower(column.fill_null("").cast(pa.string())), "", "\n")
    _, offsets, data = text.buffers()
    ends = np.frombuffer(offsets, dtype=np.int32)[text.offset: text.offset + len(text) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0]: ends[-1]]
    begins = np.zeros(len(raw) + 1, np.int64)
    np.cumsum((raw & 0xC0) != 0x80, out=begins[1:])
    chars = np.frombuffer(b"\n\0\0\0" + raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    letter = _letter_table()[chars]
    chars = np.where(letter, chars, np.uint32(32))
    at = np.flatnonzero(letter)
    h = chars[at - 1] * np.uint32(0x9E3779B1) ^ chars[at] * np.uint32(0x85EBCA77) ^ chars[at + 1] * np.uint32(0xC2B2AE3D)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x27D4EB2F)
    return (h >> np.uint32(8)) % np.uint32(buckets), np.searchsorted(at - 1, begins[ends - ends[0]])


@dataclass
class LanguageModel:
    """Languages in order, their log prior, and a row of log probabilities for each."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows whose text and language are known.

    At most about ``rows_per_language`` rows of each language are used, chosen by a hash of the text;
    so repeated runs choose alike.  No usable row gives a model without languages.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in rows.select("lang").groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(0), np.zeros((0, 1)))
    names = sorted(sizes)
    buckets = max(256, min(1 << 16, CELLS // len(names)))
    share = F.element_at(F.create_map(*[F.lit(x) for k in names for x in (k, rows_per_language / sizes[k])]), F.col("lang"))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))

    def count(batches):
        totals = np.zeros((len(names), buckets), np.int64)
        place = {k: i for i, k in enumerate(names)}
        for batch in batches:
            for part in pieces(batch, "text"):
                grams, first = trigrams(part.column(0), buckets)
                row = np.repeat([place[x] for x in part.column(1).to_pylist()], np.diff(first)).astype(np.int64)
                totals += np.bincount(row * buckets + grams, minlength=totals.size).reshape(totals.shape)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], names=["cell", "n"])

    cells = sample.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(len(names) * buckets)
    counts[cells.cell.to_numpy(np.int64)] = cells.n
    counts = counts.reshape(len(names), buckets) + 0.05
    used = np.array([min(sizes[k], rows_per_language) for k in names], dtype=float)
    return LanguageModel(names, np.log(used / used.sum()), np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language given the text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text under a model without
    languages.  Of equally likely languages the first by name is taken.  Columns of ``docs`` with these two
    names are replaced.
    """
    names = np.array([*model.languages, UNKNOWN], dtype=object)
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    prior = model.prior

    def compute(column: pa.Array) -> list:
        table = weights.value
        grams, first = trigrams(column, table.shape[1])
        some = np.diff(first) > 0
        best, score = np.full(len(column), len(prior)), np.zeros(len(column))
        if len(prior) and some.any():
            sums = np.stack([np.add.reduceat(row[grams], first[:-1][some], dtype=np.float64) for row in table], axis=1) + prior
            top = sums.argmax(axis=1)
            best[some] = top
            score[some] = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        return [pa.array(names[best].tolist(), pa.string()), pa.array(score)]

    return with_arrays(docs, text, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], compute, carry)


def training_rows(docs: DataFrame, key: str = "doc_id", folds: int = 4, held_out: int = 2) -> DataFrame:
    """Rows outside the fold kept for measuring; the fold of a row is a checksum of its id."""
    return docs.where(fold(key, folds) != held_out)


def fold(key: str, folds: int):
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))
