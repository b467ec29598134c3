"""Category encodings: binary codes, one-hot indicators with frozen levels, request vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premia.spec import APPLICANTS, TableSpec


def binary_encode(df: DataFrame, maps: dict[str, tuple[str, str]]) -> DataFrame:
    """Exact, case-sensitive: the first value gives 1, the second 0, anything else null."""
    out = df
    for c, (one, zero) in maps.items():
        out = out.withColumn(c, F.when(F.col(c) == one, 1).when(F.col(c) == zero, 0).cast("int"))
    return out


def one_hot(df: DataFrame, col: str, levels: tuple[str, ...]) -> DataFrame:
    """``<col>_<level>`` 0/1 indicators for every level but the first; the source column is dropped.

    Exact match; null or unknown values give all zeros, and a batch lacking
    a level still gets its column because the levels are given.
    """
    cols = [F.col(col).eqNullSafe(lvl).cast("int").alias(f"{col}_{lvl}") for lvl in levels[1:]]
    pos = df.columns.index(col)
    rest = [F.col(c) for c in df.columns if c != col]
    return df.select(*rest[:pos], *cols, *rest[pos:])


def encode(df: DataFrame, spec: TableSpec = APPLICANTS) -> DataFrame:
    """Binary codes and one-hot indicators; layout: id, features in model order, label."""
    out = binary_encode(df, spec.binary)
    for c, levels in spec.one_hot.items():
        out = one_hot(out, c, levels)
    return out.select(spec.id_col, *spec.features, spec.label)


def featurize(validated: DataFrame, spec: TableSpec = APPLICANTS, id_col: str = "request_id") -> DataFrame:
    """Valid requests (normalised values) to the model's double feature vector, in model order."""
    cols = []
    for c in spec.raw_features:
        if c in spec.binary:
            cols.append((F.col(c) == spec.binary[c][0]).cast("double").alias(c))
        elif c in spec.one_hot:
            cols.extend((F.col(c) == lvl).cast("double").alias(f"{c}_{lvl}")
                        for lvl in spec.one_hot[c][1:])
        else:
            cols.append(F.col(c).cast("double").alias(c))
    return validated.where("valid").select(id_col, *cols)
