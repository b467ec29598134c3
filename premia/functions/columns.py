"""Generic column predicates and helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_fractional(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


def missing(df: DataFrame, col: str) -> Column:
    """Null, or NaN for floating columns."""
    c = F.col(col)
    return (c.isNull() | F.isnan(c)) if is_fractional(df, col) else c.isNull()


def nan_to_null(df: DataFrame, col: str) -> Column:
    c = F.col(col)
    return F.when(~F.isnan(c), c) if is_fractional(df, col) else c


def out_of_range(df: DataFrame, col: str, lo: float, hi: float) -> Column:
    """Non-missing value outside the inclusive bounds; missing counts as in range."""
    c = F.col(col)
    return ~missing(df, col) & ((c < F.lit(lo)) | (c > F.lit(hi)))


def out_of_domain(col: str, allowed: tuple[str, ...]) -> Column:
    """Non-null value not exactly in the allowed set."""
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*allowed)


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with more columns, each computed once for a row however often later expressions and filters use it.

    An ordinary column may be put in place of every use of its name, so that costly text is parsed again for each.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def long_rows(df: DataFrame, names: list[str], key: str, value: str, id_cols: list[str] | None = None) -> DataFrame:
    """Wide one-row-per-entity layout to (key, value) rows via ``unpivot``."""
    return df.unpivot(id_cols or [], names, key, value)


def errors_array(checks: list[tuple[str, Column]]) -> Column:
    """Sorted, distinct names of the failing checks."""
    return F.array_sort(F.array_distinct(F.array_compact(
        F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))))
