"""Add columns to a DataFrame from whole Arrow batches, a few megabytes of text at a time."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from premia.llm.bytewords import pieces


def with_arrays(df: DataFrame, text: str, fields: list[StructField], compute: Callable[[pa.Array], list],
                carry: list[str] | None = None, max_bytes: int = 2 << 20, max_rows: int = 1 << 15) -> DataFrame:
    """``df`` with ``fields`` computed by ``compute(text column)``, an array for each field.

    ``carry`` names the columns to keep, all by default.  A kept column that has the name of a new one
    gives way to it.  Rows are neither dropped nor reordered.  ``compute`` gets up to ``max_rows`` rows at a time,
    and up to ``max_bytes`` of text unless a single one is longer.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if carry is None else carry) if c.lower() not in new]
    schema = StructType([df.schema[c] for c in kept] + fields)
    names = schema.fieldNames()

    def run(batches):
        for batch in batches:
            for part in pieces(batch, text, max_bytes, max_rows):
                column = part.column(part.schema.get_field_index(text))
                arrays = [part.column(part.schema.get_field_index(c)) for c in kept] + list(compute(column))
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    needed = list(dict.fromkeys([*kept, text]))
    return df.select(*[f"`{c}`" for c in needed]).mapInArrow(run, schema)
