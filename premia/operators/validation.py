"""Data quality checks: missing values, ranges, domains, gates, per-row request checks.

All counts of a table come from one aggregate pass; the wide result row is
reshaped into long report rows with ``inline``, so the report costs one scan
whatever the number of checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.functions.columns import computed_once, errors_array, missing, out_of_domain, out_of_range
from premia.functions.payloads import fields_as_text, fields_read, is_json_object, parsed_in_list, request_checks
from premia.spec import APPLICANTS, TableSpec


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column, missing): nulls, and NaN on floating columns, for every column."""
    cols = cols or df.columns
    wide = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in cols])
    return wide.unpivot([], cols, "column", "missing")


def range_violations(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """(column, violations): values outside inclusive bounds; nulls and NaN not counted."""
    cols = list(ranges)
    wide = df.agg(*[F.count_if(out_of_range(df, c, *ranges[c])).alias(c) for c in cols])
    return wide.unpivot([], cols, "column", "violations")


def domain_violations(df: DataFrame, domains: dict[str, tuple[str, ...]]) -> DataFrame:
    """(column, value, rows): non-null values outside the exact allowed set.

    Only violating cells leave the scan; the group-by partially aggregates
    per task, so a dominant bad value costs one row per task in the shuffle.
    """
    cells = F.array_compact(F.array(*[
        F.when(out_of_domain(c, allowed), F.struct(F.lit(c).alias("column"),
                                                   F.col(c).cast("string").alias("value")))
        for c, allowed in domains.items()]))
    return (df.select(F.explode(cells).alias("cell"))
              .groupBy(F.col("cell.column").alias("column"), F.col("cell.value").alias("value"))
              .agg(F.count(F.lit(1)).alias("rows")))


def _report_row(check: str, column: str | None, count: Column, severity: str) -> Column:
    return F.struct(F.lit(check).alias("check"), F.lit(column).cast("string").alias("column"),
                    count.cast("bigint").alias("violations"), F.lit(severity).alias("severity"))


def validate_table(df: DataFrame, spec: TableSpec = APPLICANTS) -> DataFrame:
    """Gate a raw batch: (check, column, violations, severity, passed).

    Order of checks: required columns (fail), nulls (fail), ranges (warn),
    domains (fail), then the row count (info).  ``passed`` is true when no
    failing check has violations.  Everything is one aggregate pass.
    """
    present = set(df.columns)
    required = spec.column_names
    absent = [c for c in required if c not in present]
    aggs = []
    entries = []  # (check, column, agg alias or literal, severity)
    for c in absent:
        entries.append(("columns", c, F.lit(1), "fail"))
    for c in required:
        if c in present:
            aggs.append(F.count_if(missing(df, c)).alias(f"n__{c}"))
            entries.append(("nulls", c, F.col(f"n__{c}"), "fail"))
    for c, (lo, hi) in spec.ranges.items():
        if c in present:
            aggs.append(F.count_if(out_of_range(df, c, lo, hi)).alias(f"r__{c}"))
            entries.append(("range", c, F.col(f"r__{c}"), "warn"))
    for c, allowed in spec.domains.items():
        if c in present:
            aggs.append(F.count_if(out_of_domain(c, allowed)).alias(f"d__{c}"))
            entries.append(("domain", c, F.col(f"d__{c}"), "fail"))
    aggs.append(F.count(F.lit(1)).alias("rows__"))
    entries.append(("rows", None, F.col("rows__"), "info"))
    wide = df.agg(*aggs)
    fails = [e[2] for e in entries if e[3] == "fail"]
    passed = F.lit(True)
    for f in fails:
        passed = passed & (f == 0)
    rows = F.array(*[_report_row(ch, col, cnt, sev) for ch, col, cnt, sev in entries])
    return wide.select(F.inline(rows), passed.alias("passed"))


def validate_source(df: DataFrame, spec: TableSpec = APPLICANTS) -> DataFrame:
    """Lighter source check: (column, present, nulls, severity).

    A missing required column fails; nulls only warn.
    """
    present = set(df.columns)
    cols = spec.column_names
    have = [c for c in cols if c in present]
    wide = df.agg(*[F.count_if(missing(df, c)).alias(c) for c in have]) if have else None
    structs = []
    for c in cols:
        if c in present:
            n = F.col(c).cast("bigint")
            structs.append(F.struct(F.lit(c).alias("column"), F.lit(True).alias("present"),
                                    n.alias("nulls"),
                                    F.when(n > 0, "warn").otherwise("ok").alias("severity")))
        else:
            structs.append(F.struct(F.lit(c).alias("column"), F.lit(False).alias("present"),
                                    F.lit(None).cast("bigint").alias("nulls"),
                                    F.lit("fail").alias("severity")))
    base = wide if wide is not None else df.sparkSession.range(1)
    return base.select(F.inline(F.array(*structs)))


def validate_requests(df: DataFrame, body: str = "body", spec: TableSpec = APPLICANTS) -> DataFrame:
    """Adds ``valid``, ``errors`` and the normalised, typed feature values.

    ``errors`` is ['body'] when the body is not a JSON object, else the
    sorted names of fields that are missing, null, not coercible, out of
    range or (after trim and lower-case) outside their domain.  Values are
    null on invalid rows.
    """
    text = F.col(body)
    parsed = computed_once(df, __listed=parsed_in_list(text), __fields=fields_as_text(text, spec.raw_features))
    read = computed_once(parsed, __read=fields_read(F.col("__fields"), spec))
    checks, values = request_checks(F.col("__read"), spec)
    errors = F.when(is_json_object(text, F.col("__listed")), errors_array(checks)).otherwise(F.array(F.lit("body")))
    out = computed_once(read, errors=errors).withColumn("valid", F.size("errors") == 0)
    return computed_once(out, **{k: F.when(F.col("valid"), v) for k, v in values.items()}).select(*df.columns, "valid", "errors", *values)


def feedback_checks(df: DataFrame) -> list[tuple[str, Column]]:
    pid = F.col("prediction_id")
    return [
        ("prediction_id", pid.isNull() | (pid == "")),
        ("actual_charge", F.col("actual_charge").isNull() | (F.col("actual_charge") < 0)),
        ("predicted_charge", F.col("predicted_charge").isNull() | (F.col("predicted_charge") < 0)),
        ("input_features", F.col("input_features").isNull()),
    ]


def validate_feedback(df: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``errors``: required fields present, amounts non-negative."""
    out = df.withColumn("errors", errors_array(feedback_checks(df)))
    return out.withColumn("valid", F.size("errors") == 0)
