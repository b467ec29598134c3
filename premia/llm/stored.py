"""Intermediate results as tables in the shared work folder, which every executor can read again."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from premia.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and read it back: later steps start from the files."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """Inside, each query's shuffle files go as soon as it ends, instead of when the driver next collects garbage."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller wrote itself in this run and has no more use for."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
