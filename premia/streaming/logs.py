"""Log tables read as streams with declared schemas, and runs that drain what is available."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from premia.session import exists
from premia.sources.tables import table_path

# Declared schemas of the logs (streams never infer).
REQUEST_SCHEMA = ("request_id string, received_at timestamp, logged_at timestamp, client_id string, "
                  "user_agent string, body string")
EVENT_SCHEMA = ("event_id bigint, ts timestamp, logged_at timestamp, kind string, request_id string, "
                "client_id string, model_name string, model_version string, latency_ms double, "
                "predicted_charge double")
FEEDBACK_SCHEMA = ("prediction_id string, submitted_at timestamp, actual_charge double, "
                   "predicted_charge double, input_features string")
SCHEMAS = {"quote_requests": REQUEST_SCHEMA, "service_events": EVENT_SCHEMA,
           "feedback_submissions": FEEDBACK_SCHEMA}


def log_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int = 100) -> DataFrame:
    """The named log as a file stream: one Parquet file, or every Parquet file of a folder with its name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.exists(path) and store.getFileStatus(path).isDirectory():
        return folder_stream(spark, table_path(data_dir, name), name, files_per_trigger)
    return (spark.readStream.schema(SCHEMAS[name]).option("pathGlobFilter", f"{name}.parquet")
            .option("maxFilesPerTrigger", files_per_trigger).parquet(data_dir))


def folder_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """A landing folder of Parquet files of the named log, as a stream."""
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def fresh_rows(batch: DataFrame, batch_id: int, seen: str, keys: list[str], time: str) -> DataFrame:
    """The rows of a micro-batch that no earlier one had, the first of each one's copies; late rows are kept.

    Copies must agree in ``time``.  Keys are kept below the folder ``seen`` by day of that time, and only the days that
    the micro-batch touches are read.  So what is looked up doesn't grow with the age of the log, and a micro-batch that
    is repeated gives the same rows.  The result is persisted: it is read at least twice.
    """
    spark = batch.sparkSession
    day = F.coalesce(F.to_date(f"now.{time}"), F.lit("1970-01-01").cast("date"))
    rows = batch.dropDuplicates(keys).alias("now").persist()
    fresh = rows
    days = [r[0] for r in rows.select(day).distinct().collect()]
    if exists(spark, seen):
        before = spark.read.parquet(seen).where((F.col("batch") < batch_id) & F.col("event_day").isin(days)).alias("before")
        same = [F.col(f"before.{k}").eqNullSafe(F.col(f"now.{k}")) for k in keys]
        fresh = rows.join(before, reduce(and_, same, F.col("before.event_day") == day), "left_anti").persist()
    # every task that holds rows of a day writes a file for it, so the keys of a day meet in few of them
    shares = -(-spark.sparkContext.defaultParallelism // max(len(days), 1))
    dealt = fresh.select(*keys, day.alias("event_day")).repartition("event_day", F.pmod(F.xxhash64(*keys), F.lit(shares)))
    dealt.write.mode("overwrite").partitionBy("event_day").parquet(batch_path(seen, batch_id))
    if fresh is not rows:
        rows.unpersist()
    return fresh


def each_row_once(stream: DataFrame, keys: list[str], time: str, out_dir: str, write: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A stream that hands every log row to ``write(rows, batch id)`` once, however often and late it is delivered."""

    def run(batch: DataFrame, batch_id: int) -> None:
        fresh = fresh_rows(batch, batch_id, os.path.join(out_dir, "seen"), keys, time)
        write(fresh, batch_id)
        fresh.unpersist()

    return stream.writeStream.foreachBatch(run)


def drain(writer, checkpoint: str, spark: SparkSession | None = None):
    """Start with an available-now trigger and wait: processes everything present, then stops.

    A rerun with the same checkpoint resumes after the last committed batch.  With ``spark``, the state is dealt over
    as many partitions as tasks run at once.  Each partition is saved in every micro-batch, which takes longer than the
    work itself where there are many small micro-batches.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark and spark.conf.get(setting)
    try:
        if spark:
            spark.conf.set(setting, spark.sparkContext.defaultParallelism)
        q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()  # the query keeps the settings of its start
    finally:
        if spark:
            spark.conf.set(setting, before)
    q.awaitTermination()
    return q


def batch_path(root: str, batch_id: int) -> str:
    """Output folder of one micro-batch: rewriting a replayed batch replaces it (idempotent)."""
    return os.path.join(root, f"batch={batch_id:09d}")
