"""Which stages of a job are finished, so that a job that was stopped goes on from the last of them."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from premia.session import exists

_SCHEMA = "stage string, folder string, finished_at timestamp"


class Ledger:
    """The finished stages of the jobs that share the folder ``path``.

    A stage is known by a text that should name its inputs and parameters.  Each attempt writes to a folder of its own,
    which counts only once it is complete; what a stopped attempt leaves behind is never read or removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self._list = spark, path, os.path.join(path, "finished")

    def find(self, stage: str) -> str | None:
        """The folder that ``stage`` was written to, or None if it isn't finished."""
        return self.finished().get(stage)

    def finished(self) -> dict[str, str]:
        """Stage -> folder; of a stage that was finished twice, the first."""
        if not exists(self.spark, self._list):
            return {}
        rows = self.spark.read.schema(_SCHEMA).json(self._list).groupBy("stage").agg(F.min_by("folder", F.struct("finished_at", "folder")).alias("folder"))
        return {r.stage: r.folder for r in rows.collect()}

    def run(self, stage: str, write: Callable[[str], object]) -> str:
        """The folder of ``stage``: as it is if finished, or else written now by ``write(folder)``."""
        folder = self.find(stage)
        if folder is None:
            folder = os.path.join(self.path, uuid.uuid4().hex)
            write(folder)
            row = self.spark.createDataFrame([(stage, folder)], "stage string, folder string").withColumn("finished_at", F.current_timestamp())
            row.coalesce(1).write.mode("append").json(self._list)
        return folder
