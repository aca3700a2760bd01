"""Stored tables that are replaced in parts, each time by a pointer switched last.

A table's folder holds complete versions under ``_versions/data`` and a log of
which version counts for each part. Plain reads of the folder pass over both. New files are written first; one small file added
to the log then makes them current. Readers see a part's whole old or whole new
version, a failed run leaves the log as it was, and files in use are never
changed or removed. One writer at a time may work on a table.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LOG = "step long, part int, version string, parts int"


def is_missing(err: AnalysisException) -> bool:
    """Whether a read failed only because nothing is stored at the path."""
    return err.getCondition() == "PATH_NOT_FOUND"


class Versions:
    """The current versions of a table's parts, as read when this was made."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.step, self.parts, self.current = 0, None, {}
        try:
            log = spark.read.schema(LOG).parquet(f"{path}/_versions/log")
        except AnalysisException as err:
            if not is_missing(err):
                raise
            return
        newest = log.groupBy("part").agg(F.max(F.struct("step", "version", "parts")).alias("last")).collect()
        self.current = {r["part"]: r["last"]["version"] for r in newest}
        if newest:
            self.step, self.parts = max((r["last"]["step"], r["last"]["parts"]) for r in newest)

    @property
    def data(self) -> str:
        return f"{self.path}/_versions/data"

    def folder(self, version: str) -> str:
        return f"{self.data}/version={version}"

    def new(self) -> str:
        """A name for a version to be written."""
        return f"{self.step + 1}-{uuid4().hex}"

    def switch(self, version: str, parts: list[int], of: int) -> None:
        """Make a completely written version current for ``parts`` of a table with ``of`` parts.

        An error if another writer has been here since the versions were read.
        """
        if Versions(self.spark, self.path).current != self.current:
            raise RuntimeError(f"{self.path} was changed by another writer; nothing was replaced")
        rows = [(self.step + 1, part, version, of) for part in parts]
        self.spark.createDataFrame(rows, LOG).coalesce(1).write.mode("append").parquet(f"{self.path}/_versions/log")
