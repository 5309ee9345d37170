"""Tables kept as numbered versions, with a log that says which one is current.

A version's data is written to a folder of its own first.  One row in the log then
makes it current, so readers never see half a version and a run that stops early
leaves the table as it was.  There must be one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version long, run string, folder string, changes string"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet rows at ``path``, or none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class VersionedTable:
    """The versions of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._log = sorted(read_if_present(spark, f"{self.root}/log", LOG_SCHEMA).collect())

    def versions(self) -> list[Row]:
        """The log as this writer knows it, oldest version first: one small row for each version."""
        return list(self._log)

    def current(self) -> DataFrame | None:
        """The data of the current version; None before the first one."""
        log = self.versions()
        return self.spark.read.parquet(log[-1].folder) if log else None

    def store(self, df: DataFrame, name: str, *by: str) -> str:
        """Write rows next to the versions without making them current; returns their folder.

        The rows lie in folders by the columns ``by``.  Read together from ``root``, the rows of several
        stored folders have a column ``name`` that tells them apart.
        """
        folder = f"{self.root}/{name}=v{uuid.uuid4().hex[:12]}"
        df.write.partitionBy(*by).parquet(folder)
        return folder

    def mark_current(self, folder: str, run: str, changes: str | None = None) -> None:
        """Make the data in ``folder`` the next version, left by ``run``.  ``changes`` may name rows that tell what changed."""
        entry = Row(version=len(self._log) + 1, run=run, folder=folder, changes=changes)
        row = self.spark.range(1).select(*[F.lit(entry[k]).cast(kind).alias(k) for k, kind in (c.split() for c in LOG_SCHEMA.split(", "))])
        row.write.mode("append").parquet(f"{self.root}/log")
        self._log.append(entry)
