"""Atomically replaced tables: each write is a new version made visible by a marker.

Readers always see the newest version whose commit marker exists.  A writer
that fails leaves an unmarked folder that no reader ever opens, so the table
a reader sees is replaced all at once or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedloom.session import work_dir
from feedloom.sinks import fs

COMMIT_MARKER = "_COMMITTED"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the session's checkpoint folder and read back.

    What is read several times is computed once, and work done so far outlives
    the executors that did it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_version_name(spark: SparkSession, root: str) -> str:
    """The name of the version after the last one under ``root``; names sort in that order."""
    last = max((int(d[1:13]) for d in fs.list_dirs(spark, root)), default=0)
    return f"v{last + 1:012d}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    return [d for d in fs.list_dirs(spark, root) if fs.exists(spark, f"{root}/{d}/{COMMIT_MARKER}")]


class VersionedTable:
    """A Parquet table at ``root`` whose writes replace it atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_path(self) -> str | None:
        versions = committed_versions(self.spark, self.root)
        return f"{self.root}/{versions[-1]}" if versions else None

    def commit(self, df: DataFrame) -> str:
        """Write ``df`` as the next version; visible only once fully written."""
        path = f"{self.root}/{new_version_name(self.spark, self.root)}"
        try:
            df.write.mode("errorifexists").parquet(f"{path}/data")
            fs.touch(self.spark, f"{path}/{COMMIT_MARKER}")
        except Exception:
            fs.delete_own(self.spark, path)
            raise
        return path

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{path}/data")
