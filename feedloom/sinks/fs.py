"""Small file-system helpers over the Hadoop FileSystem of the session.

Going through Hadoop's FileSystem keeps the same code working on local disk,
HDFS and object stores.  Deletion is only ever applied to folders the caller
created in the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str, content: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def delete_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
