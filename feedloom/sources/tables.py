"""Readers for the feed tables.

A tables folder holds one Parquet dataset per table (``<name>.parquet``):

``feed_lines``      line_id, file_id, byte_offset, raw (the bytes of each physical line)
``feed_files``      file_id, path, partner, feed_date, arrived_at (one row per delivery)
``club_current``    the published club table
``player_current``  the published player table (a bag)

Only the columns a plan uses are read: Parquet column pruning and filter
pushdown do the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_LINES = "feed_lines"
FEED_FILES = "feed_files"
CLUB_CURRENT = "club_current"
PLAYER_CURRENT = "player_current"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_LINES).select("line_id", "file_id", "byte_offset", "raw")


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEED_FILES).select(
        "file_id", "path", "partner", "feed_date", "arrived_at"
    )


def club_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLUB_CURRENT)


def player_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PLAYER_CURRENT)
