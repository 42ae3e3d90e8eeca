"""One master record per club, from everything ever received about it.

The merged club table holds a club's newest row as it came, so a delivery that
lacks a member erases what was known.  A master record keeps the last value of
each member that was not blank, and also draws on rows whose club id got lost,
if their name, city and stadium tell which club they mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.text import strip_ws
from feedloom.plans.clubs import CLUB_COLUMNS, Feed
from feedloom.plans.merge import VALUE_COLUMNS
from feedloom.session import work_dir
from feedloom.sinks.tables import VersionedTable, written
from feedloom.sources import tables

IDENTITY = ("name", "city", "stadium")
_IDENTITY_KEYS = [f"_{c}" for c in IDENTITY]


def fold(column: str) -> Column:
    """Upper case without outer white space; '' for null."""
    return F.upper(strip_ws(F.coalesce(column, F.lit(""))))


def club_rows(current: DataFrame, feed: Feed) -> DataFrame:
    """Every row about a club, published or received, with its place ``at`` in time."""
    received = feed.clubs_unnumbered().join(feed.files.select("file_id", "arrived_at"), "file_id", "left")
    none = F.lit(None).cast("long")
    published = current.select(*CLUB_COLUMNS, F.struct(
        F.lit(0).alias("source"), F.col("published_at").alias("time"), none.alias("file_id"), none.alias("byte_offset"),
        F.col("club_id").alias("id")).alias("at"))
    return published.unionByName(received.select(*CLUB_COLUMNS, F.struct(
        F.lit(1).alias("source"), F.col("arrived_at").alias("time"), "file_id", "byte_offset",
        F.lit("").alias("id")).alias("at")))


def master_records(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one record per club, the rows that belong to no known club) from :func:`club_rows`.

    ``rows`` is read twice and should come from a written table.  Rows are
    first combined per id, name, city and stadium where they are read, so
    neither a club with very many rows nor many rows without an id reach one task.
    """
    keyed = rows.withColumn("_id", fold("club_id")).withColumns({f"_{c}": fold(c) for c in IDENTITY})
    last = [F.max(F.when(fold(c) != "", F.struct("at", F.col(c).alias("value")))).alias(c) for c in VALUE_COLUMNS]
    parts = keyed.groupBy("_id", *_IDENTITY_KEYS).agg(F.count("*").alias("rows"), *last)

    named = " AND ".join(f"{k} != ''" for k in _IDENTITY_KEYS)
    owners = parts.where(f"_id != '' AND {named}").groupBy(*_IDENTITY_KEYS).agg(
        F.min_by("_id", F.struct(-F.col("rows"), "_id")).alias("_owner"))
    known = parts.where("_id != ''").withColumn("matched", F.lit(0).cast("long"))
    found = parts.where("_id = ''").join(owners, _IDENTITY_KEYS).withColumn("_id", F.col("_owner")).drop("_owner") \
        .withColumn("matched", F.col("rows"))
    masters = known.unionByName(found).groupBy(F.col("_id").alias("club_id")).agg(
        *[F.max(c).alias(c) for c in VALUE_COLUMNS], F.sum("rows").alias("rows"), F.sum("matched").alias("matched"))
    left_out = keyed.where("_id = ''").join(owners, _IDENTITY_KEYS, "left_anti").select(*CLUB_COLUMNS, "at.*")
    return masters.select("club_id", *[F.coalesce(f"{c}.value", F.lit("")).alias(c) for c in VALUE_COLUMNS],
                          "rows", "matched"), left_out.drop("id")


def club_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the master table, and beside it the rows left out for review; return the master table."""
    rows = written(club_rows(tables.club_current(spark, tables_dir), Feed.from_tables(spark, tables_dir)), "club_rows")
    masters, left_out = master_records(rows)
    root = work_dir(spark, "club_master")
    VersionedTable(spark, f"{root}/review").commit(left_out)
    table = VersionedTable(spark, f"{root}/clubs")
    table.commit(masters)
    return table.read()
