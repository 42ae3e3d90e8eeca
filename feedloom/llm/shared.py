"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    The lineage ends at files that every executor can read, so a lost executor
    never costs the work done before this point.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_heavy(rows: DataFrame, table: DataFrame, key: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``table``, which has one row per ``key`` and in ``n`` its number of ``rows``, where few keys may hold most of them.

    Fewer than a thousand keys can each have over a thousandth of the ``total``
    rows.  They are broadcast, and their rows, which have found their match,
    are then dealt evenly.
    """
    columns = [c for c in table.columns if c != key]
    is_heavy = F.col("n") * 1000 > total
    heavy = F.broadcast(table.where(is_heavy).select(key, F.struct(*columns).alias("_heavy")))
    light = table.where(~is_heavy & F.col(key).isNotNull()).select(
        F.struct(F.col(key).alias("key"), F.lit(0).cast("long").alias("spread")).alias("_key"), F.struct(*columns).alias("_light"))
    matched = F.col("_heavy").isNotNull()
    own = F.struct(F.when(~matched, F.col(key)).alias("key"), F.when(matched, F.monotonically_increasing_id()).otherwise(0).alias("spread"))
    found = rows.join(heavy, key, "left").withColumn("_key", own).join(light, "_key", "left").withColumn("_match", F.coalesce("_heavy", "_light"))
    if how == "inner":
        found = found.where("_match is not null")
    return found.select(*rows.columns, *[F.col(f"_match.{c}").alias(c) for c in columns])


def words(text: Column) -> Column:
    """Lower-case words of a text: its runs of letters and digits. Null gives none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(parts, lambda w: w != "")


def word_hashes(text: Column) -> Column:
    """The words of a text as 64-bit hashes, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def drop_ids(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not among ``rejected``; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
