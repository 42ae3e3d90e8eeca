"""Approximate aggregates with small, mergeable per-partition state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.clubs import Feed


def approx_distinct_clubs(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct club ids per partner estimated with HyperLogLog++ (relative error ``rsd``).

    The sketch is a fixed-size register array merged across partitions, so the
    shuffle carries one small sketch per partner and partition.
    """
    feed = Feed.from_tables(spark, tables_dir)
    clubs = feed.clubs_unnumbered().filter(F.col("club_id") != "").select("file_id", "club_id")
    with_partner = clubs.join(feed.files.select("file_id", "partner"), "file_id", "left")
    out = with_partner.groupBy("partner").agg(
        F.approx_count_distinct("club_id", rsd).alias("distinct_clubs"), F.count(F.lit(1)).alias("rows")
    )
    return out.select("partner", F.least("distinct_clubs", "rows").cast("bigint").alias("distinct_clubs"), "rows")


def approx_age_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of player age per position (Greenwald-Khanna sketch).

    ``percentile_approx`` with accuracy 10,000 keeps the rank error within
    1/10,000 of the group size, well inside a 1% bound, with bounded state.
    """
    players = Feed.from_tables(spark, tables_dir).players_unnumbered()
    ages = players.filter(F.col("age").rlike(r"^[0-9]{1,3}\z")).select("position", F.col("age").cast("int").alias("age"))
    return ages.groupBy("position").agg(
        F.count(F.lit(1)).alias("players"),
        F.percentile_approx("age", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("age", 0.9, accuracy).cast("int").alias("p90"),
    )
