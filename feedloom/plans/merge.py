"""Change data capture against the published tables: latest versions, merges, history.

Order within a club is (arrival of the file, file_id, position in the file).
The position in the file is the byte offset, which orders lines exactly as
their line numbers do, so no line numbering is needed here.

A club may hold a large share of all rows, so nothing here windows over a whole
club: the latest version is a ``max_by`` aggregate (partial per partition), and
the history compares neighbours inside byte ranges of each delivery, carrying each
range's last row across to the next through small tables with a row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.json_values import Value, member
from feedloom.operators.project import explode_objects, project
from feedloom.operators.rules import normalized_text_sql
from feedloom.plans.clubs import CLUB_COLUMNS, PLAYER_COLUMNS, PLAYER_SPEC, Feed
from feedloom.session import work_dir
from feedloom.sinks.tables import VersionedTable, written
from feedloom.sources import tables

VALUE_COLUMNS = CLUB_COLUMNS[1:]
BUCKET_BYTES = 1 << 25  # bytes of a delivery whose club rows are compared in one task


def _order_key() -> F.Column:
    return F.struct("arrived_at", "file_id", "byte_offset")


def keyed_clubs(feed: Feed, *more: str) -> DataFrame:
    """clubs_table rows with a non-empty club_id, plus their file's arrival time.

    ``more`` names further members to carry along as parsed values.
    """
    kept = feed.kept.select("line_id", "file_id", "byte_offset", "record", *[member(F.col("record"), m).alias(m) for m in more])
    clubs = project(kept, feed.club_spec, keep=("line_id", "file_id", "byte_offset", *more)).filter(F.col("club_id") != "")
    return clubs.join(feed.files.select("file_id", "arrived_at"), "file_id")


def latest_versions(feed: Feed, *more: str) -> DataFrame:
    """The last row of every club id in feed order."""
    columns = (*VALUE_COLUMNS, "line_id", "arrived_at", *more)
    latest = keyed_clubs(feed, *more).groupBy("club_id").agg(F.max_by(F.struct(*columns), _order_key()).alias("_r"))
    return latest.select("club_id", *[F.col(f"_r.{c}").alias(c) for c in columns])


def versions_with_players(feed: Feed) -> tuple[DataFrame, DataFrame]:
    """(latest version of every club, the players on those versions' lines), from one parse."""
    latest = written(latest_versions(feed, "players"), "latest_versions")
    children = explode_objects(latest, F.col("players"), keep=("club_id", "arrived_at"))
    return latest.drop("players"), project(children, PLAYER_SPEC, record="child", keep=("club_id", "arrived_at"))


def latest_club_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every club id, its most recent valid version in the feed."""
    return latest_versions(Feed.from_tables(spark, tables_dir))


def merge_clubs(current: DataFrame, latest: DataFrame) -> DataFrame:
    """Club table after upserting ``latest``: replaced or inserted, others unchanged."""
    values = F.struct(*VALUE_COLUMNS, "published_at")
    incoming = latest.withColumnRenamed("arrived_at", "published_at").select("club_id", values.alias("_new"))
    both = current.select("club_id", values.alias("_old")).join(incoming, "club_id", "full")
    return both.select("club_id", F.coalesce("_new", "_old").alias("_r")).select("club_id", "_r.*")


def merge_players(current: DataFrame, latest: DataFrame, players: DataFrame) -> DataFrame:
    """Player table after replacing the players of every club in ``latest`` by ``players``."""
    untouched = current.join(latest.select("club_id"), "club_id", "left_anti")
    incoming = players.withColumnRenamed("arrived_at", "published_at")
    return untouched.select(*PLAYER_COLUMNS, "published_at").unionByName(incoming.select(*PLAYER_COLUMNS, "published_at"))


def upsert_club_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published club table after merging the feed's latest version of each club."""
    table = VersionedTable(spark, work_dir(spark, "club_current"))
    table.commit(merge_clubs(tables.club_current(spark, tables_dir), latest_versions(Feed.from_tables(spark, tables_dir))))
    return table.read()


def upsert_player_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published player table after replacing the players of every updated club."""
    latest, players = versions_with_players(Feed.from_tables(spark, tables_dir))
    table = VersionedTable(spark, work_dir(spark, "player_current"))
    table.commit(merge_players(tables.player_current(spark, tables_dir), latest, players))
    return table.read()


def club_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every club classified as new, changed, unchanged or absent against the published table."""
    feed = Feed.from_tables(spark, tables_dir)
    cur = tables.club_current(spark, tables_dir).select(
        "club_id", *[F.col(c).alias(f"o_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_old"))
    new = latest_versions(feed).select(
        "club_id", *[F.col(c).alias(f"n_{c}") for c in VALUE_COLUMNS], F.lit(True).alias("_new"))
    both = cur.join(new, "club_id", "full")
    diffs = F.filter(
        F.array(*[F.when(F.col(f"o_{c}") != F.col(f"n_{c}"), F.lit(c)) for c in VALUE_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(F.col("_new").isNull(), F.lit("absent"))
        .when(F.size(diffs) == 0, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return both.select(
        "club_id", change.alias("change"),
        F.when(change == "changed", diffs).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
    )


def player_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per club in both the feed and the published table: players added, removed, kept."""
    feed = Feed.from_tables(spark, tables_dir)
    latest, players = versions_with_players(feed)
    both = tables.club_current(spark, tables_dir).select("club_id").join(latest.select("club_id"), "club_id")
    old = tables.player_current(spark, tables_dir).join(both.select("club_id"), "club_id", "left_semi") \
        .select("club_id", "player_id")
    new = players.join(both, "club_id", "left_semi").select("club_id", "player_id")
    old_rows = old.groupBy("club_id").agg(F.count(F.lit(1)).alias("old_rows"))
    new_rows = new.groupBy("club_id").agg(F.count(F.lit(1)).alias("new_rows"))
    o = old.filter(F.col("player_id") != "").distinct().withColumn("_o", F.lit(True))
    n = new.filter(F.col("player_id") != "").distinct().withColumn("_n", F.lit(True))
    sets = o.join(n, ["club_id", "player_id"], "full").groupBy("club_id").agg(
        F.count_if(F.col("_o").isNull()).alias("added"),
        F.count_if(F.col("_n").isNull()).alias("removed"),
        F.count_if(F.col("_o") & F.col("_n")).alias("kept"),
    )
    out = both.select("club_id").join(sets, "club_id", "left").join(old_rows, "club_id", "left") \
        .join(new_rows, "club_id", "left")
    return out.select("club_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                   for c in ("added", "removed", "kept", "old_rows", "new_rows")])


def club_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned history of each club: one row per period in which its values held."""
    feed = Feed.from_tables(spark, tables_dir)
    rows = written(keyed_clubs(feed).select(
        "club_id", F.struct(*VALUE_COLUMNS).alias("vals"), "arrived_at", _order_key().alias("k"),
        F.struct("arrived_at", "file_id", F.floor(F.col("byte_offset") / BUCKET_BYTES).alias("range")).alias("bucket"),
    ), "club_rows")

    in_bucket = Window.partitionBy("club_id", "bucket").orderBy("k")
    rows = rows.withColumn("prev", F.lag("vals").over(in_bucket))
    by_bucket = Window.partitionBy("club_id").orderBy("bucket")
    last = rows.groupBy("club_id", "bucket").agg(F.max_by("vals", "k").alias("last_vals")) \
        .select("club_id", "bucket", F.lag("last_vals").over(by_bucket).alias("carry"))
    rows = rows.join(last, ["club_id", "bucket"])
    prev = F.when(F.col("prev").isNotNull(), F.col("prev")).otherwise(F.col("carry"))
    starts = written(rows.filter(prev.isNull() | (prev != F.col("vals"))).select(
        "club_id", "bucket", "k", "vals", "arrived_at"), "version_starts")

    starts = starts.withColumn("rn", F.row_number().over(in_bucket)) \
        .withColumn("next_in", F.lead("arrived_at").over(in_bucket))
    per_bucket = starts.groupBy("club_id", "bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min_by("arrived_at", "k").alias("first_at"))
    per_bucket = per_bucket.select(
        "club_id", "bucket",
        F.coalesce(F.sum("n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.lead("first_at").over(by_bucket).alias("next_bucket_at"),
    )
    out = starts.join(per_bucket, ["club_id", "bucket"])
    valid_to = F.coalesce(F.col("next_in"), F.col("next_bucket_at"))
    return out.select(
        "club_id", *[F.col(f"vals.{c}").alias(c) for c in VALUE_COLUMNS],
        (F.col("before") + F.col("rn")).cast("int").alias("version"),
        F.col("arrived_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def league_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs, players, mean age and goals per league and state, once the feed is merged.

    Equal player rows count once.  Ages and goals that are not whole numbers
    are left out of their own figure only.
    """
    latest, incoming = versions_with_players(Feed.from_tables(spark, tables_dir))
    league = F.coalesce(F.expr(normalized_text_sql(Value("''", "'STRING'", "championship"))), F.lit(""))
    clubs = written(merge_clubs(tables.club_current(spark, tables_dir), latest).select("club_id", league.alias("league"), "state"), "leagues")
    players = merge_players(tables.player_current(spark, tables_dir), latest, incoming).distinct()

    def number(column: str) -> Column:
        whole = F.regexp_extract(column, r"^([0-9]{1,9})(?:\.0+)?\z", 1)
        return F.when(whole != "", whole.cast("bigint"))

    keys = ["league", "state"]
    per_league = players.join(clubs, "club_id").select(*keys, number("age").alias("age"), number("goals").alias("goals")) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("players"), F.avg("age").alias("mean_age"), F.sum("goals").alias("goals"))
    return clubs.groupBy(*keys).agg(F.count(F.lit(1)).alias("clubs")).join(per_league, keys, "left").select(
        *keys, "clubs", F.coalesce("players", F.lit(0)).cast("bigint").alias("players"), "mean_age",
        F.coalesce("goals", F.lit(0)).cast("bigint").alias("goals"))
