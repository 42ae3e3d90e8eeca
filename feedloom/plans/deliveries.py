"""Published clubs and players that remember which delivery each club came from.

A log keeps the last version of each club in each delivery.  The two published
tables are one version of the store, made visible by one commit marker, so they
change together or not at all.  Taking a delivery back looks up, for the clubs
that it supplied, what the log holds besides it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators.project import explode_objects, project
from feedloom.plans.clubs import CLUB_COLUMNS, PLAYER_COLUMNS, PLAYER_SPEC, Feed
from feedloom.plans.merge import VALUE_COLUMNS, keyed_clubs
from feedloom.plans.quality import worst_files_top20
from feedloom.session import work_dir
from feedloom.sinks import fs
from feedloom.sinks.tables import COMMIT_MARKER, committed_versions, new_version_name, written
from feedloom.sources import tables

CLUBS = (*CLUB_COLUMNS, "published_at", "file_id")
PLAYERS = (*PLAYER_COLUMNS, "published_at")


class ClubStore:
    """The merged tables under ``root``, with the log of deliveries that they come from."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, table: str) -> DataFrame:
        """``clubs`` (with the ``file_id`` that supplied them, null for those published before), ``players`` or ``retracted``."""
        return self.spark.read.parquet(f"{self.root}/versions/{committed_versions(self.spark, f'{self.root}/versions')[-1]}/{table}")

    def create(self, clubs: DataFrame, players: DataFrame, feed: Feed) -> None:
        """Merge a feed into the tables published so far; ``root`` must be new."""
        clubs.select(*CLUB_COLUMNS, "published_at").write.parquet(f"{self.root}/base/clubs")
        players.select(*PLAYERS).write.parquet(f"{self.root}/base/players")
        row = F.struct("byte_offset", *VALUE_COLUMNS, "players")
        log = keyed_clubs(feed, "players").groupBy("club_id", "file_id", "arrived_at").agg(F.max_by(row, "byte_offset").alias("r"))
        log.select("club_id", "file_id", F.col("arrived_at").alias("published_at"), "r.*").write.parquet(f"{self.root}/log")
        parts = [self._base("clubs"), self._base("players"), self._log()]
        everyone = reduce(DataFrame.unionByName, [p.select("club_id") for p in parts]).distinct()
        none = self.spark.createDataFrame([], "file_id long")
        self._commit(*self._without(none, everyone), none)

    def _base(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/base/{table}")

    def _log(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/log")

    def _without(self, retracted: DataFrame, club_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows of some clubs and of their players, as all deliveries but the retracted ones leave them."""
        rows = self._log().join(retracted, "file_id", "left_anti").join(club_ids, "club_id", "left_semi")
        columns = (*VALUE_COLUMNS, "published_at", "file_id", "players")
        latest = written(rows.groupBy("club_id").agg(F.max_by(F.struct(*columns), F.struct("published_at", "file_id")).alias("r")).select("club_id", "r.*"), "latest")
        older = [self._base(table).join(club_ids, "club_id", "left_semi").join(latest.select("club_id"), "club_id", "left_anti")
                 for table in ("clubs", "players")]
        children = explode_objects(latest, F.col("players"), keep=("club_id", "published_at"))
        players = project(children, PLAYER_SPEC, record="child", keep=("club_id", "published_at")).select(*PLAYERS)
        return (latest.select(*CLUBS).unionByName(older[0].withColumn("file_id", F.lit(None).cast("long")).select(*CLUBS)),
                players.unionByName(older[1].select(*PLAYERS)))

    def _commit(self, clubs: DataFrame, players: DataFrame, retracted: DataFrame) -> None:
        versions = f"{self.root}/versions"
        path = f"{versions}/{new_version_name(self.spark, versions)}"
        try:
            clubs.write.parquet(f"{path}/clubs")
            players.write.parquet(f"{path}/players")
            retracted.write.parquet(f"{path}/retracted")
            fs.touch(self.spark, f"{path}/{COMMIT_MARKER}")
        except BaseException:
            fs.delete_own(self.spark, path)
            raise

    def retract(self, file_id: int) -> DataFrame:
        """Take a delivery back and return the ``club_id`` of each club that it had supplied.

        The same path delivered again is another delivery and stays.  A second
        retraction finds no club of that delivery and changes nothing.
        """
        clubs, players, retracted = (self.read(t) for t in ("clubs", "players", "retracted"))
        supplied = written(clubs.where(F.col("file_id") == file_id).select("club_id"), "supplied")
        if retracted.where(F.col("file_id") == file_id).isEmpty():
            retracted = retracted.unionByName(self.spark.range(1).select(F.lit(file_id).cast("long").alias("file_id")))
            new_clubs, new_players = self._without(retracted, supplied)
            self._commit(clubs.join(supplied, "club_id", "left_anti").select(*CLUBS).unionByName(new_clubs),
                         players.join(supplied, "club_id", "left_anti").select(*PLAYERS).unionByName(new_players), retracted)
        return supplied


def retract_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take back the delivery with the most rejected lines, and show what became of the clubs it had supplied."""
    store = ClubStore(spark, work_dir(spark, "club_store"))
    store.create(tables.club_current(spark, tables_dir), tables.player_current(spark, tables_dir), Feed.from_tables(spark, tables_dir))
    before = store.read("players")
    worst = worst_files_top20(spark, tables_dir).where("rank = 1").select("file_id").first()
    supplied = store.retract(worst.file_id) if worst else before.select("club_id").limit(0)

    def count(players: DataFrame, name: str) -> DataFrame:
        return players.join(supplied, "club_id", "left_semi").groupBy("club_id").agg(F.count("*").alias(name))

    def known(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    found = supplied.join(store.read("clubs").withColumn("there", F.lit(True)), "club_id", "left") \
        .join(count(before, "players_before"), "club_id", "left").join(count(store.read("players"), "players_after"), "club_id", "left")
    return found.select("club_id", F.when(F.col("there"), "restored").otherwise("removed").alias("action"), *VALUE_COLUMNS, "published_at",
                        known("players_before"), known("players_after"))
