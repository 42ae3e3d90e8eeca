"""Taking whole club objects back out of the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.operators import classify as C
from feedloom.operators.project import count_children, explode_children, project
from feedloom.operators.recover import recover_objects
from feedloom.operators.rules import first_failure
from feedloom.plans.clubs import CLUB_COLUMNS, CLUB_SPEC, PLAYER_SPEC, Feed
from feedloom.session import work_dir
from feedloom.sinks import fs
from feedloom.sinks.tables import COMMIT_MARKER, committed_versions, new_version_name, written


class Recovery:
    """What was recovered from a feed's dead letters, kept under ``root``.

    Each run takes the quarantined lines that no earlier run recovered, so
    running again adds nothing twice, and publishes its tables together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, table: str) -> DataFrame | None:
        """``objects`` or ``players`` of all complete runs; None before the first."""
        runs = committed_versions(self.spark, self.root)
        return self.spark.read.parquet(*[f"{self.root}/{run}/{table}" for run in runs]) if runs else None

    def quarantine(self) -> DataFrame:
        """The lines that the newest run could not recover."""
        return self.spark.read.parquet(f"{self.root}/{committed_versions(self.spark, self.root)[-1]}/quarantine")

    def run(self, feed: Feed) -> None:
        letters = feed.classified.where(F.col("status").isin(C.MALFORMED, C.NOT_OBJECT)).select("line_id", "file_id", "byte_offset", "text")
        done = self.read("objects")
        if done is not None:
            letters = letters.join(done.select("line_id").distinct(), "line_id", "left_anti")
        letters = written(letters, "letters")
        objects = recover_objects(letters).withColumn("reason", first_failure("record", feed.rules))
        objects = written(objects.drop("text"), "recovered_objects")
        keep = ("line_id", "object_position", "reason")
        valid = F.col("reason") == ""
        clubs = project(objects.withColumn("players", count_children(F.col("record"))), CLUB_SPEC, keep=(*keep, "players"))
        rows = clubs.select(*keep, *[F.when(valid, F.col(c)).alias(c) for c in CLUB_COLUMNS],
                            F.when(valid, F.col("players")).otherwise(0).cast("bigint").alias("players"))
        parents = project(objects.where(valid), CLUB_SPEC[:1], keep=("line_id", "object_position", "record"))
        players = project(explode_children(parents, keep=("line_id", "object_position", "club_id")), PLAYER_SPEC, record="child",
                          keep=("line_id", "object_position", "child_position", "club_id"))
        out = f"{self.root}/{new_version_name(self.spark, self.root)}"
        try:
            rows.write.parquet(f"{out}/objects")
            players.write.parquet(f"{out}/players")
            letters.join(objects.select("line_id").distinct(), "line_id", "left_anti").write.parquet(f"{out}/quarantine")
            fs.touch(self.spark, f"{out}/{COMMIT_MARKER}")
        except BaseException:
            fs.delete_own(self.spark, out)
            raise


def recover_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole club object held in a quarantined line, with its verdict and its club columns."""
    recovery = Recovery(spark, work_dir(spark, "recovered"))
    recovery.run(Feed.from_tables(spark, tables_dir))
    return recovery.read("objects")
