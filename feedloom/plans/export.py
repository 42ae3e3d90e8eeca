"""The merged tables as JSON Lines, in the form that the ingest reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.plans.clubs import CLUB_COLUMNS, PLAYER_COLUMNS, Feed
from feedloom.plans.merge import merge_clubs, merge_players, versions_with_players
from feedloom.session import work_dir
from feedloom.sinks.tables import written
from feedloom.sources import tables

SHORT_ESCAPES = {"\b": r"\b", "\t": r"\t", "\n": r"\n", "\f": r"\f", "\r": r"\r"}
PLAYER_MEMBERS = PLAYER_COLUMNS[1:]
NUMBERS = ("age", "goals", "shirt_number")


def json_string(text: Column) -> Column:
    """``text`` as a JSON string that escapes only what it must; null as ''."""
    escaped = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit(r"\\")), F.lit('"'), F.lit(r'\"'))
    controls = escaped
    for char in map(chr, range(0x20)):
        controls = F.replace(controls, F.lit(char), F.lit(SHORT_ESCAPES.get(char, f"\\u{ord(char):04x}")))
    return F.concat(F.lit('"'), F.when(text.rlike(r"[\x00-\x1f]"), controls).otherwise(escaped), F.lit('"'))


def json_object(names: tuple[str, ...], values: Column) -> Column:
    """A JSON object of ``names`` and the JSON texts in the array ``values``."""
    keys = F.array(*[F.lit(f'"{n}":') for n in names])
    return F.concat(F.lit("{"), F.array_join(F.zip_with(keys, values, lambda k, v: F.concat(k, v)), ","), F.lit("}"))


def club_lines(clubs: DataFrame, players: DataFrame) -> DataFrame:
    """``club_id`` and ``line``: each club as a JSON object with its players in it.

    Players are sorted by their members, so equal tables give equal lines.  Whole
    numbers of up to 18 digits are written as numbers where the ingest reads them so.
    """
    cells = F.transform(F.array(*PLAYER_MEMBERS), json_string)
    number = {c: F.col(c).rlike(r"^(0|[1-9][0-9]{0,17})\z") for c in NUMBERS}
    values = F.array(*[F.when(number[c], F.col(c)).otherwise(F.col("cells")[i]) if c in NUMBERS else F.col("cells")[i]
                       for i, c in enumerate(PLAYER_MEMBERS)])
    one = F.struct(*PLAYER_MEMBERS, json_object(PLAYER_MEMBERS, values).alias("json"))
    squads = players.withColumn("cells", cells).groupBy("club_id").agg(F.array_sort(F.collect_list(one)).alias("squad"))

    colors = F.when(F.col("colors") != "", F.transform(F.split("colors", "[|]", -1), json_string)).otherwise(F.array().cast("array<string>"))
    texts = F.transform(F.array(*CLUB_COLUMNS[:-1]), json_string)

    def listed(items: Column) -> Column:
        return F.concat(F.lit("["), F.array_join(items, ","), F.lit("]"))

    squad = F.coalesce(F.col("squad.json"), F.array().cast("array<string>"))
    line = json_object((*CLUB_COLUMNS, "players"), F.concat(texts, F.array(listed(colors), listed(squad))))
    return clubs.join(squads, "club_id", "left").select("club_id", line.alias("line"))


def export_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the feed into the published tables and write them as JSON Lines, one club a line; returns the lines."""
    latest, incoming = versions_with_players(Feed.from_tables(spark, tables_dir))
    clubs = merge_clubs(tables.club_current(spark, tables_dir), latest)
    players = merge_players(tables.player_current(spark, tables_dir), latest, incoming)
    lines = written(club_lines(clubs, players), "club_lines")
    lines.select("line").write.option("lineSep", "\n").text(work_dir(spark, "exported_clubs"))
    return lines
