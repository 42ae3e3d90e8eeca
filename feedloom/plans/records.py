"""Record-level plans over JSON object lines: validation, mapping and profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.json_values import Value, facets, from_facets, is_object, member, to_text, value_kind
from feedloom.functions.values import (
    display_list as display_list_col,
    display_date as display_date_col,
    element_count,
    join_list,
    list_elements,
    normalize_date,
)
from feedloom.operators.project import Field, count_children, first_present, project
from feedloom.operators.project import explode_children as explode
from feedloom.operators.rules import first_failure, membership_rule, non_blank_rule, normalized_text
from feedloom.plans.clubs import CLUB_COLUMNS, CLUB_SPEC_FOUNDING_KEY, PLAYER_SPEC, Feed
from feedloom.sources import tables


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the ordered rules for every JSON object line."""
    feed = Feed.from_tables(spark, tables_dir)
    return feed.objects.select(
        "line_id",
        (F.col("reason") == "").alias("is_valid"),
        "reason",
        normalized_text(Value.member("record", "championship")).alias("championship_norm"),
    )


def membership_filter(spark: SparkSession, tables_dir: str, key: str = "championship",
                      allowed: tuple[str, ...] = ("SERIE C", "SERIE D")) -> DataFrame:
    """Object lines whose normalised ``key`` lies in ``allowed`` (here the lower tiers)."""
    feed = Feed.from_tables(spark, tables_dir)
    v = Value.member("record", key)
    df = feed.objects.select("line_id", to_text(v).alias(key), normalized_text(v).alias(f"{key}_norm"))
    return df.filter(F.col(f"{key}_norm").isin(*allowed))


def championship_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every championship spelling seen, with its normalised form, verdict and line count."""
    feed = Feed.from_tables(spark, tables_dir)
    v = Value.member("record", "championship")
    df = feed.objects.select(
        F.coalesce(value_kind(v), F.lit("missing")).alias("raw_type"),
        to_text(v).alias("raw_text"),
        normalized_text(v).alias("championship_norm"),
        "reason",
    )
    return df.groupBy("raw_type", "raw_text").agg(
        F.first("championship_norm").alias("championship_norm"),
        F.first("reason").alias("reason"),
        F.count(F.lit(1)).alias("records"),
    )


def _members(df: DataFrame) -> DataFrame:
    """One row per (line, top-level member) with the member's facets, marker excluded."""
    members = F.try_variant_get(F.col("record"), "$", "map<string,variant>")
    exploded = df.select("line_id", "file_id", "marker", F.explode(members).alias("key", "value"))
    return exploded.filter(F.col("key") != F.col("marker")).select(
        "line_id", "file_id", F.col("key").alias("member"), facets(F.col("value")).alias("_f")
    )


def to_text_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text rendering of every top-level member of every object line."""
    feed = Feed.from_tables(spark, tables_dir)
    m = _members(feed.objects.select("line_id", "file_id", "marker", "record"))
    x = from_facets("_f")
    return m.select("line_id", "member", value_kind(x).alias("json_type"), to_text(x).alias("text"))


def field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which top-level keys each partner sends, with which JSON types, and how often.

    Every parsed object holds the parser's marker member exactly once, so the
    marker's count is the partner's number of objects.
    """
    feed = Feed.from_tables(spark, tables_dir)
    members = feed.objects.select("file_id", "marker", F.explode(F.try_variant_get("record", "$", "map<string,variant>")).alias("member", "value"))
    typed = members.select("file_id", (F.col("member") == F.col("marker")).alias("is_marker"), "member", facets(F.col("value")).alias("_f")) \
        .select("file_id", "is_marker", "member", value_kind(from_facets("_f")).alias("json_type"))
    keys = ("is_marker", "member", "json_type")
    counts = typed.groupBy("file_id", *keys).agg(F.count(F.lit(1)).alias("n"))
    per_partner = counts.join(feed.files.select("file_id", "partner"), "file_id", "left").groupBy("partner", *keys) \
        .agg(F.sum("n").alias("records"))
    objects = F.max(F.when(F.col("is_marker"), F.col("records"))).over(Window.partitionBy("partner"))
    return per_partner.withColumn("_objects", objects).filter(~F.col("is_marker")).select(
        "partner", "member", "json_type", F.col("records").cast("bigint").alias("records"),
        (F.col("records") / F.col("_objects")).cast("double").alias("share"),
    )


def clubs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 11-column text row per valid club line."""
    return Feed.from_tables(spark, tables_dir).clubs()


def clubs_table_founding_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clubs table reading the founding date from whichever key the sender used."""
    return Feed.from_tables(spark, tables_dir).clubs(CLUB_SPEC_FOUNDING_KEY)


def explode_children(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per object element of each valid club's players array."""
    feed = Feed.from_tables(spark, tables_dir)
    return feed.children.select(
        "line_id", "child_position", F.col("club_id").alias("parent_club_id"),
        F.size(F.try_variant_get(F.col("child"), "$", "map<string,variant>")).cast("int").alias("element_keys"),
    )


def players_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 8-column text row per nested player of a valid club."""
    return Feed.from_tables(spark, tables_dir).players()


def players_in_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players of every Série A or B club, with the club's name and normalised league."""
    feed = Feed.from_tables(spark, tables_dir)
    parent = feed.kept.select(
        "line_id", "file_id", "byte_offset", "record",
        to_text(Value.member("record", "club_id")).alias("club_id"),
        to_text(Value.member("record", "name")).alias("club_name"),
        normalized_text(Value.member("record", "championship")).alias("championship_norm"),
    )
    children = explode(parent, "players",
                       keep=("line_id", "club_id", "club_name", "championship_norm"))
    spec = [f for f in PLAYER_SPEC if f.name in ("player_id", "name", "debut_date")]
    return project(children, spec, record="child",
                   keep=("line_id", "child_position", "club_id", "club_name", "championship_norm"))


def orphan_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose parent club has an empty id, with the player's own club_id member."""
    feed = Feed.from_tables(spark, tables_dir)
    children = feed.children.filter(F.col("club_id") == "")
    spec = [Field("player_id"), Field("name"), Field("own_club_id", key="club_id")]
    return project(children, spec, record="child", keep=("line_id", "child_position"))


def fan_out_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many players the kept clubs carry: clubs and player rows per player count."""
    feed = Feed.from_tables(spark, tables_dir)
    per_line = feed.kept.select(count_children(F.col("record")).alias("players"))
    return per_line.groupBy("players").agg(F.count(F.lit(1)).alias("clubs")).select(
        "players", "clubs", (F.col("players") * F.col("clubs")).alias("player_rows")
    )


def duplicate_club_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Club ids on two or more kept lines, with files, distinct versions and players."""
    feed = Feed.from_tables(spark, tables_dir)
    clubs = project(feed.kept.withColumn("_players", count_children(F.col("record"))),
                    feed.club_spec, keep=("line_id", "file_id", "_players"))
    clubs = clubs.filter(F.col("club_id") != "")
    return clubs.groupBy("club_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("file_id").alias("files"),
        F.count_distinct(F.struct(*CLUB_COLUMNS)).alias("versions"),
        F.sum("_players").cast("bigint").alias("players"),
    ).filter(F.col("rows") >= 2)


def player_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player ids found under two or more club ids in the published players."""
    players = Feed.from_tables(spark, tables_dir).players().filter(F.col("player_id") != "")
    per_pair = players.groupBy("player_id", "club_id").agg(F.count(F.lit(1)).alias("n"))
    return per_pair.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("clubs"),
        F.sum("n").alias("rows"),
        F.array_sort(F.collect_list("club_id")).alias("club_ids"),
    ).filter(F.col("clubs") >= 2)


def _date_members(feed: Feed, club_keys: Sequence[str]) -> DataFrame:
    """One row per date member of every kept club and of its players, present or not.

    Clubs and players come out of the same pass over the parsed lines.
    """
    def dated(position: Column, field: str, record: Column) -> Column:
        return F.struct(position.cast("int").alias("child_position"), F.lit(field).alias("field"), member(record, field).alias("value"))

    children = F.transform(list_elements(member(F.col("record"), "players")),
                           lambda child, i: F.when(is_object(child), dated(i, "debut_date", child)))
    clubs = F.array(*[dated(F.lit(None), key, F.col("record")) for key in club_keys])
    found = F.concat(clubs, F.coalesce(F.filter(children, lambda x: x.isNotNull()), F.filter(clubs, lambda x: F.lit(False))))
    rows = feed.kept.select("line_id", F.explode(found).alias("_d"))
    return rows.select("line_id", "_d.child_position", "_d.field", facets(F.col("_d.value")).alias("_f"))


def normalize_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO dates of club foundation dates and player debut dates, keeping bad ones as ''."""
    x = from_facets("_f")
    return _date_members(Feed.from_tables(spark, tables_dir), ["foundation_date"]).select(
        "line_id", "child_position", "field",
        F.coalesce(value_kind(x), F.lit("missing")).alias("raw_type"), normalize_date(x).alias("iso"),
    )


def date_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many club and player dates parse, per date member, mapped or not."""
    club_keys = ["foundation_date", "founding_date", "fundacao"]
    x = from_facets("_f")
    kind = value_kind(x)
    counts = _date_members(Feed.from_tables(spark, tables_dir), club_keys).groupBy("field").agg(
        F.count_if(kind.isNotNull() & (kind != "null")).alias("present"),
        F.count_if(kind == "string").alias("strings"),
        F.count_if(normalize_date(x) != "").alias("parsed"),
    )
    # Members that never occur are reported too.
    names = spark.range(1).select(F.explode(F.array(*map(F.lit, [*club_keys, "debut_date"]))).alias("field"))
    found = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("present", "strings", "parsed")}
    return names.join(counts, "field", "left").select(
        F.col("field").alias("member"), *[column.alias(c) for c, column in found.items()],
        (found["strings"] - found["parsed"]).alias("refused"),
        F.col("field").isin("foundation_date", "debut_date").alias("used_by_mapping"),
    )


def join_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pipe-joined text of the colours list of every kept club line."""
    feed = Feed.from_tables(spark, tables_dir)
    staged = feed.kept.select("line_id", facets(member(F.col("record"), "colors")).alias("_f"))
    x = from_facets("_f")
    return staged.select("line_id", join_list(x).alias("colors_text"), element_count(x).alias("element_count"))


def display_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-separated display text of the colours of every kept club line."""
    feed = Feed.from_tables(spark, tables_dir)
    staged = feed.kept.select("line_id", facets(member(F.col("record"), "colors")).alias("_f"))
    return staged.select("line_id", display_list_col(from_facets("_f")).alias("display"))


def display_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day/month/year display text of the published foundation and debut dates."""
    clubs = tables.club_current(spark, tables_dir).select(
        F.lit("club").alias("source"), "club_id", F.lit(None).cast("string").alias("player_id"),
        display_date_col(F.col("foundation_date")).alias("display"),
    )
    players = tables.player_current(spark, tables_dir).select(
        F.lit("player").alias("source"), "club_id", "player_id",
        display_date_col(F.col("debut_date")).alias("display"),
    )
    return clubs.unionByName(players)


def custom_spec_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest run with a user's own rules and mapping instead of the club preset.

    Rules: the championship membership rule, then a non-blank club id.  Mapping:
    club_id as text, ``founded`` from founding_date (or fundacao), colours
    joined, and the normalised league.  Rejected objects keep their reason and
    empty mapped columns.
    """
    rules = (membership_rule(), non_blank_rule("club_id", "CLUB_ID_MISSING"))
    feed = Feed.from_tables(spark, tables_dir)
    spec = (
        Field("club_id"),
        Field("founded", convert=normalize_date, source=first_present("founding_date", "fundacao")),
        Field("colors", convert=join_list),
        Field("league", key="championship", convert=lambda x: F.coalesce(normalized_text(x), F.lit(""))),
    )
    objects = feed.objects.withColumn("_reason", first_failure("record", rules))
    mapped = project(objects, spec, keep=("line_id", "_reason"))
    ok = F.col("_reason") == ""
    return mapped.select(
        "line_id",
        F.when(~ok, F.col("_reason")).alias("reason"),
        *[F.when(ok, F.col(f.name)).otherwise(F.lit("")).alias(f.name) for f in spec],
    )



# Reference SQL (DuckDB dialect) for the display of published dates: the
# whitespace set is Python's str.strip() set, written as code points.
_WS_CODES = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196,
             8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)
_WS_DUCKDB = " || ".join(f"chr({c})" for c in _WS_CODES)

DISPLAY_DATE_SQL = f"""
WITH dates AS (
  SELECT 'club' AS source, club_id, CAST(NULL AS VARCHAR) AS player_id, trim(foundation_date, {_WS_DUCKDB}) AS t
  FROM club_current
  UNION ALL
  SELECT 'player', club_id, player_id, trim(debut_date, {_WS_DUCKDB}) FROM player_current)
SELECT source, club_id, player_id,
       CASE WHEN len(string_split(t, '-')) = 3
            THEN string_split(t, '-')[3] || '/' || string_split(t, '-')[2] || '/' || string_split(t, '-')[1]
            ELSE t END AS display
FROM dates
"""
