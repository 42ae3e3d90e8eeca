"""Synthetic club feeds for load tests, generated in parallel by Spark.

Every value is a seeded hash of the record index, so a feed of any size is
reproducible and each partition generates its own records independently.
The output has the feed table layout, ready for the batch and stream jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# League mix of generated clubs, as percentages: SERIE A 45, SERIE B 45,
# SERIE C 5, SEM CAMPEONATO 5.
LEAGUE_CUTS = ((45, "SERIE A"), (90, "SERIE B"), (95, "SERIE C"), (100, "SEM CAMPEONATO"))


def _draw(seed: int, modulus: int, *keys: Column | int) -> Column:
    parts = [k if isinstance(k, Column) else F.lit(k) for k in keys]
    return F.pmod(F.xxhash64(*parts, F.lit(seed)), F.lit(modulus))


def generate_clubs(spark: SparkSession, n: int, seed: int = 42, lines_per_file: int = 1800,
                   partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(feed_lines, feed_files) for ``n`` clean club records with 0-5 players each.

    Clubs are ``CLUB-<i>`` with 0-50 titles; players ``CLUB-<i>-P<j>`` aged
    16-40 with 0-100 goals and shirts 1-99.  Files hold ``lines_per_file``
    lines; byte offsets are running sums of line lengths within each file,
    computed per file (a bounded window).
    """
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    i = F.col("id")
    bucket = _draw(seed, 100, i, 1)
    league = F.when(bucket < LEAGUE_CUTS[0][0], F.lit(LEAGUE_CUTS[0][1]))
    for cut, name in LEAGUE_CUTS[1:]:
        league = league.when(bucket < cut, F.lit(name))
    n_players = _draw(seed, 6, i, 2)
    players = F.transform(
        F.filter(F.sequence(F.lit(0), n_players), lambda j: j > 0),
        lambda j: F.struct(
            F.format_string("CLUB-%d-P%d", i, j).alias("player_id"),
            F.format_string("Jogador %d-%d", i, j).alias("name"),
            (F.lit(16) + _draw(seed, 25, i, j, 3)).alias("age"),
            _draw(seed, 101, i, j, 4).alias("goals"),
            F.lit("2020-01-15").alias("debut_date"),
            F.lit("Atacante").alias("position"),
            (F.lit(1) + _draw(seed, 99, i, j, 5)).alias("shirt_number"),
            F.lit("Brasil").alias("nationality"),
            (F.lit(100000) * _draw(seed, 100, i, j, 6)).alias("market_value"),
        ),
    )
    record = F.struct(
        F.format_string("CLUB-%d", i).alias("club_id"),
        F.format_string("Clube %d", i).alias("name"),
        league.alias("championship"),
        F.lit("1950-01-01").alias("founding_date"),
        F.lit("Cidade").alias("city"),
        F.lit("SP").alias("state"),
        F.lit("Brasil").alias("country"),
        F.lit("Estadio").alias("stadium"),
        F.lit("Presidente").alias("president"),
        F.lit("Apelido").alias("nickname"),
        F.array(F.lit("azul"), F.lit("branco")).alias("colors"),
        _draw(seed, 51, i, 7).alias("titles"),
        players.alias("players"),
    )
    lines = ids.select(
        (i + 1).alias("line_id"),
        (F.floor(i / lines_per_file) + 1).cast("bigint").alias("file_id"),
        i.alias("_pos"),
        F.encode(F.to_json(record), "UTF-8").alias("raw"),
    )
    before = Window.partitionBy("file_id").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn(
        "byte_offset", F.coalesce(F.sum(F.octet_length("raw") + 1).over(before), F.lit(0)).cast("bigint")
    ).select("line_id", "file_id", "byte_offset", "raw")
    n_files = (n + lines_per_file - 1) // lines_per_file
    files = spark.range(1, n_files + 1).select(
        F.col("id").alias("file_id"),
        F.format_string("inbound/generated/2026-01-01/clubes-%05d.jsonl", F.col("id")).alias("path"),
        F.lit("generated").alias("partner"),
        F.lit("2026-01-01").cast("date").alias("feed_date"),
        (F.lit("2026-01-01 06:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("arrived_at"),
    )
    return lines, files
