"""Run counters, quarantine and feed-health reports.

Every counter is a ``count_if`` over the one ``status`` column, so any grouping
(whole run, file, partner and day) is a single aggregation with map-side
partial aggregates; only per-group counters cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions.json_values import member
from feedloom.functions.masking import count_cpfs, count_emails, mask_cpf, mask_email
from feedloom.operators import classify as C
from feedloom.operators.project import explode_objects, project
from feedloom.plans.clubs import CLUB_COLUMNS, PLAYER_COLUMNS, PLAYER_SPEC, Feed
from feedloom.sinks.tables import written

RUN_COUNTERS = ("linhas_lidas", "linhas_vazias", "linhas_json_invalido", "linhas_dlq",
                "clubes_filtrados", "clubes_escritos", "jogadores_escritos", "erros_processamento")


def counter_columns() -> list[Column]:
    """The eight run counters as aggregate expressions over classified lines with ``players``."""
    s = F.col("status")
    return [
        F.count(F.lit(1)).alias("linhas_lidas"),
        F.count_if(s == C.BLANK).alias("linhas_vazias"),
        F.count_if(s.isin(*C.REJECTED)).alias("linhas_json_invalido"),
        F.count_if(s.isin(C.MALFORMED, C.NOT_OBJECT)).alias("linhas_dlq"),
        F.count_if(s == C.FILTERED).alias("clubes_filtrados"),
        F.count_if(s == C.KEPT).alias("clubes_escritos"),
        F.coalesce(F.sum("players"), F.lit(0)).cast("bigint").alias("jogadores_escritos"),
        F.lit(0).cast("bigint").alias("erros_processamento"),
    ]


def stats(feed: Feed) -> DataFrame:
    """One row of run counters over every line of the feed."""
    lines = feed.with_player_counts(feed.classified.select("status", "record"))
    return lines.agg(*counter_columns())


def run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What happened to every feed line, as one row of eight counters."""
    return stats(Feed.from_tables(spark, tables_dir))


def per_file_counts(feed: Feed) -> DataFrame:
    """Counters per file_id that has lines (without the constant error counter)."""
    lines = feed.with_player_counts(feed.classified.select("file_id", "status", "record"))
    return lines.groupBy("file_id").agg(*counter_columns()[:-1])


def stats_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run counters of every delivered file, empty files included with zeros."""
    feed = Feed.from_tables(spark, tables_dir)
    counts = per_file_counts(feed)
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in RUN_COUNTERS[:-1]]
    return feed.files.join(counts, "file_id", "left").select("file_id", "path", "partner", *cols)


HEALTH_COLUMNS = ("lines", "kept", "filtered", "blank", "rejected", "players")


def health_columns() -> list[Column]:
    s = F.col("status")
    return [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(s == C.KEPT).alias("kept"),
        F.count_if(s == C.FILTERED).alias("filtered"),
        F.count_if(s == C.BLANK).alias("blank"),
        F.count_if(s.isin(*C.REJECTED)).alias("rejected"),
        F.coalesce(F.sum("players"), F.lit(0)).cast("bigint").alias("players"),
    ]


def file_health(feed: Feed) -> DataFrame:
    """Health counters per delivery (file listing left-joined, zeros for empty files)."""
    lines = feed.with_player_counts(feed.classified.select("file_id", "status", "record"))
    per_file = lines.groupBy("file_id").agg(*health_columns())
    cols = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in HEALTH_COLUMNS]
    return feed.files.join(per_file, "file_id", "left").select(
        "file_id", "path", "partner", "feed_date", "arrived_at", *cols
    )


def stats_per_partner_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed health per partner and feed date: deliveries, lines, outcomes, reject rate."""
    feed = Feed.from_tables(spark, tables_dir)
    per_file = file_health(feed)
    out = per_file.groupBy("partner", "feed_date").agg(
        F.count(F.lit(1)).alias("files"), *[F.sum(c).cast("bigint").alias(c) for c in HEALTH_COLUMNS]
    )
    rate = F.when(F.col("lines") > 0, F.col("rejected") / F.col("lines"))
    return out.select("partner", "feed_date", "files", *HEALTH_COLUMNS, rate.cast("double").alias("reject_rate"))


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that reached no output table, counted by reason."""
    feed = Feed.from_tables(spark, tables_dir)
    s = F.col("status")
    reason = (
        F.when(s == C.OVERSIZE, F.lit("OVERSIZE"))
        .when(s == C.BLANK, F.lit("BLANK"))
        .when(s.isin(C.MALFORMED, C.NOT_OBJECT), C.dead_letter_reason(s, F.col("json_type")))
        .when(s == C.FILTERED, F.col("reason"))
    )
    df = feed.classified.filter(s != C.KEPT).select("file_id", reason.alias("reason"))
    return df.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_id").alias("files")
    ).select(
        "reason", "lines", "files",
        (F.col("reason").startswith("JSON_MALFORMADO") | F.col("reason").startswith("TIPO_INVALIDO:"))
        .alias("in_dead_letters"),
    )


def worst_files_top20(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The deliveries with the most rejected lines, ranked, for follow-up with partners.

    A top-k report: ``limit`` is the feature.  Spark plans it as a partial
    top-k per partition followed by one merge of at most k rows per partition.
    """
    feed = Feed.from_tables(spark, tables_dir)
    s = F.col("status")
    per_file = feed.classified.select("file_id", "status").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(s.isin(*C.REJECTED)).alias("rejected")
    ).filter(F.col("rejected") > 0)
    order = [F.col("rejected").desc(), (F.col("rejected") / F.col("lines")).desc(), F.col("file_id").asc()]
    best = per_file.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(feed.files.select("file_id", "path", "partner"), "file_id", "left").select(
        "rank", "file_id", "path", "partner", "lines", "rejected"
    )


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined lines with line number, reason and personal data masked."""
    return Feed.from_tables(spark, tables_dir).dead_letters()


def _quarantined(feed: Feed) -> DataFrame:
    return feed.classified.filter(F.col("status").isin(C.MALFORMED, C.NOT_OBJECT)) \
        .select("line_id", "file_id", "text")


def mask_email_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail-like tokens of quarantined lines replaced by a marker, with their count."""
    df = _quarantined(Feed.from_tables(spark, tables_dir))
    return df.select("line_id", mask_email(F.col("text")).alias("masked"), count_emails(F.col("text")).alias("emails"))


def mask_cpf_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Punctuated taxpayer numbers of quarantined lines masked, after e-mail masking."""
    df = _quarantined(Feed.from_tables(spark, tables_dir)).select("line_id", mask_email(F.col("text")).alias("_m"))
    return df.select("line_id", mask_cpf(F.col("_m")).alias("masked"), count_cpfs(F.col("_m")).alias("cpfs"))


def dead_letter_pii_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked e-mail addresses and taxpayer numbers in the quarantine, per file."""
    feed = Feed.from_tables(spark, tables_dir)
    df = _quarantined(feed).select("file_id", "text", mask_email(F.col("text")).alias("_m"))
    df = df.select("file_id", count_emails(F.col("text")).alias("e"), count_cpfs(F.col("_m")).alias("c"))
    per_file = df.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("dead_letters"),
        F.sum("e").cast("bigint").alias("emails"),
        F.sum("c").cast("bigint").alias("cpfs"),
        F.count_if((F.col("e") + F.col("c")) > 0).alias("lines_with_pii"),
    )
    return per_file.join(feed.files.select("file_id", "path"), "file_id", "left").select(
        "file_id", "path", "dead_letters", "emails", "cpfs", "lines_with_pii"
    )


def sample_dead_letters(spark: SparkSession, tables_dir: str, per_reason: int = 50, seed: int = 7) -> DataFrame:
    """A repeatable uniform sample of up to ``per_reason`` dead letters per reason.

    Each row gets a seeded random key; keeping the smallest keys of a reason is
    a uniform sample without replacement.  The first pass keeps, per
    partition and reason, only its ``per_reason`` smallest keys (a bounded
    top-k), so no reason's rows are ever gathered in one task.
    """
    feed = Feed.from_tables(spark, tables_dir)
    letters = feed.dead_letters().withColumn("_k", F.xxhash64(F.col("line_id"), F.lit(seed)))
    local = letters.withColumn("_pid", F.spark_partition_id())
    w_local = Window.partitionBy("_pid", "reason").orderBy("_k", "line_id")
    pre = local.withColumn("_r", F.row_number().over(w_local)).filter(F.col("_r") <= per_reason)
    w = Window.partitionBy("reason").orderBy("_k", "line_id")
    return pre.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= per_reason).select(
        "line_id", "file_id", "line_no", "reason", "record"
    )


def published_pii_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the published clubs and players that hold e-mail addresses or taxpayer numbers.

    Each cell is shown masked, with the number of replacements.
    """
    feed = Feed.from_tables(spark, tables_dir)
    kept = feed.kept.select("line_id", "record", member(F.col("record"), "players").alias("players"))
    clubs = written(project(kept, feed.club_spec, keep=("line_id", "players")), "published_clubs")
    players = project(explode_objects(clubs, F.col("players"), keep=("line_id",)), PLAYER_SPEC, record="child",
                      keep=("line_id", "child_position"))

    def findings(rows: DataFrame, table: str, position: Column, columns: Sequence[str]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("cell")) for c in columns])
        found = rows.select("line_id", F.lit(table).alias("table_name"), position.cast("int").alias("child_position"), F.explode(cells).alias("_c"))
        cell = F.col("_c.cell")
        return found.select("line_id", "table_name", "child_position", "_c.column_name", count_emails(cell).alias("emails"),
                            count_cpfs(mask_email(cell)).alias("cpfs"), mask_cpf(mask_email(cell)).alias("masked")).filter("emails + cpfs > 0")

    return findings(clubs, "clubs", F.lit(None), CLUB_COLUMNS).unionByName(
        findings(players, "players", F.col("child_position"), PLAYER_COLUMNS[1:]))
