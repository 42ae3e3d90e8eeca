"""The football-club preset: field mappings and the core relational tables.

:class:`Feed` wires the generic operators together for one feed (a lines
DataFrame plus its file listing) and builds each derived DataFrame once, so a
plan that needs several of them shares one scan and one parse lineage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.json_values import Value, to_text
from feedloom.functions.masking import mask_pii
from feedloom.functions.values import join_list, normalize_date
from feedloom.operators import classify as C
from feedloom.operators.numbering import number_lines, with_line_numbers
from feedloom.operators.project import Field, count_children, explode_children, first_present, project, project_children
from feedloom.operators.rules import DEFAULT_RULES, Rule
from feedloom.operators.schema import FeedSchema, Output
from feedloom.sources import tables

CLUB_COLUMNS = ("club_id", "name", "championship", "foundation_date", "city", "state", "country",
                "stadium", "president", "nickname", "colors")
PLAYER_COLUMNS = ("club_id", "player_id", "name", "age", "goals", "debut_date", "position",
                  "shirt_number")

# CSV headers of the published files, in column order.
CLUB_HEADER = ("Id do Clube", "Nome", "Campeonato", "Data de Fundação", "Cidade", "Estado", "País",
               "Estádio", "Presidente", "Apelido", "Cores")
PLAYER_HEADER = ("Id do Clube", "Id do Jogador", "Nome", "Idade", "Gols", "Data de Estreia",
                 "Posição", "Número da Camisa")

CLUB_SPEC: tuple[Field, ...] = (
    Field("club_id"),
    Field("name"),
    Field("championship"),
    Field("foundation_date", convert=normalize_date),
    Field("city"),
    Field("state"),
    Field("country"),
    Field("stadium"),
    Field("president"),
    Field("nickname"),
    Field("colors", convert=join_list),
)

# The same mapping reading the founding date from whichever key the sender used.
CLUB_SPEC_FOUNDING_KEY: tuple[Field, ...] = tuple(
    Field("foundation_date", convert=normalize_date,
          source=first_present("foundation_date", "founding_date", "fundacao"))
    if f.name == "foundation_date" else f
    for f in CLUB_SPEC
)

# Player columns read from each child object; club_id comes from the parent.
PLAYER_SPEC: tuple[Field, ...] = (
    Field("player_id"),
    Field("name"),
    Field("age"),
    Field("goals"),
    Field("debut_date", convert=normalize_date),
    Field("position"),
    Field("shirt_number"),
)

CLUB_SCHEMA = FeedSchema(
    parents=Output("clubs", CLUB_SPEC, CLUB_HEADER),
    children=Output("players", PLAYER_SPEC, PLAYER_HEADER),
    array="players",
    inherited=(Field("club_id"),),
    rules=DEFAULT_RULES,
)


class Feed:
    """One feed: its lines, optional file listing and schema.

    ``rules`` and ``club_spec`` replace the schema's own rules and parent fields.
    ``lines_before`` (file_id, before) says how many lines of a file precede the
    given ones; their numbers go on from there.  Lines that come with their
    ``line_no`` keep it through every projection, so none is joined to the numbers.
    """

    def __init__(self, lines: DataFrame, files: DataFrame | None = None,
                 rules: Sequence[Rule] | None = None,
                 club_spec: Sequence[Field] | None = None,
                 line_index: DataFrame | None = None,
                 schema: FeedSchema = CLUB_SCHEMA,
                 lines_before: DataFrame | None = None):
        self.lines = lines
        self.files = files
        # (line_id, file_id, byte_offset) source for numbering; a narrow scan
        # of the same table avoids shuffling line bytes to number them.
        self.line_index = line_index if line_index is not None else lines
        self.schema = schema
        self.lines_before = lines_before
        self.place = ("line_id", "file_id", "byte_offset", *[c for c in lines.columns if c == "line_no"])
        self.rules = tuple(schema.rules if rules is None else rules)
        self.club_spec = tuple(schema.parents.fields if club_spec is None else club_spec)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **kw) -> "Feed":
        scan = tables.feed_lines(spark, tables_dir)
        index = scan.select("line_id", "file_id", "byte_offset")
        return cls(scan, tables.feed_files(spark, tables_dir), line_index=index, **kw)

    @property
    def spark(self) -> SparkSession:
        return self.lines.sparkSession

    @cached_property
    def classified(self) -> DataFrame:
        """Every line with bytes, text, status, json_type, record and reason."""
        return C.classify(self.lines, self.rules)

    @cached_property
    def numbers(self) -> DataFrame:
        """(line_id, file_id, line_no, lines_in_file) over all lines."""
        numbers = number_lines(self.line_index)
        if self.lines_before is None:
            return numbers
        return numbers.join(self.lines_before, "file_id").withColumn("line_no", F.col("line_no") + F.col("before")).drop("before")

    def numbered(self, df: DataFrame) -> DataFrame:
        if "line_no" in df.columns:
            return df.filter(F.col("line_no").isNotNull())
        return with_line_numbers(df, self.numbers)

    @cached_property
    def kept(self) -> DataFrame:
        return self.classified.filter(F.col("status") == C.KEPT)

    @cached_property
    def objects(self) -> DataFrame:
        return self.classified.filter(F.col("status").isin(*C.OBJECT_STATUSES))

    def clubs_unnumbered(self, spec: Sequence[Field] | None = None) -> DataFrame:
        return project(self.kept, spec or self.club_spec, keep=self.place)

    def clubs(self, spec: Sequence[Field] | None = None) -> DataFrame:
        """clubs_table: one row of text columns per kept line, with its line number."""
        df = self.numbered(self.clubs_unnumbered(spec))
        return df.select("line_id", "file_id", "line_no", *CLUB_COLUMNS)

    @cached_property
    def parents(self) -> DataFrame:
        """Each kept club's place, object and club_id."""
        return self.kept.select(
            *self.place, "record",
            to_text(Value.member("record", "club_id")).alias("club_id"),
        )

    @cached_property
    def children(self) -> DataFrame:
        """Object elements of each kept club's players array, with the parent's club_id."""
        return explode_children(self.parents, "players", keep=(*self.place, "club_id"))

    def players_unnumbered(self) -> DataFrame:
        rows = project_children(self.parents, PLAYER_SPEC, keep=(*self.place, "club_id"))
        return rows.select(*self.place, "child_position", *PLAYER_COLUMNS)

    def players(self) -> DataFrame:
        """players_table: one row per object child of a kept club."""
        return self.players_unnumbered().select("line_id", "child_position", *PLAYER_COLUMNS)

    def dead_letters(self) -> DataFrame:
        """Malformed and non-object lines, masked and prefixed with line and reason."""
        rejected = self.classified.filter(F.col("status").isin(C.MALFORMED, C.NOT_OBJECT)).select(
            *self.place, "text",
            C.dead_letter_reason(F.col("status"), F.col("json_type")).alias("reason"),
        )
        df = self.numbered(rejected)
        record = F.concat(
            F.lit("[LINHA:"), F.col("line_no").cast("string"), F.lit("]["), F.col("reason"),
            F.lit("] "), mask_pii(F.col("text")),
        )
        return df.select("line_id", "file_id", "line_no", "reason", record.alias("record"))

    def with_player_counts(self, df: DataFrame | None = None) -> DataFrame:
        """Classified lines plus ``players``: object children written for kept lines."""
        df = self.classified if df is None else df
        n = F.when(F.col("status") == C.KEPT, count_children(F.col("record"), self.schema.array)).otherwise(F.lit(0))
        return df.withColumn("players", n.cast("bigint"))
