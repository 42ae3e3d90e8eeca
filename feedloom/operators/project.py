"""Declarative projection of parsed records and unnesting of child arrays."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_values import Value, ident, is_object, member, member_as, member_sql, sql_string, to_text
from feedloom.functions.values import list_elements

Converter = Callable[[Value], Column]


@dataclass(frozen=True)
class Field:
    """Output column ``name`` = ``convert(value of member key)``.

    ``convert`` receives a :class:`~feedloom.functions.json_values.Value`
    (SQL text of the variant and its schema and text facets) and returns a
    Column; ``value.column`` gives the variant itself as a Column.
    ``source`` overrides the member lookup: given the record column's SQL
    name it returns the SQL of the VARIANT to convert (for fallbacks).
    """

    name: str
    key: str | None = None
    convert: Converter = to_text
    source: Callable[[str], str] | None = None

    def value_sql(self, record: str) -> str:
        rec = ident(record)
        return self.source(rec) if self.source is not None else member_sql(rec, self.key or self.name)


def project(df: DataFrame, spec: Sequence[Field], record: str = "record",
            keep: Sequence[str] = ()) -> DataFrame:
    """Select ``keep`` columns plus one converted column per field of ``spec``.

    Runs as three narrow projections: member lookup, facets, conversion.  Each
    facet is computed once and referenced by name, so the generated code stays
    linear in the number of fields.
    """
    names = _names(spec)
    if any(f.source is None for f in spec):
        # One cast of the object to a struct of its wanted members replaces a
        # lookup per member.
        df = df.withColumn("_members", F.expr(f"try_variant_get({ident(record)}, '$', {sql_string(_members_type(spec))})"))

    def lookup(f: Field) -> Column:
        if f.source is None:
            return F.col("_members")[f.key or f.name]
        return F.expr(f.value_sql(record))

    return _converted(df.select(*keep, *[lookup(f).alias(n) for f, n in zip(spec, names)]), spec, keep)


def _names(spec: Sequence[Field]) -> list[str]:
    return [f"_f{i}" for i in range(len(spec))]


def _members_type(spec: Sequence[Field]) -> str:
    """The struct of the members that ``spec`` looks up by key."""
    keys = sorted({f.key or f.name for f in spec if f.source is None})
    return f"struct<{', '.join(f'{ident(k)}: variant' for k in keys)}>"


def _converted(members: DataFrame, spec: Sequence[Field], keep: Sequence[str]) -> DataFrame:
    """``keep`` and the converted fields, given their members under :func:`_names`."""
    names = _names(spec)
    with_facets = members.select(
        *keep,
        *[c for n in names for c in (
            F.col(n),
            F.schema_of_variant(F.col(n)).alias(n + "_s"),
            F.try_variant_get(F.col(n), "$", "string").alias(n + "_t"),
        )],
    )
    return with_facets.select(
        *keep,
        *[f.convert(Value.of_columns(n, n + "_s", n + "_t")).alias(f.name) for f, n in zip(spec, names)],
    )


def explode_children(df: DataFrame, key: str = "players", record: str = "record",
                     keep: Sequence[str] = ()) -> DataFrame:
    """One row per object element of the array member ``key``.

    Adds ``child_position`` (0-based index in the array, counting every element)
    and ``child`` (the element).  Non-array members and non-object elements
    give no rows; an empty object does.  Runs map-side, with no shuffle.
    """
    return explode_objects(df, member(F.col(record), key), keep)


def project_children(df: DataFrame, spec: Sequence[Field], key: str = "players", record: str = "record",
                     keep: Sequence[str] = ()) -> DataFrame:
    """:func:`project` of what :func:`explode_children` gives, with ``child_position``.

    The array is read straight into structs of the wanted members, so no
    child is copied whole; an element that is no object becomes a null struct.
    """
    kept = (*keep, "child_position")
    if any(f.source is not None for f in spec):
        return project(explode_children(df, key, record, keep), spec, "child", kept)
    array = member_as(F.col(record), key, f"array<{_members_type(spec)}>")
    children = df.select(*keep, F.posexplode(array).alias("child_position", "_members")).filter(F.col("_members").isNotNull())
    members = [F.col("_members")[f.key or f.name].alias(n) for f, n in zip(spec, _names(spec))]
    return _converted(children.select(*kept, *members), spec, kept)


def explode_objects(df: DataFrame, array: Column, keep: Sequence[str] = ()) -> DataFrame:
    """:func:`explode_children` of the JSON array ``array``."""
    exploded = df.select(*keep, F.posexplode(list_elements(array)).alias("child_position", "child"))
    return exploded.filter(is_object(F.col("child"))).withColumn(
        "child_position", F.col("child_position").cast("int")
    )


def count_children(record: Column, key: str = "players") -> Column:
    """Number of object elements of the array member ``key`` (0 for non-arrays)."""
    objects = F.array_compact(member_as(record, key, "array<struct<>>"))
    return F.coalesce(F.size(objects), F.lit(0)).cast("bigint")


def present(v: Column) -> Column:
    """True when a member exists and is not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def first_present(*keys: str) -> Callable[[str], str]:
    """Source choosing the first of ``keys`` that is present and not JSON null."""

    def pick(record: str) -> str:
        branches = []
        for k in keys[:-1]:
            m = member_sql(record, k)
            branches.append(f"WHEN {m} IS NOT NULL AND NOT is_variant_null({m}) THEN {m}")
        return f"CASE {' '.join(branches)} ELSE {member_sql(record, keys[-1])} END" if branches \
            else member_sql(record, keys[-1])

    return pick
