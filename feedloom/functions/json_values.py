"""Strict JSON parsing of text lines and rendering of parsed (VARIANT) values.

Spark's ``try_parse_json`` reads one JSON value and ignores whatever follows it,
so ``{"a":1} x`` would pass.  :func:`parse_strict_sql` closes that gap without a
second parse: it splices a random marker *inside* the value's own closing
bracket (or, for scalars, into a two-element array).  Only a line whose value
ends exactly at its last character can carry the marker to the end, so the
marker's presence proves there is no trailing content.  The object and array
forms add no nesting level, so values 1,000 levels deep still parse.
"""

from __future__ import annotations

import re
import secrets
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F



def new_marker() -> str:
    """A random member name that no input line can predict."""
    return "m" + secrets.token_hex(16)


# Opens the strings that stand for numbers whose form parsing would lose.
NUMBER_MARK = new_marker()

# Integers of 19 and more digits and floats of value -0.0; a number before a colon is no JSON.
_FRAGILE = (r"(?:-?[1-9][0-9]{18,}+|-0(?:\.0++|(?:\.0++)?[eE][+-]?[0-9]++))(?![0-9.eE+-]|[ \t\n\r]*+:)")
_OTHER = (r'(?:"(?:[^"\\]++|\\[\s\S])*+"|[^"0-9-]++|(?!' + _FRAGILE + r")[0-9-][0-9.eE+-]*+)*+")


def mark_numbers_sql(text: str) -> str:
    """SQL of ``text`` with each long integer and each negative zero as a marked string.

    Parsed numbers no longer show whether a long one had a fraction, integers
    beyond 38 digits lose digits, and -0.0 its sign.  Text inside strings is
    left alone, and no invalid text becomes valid.  Few lines can hold such a
    number; plain searches, much faster than one pattern for all, find them.
    """
    zero = " OR ".join(f"contains({text}, '-0{c}')" for c in ".eE")
    return (f"CASE WHEN {zero} OR {text} RLIKE '[0-9]{{19}}' "
            f"THEN regexp_replace({text}, {sql_string(chr(92) + 'G(' + _OTHER + ')(' + _FRAGILE + ')')}, "
            f"'$1\"{NUMBER_MARK}$2\"') ELSE {text} END")


def parse_strict_sql(text: str, marker: str) -> str:
    """SQL parsing ``text`` as exactly one JSON value, with a single parse.

    Gives a struct ``(w VARIANT, is_obj BOOLEAN, is_arr BOOLEAN)``: the parse
    of the text with the marker spliced in.  An object gets the marker as its
    last member, inside its own closing brace; an array gets it as its last
    element; a scalar becomes ``[scalar, "marker"]``.  Neither form adds a
    nesting level, so values 1,000 levels deep still parse.  The last byte is
    cut off as a byte, since counting characters means walking the text.
    """
    inner = f"CAST(substring(CAST({text} AS BINARY), 1, octet_length({text}) - 1) AS STRING)"
    is_obj = f"startswith({text}, '{{')"
    is_arr = f"startswith({text}, '[')"
    empty = f"(length(trim(TRAILING ' \\t\\n\\r' FROM {inner})) = 1)"
    closed = f"(({is_obj} AND endswith({text}, '}}')) OR ({is_arr} AND endswith({text}, ']')))"
    wrapped = (
        f"CASE WHEN {is_obj} AND NOT contains({text}, ':') AND {empty} AND {closed} THEN '{{\"{marker}\":0}}' "
        f"WHEN {is_arr} AND {empty} AND {closed} THEN '[\"{marker}\"]' "
        f"WHEN {is_obj} AND {closed} THEN concat({inner}, ',\"{marker}\":0}}') "
        f"WHEN {is_arr} AND {closed} THEN concat({inner}, ',\"{marker}\"]') "
        f"WHEN NOT {is_obj} AND NOT {is_arr} THEN concat('[', {text}, ',\"{marker}\"]') END"
    )
    return f"named_struct('w', try_parse_json({wrapped}), 'is_obj', {is_obj}, 'is_arr', {is_arr})"


def strict_parse_result_sql(p: str, marker: str) -> str:
    """``(ok, value)`` from :func:`parse_strict_sql`'s struct ``p``.

    ``ok`` holds when the marker survived at the very end; ``value`` is the
    parsed value (objects keep the marker member, arrays the marker element).
    """
    w = f"{p}.w"
    ok = (f"coalesce(CASE WHEN {p}.is_obj THEN try_variant_get({w}, '$.{marker}', 'variant') IS NOT NULL "
          f"WHEN {p}.is_arr THEN try_variant_get(element_at(try_variant_get({w}, '$', 'array<variant>'), -1), "
          f"'$', 'string') = '{marker}' "
          f"ELSE try_variant_get({w}, '$[1]', 'string') = '{marker}' END, false)")
    value = f"CASE WHEN {p}.is_obj OR {p}.is_arr THEN {w} ELSE try_variant_get({w}, '$[0]', 'variant') END"
    return f"named_struct('ok', {ok}, 'value', {value})"


def line_json_type_sql(text: str) -> str:
    """Python type name of a line already known to be valid JSON, read from its text."""
    def first(*chars: str) -> str:
        return " OR ".join(f"startswith({text}, '{c}')" for c in chars)

    return (f"CASE WHEN {first('{')} THEN 'dict' WHEN {first('[')} THEN 'list' "
            f"WHEN {first(chr(34))} THEN 'str' WHEN {first('t', 'f')} THEN 'bool' "
            f"WHEN {first('n')} THEN 'NoneType' WHEN {text} RLIKE r'^-?(0|[1-9][0-9]*)$' THEN 'int' "
            f"ELSE 'float' END")


def sql_string(text: str) -> str:
    """A Spark SQL raw string literal holding ``text`` exactly."""
    if "'" in text:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "r'" + text + "'"


def member_sql(record: str, name: str) -> str:
    """SQL of the top-level member ``name`` of the object variant ``record``."""
    if re.fullmatch(r"\w+", name):
        return f"try_variant_get({record}, '$.{name}', 'variant')"
    # Paths cannot hold every name, field names can.
    return f"try_variant_get({record}, '$', {sql_string(f'struct<{ident(name)}: variant>')}).{ident(name)}"


def member(record: Column, name: str) -> Column:
    """Top-level member ``name`` of an object variant (null when absent)."""
    if re.fullmatch(r"\w+", name):
        return F.try_variant_get(record, f"$.{name}", "variant")
    return F.try_variant_get(record, "$", f"struct<{ident(name)}: variant>")[name]


def member_as(record: Column, name: str, kind: str) -> Column:
    """Top-level member ``name`` read as the SQL type ``kind``, without a copy of it as a variant."""
    if re.fullmatch(r"\w+", name):
        return F.try_variant_get(record, f"$.{name}", kind)
    return F.try_variant_get(record, "$", f"struct<{ident(name)}: {kind}>")[name]


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Value:
    """A JSON value as SQL text: the variant and the two facets converters read.

    ``v`` is the VARIANT (SQL null when absent), ``schema`` its
    ``schema_of_variant`` and ``text`` its cast to string.  Converters compose
    SQL text and become one expression each, which keeps plan construction
    cheap; :func:`~feedloom.operators.project.project` computes the facets
    once per field in their own projection and passes their column names.
    """

    v: str
    schema: str
    text: str

    @classmethod
    def of(cls, v_sql: str) -> "Value":
        return cls(v_sql, f"schema_of_variant({v_sql})", f"try_variant_get({v_sql}, '$', 'string')")

    @classmethod
    def of_columns(cls, v: str, schema: str, text: str) -> "Value":
        return cls(ident(v), ident(schema), ident(text))

    @classmethod
    def member(cls, record: str, name: str) -> "Value":
        return cls.of(member_sql(ident(record), name))

    @property
    def column(self) -> Column:
        return F.expr(self.v)


def marked_sql(x: Value) -> str:
    """Whether a value is a number that was parsed as a marked string."""
    return f"({x.schema} = 'STRING' AND startswith({x.text}, '{NUMBER_MARK}'))"


def value_kind_sql(x: Value) -> str:
    s = x.schema
    return (
        f"CASE WHEN {x.v} IS NULL THEN CAST(NULL AS STRING) WHEN {s} = 'VOID' THEN 'null' "
        f"WHEN startswith({s}, 'OBJECT') THEN 'object' WHEN startswith({s}, 'ARRAY') THEN 'array' "
        f"WHEN {marked_sql(x)} THEN CASE WHEN {x.text} RLIKE '-0[.eE]' THEN 'float' ELSE 'integer' END "
        f"WHEN {s} = 'STRING' THEN 'string' WHEN {s} = 'BOOLEAN' THEN 'boolean' "
        f"WHEN {s} = 'BIGINT' THEN 'integer' ELSE 'float' END"
    )


def value_kind(x: Value) -> Column:
    """JSON kind: string, integer, float, boolean, null, array or object.

    Null for a SQL null (an absent member).  Integers are stored as BIGINT or,
    from 19 digits on, as marked strings; so a DECIMAL always had a fraction.
    """
    return F.expr(value_kind_sql(x))


def python_float_sql(d: str) -> str:
    """Shortest round-trip text of a double in Python's notation.

    Java prints doubles in scientific form outside [1e-3, 1e7); Python only
    outside [1e-4, 1e16).  In the two gaps the double goes through an exact
    decimal of its shortest digits, printed plainly with trailing zeros cut.
    """
    big = f"(abs({d}) >= 1e7 AND abs({d}) < 1e16)"
    small = f"(abs({d}) >= 1e-4 AND abs({d}) < 1e-3)"
    plain = (f"CASE WHEN {big} THEN CAST(CAST({d} AS DECIMAL(38,20)) AS STRING) "
             f"ELSE CAST(CAST({d} AS DECIMAL(38,25)) AS STRING) END")
    cut = f"regexp_replace({plain}, '0+$', '')"
    return (f"CASE WHEN {big} OR {small} THEN concat({cut}, CASE WHEN endswith({cut}, '.') THEN '0' ELSE '' END) "
            f"ELSE CAST({d} AS STRING) END")


def to_text_sql(x: Value) -> str:
    s, t = x.schema, x.text
    dbl = f"element_at(transform(array(try_variant_get({x.v}, '$', 'double')), d -> {python_float_sql('d')}), 1)"
    # Decimals of up to 15 significant digits print exactly as Python would.
    short = f"length(regexp_replace({t}, {sql_string(r'^-?0*|[.]')}, '')) <= 15"
    dec = f"CASE WHEN contains({t}, '.') THEN {t} ELSE concat({t}, '.0') END"
    return (
        f"coalesce(CASE WHEN {s} = 'BOOLEAN' THEN CASE WHEN {t} = 'true' THEN 'True' ELSE 'False' END "
        f"WHEN {marked_sql(x)} THEN CASE WHEN {t} RLIKE '-0[.eE]' THEN '-0.0' ELSE substring({t}, {len(NUMBER_MARK) + 1}) END "
        f"WHEN startswith({s}, 'ARRAY') OR startswith({s}, 'OBJECT') "
        f"THEN regexp_replace({t}, '\"{NUMBER_MARK}([^\"]*)\"', '$1') "
        f"WHEN startswith({s}, 'DECIMAL') "
        f"THEN CASE WHEN {short} THEN {dec} ELSE {dbl} END "
        f"WHEN {s} = 'DOUBLE' THEN {dbl} ELSE {t} END, '')"
    )


def to_text(x: Value) -> Column:
    """Render a JSON value as text the way Python's ``str()`` shows it.

    Strings as they are, integers as digits, floats as the shortest round-trip
    decimal with at least one fractional digit, booleans as True/False, null
    and absent as the empty string, arrays and objects as compact JSON with
    keys sorted by code point.  Never returns null.
    """
    return F.expr(to_text_sql(x))


def facets_sql(v: str) -> str:
    """Struct (v, schema, text) of a variant, for binding once inside lambdas."""
    return (f"named_struct('v', {v}, 'schema', schema_of_variant({v}), "
            f"'text', try_variant_get({v}, '$', 'string'))")


def facets(v: Column) -> Column:
    return F.struct(v.alias("v"), F.schema_of_variant(v).alias("schema"),
                    F.try_variant_get(v, "$", "string").alias("text"))


def from_facets(struct_sql: str) -> Value:
    return Value(f"{struct_sql}.v", f"{struct_sql}.schema", f"{struct_sql}.text")
