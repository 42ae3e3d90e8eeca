"""Whole JSON objects inside text that is not itself one object.

Two objects written one after another become a list if a comma goes between
them.  No valid value has a closing brace right before an opening one outside a
string, so every such place is a border, or the text is broken.  A mark that no
text can predict goes in with each comma: the text holds nothing but whole
objects if, once parsed as a list, every mark stands between two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_values import mark_numbers_sql, new_marker, parse_strict_sql, sql_string, strict_parse_result_sql
from feedloom.operators.classify import bind, enable_duplicate_keys

_BORDER, _END = new_marker(), new_marker()
_SPACE = r"[ \t\n\r]*+"
_BEFORE_BORDER = r'\G((?:"(?:[^"\\]++|\\[\s\S])*+"|[^"}]++|\}(?!' + _SPACE + r"\{))*+)\}" + _SPACE + r"(?=\{)"


def recover_objects(lines: DataFrame, text: str = "text") -> DataFrame:
    """``lines`` plus ``object_position`` and ``record``, a row per object that its ``text`` holds.

    The text must be exactly one or more objects one after another, or one
    list of objects; byte order marks at its start do not count.  Any other
    text, null included, gives no row: nothing is repaired, cut or guessed.
    """
    enable_duplicate_keys(lines.sparkSession)
    bare = f"btrim(regexp_replace({text}, '^\\\\uFEFF+', ''), ' \\t\\n\\r')"
    df = bind(lines, "_t", f"CASE WHEN {bare} RLIKE '^[{{\\\\[]' THEN {mark_numbers_sql(bare)} END")
    comma = sql_string('$1},"' + _BORDER + '",')
    listed = f"CASE WHEN startswith(_t, '{{') THEN concat('[', regexp_replace(_t, {sql_string(_BEFORE_BORDER)}, {comma}), ']') ELSE _t END"
    df = bind(df, "_l", listed)
    df = bind(df, "_w", f"CASE WHEN _l IS NOT NULL THEN {parse_strict_sql('_l', _END)} END")
    df = bind(df, "_p", strict_parse_result_sql("_w", _END))
    # The parser's own mark ends the list.
    df = bind(df, "_e", "CASE WHEN _p.ok THEN slice(try_variant_get(_p.value, '$', 'array<variant>'), 1, "
                        "size(try_variant_get(_p.value, '$', 'array<variant>')) - 1) END")
    df = bind(df, "_o", "filter(_e, e -> try_variant_get(e, '$', 'struct<>') IS NOT NULL)")
    borders = f"size(filter(_e, e -> coalesce(try_variant_get(e, '$', 'string') = '{_BORDER}', false)))"
    whole = (f"size(_e) = size(_o) + {borders} AND {borders} = regexp_count(_l, '{_BORDER}') "
             f"AND (startswith(_t, '[') OR {borders} = size(_o) - 1)")
    found = df.where(whole).select(*lines.columns, F.posexplode("_o").alias("object_position", "record"))
    return found.withColumn("object_position", F.col("object_position").cast("int"))
