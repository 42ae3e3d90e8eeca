"""Tolerant line ingest: decode, strip, size check, strict parse, type check, validate.

Every physical line gets exactly one ``status``; every other output is a filter
or an aggregate of that one column, evaluated in this order (first match wins):

``oversize``   the line (less a file-leading BOM) is 10 MiB or longer
``blank``      nothing is left after stripping whitespace
``malformed``  not exactly one strict JSON value
``not_object`` valid JSON, but not an object (``json_type`` says which)
``filtered``   an object that fails a validation rule (``reason`` says which)
``kept``       an object that passes every rule
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_values import line_json_type_sql, mark_numbers_sql, new_marker, parse_strict_sql, strict_parse_result_sql
from feedloom.functions.values import strip_sql
from feedloom.operators.rules import DEFAULT_RULES, Rule, first_failure

MAX_LINE_BYTES = 10 * 1024 * 1024

OVERSIZE, BLANK, MALFORMED, NOT_OBJECT, FILTERED, KEPT = (
    "oversize", "blank", "malformed", "not_object", "filtered", "kept",
)
REJECTED = (OVERSIZE, MALFORMED, NOT_OBJECT)
OBJECT_STATUSES = (FILTERED, KEPT)


def enable_duplicate_keys(spark) -> None:
    """JSON objects that repeat a key keep the last value instead of failing to parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def scan(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Add ``bytes`` and ``text`` to rows of (line_id, file_id, byte_offset, raw).

    ``bytes`` is the raw length less a UTF-8 BOM that opens a file (offset 0);
    ``text`` drops that BOM, repairs invalid UTF-8 and strips whitespace.  A BOM
    on any later line stays in the text.  Oversize lines get a null text: they
    are never parsed, so they are never decoded either.  Most lines are an
    object from their first byte to their last, or to a final CR; their ends
    show that nothing else is to strip, which is slow on long text.
    """
    bom = "(byte_offset = 0 AND substring(raw, 1, 3) = X'EFBBBF')"
    size = f"CAST(octet_length(raw) - CASE WHEN {bom} THEN 3 ELSE 0 END AS BIGINT)"
    body = f"CASE WHEN {bom} THEN substring(raw, 4) ELSE raw END"
    opened = "substring(raw, 1, 1) = X'7B'"
    text = (f"CASE WHEN bytes >= {max_bytes} THEN CAST(NULL AS STRING) "
            f"WHEN {opened} AND substring(raw, -1, 1) = X'7D' THEN make_valid_utf8(CAST(raw AS STRING)) "
            f"WHEN {opened} AND substring(raw, -2, 2) = X'7D0D' "
            "THEN make_valid_utf8(CAST(substring(raw, 1, octet_length(raw) - 1) AS STRING)) "
            f"ELSE {strip_sql(f'make_valid_utf8(CAST({body} AS STRING))')} END")
    return lines.selectExpr("*", f"{size} AS bytes").selectExpr("*", f"{text} AS text")


def bind(df: DataFrame, name: str, value: str) -> DataFrame:
    """Add the SQL expression ``value`` as struct column ``name`` behind a generator.

    Filters and projections above read the struct's fields as plain columns;
    the optimizer can neither push a filter below the generator (which would
    copy the expression into it) nor collapse the projections around it (which
    would inline the expression into every reader).  Each expression is thus
    evaluated once per row and the generated code stays small.
    """
    return df.selectExpr("*", f"explode(array({value})) AS {name}")


# One marker per process: no input can predict it, and equal plans share code.
_MARKER = new_marker()


def parse(scanned: DataFrame, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Add ``_shape`` (status before validation), ``json_type`` and the parsed value.

    ``record`` is the parsed object (null for non-objects) and ``json_value``
    the parsed value of any valid line.  Each line is parsed exactly once.
    """
    marker = _MARKER
    skip = f"(bytes >= {max_bytes} OR text = '')"
    df = bind(scanned, "_t", f"CASE WHEN NOT {skip} THEN {mark_numbers_sql('text')} END")
    df = bind(df, "_w", f"CASE WHEN _t IS NOT NULL THEN {parse_strict_sql('_t', marker)} END").drop("_t")
    df = bind(df, "_p", strict_parse_result_sql("_w", marker)).drop("_w")
    jtype = line_json_type_sql("text")
    shape = (f"CASE WHEN bytes >= {max_bytes} THEN '{OVERSIZE}' WHEN text = '' THEN '{BLANK}' "
             f"WHEN NOT coalesce(_p.ok, false) THEN '{MALFORMED}' WHEN {jtype} != 'dict' THEN '{NOT_OBJECT}' "
             f"ELSE 'object' END")
    df = bind(df, "_s", f"named_struct('shape', {shape}, 'jtype', {jtype})")
    return df.selectExpr(
        *scanned.columns,
        "_s.shape AS _shape",
        f"CASE WHEN _s.shape = '{NOT_OBJECT}' THEN _s.jtype END AS json_type",
        "CASE WHEN _p.ok THEN _p.value END AS json_value",
        "CASE WHEN _s.shape = 'object' THEN _p.value END AS record",
        f"'{marker}' AS marker",
    )


def classify(lines: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
             max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Full classification of feed lines (line_id, file_id, byte_offset, raw).

    Adds ``bytes``, ``text``, ``status``, ``json_type``, ``record`` (the parsed
    object, null for non-objects), ``json_value`` (the parsed value of any
    valid line), ``reason`` (first failing rule, '' when kept, null for
    non-objects) and ``marker`` (the member name to ignore when enumerating an
    object's members).
    """
    enable_duplicate_keys(lines.sparkSession)
    parsed = parse(scan(lines, max_bytes), max_bytes)
    is_obj = F.col("_shape") == "object"
    df = parsed.select("*", F.explode(F.array(F.when(is_obj, first_failure("record", rules)))).alias("_r"))
    status = F.when(is_obj, F.when(F.col("_r") == "", F.lit(KEPT)).otherwise(F.lit(FILTERED))) \
        .otherwise(F.col("_shape"))
    return df.select(
        *[c for c in parsed.columns if c != "_shape"],
        F.col("_r").alias("reason"),
        status.alias("status"),
    )


def dead_letter_reason(status: Column, json_type: Column) -> Column:
    """Quarantine reason: JSON_MALFORMADO, or TIPO_INVALIDO:<type> for non-objects."""
    return (
        F.when(status == MALFORMED, F.lit("JSON_MALFORMADO"))
        .when(status == NOT_OBJECT, F.concat(F.lit("TIPO_INVALIDO:"), json_type))
    )
