"""Column converters for dates and lists, and the display formatters.

Each converter maps a JSON member (a VARIANT column, null when absent) to a
non-null string column, so a spec can apply it to any member of any record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.json_values import Value, facets_sql, from_facets, marked_sql, sql_string, to_text_sql, value_kind_sql
from feedloom.functions.text import WHITESPACE, strip_ws



def _ws_sql() -> str:
    return "'" + "".join(f"\\u{ord(c):04x}" for c in WHITESPACE) + "'"


def strip_sql(t: str) -> str:
    return f"btrim({t}, {_ws_sql()})"


def _shapes(*layouts: str) -> str:
    # Every digit-count variant of a layout, digits written as 9 (Y=4, M and D=1 or 2).
    out = []
    for layout in layouts:
        for m in ("9", "99"):
            for d in ("9", "99"):
                out.append(layout.replace("Y", "9999").replace("M", m).replace("D", d))
    return ", ".join(sql_string(x) for x in out)


def _let(value: str, var: str, body: str) -> str:
    """Bind ``value`` once as lambda variable ``var`` inside ``body``."""
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def normalize_date_sql(t: str) -> str:
    """ISO ``yyyy-MM-dd`` for date text in one of the accepted layouts, else ''.

    The text's shape (digits mapped to 9) must be one of Y-M-D, D/M/Y or Y/M/D
    with a four-digit year and one- or two-digit month and day; the layouts
    cannot match the same text.  The parts must form a real calendar date
    from year 1.  Only string functions and integer arithmetic run per row,
    and each intermediate is bound once.
    """
    valid = ("CASE WHEN p.y IS NULL OR p.y < 1 OR p.m NOT BETWEEN 1 AND 12 OR p.d < 1 THEN '' "
             "WHEN p.d <= day(last_day(make_date(p.y, p.m, 1))) THEN concat(lpad(CAST(p.y AS STRING), 4, '0'), "
             "'-', lpad(CAST(p.m AS STRING), 2, '0'), '-', lpad(CAST(p.d AS STRING), 2, '0')) ELSE '' END")
    parts = ("named_struct("
             "'y', TRY_CAST(CASE WHEN k = 'dmy' THEN substring_index(s, '/', -1) ELSE substring_index(s, sep, 1) END AS INT), "
             "'m', TRY_CAST(substring_index(substring_index(s, sep, 2), sep, -1) AS INT), "
             "'d', TRY_CAST(CASE WHEN k = 'dmy' THEN substring_index(s, '/', 1) ELSE substring_index(s, sep, -1) END AS INT))")
    kind = (f"CASE WHEN shape IN ({_shapes('Y-M-D')}) THEN 'ymd-' WHEN shape IN ({_shapes('Y/M/D')}) THEN 'ymd/' "
            f"WHEN shape IN ({_shapes('D/M/Y')}) THEN 'dmy' END")
    by_kind = ("CASE WHEN k IS NULL THEN '' ELSE "
               + _let("CASE WHEN k = 'ymd-' THEN '-' ELSE '/' END", "sep", _let(parts, "p", valid)) + " END")
    body = _let("translate(s, '0123456789', '9999999999')", "shape", _let(kind, "k", by_kind))
    return f"coalesce({_let(strip_sql(t), 's', body)}, '')"


def normalize_date(x: Value) -> Column:
    """Date converter: a JSON string in an accepted layout becomes ISO; anything else ''."""
    return F.expr(normalize_date_value_sql(x))


def normalize_date_value_sql(x: Value) -> str:
    return f"CASE WHEN {x.schema} = 'STRING' THEN {normalize_date_sql(x.text)} ELSE '' END"


def list_elements(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>``; null for any other value."""
    return F.try_variant_get(v, "$", "array<variant>")


def _elements_sql(v: str) -> str:
    return f"transform(try_variant_get({v}, '$', 'array<variant>'), e -> {facets_sql('e')})"


def join_list_sql(x: Value, sep: str = "|") -> str:
    elems = f"filter({_elements_sql(x.v)}, st -> st.schema != 'VOID')"
    texts = f"transform({elems}, st -> {to_text_sql(from_facets('st'))})"
    return f"coalesce(array_join({texts}, {sql_string(sep)}), '')"


def join_list(x: Value, sep: str = "|") -> Column:
    """List converter: non-null elements rendered as text and joined; '' for non-arrays."""
    return F.expr(join_list_sql(x, sep))


def element_count(x: Value) -> Column:
    """Length of a JSON array, null for any other value."""
    return F.expr(f"CASE WHEN startswith({x.schema}, 'ARRAY') "
                  f"THEN CAST(size(try_variant_get({x.v}, '$', 'array<variant>')) AS INT) END")


def _truthy_sql(st: str) -> str:
    x = from_facets(st)
    kind = value_kind_sql(x)
    return (
        f"CASE WHEN {marked_sql(x)} THEN {kind} = 'integer' WHEN {kind} = 'null' THEN false WHEN {kind} = 'boolean' THEN {x.text} = 'true' "
        f"WHEN {kind} IN ('integer', 'float') THEN try_variant_get({x.v}, '$', 'double') != 0 "
        f"WHEN {kind} = 'string' THEN {x.text} != '' WHEN {kind} = 'array' THEN size(try_variant_get({x.v}, '$', 'array<variant>')) > 0 "
        f"WHEN {kind} = 'object' THEN {x.schema} != 'OBJECT<>' ELSE false END"
    )


def display_list(x: Value) -> Column:
    """Display text of a list: truthy elements, each stripped, joined by ', '.

    A bare string is stripped; any other value gives ''.
    """
    kept = f"filter({_elements_sql(x.v)}, st -> {_truthy_sql('st')})"
    texts = f"transform({kept}, st -> {strip_sql(to_text_sql(from_facets('st')))})"
    bare = f"CASE WHEN {value_kind_sql(x)} = 'string' THEN {strip_sql(x.text)} END"
    return F.expr(f"coalesce(array_join({texts}, ', '), {bare}, '')")


def display_date(s: Column) -> Column:
    """Display text of an ISO-like date: ``a-b-c`` becomes ``c/b/a`` without validation.

    The text is stripped first; anything that does not split into exactly three
    parts on ``-`` is returned stripped; a null gives ''.
    """
    t = strip_ws(s)
    parts = F.split(t, "-", -1)
    flipped = F.concat_ws("/", parts[2], parts[1], parts[0])
    return F.coalesce(F.when(F.size(parts) == 3, flipped).otherwise(t), F.lit(""))
