"""Ordered validation rules over parsed records.

A rule is a function from the record (a VARIANT column) to its failure reason
(a string column, null when the record passes).  :func:`first_failure` applies
rules in order and keeps the first reason, so evaluation short-circuits the way
a chain of validators does.  Users pass their own rules; nothing is specific to
the club feed except the preset rule built by :func:`membership_rule`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.json_values import Value, marked_sql, sql_string, to_text_sql
from feedloom.functions.values import strip_sql

INVALID = "CHAMPIONSHIP_INVALID"
OUT_OF_SCOPE = "CHAMPIONSHIP_OUT_OF_SCOPE"
TOP_TIERS = ("SERIE A", "SERIE B")


@dataclass(frozen=True)
class Rule:
    """A named check: ``check(record)`` gives the failure reason or null.

    ``record`` is the name of the column holding the parsed object.
    """

    name: str
    check: Callable[[str], Column]


def first_failure(record: str, rules: Sequence[Rule]) -> Column:
    """Reason of the first failing rule, or '' when all pass."""
    return F.coalesce(*[r.check(record) for r in rules], F.lit(""))


def normalized_text_sql(x: Value) -> str:
    return (f"CASE WHEN {x.schema} = 'STRING' AND {x.text} != '' AND NOT {marked_sql(x)} "
            f"THEN replace(upper({strip_sql(x.text)}), 'É', 'E') END")


def normalized_text(x: Value) -> Column:
    """Membership key of a string value: stripped, full Unicode upper case, É as E.

    Null unless the value is a non-empty JSON string.
    """
    return F.expr(normalized_text_sql(x))


def membership_rule(
    key: str = "championship",
    allowed: Sequence[str] = TOP_TIERS,
    invalid_reason: str = INVALID,
    out_of_scope_reason: str = OUT_OF_SCOPE,
) -> Rule:
    """The record's ``key`` must be a non-empty string whose normalised form is allowed."""
    allowed_sql = ", ".join(sql_string(a) for a in allowed)

    def check(record: str) -> Column:
        norm = normalized_text_sql(Value.member(record, key))
        return F.expr(f"CASE WHEN {norm} IS NULL THEN {sql_string(invalid_reason)} "
                      f"WHEN {norm} NOT IN ({allowed_sql}) THEN {sql_string(out_of_scope_reason)} END")

    return Rule(f"{key}_membership", check)


def non_blank_rule(key: str, reason: str) -> Rule:
    """The text of ``key`` must not be empty once whitespace is stripped."""

    def check(record: str) -> Column:
        text = strip_sql(to_text_sql(Value.member(record, key)))
        return F.expr(f"CASE WHEN {text} = '' THEN {sql_string(reason)} END")

    return Rule(f"{key}_present", check)


def one_of_rule(key: str, allowed: Sequence[str], reason: str) -> Rule:
    """The record's ``key`` must be a string that equals one of ``allowed`` exactly."""
    allowed_sql = ", ".join(sql_string(a) for a in allowed)

    def check(record: str) -> Column:
        x = Value.member(record, key)
        return F.expr(f"CASE WHEN {x.schema} = 'STRING' AND NOT {marked_sql(x)} AND {x.text} IN ({allowed_sql}) "
                      f"THEN CAST(NULL AS STRING) ELSE {sql_string(reason)} END")

    return Rule(f"{key}_one_of", check)


DEFAULT_RULES: tuple[Rule, ...] = (membership_rule(),)
