"""Repairing the turn order of damaged conversations by weighted interval parsing.

A sound conversation is an optional system turn and then user and assistant in
turn.  Which edits make one out of a damaged conversation is a parse of its
rows.  The grammar has a symbol (p, q) for every pair of places in the pattern:
what leads from p to q.  Its rules are in Chomsky normal form, (p, q) -> (p, r)
(r, q), besides those by which one row, kept, given another role or deleted,
yields a symbol.  The cell of a span of rows holds, per symbol, the cheapest
edits and their audit trail; cells are closed under the insertion of turns.

Spans are combined bottom-up by length.  As every symbol splits at every row,
one way to cut a span in two finds all its parses, so spans double in length
and time grows with the rows, not with their cube.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping is free, a truncated row that stays adds its own
BLANKS = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")

# Places in the pattern: the start, behind a system, a user and an assistant turn.
STEPS = {"s": [(0, 1)], "u": [(0, 2), (1, 2), (3, 2)], "a": [(2, 3)]}
ROLES = {1: "system", 2: "user", 3: "assistant"}
SOUND = ((0, 0), (0, 3))

Cell = dict[tuple[int, int], tuple[int, str]]
REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "turns array<struct<role:string,text:string>>")


def _combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: (p, q) -> (p, r) (r, q)."""
    found: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, trail) in right.items():
            if r == s:
                new = (cost + more, audit + trail)
                if (p, q) not in found or new < found[p, q]:
                    found[p, q] = new
    return found


def _insertions() -> Cell:
    """Inserted turns alone: one turn per step, combined until nothing gets cheaper."""
    closed: Cell = {(p, p): (0, "") for p in range(4)}
    closed |= {step: (INSERT, "I") for role in "ua" for step in STEPS[role]}
    while (wider := _combine(closed, closed)) != closed:
        closed = wider
    return closed


INSERTED = _insertions()


@lru_cache(maxsize=64)
def _row_cell(kind: str) -> Cell:
    """What one row can become; ``kind`` is its role's initial, upper case if truncated, or ``x`` if it must go."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if kind != "x":
        extra = TRUNCATED * kind.isupper()
        options = [(step, REROLE + extra, "R") for role in "ua" for step in STEPS[role]]
        options += [(step, extra, "K") for step in STEPS.get(kind.lower(), [])]
        for step, cost, letter in options:
            cell[step] = min(cell.get(step, (cost, letter)), (cost, letter))
    return _combine(_combine(INSERTED, cell), INSERTED)


@lru_cache(maxsize=100_000)
def cheapest_edits(kinds: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest edits of rows of these kinds; of equal cost, the first by code point.

    Two audits of equal cost are never one the beginning of the other, so the
    better one stays better whatever follows.
    """
    if not kinds:
        return 0, ""
    spans = [_row_cell(k) for k in kinds]
    while len(spans) > 1:
        pairs = [_combine(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[2 * len(pairs):]
    return min(spans[0][s] for s in SOUND if s in spans[0])


def apply_edits(audit: str, rows: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired (role, text) turns."""
    out, rest, place = [], iter(rows), 0
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        place = 1 if edit == "K" and role[0] == "s" else 3 if place == 2 else 2
        out.append((role if edit == "K" else ROLES[place], text))
    return out


def diagnose(rows: list[tuple[str, str]]) -> tuple[str, dict[str, int]]:
    """The kind of each (role, text) row, and the number of rows by their first fault."""
    kinds, seen = [], set()
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for row in rows:
        role, text = row
        said = text.rstrip(BLANKS)
        fault = "blank" if not said else "duplicate" if row in seen else None if said.endswith(ENDS) else "truncated"
        seen.add(row)
        initial = role[:1] if role[:1] in STEPS else "o"
        kinds.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        if fault:
            faults[fault] += 1
    return "".join(kinds), faults


def repair(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, the cheapest repair, and the repaired ``turns``.

    Rows are read by ``turn``, those without one first, then by role and text.
    A null role or text counts as one space.  ``gaps`` counts missing turn
    numbers, ``illegal`` neighbouring roles that cannot follow each other.
    Blank rows and repeated messages are deleted.  ``audit`` has a letter per
    edit: K keeps, R gives another role, D deletes, I inserts an empty turn.
    A conversation becomes one row of the result and is read by one task.
    """
    def text(name: str):
        return F.coalesce(name, F.lit(" ")).alias(name)

    turn = F.struct(F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    collected = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("rows"))
    columns = [c.split()[0] for c in REPAIRED.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("rows")
            fields = lists.flatten()
            turns, roles, texts = (fields.field(i).to_pylist() for i in range(3))
            out = []
            ends = (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
            for conv_id, start, end in zip(batch.column("conv_id").to_pylist(), ends, ends[1:]):
                rows = list(zip(roles[start:end], texts[start:end]))
                kinds, faults = diagnose(rows)
                cost, audit = cheapest_edits(kinds)
                numbers = {t for t in turns[start:end] if t is not None}
                initials = "".join(role[:1] or "-" for role, _ in rows)
                out.append({
                    "conv_id": conv_id, "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
                    "illegal": sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:]))),
                    "cost": cost, "audit": audit,
                    "turns": [{"role": r, "text": t} for r, t in apply_edits(audit, rows)]})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    schema = pa.schema([(c, pa.string() if c == "audit" else turns_type if c == "turns" else pa.int64()) for c in columns])
    return collected.mapInArrow(parse, REPAIRED)


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """:func:`repair` with a digest of the repaired turns, for every ``conv_id`` of ``ids``, also those without rows."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair(conversations).withColumn("repaired_sha256", F.sha2(said.cast("binary"), 256)).drop("turns")
    every = ids.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    joined = every.join(found.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    return joined.fillna(0, [c for c in found.columns if found.schema[c].dataType.typeName() == "long" and c != "conv_id"]).fillna(
        {"audit": "", "repaired_sha256": "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"})
