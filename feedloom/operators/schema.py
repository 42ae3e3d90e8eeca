"""A user's own feed, described in one object that drives every output of a job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from feedloom.operators.project import Field
from feedloom.operators.rules import Rule


@dataclass(frozen=True)
class Output:
    """One published table: the name of its file, its fields in order, and their headers if not their names."""

    name: str
    fields: tuple[Field, ...]
    header: tuple[str, ...] = ()


@dataclass(frozen=True)
class FeedSchema:
    """What the objects of a feed become.

    Objects that pass every rule give a row of ``parents``.  Each object in
    their member ``array`` gives a row of ``children``, which opens with the
    fields ``inherited`` from its parent; the header of ``children`` names those
    too.
    """

    parents: Output
    children: Output
    array: str
    inherited: tuple[Field, ...]
    rules: tuple[Rule, ...]

    def headers(self) -> tuple[Sequence[str], Sequence[str]]:
        """The header records of both outputs."""
        return (self.parents.header or [f.name for f in self.parents.fields],
                self.children.header or [f.name for f in (*self.inherited, *self.children.fields)])
