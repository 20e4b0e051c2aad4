"""Declarative table specs.

A table spec says how one raw table becomes its silver table: an ordered list
of cleaning rules, at most one lookup join, at most one group collapse, the dedup
key and the merge key used for live changes. Specs are frozen dataclasses and can
be built from plain dicts, so adding a table is a configuration change, not a
code change. Specs are validated when they are built: an unknown rule action or
aggregate is an error unless the spec is loaded leniently.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

RULE_ACTIONS = (
    "initcap_trim", "upper_trim", "cast_string", "cast_double", "cast_int",
    "to_timestamp", "fill_null", "replace_value", "rename",
)
COLLAPSE_AGGREGATES = ("avg", "first")
JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti")
KINDS = ("dimension", "fact")


@dataclass(frozen=True)
class Rule:
    """One cleaning rule: rewrite ``column`` in place (or rename it)."""

    column: str
    action: str
    default: Any = ""
    old: Any = None
    new: Any = None
    new_name: str | None = None

    def __post_init__(self) -> None:
        if self.action not in RULE_ACTIONS:
            raise ValueError(f"unknown cleaning action {self.action!r} on column {self.column!r}")
        if self.action == "rename" and not self.new_name:
            raise ValueError(f"rename of {self.column!r} needs new_name")


@dataclass(frozen=True)
class Lookup:
    """Join another table on same-named keys, then fill NULLs in given columns."""

    source_table: str
    on: tuple[str, ...]
    how: str = "left"
    fill_after: tuple[tuple[str, Any], ...] = ()

    def __post_init__(self) -> None:
        if self.how not in JOIN_TYPES:
            raise ValueError(f"unknown join type {self.how!r}")
        if not self.on:
            raise ValueError("a lookup join needs at least one key")


@dataclass(frozen=True)
class Collapse:
    """Group by keys; each listed column becomes its mean or its first value.

    ``first`` takes every ``first`` column from one row: the row first in
    ascending order of the non-key columns, NULLs last. Unlisted columns drop.
    """

    group_by: tuple[str, ...]
    aggs: tuple[tuple[str, str], ...]

    def __post_init__(self) -> None:
        for column, agg in self.aggs:
            if agg not in COLLAPSE_AGGREGATES:
                raise ValueError(f"unknown aggregate {agg!r} for column {column!r}")


@dataclass(frozen=True)
class TableSpec:
    """How one raw table is loaded and refined."""

    name: str
    source_file: str
    kind: str = "fact"
    rules: tuple[Rule, ...] = ()
    join: Lookup | None = None
    aggregate: Collapse | None = None
    dedup_keys: tuple[str, ...] = ()
    merge_keys: tuple[str, ...] = ()
    sequence: str | None = "landed_at"
    raw_schema: str | None = None
    csv_options: tuple[tuple[str, str], ...] = field(default=())

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"unknown table kind {self.kind!r}")

    @property
    def is_fact(self) -> bool:
        return self.kind == "fact"


def _tuple(v: str | Sequence[str] | None) -> tuple[str, ...]:
    if v is None:
        return ()
    if isinstance(v, str):
        return (v,)
    return tuple(v)


def spec_from_dict(name: str, cfg: Mapping[str, Any], kind: str = "fact",
                   lenient: bool = False) -> TableSpec:
    """Build a spec from a dict in the classic config layout.

    With ``lenient=True`` an unknown rule action or aggregate is skipped with a
    warning instead of rejected.
    """
    rules = []
    for r in cfg.get("cleaning_rules", []):
        try:
            rules.append(Rule(column=r["column"], action=r["action"], default=r.get("default", ""),
                              old=r.get("old"), new=r.get("new"), new_name=r.get("new_name")))
        except ValueError:
            if not lenient:
                raise
            warnings.warn(f"{name}: skipping unknown rule {r!r}", stacklevel=2)
    join = None
    if cfg.get("join"):
        j = cfg["join"]
        join = Lookup(source_table=j["source_table"], on=_tuple(j["on"]), how=j.get("how", "left"),
                      fill_after=tuple(dict(j.get("fill_after", {})).items()))
    aggregate = None
    if cfg.get("aggregate"):
        a = cfg["aggregate"]
        aggs = []
        for column, agg in dict(a["aggs"]).items():
            if agg not in COLLAPSE_AGGREGATES and lenient:
                warnings.warn(f"{name}: dropping column {column!r} with unknown aggregate {agg!r}",
                              stacklevel=2)
                continue
            aggs.append((column, agg))
        aggregate = Collapse(group_by=_tuple(a["group_by"]), aggs=tuple(aggs))
    return TableSpec(
        name=name, source_file=cfg["source_file"], kind=cfg.get("kind", kind), rules=tuple(rules),
        join=join, aggregate=aggregate, dedup_keys=_tuple(cfg.get("dedup_keys")),
        merge_keys=_tuple(cfg.get("merge_keys")), sequence=cfg.get("sequence", "landed_at"),
        raw_schema=cfg.get("raw_schema"),
        csv_options=tuple(dict(cfg.get("csv_options", {})).items()),
    )
