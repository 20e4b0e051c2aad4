"""Deterministic "first row" choices.

Whenever several rows compete for one key (dedup, latest version, a
representative value), the winner is fixed by an explicit ordering so that a
rebuild always picks the same row, whatever the partitioning or input order:
newest sequence value first, then the remaining columns ascending in code-point
order with NULLs last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending(columns: Sequence[str]) -> list[Column]:
    """Ascending, NULLs last, for every column."""
    return [F.col(c).asc_nulls_last() for c in columns]


def version_order(columns: Sequence[str], key: Sequence[str], sequence: str | None) -> list[Column]:
    """Newest ``sequence`` first, then every other non-key column ascending."""
    order: list[Column] = []
    if sequence is not None and sequence in columns:
        order.append(F.col(sequence).desc_nulls_last())
    order += ascending([c for c in columns if c not in key and c != sequence])
    return order


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; NULL key parts compare equal.

    Planned as a window top-1, which Spark splits into a per-partition limit
    before the shuffle and a final one after it, so even a very hot key sends
    at most one row per input partition across the network.
    """
    rank = "__first_rank"
    w = Window.partitionBy(*[F.col(k) for k in key]).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) == 1).drop(rank)


def latest_per_key(df: DataFrame, key: Sequence[str], sequence: str | None = "landed_at") -> DataFrame:
    """The newest version of each key, ties broken by the other columns ascending."""
    return first_per_key(df, key, version_order(df.columns, key, sequence))


def nulls_last_key(columns: Sequence[str]) -> Column:
    """A struct that sorts like ``columns`` ascending with NULLs last."""
    parts: list[Column] = []
    for c in columns:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.struct(*parts)


def first_by(values: Sequence[str], order: Sequence[str]) -> Column:
    """Aggregate: the ``values`` struct of the row first under ``order`` (NULLs last)."""
    return F.min_by(F.struct(*[F.col(v) for v in values]), nulls_last_key(order))
