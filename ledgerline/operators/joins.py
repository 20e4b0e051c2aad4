"""Joins against small tables, broadcast only behind a size check, and selection of rows by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that may be broadcast to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_BROADCASTABLE = ("inner", "left", "left_outer", "left_semi", "left_anti")


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df``'s optimised plan, or None if unavailable."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def planned_bytes(df: DataFrame) -> int:
    """Size of ``df`` as planned: that of the files it reads, or of the memory a held result takes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def join_small(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left",
               limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Join ``right`` onto ``left``; broadcast ``right`` when it is proven small.

    Above the limit, or without an estimate, the plan stays a shuffle join and
    adaptive execution may still switch it to a broadcast or split skewed keys.
    """
    size = estimated_bytes(right)
    if how in _BROADCASTABLE and size is not None and size <= limit_bytes:
        right = F.broadcast(right)
    return left.join(right, on=list(on) if not isinstance(on, str) else on, how=how)


def matching(df: DataFrame, keys: DataFrame, columns: str | Sequence[str], how: str = "left_semi",
             few: bool = False) -> DataFrame:
    """Rows whose ``columns`` are among ``keys`` (or, with ``left_anti``, are not); NULL is a key.

    With ``few`` keys, every task gets all of them and ``df`` stays where it is.
    """
    columns = [columns] if isinstance(columns, str) else list(columns)
    same = reduce(Column.__and__, [F.col(f"rows.{c}").eqNullSafe(F.col(f"keys.{c}")) for c in columns])
    keys = keys.select(*columns).alias("keys")
    return df.alias("rows").join(F.broadcast(keys) if few else keys, same, how)
