"""Keyed upsert of live changes (change data capture without a log).

Live rows are whole rows with no operation code. A change set is the live
bronze rows, cleaned by the table's own rules, reduced to the newest row per
merge key. Merging keeps every target row whose key no change has, and adds
every change row: a matched key ends with exactly one row, overwritten whole;
a new key is inserted; nothing is deleted. Keys compare NULL-safe, so a NULL
key part is one value and repeated merges never duplicate it.

The merge is a NULL-safe anti join plus a union: one shuffle of the target on
the merge key, with the (much smaller) change keys on the other side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.ordering import first_per_key, latest_per_key, version_order
from ledgerline.operators.rules import apply_rules
from ledgerline.spec import TableSpec

LIVE_BATCH_ID = "live_stream"
MERGE_TIMESTAMP = "cdc_merge_timestamp"


def live_rows(bronze: DataFrame) -> DataFrame:
    """Every live row ever appended to bronze (a partition filter on ``batch_id``)."""
    return bronze.where(F.col("batch_id") == F.lit(LIVE_BATCH_ID))


def change_set(bronze_rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Clean rows by the table's rules and keep the newest row per merge key."""
    cleaned = apply_rules(bronze_rows, spec.rules)
    return latest_per_key(cleaned, spec.merge_keys, spec.sequence)


def stamp(changes: DataFrame, merge_time: dt.datetime) -> DataFrame:
    """Mark change rows with the merge time."""
    return changes.withColumn(MERGE_TIMESTAMP, F.lit(merge_time).cast(T.TimestampType()))


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def with_columns_of(df: DataFrame, other: DataFrame) -> DataFrame:
    """``df`` with the columns that only ``other`` has, as NULL."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in other.schema if f.name not in df.columns}
    return df.withColumns(missing) if missing else df


def replace_keys(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key has no change, plus all change rows (NULL-safe keys).

    A column that only one side has is NULL in the other's rows.
    """
    target = with_columns_of(target, changes)
    changes = with_columns_of(changes, target)
    change_keys = changes.select(*keys).alias("c")
    t = target.alias("t")
    kept = t.join(change_keys, _key_match(t, change_keys, keys), "left_anti")
    return kept.select(*target.columns).unionByName(changes)


def merge(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert stamped ``changes`` into ``target``; untouched rows have no merge time."""
    return replace_keys(target, changes, keys)


def matched_keys(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Change rows whose key exists in the target (NULL-safe)."""
    t = target.select(*keys).alias("t")
    c = changes.alias("c")
    return c.join(t, _key_match(c, t, keys), "left_semi")


def apply_feed(known: DataFrame | None, changes: DataFrame, keys: Sequence[str], sequence: str) -> DataFrame:
    """The deciding change of each key after one more delivery of upserts and deletes.

    Both tables hold changes with a boolean ``deleted``. The latest ``sequence`` decides,
    whenever it arrives; at equal ones a delete, then the row first by its other columns.
    Deletes stay, so an older upsert that arrives later cannot bring a row back, and
    applying a delivery twice, or several in any order, gives the same rows.
    """
    rows = changes if known is None else known.unionByName(changes)
    others = [c for c in rows.columns if c != "deleted"]
    newest, *ties = version_order(others, keys, sequence)
    return first_per_key(rows, keys, [newest, F.col("deleted").desc(), *ties])
