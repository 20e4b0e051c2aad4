"""State of a versioned table after every landing, without replaying landings.

Each order version is valid from its landing until the order's next version
lands. Counting the versions valid at each landing is an interval-stabbing
count: every version adds +1 to its status class at its start and -1 at its
end, the deltas are summed per landing, and a running sum over the (few)
landings gives the state after each one. The work is two aggregations over
the versions; only the per-landing totals, one row per landing, meet in a
single window.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.ordering import first_per_key, version_order
from ledgerline.operators.rules import apply_rules
from ledgerline.spec import TableSpec

CLOSED = ("delivered", "canceled", "unavailable")


def versions_per_landing(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """One cleaned row per key and landing that brought it."""
    cleaned = apply_rules(bronze, spec.rules)
    key = [*spec.merge_keys, "landed_at"]
    return first_per_key(cleaned, key, version_order(cleaned.columns, key, None))


def version_periods(bronze: DataFrame, spec: TableSpec, state: Sequence[str]) -> DataFrame:
    """Every state a key was known in, with the period in which it was current.

    A version that equals the one before it in the columns ``state`` prolongs that
    one's period. Adds ``valid_from``, ``valid_to`` (NULL while current) and ``is_current``.
    """
    in_order = Window.partitionBy(*spec.merge_keys).orderBy("landed_at")
    versions = versions_per_landing(bronze, spec).select(*spec.merge_keys, *state, "landed_at")
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in state])
    first = F.lag("landed_at").over(in_order).isNull()
    kept = versions.withColumn("_new", first | ~same).where("_new")
    ends = F.lead("landed_at").over(in_order)
    return kept.select(*spec.merge_keys, *state, F.col("landed_at").alias("valid_from"), ends.alias("valid_to"),
                       ends.isNull().alias("is_current"))


def order_versions(bronze_orders: DataFrame, spec: TableSpec) -> DataFrame:
    """One cleaned row per (order, landing), with the landing its validity ends at."""
    per_landing = versions_per_landing(bronze_orders, spec)
    nxt = Window.partitionBy(*spec.merge_keys).orderBy("landed_at")
    return per_landing.select(*spec.merge_keys, "order_status", "landed_at",
                              F.lead("landed_at").over(nxt).alias("valid_until"))


def status_history(bronze_orders: DataFrame, spec: TableSpec) -> DataFrame:
    """Per landing: orders known, delivered and still open after it."""
    v = order_versions(bronze_orders, spec)
    status = F.col("order_status")
    delivered = F.coalesce(status == F.lit("delivered"), F.lit(False)).cast("int")
    open_ = (~F.coalesce(status.isin(*CLOSED), F.lit(False))).cast("int")
    starts = v.select(F.col("landed_at").alias("t"), F.lit(1).alias("known"),
                      delivered.alias("delivered"), open_.alias("open"))
    ends = v.where(F.col("valid_until").isNotNull()).select(
        F.col("valid_until").alias("t"), F.lit(-1).alias("known"),
        (-delivered).alias("delivered"), (-open_).alias("open"))
    deltas = starts.unionByName(ends).groupBy("t").agg(
        *[F.sum(c).alias(c) for c in ("known", "delivered", "open")])
    landings = bronze_orders.groupBy(F.col("landed_at").alias("t")).agg(
        F.min("landing_batch").alias("landing_batch"))
    running = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return landings.join(deltas, "t", "left").select(
        F.col("t").alias("landed_at"), "landing_batch",
        *[F.sum(F.coalesce(c, F.lit(0))).over(running).cast(T.LongType()).alias(name)
          for c, name in (("known", "orders"), ("delivered", "delivered_orders"),
                          ("open", "open_orders"))])
