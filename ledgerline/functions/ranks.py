"""Exact global ranks without sorting all rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stored


def rows_below(df: DataFrame, value: Column) -> DataFrame:
    """Per distinct ``value``: how many rows of ``df`` have a smaller one (NULL is smallest).

    Rows are counted per value, the values are dealt to ranges, and a running count
    within each range is added to that of the ranges before it. Returns value and below.
    """
    ranges = df.groupBy(value.alias("value")).count().repartitionByRange(F.col("value").asc_nulls_first())
    ranges = stored(ranges.withColumn("part", F.spark_partition_id()), "ranks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = ranges.groupBy("part").agg(F.sum("count").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("part").orderBy(F.col("value").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("start") + F.coalesce(F.sum("count").over(within), F.lit(0))
    return ranges.join(F.broadcast(starts), "part").select("value", below.alias("below"))
