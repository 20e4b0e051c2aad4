"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of an edge.

    ``edges`` has the long columns ``a`` and ``b``. In turn, every node hands its
    larger neighbours, then its smaller ones, on to the smallest node it knows.
    That leaves one star per component after a number of steps that grows with
    the logarithm of its size. Nodes without an edge to another are not returned.
    """
    a, b = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    links = stored(edges.where("a != b").select(a, b).distinct(), "links")
    mark = _mark(links)
    while True:
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        larger = (both.where("other > node").join(least, "node")
                  .where("other != least").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").select(
            F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        links = stored(smaller.where("high != low").distinct(), "links")
        before, mark = mark, _mark(links)
        if mark == before:
            roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return links.toDF("node", "component").union(roots)


def _mark(links: DataFrame) -> tuple:
    """Number of links and a checksum that does not depend on their order."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
