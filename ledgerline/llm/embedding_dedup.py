"""Near-duplicate vectors by the signs of random projections.

Vectors at a small angle fall on the same side of most random planes. Several
tables each hash a vector to the signs of a few planes; vectors that meet in a
bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import ready, stored
from ledgerline.llm.components import connected_components

#: Vectors of a bucket that are compared at once; larger buckets are split into pairs of blocks.
BLOCK = 2_000


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct ids and vectors without those that are null, zero or not finite."""
    v = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return v.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)).distinct()


def tables_for(n: int, threshold: float, missed: float) -> tuple[int, int]:
    """Planes per table and number of tables for n vectors.

    Buckets keep their expected size as n grows; enough tables follow for a pair
    at the threshold to meet in none with the probability ``missed``.
    """
    planes = max(4, min(24, round(math.log2(max(n, 1) / 200))))
    meet = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - meet))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, missed: float = 0.001) -> DataFrame:
    """Links by cosine and their groups: vec_id, n_links, component_id, kept.

    Equal vectors are compared once and counted as often as they occur. Every
    row of the input is answered; one that is null, zero or holds missing or
    non-finite components is linked with nothing.
    """
    ready(vectors.sparkSession)
    own = stored(usable(vectors), "vectors")
    classes = stored(own.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-classes")
    planes, tables = tables_for(classes.count(), threshold, missed)
    met = stored(_compare(classes, planes, tables, threshold), "vector-links")
    groups = connected_components(met.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    by_class = classes.join(links, "node", "left").join(groups, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    answers = own.join(by_class, "embedding").groupBy("vec_id").agg(
        F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(answers, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _compare(classes: DataFrame, planes: int, tables: int, threshold: float) -> DataFrame:
    """For each vector of a bucket with links: how many it found there first, and a node of its group."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            x = np.array(part.column("embedding").to_pylist())
            if not len(x):
                continue
            normal = np.random.default_rng(planes).standard_normal((x.shape[1], tables * planes))
            bits = (x @ normal > 0).reshape(len(x), tables, planes)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list((bits @ (1 << np.arange(planes))).astype(np.int32)))],
                                             ["embedding", "node", "copies", "signs"])

    signed = stored(classes.mapInArrow(sign, "embedding array<double>, node long, copies long, signs array<int>"), "vector-signs")
    entries = signed.select("*", F.posexplode("signs").alias("table", "bucket"))
    sizes = (signed.select(F.posexplode("signs").alias("table", "bucket")).groupBy("table", "bucket").count()
             .where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = (entries.join(sizes, ["table", "bucket"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("blocks", "other"))

    def links(key: tuple, group: pa.Table) -> pa.Table:
        table, _, low, high = (k.as_py() for k in key)
        block = group.column("block").to_numpy()
        rows, columns = np.flatnonzero(block == low), np.flatnonzero(block == high)
        x = np.array(group.column("embedding").to_pylist())
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        node, copies = group.column("node").to_numpy(), group.column("copies").to_numpy()
        near = x[rows] @ x[columns].T >= threshold
        if low == high:
            np.fill_diagonal(near, False)
        if near.any():
            signs = np.array(group.column("signs").to_pylist(), np.int32)
            first = near.copy()  # pairs that no earlier table has brought together
            for t in range(table):
                first &= signs[rows, t][:, None] != signs[columns, t][None]
        else:
            first = near
        count = np.zeros(len(node), np.int64)
        count[rows] = first @ copies[columns]
        if low != high:
            count[columns] = copies[rows] @ first
        root, linked = node.copy(), np.flatnonzero(near.any(1))
        near = near[linked]
        while len(linked):
            before = root.copy()
            for i, own in zip(rows[linked], near):
                meets = columns[own]
                root[i] = least = min(root[i], root[meets].min())
                root[meets] = np.minimum(root[meets], least)
            if (before == root).all():
                break
        keep = (count > 0) | (root != node)
        return pa.table({"node": node[keep], "links": count[keep], "root": root[keep]})

    return dealt.groupBy("table", "bucket", "low", "high").applyInArrow(links, "node long, links long, root long")
