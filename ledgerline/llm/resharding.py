"""Move documents between shards so that all become equally large at the least cost.

The sizes of the old shards and the capacities of the new ones make up a small
transport network, in which staying is free and moving costs its bytes. A
minimum-cost flow through it says how many bytes go from where to where; blocks of
documents then fill these transfers. A second round evens out the rest with the
smallest documents, since they cut finest.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored

SHARDS = 24
#: Bytes that a document takes besides its text.
OVERHEAD = 8
#: Documents of a size class that are ordered together.
BLOCK = 1_000_000


def least_transfers(sizes: list[int], capacities: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard, with the fewest bytes moved.

    Cheapest augmenting paths, found by relaxing the edges of the residual network.
    """
    olds, news = len(sizes), len(capacities)
    source, sink = olds + news, olds + news + 1
    room = {(source, i): n for i, n in enumerate(sizes)} | {(olds + j, sink): n for j, n in enumerate(capacities)}
    room |= {(i, olds + j): min(sizes[i], capacities[j]) for i in range(olds) for j in range(news)}
    cost = {(a, b): int(a < olds <= b < source and b - olds != a) for a, b in room}
    cost |= {(b, a): -c for (a, b), c in cost.items()}
    room |= {(b, a): 0 for a, b in list(room)}
    while True:
        distance, before = {source: 0}, {}
        changed = True
        while changed:
            changed = False
            for (a, b), free in room.items():
                if free and a in distance and distance[a] + cost[a, b] < distance.get(b, math.inf):
                    distance[b], before[b], changed = distance[a] + cost[a, b], a, True
        if sink not in before:
            return {(i, j): n for i in range(olds) for j in range(news) if (n := room[olds + j, i])}
        path, at = [], sink
        while at != source:
            path.append((before[at], at))
            at = before[at]
        amount = min(room[edge] for edge in path)
        for a, b in path:
            room[a, b] -= amount
            room[b, a] += amount


def _balanced(rows: DataFrame, shards: int, by_size: bool) -> DataFrame:
    """One round: give every row of (doc_id, size, text_crc32, shard, origin) its new shard.

    Transfers take rows of all sizes alike, or else the smallest first.
    """
    spark, parts = rows.sparkSession, (1 if by_size else 16) + rows.count() // BLOCK
    rows = rows.withColumn("_class", F.floor(4 * F.log2("size")) if by_size else F.lit(0).cast("long")).withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    block = ["shard", "_class", "_part"]
    sums = sorted(tuple(r) for r in rows.groupBy(*block).agg(F.sum("size")).collect())
    sizes, starts = [0] * shards, []
    for shard, kind, part, size in sums:
        starts.append((shard, kind, part, sizes[shard]))
        sizes[shard] += size
    total = sum(sizes)
    flow = least_transfers(sizes, [total // shards + (j < total % shards) for j in range(shards)])
    ranges = []  # of bytes of an old shard; what stays comes last
    for i in range(shards):
        at = 0
        for j in sorted((j for a, j in flow if a == i), key=lambda j: (j == i, j)):
            ranges.append((i, at, j))
            at += flow[i, j]
    steps = {}
    for i, at, j in ranges:
        steps.setdefault(i, []).append((at, j))
    begin = spark.createDataFrame([(*s, [list(x) for x in steps[s[0]]]) for s in starts],
                                  "shard int, _class long, _part long, _start long, _steps array<array<long>>")
    order = Window.partitionBy(*block).orderBy(*(["size"] if by_size else []), "doc_id", "text_crc32").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_start") + F.sum("size").over(order) - F.col("size") / 2
    new = F.element_at(F.filter("_steps", lambda s: s[0] <= F.col("_middle")), -1)[1].cast("int")
    # One row per block: at most shards times size classes, and one more for every million documents.
    return (rows.join(F.broadcast(begin), block).withColumn("_middle", middle).withColumn("shard", new)
            .select("doc_id", "size", "text_crc32", "shard", "origin"))


def reshard(docs: DataFrame, shards: int = SHARDS, now: str = "source") -> DataFrame:
    """Give every document a shard so that the shards' bytes are nearly equal.

    Documents lie in old shards by the checksum of the column ``now``, as an ingest
    by origin leaves them. Returns doc_id, size, text_crc32, origin (the old shard),
    shard and slot, its gapless place there. A null text has no bytes. Every row is
    placed, repeated ones too.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    old = F.pmod(F.crc32(F.coalesce(F.col(now).cast("string"), F.lit("")).cast("binary")), F.lit(shards)).cast("int")
    rows = stored(docs.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                              F.crc32(text).alias("text_crc32"), old.alias("shard"), old.alias("origin")), "sizes")
    if rows.isEmpty():
        return rows.withColumn("slot", F.lit(0).cast("long"))
    for by_size in (False, True):
        rows = stored(_balanced(rows, shards, by_size), "shards")
    return _with_slots(rows)


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard without gaps, in parts that are numbered side by side."""
    parts = 16 + rows.count() // BLOCK
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    counts = rows.groupBy("shard", "_part").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_part")) - F.col("count")
    first = counts.select("shard", "_part", before.alias("_first"))
    place = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id", "text_crc32"))
    return rows.withColumn("_place", place).join(F.broadcast(first), ["shard", "_part"]).select(
        "doc_id", "size", "text_crc32", "origin", "shard", (F.col("_first") + F.col("_place") - 1).alias("slot"))


def _free_name(name: str, taken: list[str]) -> str:
    """``name`` with as many ``old_`` before it as it takes to clash with nothing."""
    while name.lower() in (t.lower() for t in taken):
        name = f"old_{name}"
    return name


def write_changed_shards(docs: DataFrame, plan: DataFrame, path: str) -> list[int]:
    """Write the documents of every shard that gains or loses some to ``path``/shard=N.

    Each row keeps its columns and gets ``slot``, its place in the shard; columns of
    ``docs`` named shard or slot are written as old_shard and old_slot. Returns the
    numbers of those shards; the files of all others stay as they are.
    """
    for name in ("shard", "slot"):
        if name in [c.lower() for c in docs.columns]:
            docs = docs.withColumnRenamed(name, _free_name(name, [*docs.columns, "shard", "slot"]))
    moved = plan.where("origin != shard")
    changed = sorted(r[0] for r in moved.select(F.explode(F.array("origin", "shard"))).distinct().collect())
    place = plan.select(F.col("doc_id").alias("_doc"), F.col("text_crc32").alias("_crc"), "shard", "slot")
    crc = F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_doc"), crc.alias("_crc"))
    keys = ["_doc", "_crc"]
    if not place.groupBy(*keys).count().where("count > 1").isEmpty():
        # Rows that repeat a document are numbered, so that each takes one of their places; the
        # order is fixed, so that a repeated task numbers them alike.
        copies = Window.partitionBy(*keys)
        place = place.withColumn("_copy", F.row_number().over(copies.orderBy("shard", "slot")))
        rows = rows.withColumn("_copy", F.row_number().over(copies.orderBy(F.xxhash64("_row"))))
        keys = [*keys, "_copy"]
    same = [rows[c].eqNullSafe(place[c]) for c in keys]
    (rows.join(place.where(F.col("shard").isin(changed)), same).select("_row.*", "slot", "shard")
     .hint("rebalance", "shard").write.partitionBy("shard").option("compression", "zstd").parquet(path))
    return changed


def rewrite_shards(docs: DataFrame, path: str, shards: int = SHARDS, now: str = "source") -> DataFrame:
    """Even out the shards of ``docs`` and write those that change to ``path``.

    Returns doc_id, size, text_crc32, shard and slot of every row: read back from the
    written files, and from the plan for shards that stay as they are.
    """
    plan = reshard(docs, shards, now)
    changed = write_changed_shards(docs, plan, path)
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    files = docs.sparkSession.read.schema(docs.select("doc_id", "text").schema.add("slot", "long").add("shard", "integer")).parquet(path)
    written = files.select("doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                           F.crc32(text).alias("text_crc32"), "shard", "slot")
    return written.unionByName(plan.where(~F.col("shard").isin(changed)).select(*written.columns))
