"""Audit how text filters interact: what each removes, alone and after others, in every order.

Each document's failures are one bit mask, so all orders follow from the counts of
the masks. Whether an earlier document holds the same text is found by tries:
copies are merged where they lie, whole texts are dealt to tasks by ranges of their
beginnings, and each task's trie keeps the smallest id of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import arrow_schema, ready, stored
from ledgerline.llm.text_trie import TextTrie
from ledgerline.operators.joins import join_small

FILTERS = "ABCDE"
#: Bytes of different texts that one trie is meant to hold.
TASK_BYTES = 16 << 20
#: Bytes of a text's beginning that first decide on its range, and how much longer the next try is.
PREFIX, LONGER = 8, 8


def rule_failures() -> Column:
    """Bits of the filters that the text itself decides; a null text is an empty one.

    A: under 50 words. B: fewer than 65 different words per 100. C: more than 5
    capitals A-Z per 100 characters. D: one of the signs ``#$%&*|``.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
              100 * capitals > 5 * F.char_length(text), text.rlike(r"[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))


def _merge(batches: Iterator[pa.RecordBatch], most: float) -> Iterator[tuple[bytes, tuple]]:
    """Different texts with their smallest id and their hash, from tries of up to ``most`` bytes."""
    trie = TextTrie()
    for batch in batches:
        for text, *value in zip(*(c.to_pylist() for c in batch.columns)):
            trie.add(text, tuple(value))
            if trie.size >= most:
                yield from trie
                trie = TextTrie()
    yield from trie


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 32 + (len(row[0]) if isinstance(row[0], bytes) else 0)
        if size >= 4 << 20:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _range_keys(texts: DataFrame, task_bytes: int) -> DataFrame:
    """Add ``key``: a beginning of each text, longer where too many bytes share a shorter one.

    Equal texts get equal keys. A key that many texts share in full stays as it is.
    """
    length = PREFIX
    texts = texts.withColumn("key", F.substring("text", 1, length))
    while True:
        full = texts.groupBy("key").agg(F.sum(F.octet_length("text") + 64).alias("bytes"), F.max(F.octet_length("text")).alias("longest"))
        full = stored(full.where((F.col("bytes") > task_bytes) & (F.col("longest") > length)).select("key", F.lit(True).alias("full")), "prefixes")
        if full.isEmpty():
            return texts
        length *= LONGER
        texts = join_small(texts, full, "key").select(
            "text", "doc_id", "hash", F.when(F.col("full"), F.substring("text", 1, length)).otherwise(F.col("key")).alias("key"))


def first_holders(docs: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """``doc_id`` and ``hash`` of the text for the smallest id that holds each different text.

    Takes the columns doc_id, text and hash. Rows without an id take no part.
    """
    ready(docs.sparkSession)
    both, ids = "text binary, doc_id long, hash long", "doc_id long, hash long"
    both_arrow, ids_arrow = arrow_schema(both), arrow_schema(ids)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((text, *value) for text, value in _merge(batches, task_bytes)), both_arrow)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((value for _, value in _merge(batches, float("inf"))), ids_arrow)

    own = docs.where("doc_id is not null").select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), "doc_id", "hash")
    merged = stored(own.mapInArrow(merge, both), "texts")
    size = merged.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    ranged = _range_keys(merged, task_bytes).repartitionByRange(1 + size // task_bytes, "key")
    return ranged.select("text", "doc_id", "hash").mapInArrow(find, ids)


def failure_masks(docs: DataFrame, labels: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Documents per part and mask of failed filters: part, mask, docs, good, toxic.

    A part is a value of ``source``, null being the empty string. Rows without an id
    repeat no other row and have no labels; of repeated labels the largest counts.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    masks = stored(docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                               rule_failures().alias("mask"), text_hash.alias("hash")), "failures")
    first = first_holders(docs.select("doc_id", "text", text_hash.alias("hash")), task_bytes).withColumn("first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    known = (masks.where("doc_id is not null").join(first, ["doc_id", "hash"], "left").join(marks, "doc_id", "left")
             .select("part", (F.col("mask") + F.when(F.col("first"), 0).otherwise(1 << FILTERS.index("E"))).alias("mask"), "quality", "toxic"))
    nameless = masks.where("doc_id is null").select("part", "mask", F.lit(None).cast("int").alias("quality"), F.lit(None).cast("int").alias("toxic"))
    return known.union(nameless).groupBy("part", "mask").agg(
        F.count("*").alias("docs"), F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("toxic") == 1).alias("toxic"))


def every_order(masks: DataFrame) -> DataFrame:
    """What each step of each order of the filters does to each part, from the counts of the masks.

    ``shapley`` needs no orders: a document that fails m filters is removed by each of
    them in one m-th of all orders.
    """
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = [(order, i + 1, sum(1 << FILTERS.index(f) for f in order[:i]), 1 << FILTERS.index(order[i]))
             for order in orders for i in range(len(FILTERS))]
    literal = ", ".join(f"struct('{o}' AS filter_order, {s} AS step, {b} AS earlier, {f} AS own)" for o, s, b, f in steps)
    rows = masks.select("*", F.expr(f"inline(array({literal}))"))
    fails = F.col("mask").bitwiseAND(F.col("own")) != 0
    gone = F.col("mask").bitwiseAND(F.col("earlier")) != 0

    def total(what: str | Column, where: Column) -> Column:
        return F.sum(F.when(where, F.col(what) if isinstance(what, str) else what).otherwise(0)).cast("long")

    share = F.expr(f"docs * {len(orders)} div greatest(1, bit_count(mask))")
    return rows.groupBy("part", "filter_order", "step").agg(
        total("docs", ~fails & ~gone).alias("kept"), total("docs", fails & ~gone).alias("removed"),
        total("docs", fails & gone).alias("redundant"), total("docs", F.col("mask") == F.col("own")).alias("unique_fails"),
        total("good", fails & ~gone).alias("good_lost"), total("toxic", fails & ~gone).alias("toxic_lost"),
        total(share, fails).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Effects of every step of every order of the five filters, per part; no documents give no rows."""
    return every_order(failure_masks(docs, labels, task_bytes))
