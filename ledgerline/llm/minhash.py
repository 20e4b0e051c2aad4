"""Near-duplicate documents by fast similarity sketching.

A sketch has a fixed number of places. In each round every shingle of a document
is thrown at one place by a fresh hash and the smallest value stays; places filled
in an earlier round are settled. After as many rounds as there are places, each
further round fills one place for certain. So every place is filled, two sketches
agree on a place with the probability of their sets' similarity, and long texts
need only a round or two. Places are grouped into bands; documents that agree on a
whole band are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import arrow_schema, ready, steps, stored, text_bytes
from ledgerline.llm.components import connected_components
from ledgerline.llm.words import LOWER, Words, _run_hashes, mix, split_words, windows

SHINGLE_WORDS = 5
#: A pair of similarity 0.75 shares no band with a probability of 2 in 100,000.
BANDS, BAND_PLACES = 40, 5
PLACES = BANDS * BAND_PLACES
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Shingles are counted in 2**COUNT_BITS slots of a fixed table to tell common ones from rare ones.
COUNT_BITS = 20

_SEEDS = np.random.default_rng(5).integers(0, 2**63, 2 * PLACES, dtype=np.uint64)
_WEIGHTS = np.random.default_rng(6).integers(0, 2**63, (BANDS, BAND_PLACES), dtype=np.uint64) | np.uint64(1)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct shingle, in order of both.

    A text with fewer words than a shingle has one, its whole word sequence.
    """
    data, offsets = text_bytes(column)
    words: Words = split_words(LOWER[data], offsets)
    first, hashes = windows(words, SHINGLE_WORDS)
    text = words.text[first]
    count = np.bincount(words.text, minlength=len(column))
    short = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    if len(short):
        start = np.searchsorted(words.text, short)
        text = np.concatenate([text, short])
        hashes = np.concatenate([hashes, _run_hashes(words.hash, start, start + count[short], 0xD6E8FEB86659FD93)])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def sketches(text: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """The filled places of each of n sets."""
    empty = np.iinfo(np.uint64).max
    places = np.full((n, PLACES), empty, np.uint64)
    flat = places.reshape(-1)
    for round_ in range(2 * PLACES):
        if not len(text):
            break
        h = mix(hashes ^ _SEEDS[round_])
        at = h % np.uint64(PLACES) if round_ < PLACES else np.uint64(round_ - PLACES)
        value = (np.uint64(round_) << np.uint64(54)) | (h >> np.uint64(10))
        np.minimum.at(flat, text * PLACES + at.astype(np.int64), value)
        open_ = (places == empty).any(1)[text]
        text, hashes = text[open_], hashes[open_]
    return places


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, number of shingles, a 128-bit key of the set, and the hash of each band."""
    ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            n = part.num_rows
            text, hashes = shingles(part.column("text"))
            count = np.bincount(text, minlength=n)
            key = np.zeros((n, 2), np.uint64)
            for k, salt in enumerate((0, 0xA0761D6478BD642F)):
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes ^ np.uint64(salt)))])
                ends = np.cumsum(count)
                key[:, k] = sums[ends] - sums[ends - count]
            bands = mix((sketches(text, hashes, n).reshape(n, BANDS, BAND_PLACES) * _WEIGHTS).sum(2)).view(np.int64)
            keys = key.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(count), pa.array([keys[16 * i:16 * i + 16] for i in range(n)]),
                 pa.array([b if c else None for b, c in zip(bands, count)], pa.list_(pa.int64()))], schema=arrow)

    schema = "doc_id long, n_shingles long, set_key binary, bands array<long>"
    arrow = arrow_schema(schema)
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs of documents (a, b) whose full shingle sets are alike enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for half in steps(batches, "text_a") for p in steps([half], "text_b")):
            (ta, ha), (tb, hb) = shingles(part.column("text_a")), shingles(part.column("text_b"))
            text, hashes = np.concatenate([ta, tb]), np.concatenate([ha, hb])
            order = np.lexsort((hashes, text))
            text, hashes = text[order], hashes[order]
            same = (text[1:] == text[:-1]) & (hashes[1:] == hashes[:-1])
            common = np.bincount(text[1:][same], minlength=part.num_rows)
            union = np.bincount(text, minlength=part.num_rows) - common
            linked = pa.array((common > 0) & (100 * common >= PERCENT * union))
            yield part.select(["a", "b"]).filter(linked)

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near copies: doc_id, n_shingles, component_id, kept.

    Documents with equal shingle sets count as one from the start. Within a band's
    bucket all are first compared with its smallest document, so a large group of
    copies costs one comparison each. Where this leaves a bucket in different groups,
    its documents are compared with those of other groups that share a shingle rare
    enough to allow a link. Many documents around one common passage so cost no
    comparisons with each other, and no link between groups is lost.

    ``component_id`` is the smallest doc_id reachable over links. A document
    without words is linked with nothing. Rows that repeat a doc_id belong to one
    document and are returned each. A row without doc_id is kept, without a group.
    """
    signed = stored(signatures(docs), "signatures")
    classes = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
               .agg(F.min(F.struct("doc_id", "bands")).alias("first")).select("set_key", "first.*"))
    entries = classes.select("doc_id", F.explode("bands").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    shared = stored(entries.join(hubs.drop("last"), "bucket"), "buckets")
    texts = stored(docs.select("doc_id", "text").join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "texts")

    links = stored(confirmed(shared.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
                             .distinct(), texts), "links")
    groups = connected_components(links)
    apart = _apart(shared, groups)
    if not apart.isEmpty():
        pairs = _possible_links(apart.join(texts, "doc_id"))
        groups = connected_components(links.union(confirmed(pairs, texts)))

    reached = (classes.select("set_key", F.col("doc_id").alias("node")).join(groups, "node", "left")
               .select("set_key", F.coalesce("component", "node").alias("component")))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component"))
    return signed.drop("bands").join(reached, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, with all its columns.

    Rows that repeat both doc_id and text are reduced to one as well.
    """
    dropped = stored(near_duplicates(docs), "groups").where("not kept").select(F.col("doc_id").alias("_dropped"))
    order = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(*(c for c in docs.columns if c != "text"))
    kept = docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")
    return kept.withColumn("_copy", F.row_number().over(order)).where("_copy = 1").drop("_copy")


def _apart(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Documents of buckets that hold more than one group, each with its group: doc_id, component."""
    placed = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    return stored(placed.join(mixed, "bucket").select("doc_id", "component").distinct(), "apart")


def _shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall in each slot of a table of fixed size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for part in steps(batches):
            slots = (shingles(part.column("text"))[1] >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
            counts += np.bincount(slots, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["slot", "n"])

    table = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return counts


def _possible_links(docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents of different groups whose sets may be alike enough.

    ``docs`` has doc_id, component and text. All shingles have one order, rare ones
    first. Two sets that are alike enough have their first common shingle near the
    start of both: what follows it must hold the rest of the intersection. For the
    smaller set that start is shorter, as its partner is at least as large.
    """
    counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in steps(batches):
            text, hashes = shingles(part.column("text"))
            common = counts.value[(hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]
            order = np.lexsort((hashes, common, text))
            text, hashes = text[order], hashes[order]
            size = np.bincount(text, minlength=part.num_rows)
            after = np.cumsum(size)[text] - np.arange(len(text))  # shingles from this one on
            size = size[text]
            early = np.flatnonzero(100 * after >= PERCENT * size)
            doc = pa.array(text[early])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(doc), part.column("component").take(doc), pa.array(hashes[early].view(np.int64)),
                 pa.array(size[early]), pa.array(after[early])], schema=arrow)

    schema = "doc_id long, component long, shingle long, size long, after long"
    arrow = arrow_schema(schema)
    starts = stored(docs.select("doc_id", "component", "text").mapInArrow(run, schema), "rare-shingles")
    small = starts.where(f"{100 + PERCENT} * after >= {2 * PERCENT} * size").alias("s")
    pairs = small.join(starts.alias("l"), F.expr(f"""
        s.shingle = l.shingle and s.component != l.component
        and (s.size < l.size or s.size = l.size and s.doc_id < l.doc_id)
        and {100 + PERCENT} * least(s.after, l.after) >= {PERCENT} * (s.size + l.size)"""))
    return stored(pairs.select(F.col("s.doc_id").alias("a"), F.col("l.doc_id").alias("b")).distinct(), "pairs")
