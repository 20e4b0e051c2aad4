"""Remove passages that an earlier document already has, by level-wise doubling.

Documents that share a passage share all its parts. So short windows of words are
looked at first, and only where one of them is repeated elsewhere are windows of
twice the length looked at, until the wanted length is reached or nothing is left.
On the lower levels one short window stands for each long one: the one with the
smallest hash within it, which is the same wherever the long one occurs.

Documents are dealt into batches. A batch sends each distinct hash once, however
many of its documents hold it, and gets back which of them are repeated; so a
passage that is everywhere costs each batch one entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import arrow_schema, ready, steps, text_bytes
from ledgerline.llm.words import split_words, windows

WINDOW = 13
#: No level looks at shorter windows than this; below it, chance repeats abound.
SHORTEST = 6

_SENT = "bucket int, batch int, hashes binary, docs binary"
_SENT_ARROW = pa.schema([("bucket", pa.int32()), ("batch", pa.int32()), ("hashes", pa.binary()), ("docs", pa.binary())])


def levels(length: int) -> list[int]:
    """Window lengths from short to long, each at most twice the one before."""
    out = [length]
    while -(-out[0] // 2) >= SHORTEST:
        out.insert(0, -(-out[0] // 2))
    return out


class _Windows:
    """The long windows of a batch of documents and what stands for them on each level."""

    def __init__(self, batch: pa.Table, length: int, below: int | None, found: np.ndarray | None,
                 level: int | None = None) -> None:
        doc, first, key, exact, self.words = [], [], [], [], []
        ids = batch.column("doc_id")
        known, ids = ids.is_valid().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
        at = 0
        for part in steps(batch.combine_chunks().to_batches()):
            words = split_words(*text_bytes(part.column("text")))
            start, hashes = windows(words, length)
            use = known[at + words.text[start]]
            if below is not None and len(start):
                use &= _among(_standing(words, start, below, length), found)
            start, hashes = start[use], hashes[use]
            doc.append(at + words.text[start])
            first.append(start - np.searchsorted(words.text, words.text[start]))
            exact.append(hashes)
            key.append(hashes if level in (None, length) or not len(start) else _standing(words, start, level, length))
            self.words.append(np.bincount(words.text, minlength=part.num_rows))
            at += part.num_rows
        none = [np.zeros(0, np.int64)]
        self.words = np.concatenate(self.words or none)
        self.row, self.first = np.concatenate(doc or none), np.concatenate(first or none)
        self.hash = np.concatenate(exact or none).astype(np.uint64)
        self.key = np.concatenate(key or none).astype(np.uint64)
        self.doc = ids[self.row] if len(self.row) else none[0]

    def earliest(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys with their smallest and largest document, and each window's place among them."""
        order = np.lexsort((self.doc, keys))
        sorted_keys, docs = keys[order], self.doc[order]
        new = np.ones(len(order), bool)
        new[1:] = sorted_keys[1:] != sorted_keys[:-1]
        at = np.flatnonzero(new)
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(new) - 1
        return sorted_keys[at], docs[at], docs[np.append(at[1:], len(order))[: len(at)] - 1], place


def _standing(words, start: np.ndarray, short: int, length: int) -> np.ndarray:
    """For each long window, the smallest hash of the short windows within it."""
    own, hashes = windows(words, short)
    every = np.full(len(words.hash) + 1, np.iinfo(np.uint64).max, np.uint64)
    every[own] = hashes
    least = every[start]
    for k in range(1, length - short + 1):
        np.minimum(least, every[start + k], out=least)
    return least


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _send(own: _Windows, batch: int, buckets: int, last: bool) -> pa.Table:
    """A batch's distinct hashes by bucket, with their smallest document.

    On the levels below the last, a hash that several documents of the batch hold
    is sent with -1: it is repeated, whatever other batches have.
    """
    keys, low, high, _ = own.earliest(own.key)
    docs = low if last else np.where(low < high, -1, low)
    bucket = (keys >> np.uint64(33)).astype(np.int64) % buckets
    order = np.argsort(bucket, kind="stable")
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    keys, docs = keys[order], docs[order]
    rows = [(b, batch, keys[i:j].tobytes(), docs[i:j].tobytes()) for b, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
    return pa.Table.from_pylist([dict(zip(("bucket", "batch", "hashes", "docs"), r)) for r in rows], _SENT_ARROW)


def _senders(level: int, below: int | None, length: int, buckets: int) -> tuple[Callable, Callable]:
    """What a batch does on a level: without and with answers of the level below."""
    def first(key: tuple, batch: pa.Table) -> pa.Table:
        return _send(_Windows(batch, length, None, None, level), key[0].as_py(), buckets, level == length)

    def further(key: tuple, batch: pa.Table, known: pa.Table) -> pa.Table:
        own = _Windows(batch, length, below, _found(known)[0], level)
        return _send(own, key[0].as_py(), buckets, level == length)

    return first, further


def _answer(last: bool) -> Callable[[pa.Table], pa.Table]:
    """What each batch learns of its hashes in a bucket."""
    def answer(bucket: pa.Table) -> pa.Table:
        keys, docs = _joined(bucket.column("hashes"), np.uint64), _joined(bucket.column("docs"), np.int64)
        sizes = pa.compute.binary_length(bucket.column("hashes")).to_numpy() // 8
        batch = np.repeat(np.arange(len(sizes)), sizes)
        order = np.lexsort((docs, keys))
        new = np.ones(len(order), bool)
        new[1:] = keys[order[1:]] != keys[order[:-1]]
        group = np.cumsum(new) - 1
        first = docs[order[new]][group]
        if last:  # an earlier document in another batch
            tell = first < docs[order]
        else:
            tell = (np.bincount(group)[group] > 1) | (docs[order] == -1)
        order, first = order[tell], first[tell]
        by_batch = np.argsort(batch[order], kind="stable")
        order, first = order[by_batch], first[by_batch]
        ends = np.searchsorted(batch[order], np.arange(len(sizes) + 1))
        names = bucket.column("batch").to_pylist()
        rows = [{"bucket": 0, "batch": names[b], "hashes": keys[order[i:j]].tobytes(), "docs": first[i:j].tobytes()}
                for b, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
        return pa.Table.from_pylist(rows, _SENT_ARROW)
    return answer


def _found(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, docs = _joined(answers.column("hashes"), np.uint64), _joined(answers.column("docs"), np.int64)
    order = np.argsort(keys)
    return keys[order], docs[order]


def _covered(batch: pa.Table, answers: pa.Table, length: int) -> list[np.ndarray | None]:
    """For each document of a batch, which of its words to remove; None for no word."""
    keys, earlier = _found(answers)
    own = _Windows(batch, length, None, None)
    # Windows that repeat neither here nor elsewhere fall away before the sort.
    distinct, low, _, place = own.earliest(own.hash)
    if len(keys):
        at = np.minimum(np.searchsorted(keys, distinct), len(keys) - 1)
        low = np.where(keys[at] == distinct, np.minimum(low, earlier[at]), low)
    repeated = low[place] < own.doc if len(place) else np.zeros(0, bool)
    row, first = own.row[repeated], own.first[repeated]
    begin = np.concatenate([[0], np.cumsum(own.words + 1)])
    change = np.zeros(begin[-1] + 1, np.int64)
    np.add.at(change, begin[row] + first, 1)
    np.add.at(change, begin[row] + first + length, -1)
    covered, touched = np.cumsum(change) > 0, np.zeros(batch.num_rows, bool)
    touched[row] = True
    return [covered[begin[i]:begin[i] + own.words[i]] if touched[i] else None for i in range(batch.num_rows)]


def _deduplicate(docs: DataFrame, length: int, schema: str, finish: Callable[[pa.Table, list], pa.Table]) -> DataFrame:
    spark = ready(docs.sparkSession)
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Every level reads the same dealt documents, which Spark shuffles once.
    dealt = docs.withColumn("_batch", F.pmod(F.xxhash64("doc_id"), F.lit(2 * width)).cast("int")).repartition(width, "_batch")
    answers, below = None, None
    for level in levels(length):
        first, further = _senders(level, below, length, width)
        groups = dealt.groupBy("_batch")
        sent = (groups.applyInArrow(first, _SENT) if answers is None
                else groups.cogroup(answers.groupBy("batch")).applyInArrow(further, _SENT))
        answers, below = sent.groupBy("bucket").applyInArrow(_answer(level == length), _SENT), level

    def remove(batch: pa.Table, known: pa.Table) -> pa.Table:
        return finish(batch, _covered(batch, known, length) if batch.num_rows else [])

    return dealt.groupBy("_batch").cogroup(answers.groupBy("batch")).applyInArrow(remove, schema)


def repeated_passage_digests(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """What stays of each document: doc_id, n_words, n_removed, kept_sha256.

    A word is removed if a window of ``length`` words that covers it also starts
    in a document with a smaller doc_id. The digest is of the kept words joined by
    one space. A null or empty text has no words. Rows that repeat a doc_id do not
    count as earlier than each other; a row without doc_id neither loses words nor
    costs others theirs.
    """
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    arrow = arrow_schema(schema)

    def finish(batch: pa.Table, covered: list) -> pa.Table:
        rows = []
        for doc, text, gone in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist(), covered):
            words = (text or b"").split()
            kept = words if gone is None else list(compress(words, ~gone))
            rows.append({"doc_id": doc, "n_words": len(words), "n_removed": len(words) - len(kept),
                         "kept_sha256": hashlib.sha256(b" ".join(kept)).hexdigest()})
        return pa.Table.from_pylist(rows, arrow)

    return _deduplicate(docs.select("doc_id", "text"), length, schema, finish)


def remove_repeated_passages(docs: DataFrame, length: int = WINDOW) -> DataFrame:
    """The documents without passages that an earlier one has; all rows and columns stay.

    White space stays as it is around kept words; a text that loses nothing is unchanged.
    """
    names = docs.columns

    def finish(batch: pa.Table, covered: list) -> pa.Table:
        texts = batch.column("text").to_pylist()
        for i, gone in enumerate(covered):
            if gone is not None:
                texts[i] = _without(texts[i], gone)
        at = names.index("text")
        return batch.select(names).set_column(at, "text", pa.array(texts, batch.column("text").type))

    return _deduplicate(docs, length, docs.schema, finish)


def _without(text: str, gone: np.ndarray) -> str:
    """A text less the marked words, each with the white space that follows it."""
    data = np.frombuffer(text.encode(), np.uint8)
    start = split_words(data, np.array([0, len(data)])).start
    size = np.diff(np.append(start, len(data)))
    return data[np.concatenate([np.ones(start[0], bool), np.repeat(~gone, size)])].tobytes().decode()
