"""Merge scenarios on small made-up tables."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators.upsert import merge, stamp
from ledgerline.functions.ordering import latest_per_key

NOW = dt.datetime(2020, 1, 1)


def _rows(df):
    return sorted((tuple(r[:-1]) for r in df.collect()), key=str)


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    changes = stamp(spark.createDataFrame([(2, "B"), (3, "c")], "k int, v string"), NOW)
    assert _rows(merge(target, changes, ["k"])) == [(1, "a"), (2, "B"), (3, "c")]


def test_composite_key_and_whole_row(spark):
    target = spark.createDataFrame([("o1", 1, "x"), ("o1", 2, "y")], "o string, i int, v string")
    changes = stamp(spark.createDataFrame([("o1", 2, None)], "o string, i int, v string"), NOW)
    assert _rows(merge(target, changes, ["o", "i"])) == [("o1", 1, "x"), ("o1", 2, None)]


def test_repeated_source_key_keeps_newest(spark):
    raw = spark.createDataFrame([(2, "B", 1), (2, "C", 2)], "k int, v string, landed_at int")
    changes = stamp(latest_per_key(raw, ["k"]), NOW)
    target = spark.createDataFrame([(2, "b", 0)], "k int, v string, landed_at int")
    assert _rows(merge(target, changes, ["k"])) == [(2, "C", 2)]


def test_null_key_merged_twice_is_one_row_and_idempotent(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    changes = stamp(spark.createDataFrame([(None, "n")], "k int, v string"), NOW)
    once = merge(target, changes, ["k"])
    twice = merge(once, changes, ["k"])
    assert _rows(once) == _rows(twice) == sorted([(1, "a"), (None, "n")], key=str)
