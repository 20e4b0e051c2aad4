"""Rebuilding silver on a few made-up orders."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import refine
from ledgerline.plans import commerce
from ledgerline.plans.layers import Lakehouse
from ledgerline.session import new_run_root
from ledgerline.sources.landing import LandingTables
from ledgerline.sources.storage import TableStore

FIRST, LAST = dt.datetime(2018, 1, 1), dt.datetime(2018, 2, 1)
VERSIONS = [("a", "created", FIRST), ("a", "shipped", LAST), ("b", "created", FIRST), ("c", "created", LAST),
            (None, "created", LAST), (None, "shipped", FIRST)]


@pytest.fixture
def lh(spark):
    rows = [(key, "customer", status, *["2018-01-01 10:00:00"] * 5, "batch_1", landed) for key, status, landed in VERSIONS]
    orders = spark.createDataFrame(rows, commerce.RAW_SCHEMAS["orders"])
    lh = Lakehouse(TableStore(spark, new_run_root(spark, "test-silver"), register=False), LandingTables({"orders": orders}))
    lh.loader().load_all_landings(lh.by_name["orders"], LAST)
    return lh


def _newest(lh):
    return {(r.order_id, r.order_status) for r in lh.silver("orders").collect()}


def test_only_rows_of_repeated_keys_are_compared(lh, monkeypatch):
    compared, latest = [], refine.latest_per_key

    def counted(rows, *args):
        compared.append(rows.count())
        return latest(rows, *args)

    monkeypatch.setattr(refine, "latest_per_key", counted)
    assert lh.build_silver(lh.by_name["orders"]) == 4
    assert compared == [4]
    assert _newest(lh) == {("a", "shipped"), ("b", "created"), ("c", "created"), (None, "created")}


def test_many_repeated_keys_and_few_buckets_give_the_same_rows(lh, monkeypatch):
    lh.build_silver(lh.by_name["orders"])
    expected = _newest(lh)
    monkeypatch.setattr("ledgerline.plans.layers.REPEATED_LIMIT_BYTES", 0)
    lh.silver_buckets = 3
    assert lh.build_silver(lh.by_name["orders"]) == 4
    assert _newest(lh) == expected
