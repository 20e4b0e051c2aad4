"""Streams that keep state per key: first arrivals, complete orders, how their state is stored."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql.pandas.group_ops import PandasGroupedOpsMixin

from ledgerline.plans.jobs import lakehouse
from ledgerline.streaming import state

DAY = dt.datetime(2018, 1, 1)


def land(spark, folder, n, rows, schema) -> None:
    """One landing file with made-up rows; later numbers arrive later."""
    frame = spark.createDataFrame(rows, schema).toPandas()
    path = f"{folder}/landing-{n}.parquet"
    os.makedirs(folder, exist_ok=True)
    frame.to_parquet(path, coerce_timestamps="us")
    os.utime(path, (1_500_000_000 + n, 1_500_000_000 + n))


@pytest.fixture
def lh(spark, data_root):
    return lakehouse(spark, str(data_root / "sf0.001"), "stream-state")


@pytest.fixture
def no_python_per_key(monkeypatch):
    """A call of Python code per key takes about a millisecond, hours for a large first landing."""
    def refuse(*args, **kwargs):
        raise AssertionError("state is kept by Python code, key by key")
    monkeypatch.setattr(PandasGroupedOpsMixin, "applyInPandasWithState", refuse)


def test_first_arrival_stays_and_is_reported_once(spark, lh, tmp_path, no_python_per_key):
    schema, folder = "review_id string, text string, landed_at timestamp", str(tmp_path / "reviews")
    run = lambda: state.first_seen(lh, folder, schema, "review_id", str(tmp_path / "checkpoint"))
    land(spark, folder, 1, [("a", None, DAY), ("a", "z", DAY), ("b", "y", DAY), ("b", "x", DAY)], schema)
    run()
    later = DAY + dt.timedelta(days=1)
    land(spark, folder, 2, [("a", "a", later), ("c", None, later)], schema)
    assert sorted(tuple(r) for r in run().collect()) == [("a", "z", DAY), ("b", "x", DAY), ("c", None, later)]


def test_order_is_reported_once_by_the_part_that_completes_it(spark, lh, tmp_path, no_python_per_key):
    schema, days = "order_id string, landed_at timestamp", [DAY + dt.timedelta(days=n) for n in range(4)]
    folders = {part: str(tmp_path / part) for part in ("order", "item")}
    run = lambda: state.complete_orders(lh, folders, str(tmp_path / "checkpoint"))
    land(spark, folders["order"], 1, [("a", days[1]), ("b", days[1]), (None, days[1])], schema)
    land(spark, folders["item"], 1, [("a", days[0]), ("a", days[1]), (None, days[0])], schema)
    assert [tuple(r) for r in run().collect()] == [("a", days[1], days[0], days[1])]
    land(spark, folders["order"], 2, [("a", days[2])], schema)
    land(spark, folders["item"], 2, [("a", days[3]), ("b", days[3])], schema)
    assert sorted(tuple(r) for r in run().collect()) == [
        ("a", days[1], days[0], days[1]), ("b", days[1], days[3], days[3])]


@pytest.mark.parametrize("monitor", [state.daily_new_orders, state.status_counts, state.landing_monitor])
def test_state_is_split_by_size_and_not_copied_per_landing(spark, lh, tmp_path, monkeypatch, monitor):
    schema = "order_id string, order_status string, order_purchase_timestamp string, landing_batch string, landed_at timestamp"
    folder = str(tmp_path / "orders")
    land(spark, folder, 1, [("a", "created", "2018-01-01", "live", DAY)], schema)
    size = os.path.getsize(f"{folder}/landing-1.parquet")
    monkeypatch.setattr(state, "STATE_BYTES", size // 2, raising=False)
    assert monitor(lh, folder, schema, str(tmp_path / "checkpoint")).count() == 1
    kept = json.loads((tmp_path / "checkpoint/offsets/0").read_text().splitlines()[1])["conf"]
    assert kept["spark.sql.shuffle.partitions"] == "3"
    assert kept["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")


def test_order_older_than_the_watermark_is_late_in_the_very_next_landing(spark, lh, tmp_path):
    schema, folder = "order_id string, order_purchase_timestamp string, landed_at timestamp", str(tmp_path / "orders")
    land(spark, folder, 1, [("a", "2018-01-10", DAY)], schema)
    land(spark, folder, 2, [("late", "2018-01-07", DAY), ("b", "2018-01-08", DAY)], schema)
    got = state.daily_new_orders(lh, folder, schema, str(tmp_path / "checkpoint"))
    assert sorted((r.purchase_date.day, r.new_orders) for r in got.collect()) == [(8, 1), (10, 1)]
