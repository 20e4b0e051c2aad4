"""Bronze load scenarios and physical-plan properties on the small data set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import jobs
from ledgerline.operators.upsert import live_rows


def test_bad_selector_writes_nothing(spark, data_root):
    lh = jobs.lakehouse(spark, str(data_root / "sf0.001"), "test-selector")
    for bad in ("5", 1, "batch_1"):
        with pytest.raises(ValueError):
            lh.ingest(bad)
    assert not lh.store.exists("bronze", "orders")


def test_replay_and_reset(spark, data_root):
    raw_dir = str(data_root / "sf0.001")
    lh = jobs.lakehouse(spark, raw_dir, "test-replay")
    raw = spark.read.parquet(f"{raw_dir}/raw_order_items.parquet")
    lh.ingest("1")
    lh.ingest("2")
    lh.ingest("2")
    assert lh.bronze("order_items").count() == raw.where(
        F.col("landing_batch").isin("batch_1", "batch_2")).count()
    lh.ingest("live")
    lh.ingest("live")
    live = raw.where(F.col("landing_batch") == "live").count()
    assert live_rows(lh.bronze("order_items")).count() == live
    report = {r.table_name: r for r in lh.ingest("1")}
    assert report["order_items"].total_rows == raw.where(F.col("landing_batch") == "batch_1").count()
    assert set(report) == {"category_translation", "geolocation", "sellers", "customers", "products",
                           "orders", "order_items", "order_payments", "order_reviews"}


def test_missing_table_is_reported_not_fatal(spark, data_root):
    lh = jobs.lakehouse(spark, str(data_root / "sf0.001"), "test-missing")
    rows = lh.source.rows

    def without_reviews(spec, landing):
        if spec.name == "order_reviews":
            raise FileNotFoundError("order_reviews_dataset.csv")
        return rows(spec, landing)

    lh.source.rows = without_reviews
    report = {r.table_name: r.status for r in lh.ingest("1")}
    assert report["order_reviews"] == "failed"
    assert report["orders"] == "ok"


def test_live_filter_prunes_partitions(spark, data_root):
    lh = jobs.lakehouse(spark, str(data_root / "sf0.001"), "test-prune")
    jobs.backfill_bronze(lh, ("orders",))
    plan = live_rows(lh.bronze("orders"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan and "live_stream" in plan


def test_batch_plans_have_no_python_udfs(spark, data_root):
    raw_dir = str(data_root / "sf0.001")
    for name in ("seller_performance", "customer_metrics", "seller_customer_distance",
                 "silver_history_by_landing", "cast_failure_report"):
        plan = getattr(jobs, name)(spark, raw_dir)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_dedup_limits_rows_before_the_shuffle(spark, data_root):
    df = jobs.views(spark, str(data_root / "sf0.001")).silver("order_items")
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_upsert_rewrites_only_touched_buckets(spark, data_root):
    import os
    import datetime as dt

    from ledgerline.operators.upsert import stamp
    from ledgerline.plans.layers import BUCKET

    lh = jobs.lakehouse(spark, str(data_root / "sf0.001"), "test-buckets")
    lh.silver_buckets = 16
    jobs.backfill_bronze(lh, ("orders",))
    spec = lh.by_name["orders"]
    lh.build_silver(spec)
    first = stamp(lh.silver("orders").limit(3), dt.datetime(2020, 1, 1))
    lh.upsert_silver(spec, first)  # adds the merge-time column everywhere
    folder = lh.store.location("silver", "orders").removeprefix("file:")

    def files():
        return {d: sorted(os.listdir(os.path.join(folder, d)))
                for d in os.listdir(folder) if d.startswith(BUCKET)}

    before = files()
    one = lh.silver("orders").where(F.col("order_id") == lh.silver("orders").first().order_id)
    changed = stamp(one.drop("cdc_merge_timestamp").withColumn("order_status", F.lit("changed")),
                    dt.datetime(2020, 1, 2))
    lh.upsert_silver(spec, changed)
    after = files()
    differing = [d for d in before if before[d] != after.get(d)]
    assert len(differing) == 1
    assert lh.silver("orders").where(F.col("order_status") == "changed").count() == 1
