"""Classifier quality, exact rounding, tables by name, split landings and unreadable tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import exact, parsing
from ledgerline.operators.refine import drop_outlying_points
from ledgerline.plans import commerce, jobs
from ledgerline.plans.layers import Lakehouse
from ledgerline.sources.bronze import BRONZE, with_audit
from ledgerline.sources.landing import LandingTables
from ledgerline.sources.storage import TableStore


def area_under_curve(scored) -> float:
    rows = sorted((score, label) for score, label in scored.collect())
    positives = sum(label for _, label in rows)
    ranks, at = 0.0, 0
    while at < len(rows):
        to = at
        while to < len(rows) and rows[to][0] == rows[at][0]:
            to += 1
        ranks += sum(label for _, label in rows[at:to]) * (at + to + 1) / 2
        at = to
    return (ranks - positives * (positives + 1) / 2) / (positives * (len(rows) - positives))


def test_late_delivery_model(spark, sf001):
    late = jobs.fact_order_items(spark, sf001).groupBy("order_id").agg(
        F.max("delay_flag").alias("late"), F.min("purchase_timestamp").alias("bought"))
    scored = jobs.late_delivery_model(spark, sf001).join(late, "order_id").cache()
    first, last = scored.agg(F.min("bought"), F.max("bought")).first()
    assert first >= dt.datetime(2018, 4, 1) and last < dt.datetime(2018, 8, 1)
    assert area_under_curve(scored.select("late_probability", "late")) >= 0.60


def test_negative_review_model(spark, sf001):
    truth = jobs.review_rollup(spark, sf001).select("order_id", (F.col("review_score") <= 2).cast("int").alias("bad"))
    scored = jobs.negative_review_model(spark, sf001).join(truth, "order_id")
    assert area_under_curve(scored.select("negative_probability", "bad")) >= 0.65


def test_text_that_ends_in_a_newline_is_malformed(spark):
    row = spark.createDataFrame([("12.5\n", "12\n", "2018-01-01\n")], "a string, b string, c string").select(
        parsing.parse_decimal("a"), parsing.parse_integer("b"), parsing.parse_timestamp("c")).first()
    assert tuple(row) == (None, None, None)


def test_swapped_point_of_a_pair_goes(spark):
    points = spark.createDataFrame([("01001", -23.5, -46.6), ("01001", -46.6, -23.5)], "zip string, lat double, lng double")
    kept = drop_outlying_points(points, "zip", "lat", "lng", bounds=commerce.MARKET_BOUNDS)
    assert [tuple(r) for r in kept.collect()] == [("01001", -23.5, -46.6)]


@pytest.fixture
def lake(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "lake"), database_prefix=f"t{abs(hash(tmp_path)) % 10**9}_")
    return Lakehouse(store, LandingTables.from_folder(spark, sf001, ["orders", "order_reviews"]))


def test_partitioned_tables_are_readable_by_name(spark, lake):
    spec = lake.by_name["orders"]
    when = lake.clock()

    def same(layer):
        return spark.table(f"{lake.store.database(layer)}.orders").count() == lake.store.read(layer, "orders").count() > 0

    lake.loader().load_fact_batch(spec, 1, when)
    assert same("bronze")
    lake.loader().load_fact_batch(spec, 2, when)
    lake.loader().load_live(spec, when)
    assert same("bronze")
    lake.build_silver(spec)
    assert same("silver")
    lake.merge_live(spec)
    assert same("silver")


def test_landing_in_parts_loads_whole_and_once(lake):
    spec, loader = lake.by_name["orders"], lake.loader()
    rows = with_audit(lake.source.rows(spec, "live"), spec, lake.clock()).cache()
    half = F.pmod(F.xxhash64("order_id"), F.lit(2)) == 0
    loader.append_new_landings(spec, rows.where(half))
    loader.append_new_landings(spec, rows)
    loader.append_new_landings(spec, rows)
    assert lake.store.read(BRONZE, "orders").count() == rows.count()


def test_unreadable_bronze_table_is_skipped(lake, tmp_path):
    loader, when = lake.loader(), lake.clock()
    for name in ("orders", "order_reviews"):
        loader.load_fact_batch(lake.by_name[name], 1, when)
        loader.load_live(lake.by_name[name], when)
    for file in (tmp_path / "lake/bronze/orders").rglob("*.parquet"):
        file.write_bytes(b"damaged for this test")
    for checksum in (tmp_path / "lake/bronze/orders").rglob(".*.crc"):
        checksum.write_bytes(b"")
    built = {r.table_name: r.status for r in lake.silver_rebuild()}
    assert built["orders"] == "skipped" and built["order_reviews"] == "ok"
    merged = {r.table_name: r for r in lake.cdc_merge_all()}
    assert merged["orders"].status == "skipped" and merged["orders"].total_rows == 0
    assert merged["order_reviews"].status == "merged"


@pytest.mark.parametrize("model", ["late_delivery_model", "negative_review_model"])
def test_scoring_reads_stored_features_not_the_raw_tables_again(spark, data_root, model):
    scored = getattr(jobs, model)(spark, str(data_root / "sf0.001"))
    assert not [file for file in scored.inputFiles() if "raw_" in file]
