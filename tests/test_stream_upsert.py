"""A stream of live landings upserted into silver, stopped and restarted, against one merge of them all."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerline.operators.refine import refine
from ledgerline.operators.upsert import change_set, replace_keys
from ledgerline.plans.jobs import lakehouse
from ledgerline.sources.bronze import with_audit
from ledgerline.streaming.ingest import pending_changes, upsert_stream


def test_restarted_upsert_stream_equals_one_merge(spark, data_root, tmp_path):
    lh = lakehouse(spark, str(data_root / "sf0.001"), "upsert-stream-test")
    spec = lh.by_name["orders"]
    raw = lh.source.all_rows(spec).cache()
    when = lh.clock()
    numbered = refine(with_audit(raw.where("landing_batch = 'batch_1'"), spec, when), spec, lh.lookup)
    lh.write_silver(numbered, spec)
    # Landings made up for the test: every order of the first one changes its status again and again.
    changed = raw.where("landing_batch = 'batch_1' and order_id < '8'").withColumn("landing_batch", F.lit("live"))
    landings = [changed.where(f"order_id >= '{i}'").withColumns({
        "order_status": F.lit(f"state{i}"), "landed_at": F.lit(f"2030-01-0{i + 1}").cast("timestamp")}) for i in range(4)]
    folder, checkpoint = str(tmp_path / "orders"), str(tmp_path / "checkpoint")
    for wave in (landings[:2], landings[2:], []):
        for rows in wave:
            rows.coalesce(1).write.mode("append").parquet(folder)
        upsert_stream(lh, spec, folder, checkpoint, partitions=1)
        assert pending_changes(lh, spec, checkpoint) is None
    every = landings[0].unionByName(landings[1]).unionByName(landings[2]).unionByName(landings[3])
    want = replace_keys(numbered, change_set(with_audit(every, spec, when), spec), spec.merge_keys)
    columns = ["order_id", "order_status", "order_purchase_timestamp", "landed_at", "batch_id"]
    got, want = lh.silver("orders").select(*columns), want.select(*columns)
    assert got.where("order_status = 'state3'").count()
    assert not got.exceptAll(want).count() and not want.exceptAll(got).count()
