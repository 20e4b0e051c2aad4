"""Withdrawing a landing, erasing persons, and files that arrive late."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F
from ledgerline.plans.layers import Lakehouse
from ledgerline.sources.landing import LandingFolders
from ledgerline.sources.storage import TableStore
from ledgerline.streaming.ingest import ingest_new_files


def _rows(df):
    return sorted(map(str, df.collect()))


def test_late_files_load_once_and_keep_equal_rows(spark, tmp_path):
    """Two files of one landing hold the same made-up row; a third comes after the first run."""
    header = "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
    folder = Path(tmp_path) / "in" / "batch_1"
    folder.mkdir(parents=True)
    for part in (1, 2):
        (folder / f"order_payments_dataset-{part}.csv").write_text(header + 'o1,1,"",1,5.00\no2,1,,1,5.00\n')
    lh = Lakehouse(TableStore(spark, f"{tmp_path}/lake"), LandingFolders(spark, f"{tmp_path}/in"))
    spec = lh.by_name["order_payments"]

    def load():
        ingest_new_files(lh, {spec.name: lh.source.arrivals(spec)}, f"{tmp_path}/lake/_ingest")
        return lh.bronze(spec.name).select("order_id", "payment_type", "landing_batch").collect()

    once = load()
    assert sorted(map(tuple, once), key=str) == sorted([("o1", "", "batch_1"), ("o2", None, "batch_1")] * 2, key=str)
    assert len(load()) == 4
    (folder / "order_payments_dataset-3.csv").write_text(header + "o1,1,,1,5.00\n")
    assert len(load()) == 5 and len(load()) == 5
