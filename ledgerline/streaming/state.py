"""Stateful stream monitors over landing files.

Per-key state lives in Structured Streaming's state store (checkpointed with
the query), not in a table and not on the driver:

- ``status_counts``: a streaming aggregate keeps the newest version of each order and
  reports the orders that a micro-batch changed;
- ``first_seen``: the first arrival of each review id, later versions ignored, from a
  streaming aggregate;
- ``landing_monitor``: per landing, new versus already-known orders, from a streaming
  aggregate of each order's arrivals;
- ``daily_new_orders``: a 2-day event-time watermark drops late rows, then
  built-in streaming dedup counts each order once;
- ``complete_orders``: waits, without a time limit, until every part of an order has
  arrived on its own stream, and then reports the order once.

Results are written per micro-batch into a partition keyed by the batch id,
so a replayed batch overwrites its own partition instead of counting twice;
the final figures are a small aggregate over those partitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.ordering import nulls_last_key
from ledgerline.functions.parsing import parse_timestamp
from ledgerline.plans.layers import Lakehouse
from ledgerline.streaming.sources import landing_stream, run_available

MONITOR = "monitor"
EPOCH = "epoch"


#: When a row's micro-batch began. ``current_timestamp()`` is one value per micro-batch, kept in the
#: checkpoint, so a replayed micro-batch has the same one and reports the same rows.
ARRIVED = "arrived_at"

#: Bytes of landing files per state partition.
STATE_BYTES = 64 << 20


def state_partitions_for(lh: Lakehouse, *folders: str) -> int:
    """State partitions for a stream, by the files that wait at its first start.

    Their number stays for the life of a stream; give ``state_partitions`` to one that
    starts with few files and will see many.
    """
    return 1 + sum(lh.store.folder_bytes(f) for f in folders) // STATE_BYTES


def _sink_dir(lh: Lakehouse, name: str) -> str:
    return f"{lh.store.table_dir(MONITOR, name)}/by_epoch"


def _epoch_sink(lh: Lakehouse, name: str):
    """Write each micro-batch to its own ``epoch=<id>`` folder; a replay overwrites it."""
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{_sink_dir(lh, name)}/{EPOCH}={epoch}")
    return write


def _read_sink(lh: Lakehouse, name: str, schema) -> DataFrame:
    path = _sink_dir(lh, name)
    if not lh.store.has_folder(path):  # no micro-batch has run yet
        return lh.spark.createDataFrame([], schema)
    return lh.spark.read.schema(schema).parquet(path)


# -- current status counts ---------------------------------------------------------
def status_counts(lh: Lakehouse, folder: str, schema: str, checkpoint: str,
                  files_per_batch: int = 1, name: str = "order_status_counts",
                  state_partitions: int | None = None) -> DataFrame:
    """Orders per current status after every landing in ``folder`` has streamed in."""
    stream = landing_stream(lh.spark, folder, schema, files_per_batch=files_per_batch)
    others = [c for c in stream.columns if c not in ("order_id", "landed_at")]
    newest = F.struct(-F.unix_micros("landed_at"), nulls_last_key(others))
    current = stream.groupBy("order_id").agg(F.min_by("order_status", newest).alias("order_status"))
    run_available(current.writeStream.outputMode("update").foreachBatch(_epoch_sink(lh, name)),
                  checkpoint,
                  state_partitions or state_partitions_for(lh, folder))
    reported = _read_sink(lh, name, f"order_id string, order_status string, {EPOCH} long")
    last = reported.groupBy("order_id").agg(F.max_by("order_status", EPOCH).alias("order_status"))
    return last.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


# -- first arrival per key -------------------------------------------------------------
def first_seen(lh: Lakehouse, folder: str, schema: str, key: str, checkpoint: str,
               name: str = "first_seen", files_per_batch: int = 1,
               state_partitions: int | None = None) -> DataFrame:
    """One row per ``key``: its first arrival; later versions and repeats are ignored.

    Of several rows that arrive together, the one with the earliest ``landed_at`` counts,
    then the one first in ascending order of the other columns, NULLs last.
    """
    stream = landing_stream(lh.spark, folder, schema, files_per_batch=files_per_batch)
    others = [c for c in stream.columns if c not in (key, "landed_at")]
    # A struct compares field by field, so the smallest one is the first arrival, row and all.
    order = [F.col(ARRIVED), F.col("landed_at")]
    for c in others:
        order += [F.col(c).isNull().alias(f"{c}__missing"), F.col(c)]
    firsts = stream.withColumn(ARRIVED, F.current_timestamp()).groupBy(key).agg(F.min(F.struct(*order)).alias("first"))
    new = firsts.where(F.col(f"first.{ARRIVED}") == F.current_timestamp()).select(
        *[F.col(c) if c == key else F.col(f"first.{c}").alias(c) for c in stream.columns])
    run_available(new.writeStream.outputMode("update").foreachBatch(_epoch_sink(lh, name)), checkpoint,
                  state_partitions or state_partitions_for(lh, folder))
    return _read_sink(lh, name, stream.schema).drop(EPOCH)


# -- per-landing monitor ---------------------------------------------------------------
ARRIVALS = f"order_id string, rows long, first timestamp, landed_at timestamp, landing_batch string, {EPOCH} long"


def landing_monitor(lh: Lakehouse, folder: str, schema: str, checkpoint: str,
                    files_per_batch: int = 1,
                    name: str = "live_landing_monitor", landing: str = "live",
                    state_partitions: int | None = None) -> DataFrame:
    """Per landing of ``landing``: rows, distinct orders, new and updated orders.

    Takes whole landings in order, ``files_per_batch`` being the files of one.
    """
    stream = landing_stream(lh.spark, folder, schema, files_per_batch=files_per_batch)
    seen = stream.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("landed_at").alias("first"), F.max("landed_at").alias("landed_at"),
        F.max_by("landing_batch", "landed_at").alias("landing_batch"))
    run_available(seen.writeStream.outputMode("update").foreachBatch(_epoch_sink(lh, name)), checkpoint,
                  state_partitions or state_partitions_for(lh, folder))
    # An order's row count grows from landing to landing; the difference came with the last one.
    before = F.lag("rows", 1, 0).over(Window.partitionBy("order_id").orderBy(EPOCH))
    arrived = _read_sink(lh, name, ARRIVALS).withColumn("rows", F.col("rows") - before)
    return arrived.where(F.col("landing_batch") == F.lit(landing)).groupBy("landed_at").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_orders"),
        F.count_if(F.col("first") == F.col("landed_at")).alias("new_orders"),
        F.count_if(F.col("first") < F.col("landed_at")).alias("updated_orders"))


# -- daily new orders under a watermark ------------------------------------------------
DAILY = "purchase_date date, new_orders long"


def daily_new_orders(lh: Lakehouse, folder: str, schema: str, checkpoint: str,
                     delay_days: int = 2, name: str = "daily_new_orders",
                     state_partitions: int | None = None) -> DataFrame:
    """New orders per purchase day; rows older than the watermark are late and dropped."""
    stream = landing_stream(lh.spark, folder, schema)
    events = (stream.select("order_id", parse_timestamp("order_purchase_timestamp").alias("event_time"))
              .where(F.col("event_time").isNotNull())
              # Spark drops rows at or below the watermark; one extra millisecond keeps
              # a row exactly on the boundary, so only strictly earlier rows are late.
              .withWatermark("event_time", f"{delay_days} days 1 millisecond")
              .dropDuplicates(["order_id"]))

    def count(batch: DataFrame, epoch: int) -> None:
        per_day = batch.groupBy(F.to_date("event_time").alias("purchase_date")).agg(
            F.count(F.lit(1)).alias("new_orders"))
        _epoch_sink(lh, name)(per_day, epoch)

    run_available(events.writeStream.foreachBatch(count), checkpoint,
                  state_partitions or state_partitions_for(lh, folder))
    per_batch = _read_sink(lh, name, DAILY)
    return per_batch.groupBy("purchase_date").agg(F.sum("new_orders").alias("new_orders"))


# -- orders whose parts have all arrived -------------------------------------------------
def complete_orders(lh: Lakehouse, folders: Mapping[str, str], checkpoint: str, name: str = "complete_orders",
                    files_per_batch: int = 1, state_partitions: int | None = None) -> DataFrame:
    """Orders of which every part has arrived, each reported in the micro-batch that completes it.

    ``folders`` names the parts and where their landing files arrive. Returns order_id, the
    first arrival of each part as ``<part>_landed_at``, and ``complete_at``, the latest of
    these. Parts may come in any order and any time apart; what comes later changes nothing.
    Rows without an order_id or a landing time belong to no order.
    """
    parts = list(folders)

    def arrivals(part: str) -> DataFrame:
        rows = landing_stream(lh.spark, folders[part], "order_id string, landed_at timestamp",
                              files_per_batch=files_per_batch).where("order_id is not null and landed_at is not null")
        return rows.select("order_id", F.current_timestamp().alias(ARRIVED), *[(F.col("landed_at") if p == part else F.lit(None).cast("timestamp")).alias(p) for p in parts])

    arrived = [F.min(F.when(F.col(p).isNotNull(), F.col(ARRIVED))).alias(f"{p}_{ARRIVED}") for p in parts]
    known = reduce(DataFrame.unionByName, map(arrivals, parts)).groupBy("order_id").agg(
        *[F.min(p).alias(p) for p in parts], *arrived)
    complete = reduce(Column.__and__, [F.col(p).isNotNull() for p in parts])
    last_part = F.greatest(*[F.col(f"{p}_{ARRIVED}") for p in parts])
    reports = known.where(complete & (last_part == F.current_timestamp())).select("order_id", *parts)
    run_available(reports.writeStream.outputMode("update").foreachBatch(_epoch_sink(lh, name)), checkpoint,
                  state_partitions or state_partitions_for(lh, *folders.values()))
    times = ", ".join(f"{p} timestamp" for p in parts)
    return _read_sink(lh, name, f"order_id string, {times}").select(
        "order_id", *[F.col(p).alias(f"{p}_landed_at") for p in parts], F.greatest(*parts).alias("complete_at"))
