"""Incremental bronze ingest and streaming silver upsert.

Both run as ``foreachBatch`` streams over landing files. Each micro-batch's
write is idempotent, so replaying a micro-batch after a failure (which
Structured Streaming does when the batch did not commit) leaves the same
tables:

- ingest stores each micro-batch as a part of its own, which a replay replaces;
- upsert stores each micro-batch's change set likewise, then merges them; their rows
  replace their keys whole, so merging twice equals merging once.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ordering import latest_per_key
from ledgerline.operators.upsert import change_set, stamp
from ledgerline.plans.layers import Lakehouse
from ledgerline.session import concurrently
from ledgerline.sources.bronze import BRONZE, utc_now, with_audit
from ledgerline.spec import TableSpec
from ledgerline.streaming.sources import await_all, landing_stream, run_available, start_available

EPOCH = "epoch"
#: Begins the name of an empty file that says up to which micro-batch changes are merged.
MERGED = "_merged-"


def start_ingest(lh: Lakehouse, spec: TableSpec, arrivals: DataFrame, checkpoint: str):
    """Start loading a stream of one table's landing files into bronze, each file exactly once."""
    loader = lh.loader()

    def load(batch: DataFrame, epoch: int) -> None:
        stream = json.loads(lh.store.text(f"{checkpoint}/metadata"))["id"]
        loader.load_part(spec, batch, f"{stream}-{epoch}")

    return start_available(arrivals.writeStream.foreachBatch(load), checkpoint)


def ingest_new_files(lh: Lakehouse, arrivals: Mapping[str, DataFrame], checkpoints: str) -> None:
    """Ingest the new files of several facts, one concurrent stream per table.

    ``checkpoints`` is a folder that keeps, per table, which files are loaded. A run
    that broke off is completed by the next one; a run without new files changes nothing.
    """
    await_all(*[start_ingest(lh, lh.by_name[name], stream, f"{checkpoints}/{name}")
                for name, stream in arrivals.items()])
    for name in arrivals:
        lh.store.register(BRONZE, name)


def backfill_from_folders(lh: Lakehouse) -> None:
    """Load every landing file not loaded yet, then rebuild silver and gold.

    The lakehouse's source is a ``LandingFolders``. Dimensions are replaced by what
    their files hold now.
    """
    loader, when = lh.loader(), lh.clock()
    concurrently(*[partial(loader.load_dimension, spec, when) for spec in loader.dimensions])
    ingest_new_files(lh, {s.name: lh.source.arrivals(s) for s in loader.facts}, f"{lh.store.root}/_ingest")
    lh.silver_rebuild()
    lh.gold_rebuild()


def upsert_stream(lh: Lakehouse, spec: TableSpec, folder: str, checkpoint: str,
                  fmt: str = "parquet", files_per_batch: int = 1, live_only: bool = True,
                  partitions: int | None = None):
    """Clean each arriving landing and upsert it into the table's silver version.

    A micro-batch stores its change set beside the checkpoint, where a replay
    replaces it. Once the stream has caught up, all change sets not merged yet go
    into the silver table in one merge, so a landing costs the work of its own
    rows and not a rewrite of the table. ``pending_changes`` shows those waiting.
    ``partitions`` is how many tasks reduce a landing to its newest rows, each
    writing a file (by default the session's shuffle partitions).
    """
    changes = changes_folder(checkpoint)

    def keep(batch: DataFrame, epoch: int) -> None:
        rows = batch.where(batch.landing_batch == "live") if live_only else batch
        now = utc_now()
        own = stamp(change_set(with_audit(rows, spec, now), spec), now)
        own.write.mode("overwrite").parquet(f"{changes}/{EPOCH}={epoch}")

    stream = landing_stream(lh.spark, folder, spec.raw_schema, fmt, files_per_batch)
    query = run_available(stream.writeStream.foreachBatch(keep), checkpoint, partitions)
    waiting = pending_changes(lh, spec, checkpoint)
    if waiting is not None:
        last = max(_numbers(lh, changes, f"{EPOCH}="))
        lh.upsert_silver(spec, waiting)
        # Merging the same change sets again, after a failure before this line, changes nothing.
        lh.store.put_text(f"{changes}/{MERGED}{last}", "")
    return query


def changes_folder(checkpoint: str) -> str:
    """Where an upsert stream keeps its change sets, one part per micro-batch."""
    return f"{checkpoint.rstrip('/')}-changes"


def _numbers(lh: Lakehouse, folder: str, prefix: str) -> list[int]:
    return [int(name.removeprefix(prefix)) for name in lh.store.names(f"{folder}/{prefix}*")]


def pending_changes(lh: Lakehouse, spec: TableSpec, checkpoint: str) -> DataFrame | None:
    """The newest change per merge key that is not in the silver table yet; None without any."""
    changes = changes_folder(checkpoint)
    merged = max(_numbers(lh, changes, MERGED), default=-1)
    if max(_numbers(lh, changes, f"{EPOCH}="), default=-1) <= merged:
        return None
    waiting = lh.spark.read.parquet(changes).where(F.col(EPOCH) > merged)
    return latest_per_key(waiting, spec.merge_keys, EPOCH).drop(EPOCH)
