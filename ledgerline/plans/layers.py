"""Whole-layer runs over a table store: bronze ingest, silver and gold rebuilds, CDC.

``Lakehouse`` ties a landing source, a table store and the table specs
together. Each run returns a small report (one row per table), the only data
that ever comes back to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators import marts as gold_ops
from ledgerline.operators.joins import planned_bytes
from ledgerline.operators.refine import REPEATED_LIMIT_BYTES, dedup_repeated, refine, repeated_keys
from ledgerline.operators.rules import apply_rules
from ledgerline.operators.upsert import apply_feed, change_set, live_rows, matched_keys, replace_keys, stamp
from ledgerline.plans import commerce
from ledgerline.session import concurrently, stored
from ledgerline.sources.bronze import BRONZE, LOAD, BronzeLoader, LoadResult, utc_now, with_audit
from ledgerline.sources.storage import TableNotFound, TableStore
from ledgerline.spec import TableSpec

SILVER = "silver"
GOLD = "gold"
FACT = "fact_order_items"
BUCKET = "key_bucket"
#: Bytes of bronze files per bucket of a silver fact; a smaller table has no buckets.
BUCKET_BYTES = 1 << 30
#: Up to so many buckets, each task writes its rows straight into all of them.
FEW_BUCKETS = 8


@dataclass
class TableReport:
    table_name: str
    row_count: int
    status: str
    error: str | None = None


@dataclass
class MergeReport:
    table_name: str
    changes: int
    inserted: int
    updated: int
    total_rows: int
    status: str


class StageFailed(RuntimeError):
    """A stage of an end-to-end refresh failed; later stages did not run."""


class Lakehouse:
    """Bronze, silver and gold tables of one store, built from one landing source."""

    def __init__(self, store: TableStore, source=None, specs: Sequence[TableSpec] = commerce.ALL,
                 clock=utc_now, silver_buckets: int | None = None) -> None:
        self.store = store
        self.source = source
        self.specs = list(specs)
        self.by_name = {s.name: s for s in self.specs}
        self.clock = clock
        self.silver_buckets = silver_buckets

    @property
    def spark(self):
        return self.store.spark

    # -- bronze ------------------------------------------------------------------
    def loader(self, evolve: bool = False) -> BronzeLoader:
        return BronzeLoader(self.store, self.source, self.specs, clock=self.clock, evolve=evolve)

    def ingest(self, selector: str) -> list[LoadResult]:
        """Load one named landing into bronze."""
        return self.loader().run(selector)

    def bronze(self, name: str) -> DataFrame:
        return self.store.read(BRONZE, name).drop(LOAD)

    # -- silver ------------------------------------------------------------------
    def silver(self, name: str) -> DataFrame:
        return self.store.read(SILVER, name).drop(BUCKET)

    def _bucket_count(self, spec: TableSpec) -> int:
        """Buckets for a new version of a silver table: as given, or by the size of its bronze table."""
        if not (spec.is_fact and spec.merge_keys):
            return 1
        return self.silver_buckets or 1 + self.store.size_bytes(BRONZE, spec.name) // BUCKET_BYTES

    def _bucket_of(self, spec: TableSpec, buckets: int):
        """``<bucket>-of-<buckets>``, so that a stored table tells how it is laid out."""
        number = F.pmod(F.xxhash64(*[F.col(k) for k in spec.merge_keys]), F.lit(buckets))
        return F.concat(number.cast("string"), F.lit(f"-of-{buckets}"))

    def write_silver(self, df: DataFrame, spec: TableSpec) -> int:
        """Replace a silver table; large facts are laid out in buckets of their merge key.

        Each bucket is one folder, so an upsert can rewrite just those its changes fall
        in (``upsert_silver``). A large bucket is written by several tasks. Rows move for
        it only if there are many buckets, whose files would else be many and small.
        """
        buckets = self._bucket_count(spec)
        if buckets == 1:
            return self.store.replace(df, SILVER, spec.name)
        laid_out = df.withColumn(BUCKET, self._bucket_of(spec, buckets))
        if buckets > FEW_BUCKETS:
            laid_out = laid_out.hint("rebalance", BUCKET)
        return self.store.replace(laid_out, SILVER, spec.name, (BUCKET,))

    def upsert_silver(self, spec: TableSpec, changes: DataFrame) -> int:
        """Merge ``changes`` into the silver table by merge key; returns the rows written.

        A table without buckets gets a new version. Otherwise the touched bucket numbers
        select the partitions to read; the merged rows of those buckets are stored apart,
        cutting them loose from the files about to be replaced, and then overwrite
        exactly those partitions. A change set with a new column rewrites the table.
        """
        if not self.store.exists(SILVER, spec.name):
            return self.write_silver(changes, spec)
        target = self.store.read(SILVER, spec.name)
        if (BUCKET not in target.columns or self.store.has_changes(SILVER, spec.name)
                or set(changes.columns) - set(target.columns)):
            return self.write_silver(replace_keys(target.drop(BUCKET), changes, spec.merge_keys), spec)
        buckets = int(self.store.partition_values(SILVER, spec.name, BUCKET)[0].split("-of-")[1])
        changes = changes.withColumn(BUCKET, self._bucket_of(spec, buckets))
        touched = sorted(r[0] for r in changes.select(BUCKET).distinct().collect())
        if not touched:
            return 0
        merged = replace_keys(target.where(F.col(BUCKET).isin(touched)), changes, spec.merge_keys)
        merged = stored(merged.hint("rebalance", BUCKET), "merged-buckets")
        return self.store.replace_partitions(merged.hint("rebalance", BUCKET), SILVER, spec.name, (BUCKET,))

    def apply_feed(self, spec: TableSpec, delivery: DataFrame) -> None:
        """Bring a silver table in step with a delivery of raw changes, marked ``deleted`` or not.

        Deliveries may come in any order and more than once (``operators.upsert.apply_feed``);
        what decided each key so far is kept beside the table, as ``<name>_changes``.
        """
        log = f"{spec.name}_changes"
        changes = apply_rules(with_audit(delivery, spec, self.clock()), spec.rules)
        known = self.store.read(SILVER, log) if self.store.exists(SILVER, log) else None
        self.store.replace(apply_feed(known, changes, spec.merge_keys, spec.sequence), SILVER, log)
        self.write_silver(self.store.read(SILVER, log).where(~F.col("deleted")).drop("deleted"), spec)

    def lookup(self, name: str) -> DataFrame:
        """A lookup table: its silver version, or bronze when silver does not exist yet."""
        if self.store.exists(SILVER, name):
            return self.silver(name)
        return self.bronze(name)

    def refined(self, spec: TableSpec) -> DataFrame:
        return refine(self.bronze(spec.name), spec, self.lookup)

    def build_silver(self, spec: TableSpec) -> int:
        """Rebuild one silver table from all of its bronze rows.

        Most keys have one row, which needs no comparison and stays where it is read.
        """
        if not spec.dedup_keys or spec.join is not None or spec.aggregate is not None:
            return self.write_silver(self.refined(spec), spec)
        rows = apply_rules(self.bronze(spec.name), spec.rules)
        repeated = repeated_keys(rows, spec.dedup_keys).persist()
        try:
            repeated.count()
            if planned_bytes(repeated) > REPEATED_LIMIT_BYTES:
                return self.write_silver(self.refined(spec), spec)
            return self.write_silver(dedup_repeated(rows, repeated, spec.dedup_keys, spec.sequence), spec)
        finally:
            repeated.unpersist()

    def silver_rebuild(self) -> list[TableReport]:
        """Every silver table; those with a lookup join follow the ones they may read.

        A bronze table that does not exist or cannot be read is skipped and
        reported; any other error fails the run. Reports list dimensions first.
        """
        alone = concurrently(*[partial(self._build_or_skip, s) for s in self.specs if s.join is None])
        joined = [self._build_or_skip(s) for s in self.specs if s.join is not None]
        reports = {r.table_name: r for r in alone + joined}
        return [reports[s.name] for s in sorted(self.specs, key=lambda s: s.is_fact)]

    def _build_or_skip(self, spec: TableSpec) -> TableReport:
        if not self.store.exists(BRONZE, spec.name):
            return TableReport(spec.name, 0, "skipped", "no bronze table")
        try:
            return TableReport(spec.name, self.build_silver(spec), "ok")
        except Exception as exc:
            if self._readable(spec.name):
                raise
            return TableReport(spec.name, 0, "skipped", f"{type(exc).__name__}: {exc}")

    def _readable(self, name: str) -> bool:
        """Whether all of a bronze table's rows can be read; asked only after a failure."""
        try:
            self.bronze(name).write.format("noop").mode("overwrite").save()
            return True
        except Exception:
            return False

    # -- gold --------------------------------------------------------------------
    def gold(self, name: str) -> DataFrame:
        return self.store.read(GOLD, name)

    def build_fact(self) -> int:
        fact = gold_ops.fact_order_items(self.silver("orders"), self.silver("order_items"),
                                         self.silver("order_payments"), self.silver("order_reviews"))
        return self.store.replace(fact, GOLD, FACT)

    def gold_rebuild(self) -> list[TableReport]:
        """Write the fact table, then the marts from the stored fact."""
        lines = self.build_fact()
        fact = self.gold(FACT)
        rows = concurrently(*[partial(self.store.replace, build(fact), GOLD, name)
                              for name, build in gold_ops.MARTS.items()])
        return [TableReport(name, n, "ok") for name, n in zip((FACT, *gold_ops.MARTS), (lines, *rows))]

    # -- change data capture ------------------------------------------------------
    def merge_live(self, spec: TableSpec, merge_time: dt.datetime | None = None) -> MergeReport:
        """Upsert the table's live changes into its silver table.

        Without merge keys, a readable bronze table or live rows it is skipped, with counts of 0.
        """
        skipped = MergeReport(spec.name, 0, 0, 0, 0, "skipped")
        if not spec.merge_keys:
            return skipped
        try:
            return self._merge_live(spec, merge_time, skipped)
        except Exception:
            if self._readable(spec.name):
                raise
            return skipped

    def _merge_live(self, spec: TableSpec, merge_time: dt.datetime | None, skipped: MergeReport) -> MergeReport:
        try:
            bronze = self.bronze(spec.name)
        except TableNotFound:
            return skipped
        live = live_rows(bronze)
        if live.isEmpty():
            return skipped
        changes = stored(stamp(change_set(live, spec), merge_time or self.clock()), "changes")
        if not self.store.exists(SILVER, spec.name):
            rows = self.write_silver(changes, spec)
            return MergeReport(spec.name, rows, rows, 0, rows, "merged")
        n_changes = changes.count()
        updated = matched_keys(self.silver(spec.name), changes, spec.merge_keys).count()
        self.upsert_silver(spec, changes)
        total = self.silver(spec.name).count()
        return MergeReport(spec.name, n_changes, n_changes - updated, updated, total, "merged")

    def cdc_merge_all(self) -> list[MergeReport]:
        """Upsert live changes into every fact's silver table (gold is not refreshed)."""
        when = self.clock()
        return concurrently(*[partial(self.merge_live, s, when) for s in self.specs if s.is_fact])

    # -- end to end ---------------------------------------------------------------
    def refresh(self, selector: str) -> list[TableReport]:
        """Bronze ingest of one landing, then silver and gold rebuilds, in order.

        A stage with a failed table stops the run before the next stage.
        """
        loads = self.ingest(selector)
        failed = [r for r in loads if r.status != "ok"]
        if failed:
            raise StageFailed("bronze: " + ", ".join(f"{r.table_name} ({r.error})" for r in failed))
        silver = self.silver_rebuild()
        skipped = [r for r in silver if r.status != "ok"]
        if skipped:
            raise StageFailed("silver: " + ", ".join(r.table_name for r in skipped))
        gold = self.gold_rebuild()
        return ([TableReport(f"bronze.{r.table_name}", r.total_rows, r.status) for r in loads]
                + [TableReport(f"silver.{r.table_name}", r.row_count, r.status) for r in silver]
                + [TableReport(f"gold.{r.table_name}", r.row_count, r.status) for r in gold])
