"""Bronze ingestion: raw landing rows plus audit columns, stored per table.

Loads by selector:

- ``"1"``: the five dimensions in full (each replaces its bronze table) and
  the facts' batch 1, which replaces every fact row loaded before.
- ``"2"``-``"4"``: that batch's fact rows; re-loading a batch replaces only its
  own partition, so a replay changes nothing.
- ``"live"``: the live landings that bronze does not hold yet, appended.

Facts that arrive as files can instead be loaded file by file (``load_part``): each
load is a part of its own, which a repeated attempt replaces, so every row of every
file is stored once without comparing rows.

Bronze facts are partitioned by ``batch_id``, so a batch replace and the live
filter of change capture touch only their own partition. Each table loads on
its own: one failure is reported and the others still load. Before any
append, the incoming schema is compared with the stored one; a drifted file is
refused unless schema evolution is requested.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.plans import commerce
from ledgerline.session import concurrently
from ledgerline.sources.landing import LIVE, NUMBERED
from ledgerline.sources.storage import TableStore
from ledgerline.spec import TableSpec

BRONZE = "bronze"
LIVE_BATCH_ID = "live_stream"
SELECTORS = ("1", "2", "3", "4", "live")
FACT_PARTITIONING = ("batch_id",)
#: Outermost partition of facts loaded by files; names the load that wrote a row.
LOAD = "load_id"

Clock = Callable[[], dt.datetime]


def utc_now() -> dt.datetime:
    """Wall-clock time as a naive UTC datetime (the session zone is UTC)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def batch_id_of():
    """``batch_id`` from ``landing_batch``: the live folder is labelled ``live_stream``."""
    lb = F.col("landing_batch")
    return F.when(lb == F.lit(LIVE), F.lit(LIVE_BATCH_ID)).otherwise(lb)


AUDIT_COLUMNS = ("ingestion_timestamp", "source_file", "batch_id")


def with_audit(df: DataFrame, spec: TableSpec, load_time: dt.datetime) -> DataFrame:
    """Append ``ingestion_timestamp``, ``source_file`` and ``batch_id``.

    The load time is one literal for the whole load, so every row of one load
    carries the same value.
    """
    batch = batch_id_of() if spec.is_fact and "landing_batch" in df.columns else F.lit(NUMBERED[0])
    return df.select(
        *df.columns,
        F.lit(load_time).cast(T.TimestampType()).alias("ingestion_timestamp"),
        F.lit(spec.source_file).alias("source_file"),
        batch.alias("batch_id"),
    )


@dataclass(frozen=True)
class SchemaDifference:
    column_name: str
    stored_type: str | None
    incoming_type: str | None


class SchemaDrift(ValueError):
    """An incoming file does not match the stored schema."""

    def __init__(self, table: str, differences: list[SchemaDifference]) -> None:
        self.table = table
        self.differences = differences
        super().__init__(f"{table}: schema drift in " + ", ".join(d.column_name for d in differences))


def schema_differences(stored: T.StructType, incoming: T.StructType) -> list[SchemaDifference]:
    """Columns whose presence or type differs, in stored then incoming order."""
    s = {f.name: f.dataType.simpleString() for f in stored.fields}
    i = {f.name: f.dataType.simpleString() for f in incoming.fields}
    names = [f.name for f in stored.fields] + [f.name for f in incoming.fields if f.name not in s]
    return [SchemaDifference(n, s.get(n), i.get(n)) for n in names if s.get(n) != i.get(n)]


def align_to_stored(df: DataFrame, stored: T.StructType, table: str, evolve: bool) -> DataFrame:
    """Check ``df`` against the stored schema before an append.

    Without ``evolve`` any difference raises ``SchemaDrift``. With it, new
    columns are accepted (older rows read them as NULL) and stored columns the
    file lacks are filled with NULL; a changed type is still refused.
    """
    diffs = schema_differences(stored, df.schema)
    if not diffs:
        return df
    changed = [d for d in diffs if d.stored_type is not None and d.incoming_type is not None]
    if not evolve or changed:
        raise SchemaDrift(table, diffs)
    stored_types = {f.name: f.dataType for f in stored.fields}
    missing = {d.column_name: F.lit(None).cast(stored_types[d.column_name])
               for d in diffs if d.incoming_type is None}
    return df.withColumns(missing) if missing else df


@dataclass
class LoadResult:
    table_name: str
    rows_loaded: int
    total_rows: int
    status: str
    error: str | None = None


class BronzeLoader:
    """Load landings from a landing source into bronze tables of a store."""

    def __init__(self, store: TableStore, source, specs: Sequence[TableSpec] = commerce.ALL,
                 clock: Clock = utc_now, evolve: bool = False) -> None:
        self.store = store
        self.source = source
        self.specs = list(specs)
        self.clock = clock
        self.evolve = evolve

    @property
    def dimensions(self) -> list[TableSpec]:
        return [s for s in self.specs if not s.is_fact]

    @property
    def facts(self) -> list[TableSpec]:
        return [s for s in self.specs if s.is_fact]

    def _bronze_rows(self, spec: TableSpec, landing: str, load_time: dt.datetime) -> DataFrame:
        raw = self.source.rows(spec, landing)
        return with_audit(raw, spec, load_time)

    def _stored_schema(self, spec: TableSpec) -> T.StructType | None:
        if not self.store.exists(BRONZE, spec.name):
            return None
        return self.store.read(BRONZE, spec.name).schema

    def _isolated(self, spec: TableSpec, load: Callable[[], int]) -> LoadResult:
        try:
            rows = load()
        except Exception as exc:
            total = self._total(spec)
            return LoadResult(spec.name, 0, total, "failed", f"{type(exc).__name__}: {exc}")
        return LoadResult(spec.name, rows, self._total(spec), "ok")

    def _total(self, spec: TableSpec) -> int:
        if not self.store.exists(BRONZE, spec.name):
            return 0
        return self.store.read(BRONZE, spec.name).count()

    def check_schema(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """``df`` checked (and, when evolving, aligned) against the stored bronze schema."""
        stored = self._stored_schema(spec)
        if stored is None:
            return df
        if LOAD in stored.names:
            raise ValueError(f"{BRONZE}.{spec.name} is loaded by files, not by named landings")
        return align_to_stored(df, stored, f"{BRONZE}.{spec.name}", self.evolve)

    # -- loads -----------------------------------------------------------------
    def load_dimension(self, spec: TableSpec, load_time: dt.datetime) -> int:
        """Replace the dimension's bronze table with batch 1."""
        return self.store.replace(self._bronze_rows(spec, NUMBERED[0], load_time), BRONZE, spec.name)

    def load_fact_batch(self, spec: TableSpec, number: int, load_time: dt.datetime) -> int:
        """Batch 1 replaces the whole table; batches 2-4 replace their own partition."""
        landing = NUMBERED[number - 1]
        df = self._bronze_rows(spec, landing, load_time)
        if number == 1:
            return self.store.replace(df, BRONZE, spec.name, FACT_PARTITIONING)
        df = self.check_schema(spec, df)
        return self.store.replace_partitions(df, BRONZE, spec.name, FACT_PARTITIONING)

    def load_all_landings(self, spec: TableSpec, load_time: dt.datetime) -> int:
        """Replace the table with every landing at once (a backfill)."""
        df = with_audit(self.source.all_rows(spec), spec, load_time)
        return self.store.replace(df, BRONZE, spec.name, FACT_PARTITIONING if spec.is_fact else ())

    def load_part(self, spec: TableSpec, raw: DataFrame, load_id: str) -> None:
        """Store raw rows as the load ``load_id``; the same load again replaces itself."""
        rows = with_audit(raw, spec, self.clock())
        self.store.replace_part(rows, BRONZE, spec.name, LOAD, load_id, FACT_PARTITIONING)

    def load_live(self, spec: TableSpec, load_time: dt.datetime) -> int:
        """Append the live landings bronze does not hold yet."""
        df = self._bronze_rows(spec, LIVE, load_time)
        return self.append_new_landings(spec, df)

    def append_new_landings(self, spec: TableSpec, df: DataFrame) -> int:
        """Append the rows that bronze does not hold yet.

        Rows are compared with the stored ones of the same landings, copy by copy:
        a landing may arrive in several files, a replay adds nothing, and one that
        broke off halfway is completed. A row that two files of one landing both
        hold is taken for a replay.
        """
        df = self.check_schema(spec, df)
        stored = self._held_of_span(spec, df)
        if stored is not None:
            own = [c for c in stored.columns if c in df.columns and c not in AUDIT_COLUMNS]
            copy = F.row_number().over(Window.partitionBy(*own).orderBy(F.lit(0)))
            same = stored.join(df.select("landed_at").distinct(), "landed_at", "left_semi").select(
                *own, copy.alias("__copy"))
            arrived = df.withColumn("__copy", copy).alias("arrived")
            match = [F.col(f"arrived.{c}").eqNullSafe(F.col(f"same.{c}")) for c in [*own, "__copy"]]
            df = arrived.join(same.alias("same"), match, "left_anti").select(*df.columns)
        return self.store.append(df, BRONZE, spec.name, FACT_PARTITIONING)

    def _held_of_span(self, spec: TableSpec, df: DataFrame) -> DataFrame | None:
        """Stored rows from the span of landing times that ``df`` covers; None without any."""
        if not self.store.exists(BRONZE, spec.name):
            return None
        first, last = df.agg(F.min("landed_at"), F.max("landed_at")).first()
        if first is None:
            return None
        stored = self.store.read(BRONZE, spec.name)
        stored = stored.where(F.col("landed_at").between(F.lit(first), F.lit(last)))
        return None if stored.isEmpty() else stored

    # -- selector ----------------------------------------------------------------
    def run(self, selector: str) -> list[LoadResult]:
        """Load one named landing; returns one result per table touched."""
        if not isinstance(selector, str) or selector not in SELECTORS:
            raise ValueError(f"landing selector must be one of {SELECTORS}, got {selector!r}")
        load_time = self.clock()
        loads = []
        if selector == "1":
            loads += [(s, partial(self.load_dimension, s, load_time)) for s in self.dimensions]
        if selector == LIVE:
            loads += [(s, partial(self.load_live, s, load_time)) for s in self.facts]
        else:
            loads += [(s, partial(self.load_fact_batch, s, int(selector), load_time)) for s in self.facts]
        return concurrently(*[partial(self._isolated, s, load) for s, load in loads])


def results_frame(spark, results: Sequence[LoadResult]) -> DataFrame:
    """A load report as a DataFrame: table_name, rows_loaded, total_rows, status."""
    schema = "table_name string, rows_loaded bigint, total_rows bigint, status string"
    return spark.createDataFrame(
        [(r.table_name, r.rows_loaded, r.total_rows, r.status) for r in results], schema)
