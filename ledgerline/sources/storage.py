"""Layered table storage over a root folder.

Each table lives at ``<root>/<layer>/<name>/`` as a series of numbered
version folders. A full replace writes the next version and a table is read
from its newest complete version (one with Spark's ``_SUCCESS`` marker), so:

- a table can be rebuilt from itself (an upsert reads the current version
  while it writes the next one), which plain Parquet overwrite cannot do;
- readers never see a half-written table, and an executor lost mid-write only
  leaves an incomplete folder that is ignored.

Appends and partition overwrites go into the current version. Beside its files
each version keeps the table's schema, so a read needs no look into them, and a
column that a later write adds is there for every reader, by path or by name;
rows written before read it as NULL. Every write is also registered in the session catalog as ``<layer>.<name>`` and reports the
rows written through an ``Observation``, so no second job recounts them.
Old versions are kept, which gives simple time travel by version number, until
``drop_superseded`` removes those of the same run.

Small changes need not rewrite a table: ``change`` keeps them beside its current
version, as the rows that are new and the keys whose older rows they replace. Each
change set includes those before it, so a read merges the version with one small set.
The next version takes them in. The catalog knows only versions.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.joins import matching

VERSION_PREFIX = "v"
SCHEMA_FILE = "_table.json"
#: In a change set: true in rows that are no table rows and only say that their key's older rows go.
GONE = "__gone"
#: Change sets up to this size are kept whatever the size of the table.
CHANGES_BYTES = 1 << 20
#: Larger ones go into a new version once they reach this share of the table.
CHANGES_SHARE = 1 / 16


def with_new_columns(stored: T.StructType, incoming: T.StructType) -> T.StructType:
    """The stored columns, all nullable, and then those that only ``incoming`` has."""
    names = set(stored.names)
    fields = [*stored.fields, *(f for f in incoming.fields if f.name not in names)]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])


class TableNotFound(LookupError):
    """The table has no complete version under the store's root."""


class TableStore:
    """Read, write and register layer tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet",
                 database_prefix: str = "", register: bool = True) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.database_prefix = database_prefix
        self.register_tables = register
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._registered: dict[tuple[str, str], str] = {}
        self._written: dict[tuple[str, str], list[str]] = {}
        self._changes_written: dict[tuple[str, str], list[str]] = {}
        self._layouts: dict[str, tuple[T.StructType, tuple[str, ...]]] = {}

    # -- paths ---------------------------------------------------------------
    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def _versions(self, layer: str, name: str) -> list[tuple[int, str, bool]]:
        d = self.table_dir(layer, name)
        fs = self._fs(d)
        jp = self._path(d)
        if not fs.exists(jp):
            return []
        out = []
        for st in fs.listStatus(jp):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith(VERSION_PREFIX) and n[1:].isdigit():
                p = st.getPath().toString()
                done = fs.exists(self._path(p + "/_SUCCESS"))
                out.append((int(n[1:]), p, done))
        return sorted(out)

    def has_folder(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def location(self, layer: str, name: str) -> str | None:
        """Folder of the newest complete version, or None (one glob, no per-version calls)."""
        d = self.table_dir(layer, name)
        found = self._fs(d).globStatus(self._path(f"{d}/{VERSION_PREFIX}*/_SUCCESS"))
        best = None
        for st in found or []:
            folder = st.getPath().getParent()
            n = folder.getName()
            if n[1:].isdigit() and (best is None or int(n[1:]) > best[0]):
                best = (int(n[1:]), folder.toString())
        return best[1] if best else None

    def exists(self, layer: str, name: str) -> bool:
        return self.location(layer, name) is not None

    def versions(self, layer: str, name: str) -> list[int]:
        """Numbers of the complete versions, oldest first."""
        return [v for v, _, ok in self._versions(layer, name) if ok]

    def size_bytes(self, layer: str, name: str) -> int:
        """Bytes of the current version's files; 0 without one."""
        path = self.location(layer, name)
        return self.folder_bytes(path) if path else 0

    def folder_bytes(self, path: str) -> int:
        """Bytes of all files in a folder; 0 without it."""
        return self._fs(path).getContentSummary(self._path(path)).getLength() if self.has_folder(path) else 0

    def partition_values(self, layer: str, name: str, column: str) -> list[str]:
        """Values of the table's outermost partition column, as their folders name them."""
        path = self.location(layer, name)
        found = self._fs(path).globStatus(self._path(f"{path}/{column}=*")) if path else None
        return [st.getPath().getName().split("=", 1)[1] for st in found or []]

    def names(self, pattern: str) -> list[str]:
        """Names of the files and folders that match a path pattern."""
        return [st.getPath().getName() for st in self._fs(pattern).globStatus(self._path(pattern)) or []]

    def put_text(self, path: str, text: str) -> None:
        """Write a small text file, in place of any there."""
        stream = self._fs(path).create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def text(self, path: str) -> str:
        """Contents of a small text file."""
        stream = self._fs(path).open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- schema --------------------------------------------------------------
    def _layout(self, path: str) -> tuple[T.StructType, tuple[str, ...]] | None:
        """Schema and partition columns that a version keeps; None for files written otherwise."""
        if path not in self._layouts:
            file = self._path(f"{path}/{SCHEMA_FILE}")
            if not self._fs(path).exists(file):
                return None
            kept = json.loads(self.text(f"{path}/{SCHEMA_FILE}"))
            self._layouts[path] = T.StructType.fromJson(kept["schema"]), tuple(kept["partition_by"])
        return self._layouts[path]

    def _keep_layout(self, path: str, incoming: T.StructType, partition_by: Sequence[str]) -> None:
        """Keep the schema of a version with the columns that ``incoming`` adds."""
        old = self._layout(path)
        schema = with_new_columns(old[0] if old else T.StructType(), incoming)
        if old and old[0] == schema:
            return
        self.put_text(f"{path}/{SCHEMA_FILE}", json.dumps({"schema": schema.jsonValue(), "partition_by": list(partition_by)}))
        self._layouts[path] = schema, tuple(partition_by)
        self._registered = {k: v for k, v in self._registered.items() if v != path}

    # -- reads ---------------------------------------------------------------
    def read(self, layer: str, name: str, version: int | None = None) -> DataFrame:
        """The table's newest complete version, or a given one."""
        if version is None:
            path = self.location(layer, name)
        else:
            path = next((p for v, p, ok in self._versions(layer, name) if ok and v == version), None)
        if path is None:
            raise TableNotFound(f"{layer}.{name} has no complete version under {self.root}")
        rows, changes = self._load(path), self._changes(path)
        if changes is None:
            return rows
        keys, changes = self._layout(changes)[1], self._load(changes)
        if keys:
            rows = matching(rows, changes, keys, "left_anti", few=True)
        return rows.unionByName(changes.where(~F.col(GONE)).drop(GONE), allowMissingColumns=True)

    def _load(self, path: str) -> DataFrame:
        layout = self._layout(path)
        reader = self.spark.read.schema(layout[0]) if layout else self.spark.read
        return reader.format(self.fmt).load(path)

    def _changes(self, version: str) -> str | None:
        """Folder of the newest complete change set beside a version; None without any."""
        found = self._fs(version).globStatus(self._path(f"{version}-changes/*/_SUCCESS"))
        return max((st.getPath().getParent().toString() for st in found or []), default=None)

    def has_changes(self, layer: str, name: str) -> bool:
        """Whether changes wait beside the table's current version."""
        return self._changes(self.location(layer, name)) is not None

    def changes_are_large(self, layer: str, name: str) -> bool:
        """Whether the changes beside the current version are due for a new version."""
        path = self.location(layer, name)
        changes = self._changes(path)
        size = self.folder_bytes(changes) if changes else 0
        return size > CHANGES_BYTES and size > CHANGES_SHARE * self.folder_bytes(path)

    # -- writes --------------------------------------------------------------
    def _write(self, df: DataFrame, path: str, mode: str, partition_by: Sequence[str],
               dynamic: bool = False) -> int:
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(self.fmt).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.save(path)
        return int(obs.get.get("rows", 0))

    def _add(self, df: DataFrame, layer: str, name: str, path: str, mode: str,
             partition_by: Sequence[str], dynamic: bool = False) -> int:
        if self._layout(path) is None:
            self._keep_layout(path, self.read(layer, name).schema, partition_by)
        rows = self._write(df, path, mode, partition_by, dynamic)
        self._keep_layout(path, df.schema, partition_by)
        self.register(layer, name)
        return rows

    def replace(self, df: DataFrame, layer: str, name: str,
                partition_by: Sequence[str] = ()) -> int:
        """Write ``df`` as the table's next version; returns rows written."""
        d = self.table_dir(layer, name)
        taken = self._fs(d).globStatus(self._path(f"{d}/{VERSION_PREFIX}*")) or []
        numbers = [int(st.getPath().getName()[1:]) for st in taken
                   if st.getPath().getName()[1:].isdigit()]
        path = f"{d}/{VERSION_PREFIX}{max(numbers, default=0) + 1:08d}"
        rows = self._write(df, path, "errorifexists", partition_by)
        self._keep_layout(path, df.schema, partition_by)
        self._written.setdefault((layer, name), []).append(path)
        self.register(layer, name)
        return rows

    def change(self, fresh: DataFrame, layer: str, name: str, keys: Sequence[str] = (),
               groups: DataFrame | None = None) -> None:
        """Keep ``fresh`` beside the current version, in place of the rows with the same ``keys``.

        ``groups`` names keys whose rows go even if ``fresh`` has none for them. Without
        keys, ``fresh`` is only added. For few rows: one task writes them together with the
        changes kept before.
        """
        version = self.location(layer, name)
        before = self._changes(version)
        rows = fresh.withColumn(GONE, F.lit(False))
        if groups is not None:
            rows = rows.unionByName(groups.select(*keys, F.lit(True).alias(GONE)), allowMissingColumns=True)
        written = rows
        if before:
            kept = self._load(before)
            replacing = fresh if groups is None else groups
            written = (matching(kept, replacing, keys, "left_anti", few=True) if keys else kept).unionByName(rows)
        number = int(before.rsplit("/", 1)[1]) + 1 if before else 1
        path = f"{version}-changes/{number:08d}"
        written.coalesce(1).write.format(self.fmt).mode("overwrite").save(path)
        self._keep_layout(path, rows.schema, keys)
        self._changes_written.setdefault((layer, name), []).append(path)

    def drop_superseded(self) -> None:
        """Remove the versions and change sets that this object wrote itself and has replaced since.

        For jobs that replace tables many times. No DataFrame over those versions
        may still be waiting to run.
        """
        for paths in self._written.values():
            while len(paths) > 1:
                old = paths.pop(0)
                self._fs(old).delete(self._path(old), True)
        for table, paths in self._changes_written.items():
            current = self.location(*table)
            while len(paths) > 1 or (paths and not paths[0].startswith(f"{current}-changes/")):
                old = paths.pop(0)
                self._fs(old).delete(self._path(old), True)

    def append(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> int:
        """Add ``df``'s rows to the current version (creating the table if needed)."""
        path = self.location(layer, name)
        if path is None:
            return self.replace(df, layer, name, partition_by)
        return self._add(df, layer, name, path, "append", partition_by)

    def replace_partitions(self, df: DataFrame, layer: str, name: str,
                           partition_by: Sequence[str]) -> int:
        """Overwrite only the partitions ``df`` holds rows for (creating the table if needed)."""
        path = self.location(layer, name)
        if path is None:
            return self.replace(df, layer, name, partition_by)
        return self._add(df, layer, name, path, "overwrite", partition_by, dynamic=True)

    def replace_part(self, df: DataFrame, layer: str, name: str, column: str, value: str,
                     partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` as the rows whose ``column`` is ``value``, in place of any there.

        ``column`` is the table's outermost partition column and not one of ``df``'s. For
        loads that may be repeated after a failure: the same part is written again. The
        catalog is not told; call ``register`` after the last part.
        """
        path = self.location(layer, name)
        schema = df.withColumn(column, F.lit(value)).schema
        if path is None:
            empty = self.spark.createDataFrame([], schema)
            self.replace(empty, layer, name, (column, *partition_by))
            path = self.location(layer, name)
        df.write.format(self.fmt).mode("overwrite").partitionBy(*partition_by).save(f"{path}/{column}={value}")
        self._keep_layout(path, schema, (column, *partition_by))

    def clear_partition(self, layer: str, name: str, column: str, value: str) -> None:
        """Leave no rows in the partitions of ``column`` = ``value``, at the first or second level."""
        path = self.location(layer, name)
        schema, parts = self._layout(path)
        empty = self.spark.createDataFrame([], schema).drop(*parts)
        for level in ("", "*/"):
            for st in self._fs(path).globStatus(self._path(f"{path}/{level}{column}={value}")) or []:
                empty.write.format(self.fmt).mode("overwrite").save(st.getPath().toString())
        self.register(layer, name)

    def older_versions(self, layer: str, name: str) -> list[str]:
        """Folders of the versions before the current one."""
        return [path for _, path, _ in self._versions(layer, name)][:-1]

    # -- catalog -------------------------------------------------------------
    def database(self, layer: str) -> str:
        return f"{self.database_prefix}{layer}"

    def register(self, layer: str, name: str, force: bool = False) -> None:
        """Point ``<layer>.<name>`` in the session catalog at the current version.

        Nothing to do when the entry already points there (an append or a
        partition overwrite keeps the version folder).
        """
        if not self.register_tables and not force:
            return
        path = self.location(layer, name)
        if path is None:
            return
        db = self.database(layer)
        if self._registered.get((layer, name)) == path:
            self._refresh(f"`{db}`.`{name}`", path)
            return
        self._registered[(layer, name)] = path
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/_catalog/{db}.db'")
        self.spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
        layout, columns, parts = self._layout(path), "", ""
        if layout:
            columns = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in layout[0]) + ")"
            parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in layout[1])})" if layout[1] else ""
        self.spark.sql(f"CREATE TABLE `{db}`.`{name}` {columns} USING {self.fmt} {parts} LOCATION '{path}'")
        self._refresh(f"`{db}`.`{name}`", path)

    def _refresh(self, table: str, path: str) -> None:
        """Let the catalog see new files and, where a table has them, new partitions."""
        if self._fs(path).globStatus(self._path(f"{path}/*=*")):
            self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)
