"""Where raw landings come from.

A landing source hands out the raw rows of one table for one landing:
``batch_1`` … ``batch_4`` or ``live``. Two layouts are supported:

- ``LandingTables``: one table per raw table holding every landing, with the
  ``landing_batch`` and ``landed_at`` columns (e.g. an export already in
  Parquet). A landing is a filter on the scan, pushed down to the files.
- ``LandingFolders``: one folder per landing with one or more text files per table
  (``<root>/batch_1/orders_dataset.csv``, ``<root>/live/orders_dataset-2.csv``, …).
  Files are read with the declared schema, never by inference; rows without the
  landing columns get them from the file's folder and its modification time. In
  CSV files an empty field is NULL and a quoted empty one is the empty string.

Dimensions arrive only with batch 1 and have no landing columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.spec import TableSpec

LIVE = "live"
NUMBERED = ("batch_1", "batch_2", "batch_3", "batch_4")


def _normalise(df: DataFrame) -> DataFrame:
    """Landing times as session-zone timestamps, whatever the file stored."""
    if "landed_at" in df.columns:
        return df.withColumn("landed_at", F.col("landed_at").cast(T.TimestampType()))
    return df


class LandingTables:
    """Raw tables that hold all landings, keyed by table name."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self.tables = dict(tables)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, names, prefix: str = "raw_",
                    fmt: str = "parquet") -> LandingTables:
        """Read ``<folder>/<prefix><name>.<fmt>`` for each table name."""
        folder = folder.rstrip("/")
        return cls({n: spark.read.format(fmt).load(f"{folder}/{prefix}{n}.{fmt}") for n in names})

    def all_rows(self, spec: TableSpec) -> DataFrame:
        """Every raw row of the table, all landings."""
        return _normalise(self.tables[spec.name])

    def rows(self, spec: TableSpec, landing: str) -> DataFrame:
        """Raw rows of one landing (dimensions: everything, with batch 1)."""
        df = self.all_rows(spec)
        if not spec.is_fact:
            if landing != NUMBERED[0]:
                return df.limit(0)
            return df
        return df.where(F.col("landing_batch") == F.lit(landing))


#: Stands for an absent CSV field, so that a quoted empty one stays an empty string.
ABSENT = "\x00"


class LandingFolders:
    """Landing folders of text files; a table's files begin with its source file's name."""

    def __init__(self, spark: SparkSession, root: str, live_root: str | None = None,
                 fmt: str = "csv") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.live_root = (live_root or f"{self.root}/{LIVE}").rstrip("/")
        self.fmt = fmt

    def folder(self, landing: str) -> str:
        return self.live_root if landing == LIVE else f"{self.root}/{landing}"

    def _read(self, reader, spec: TableSpec, folder: str) -> DataFrame:
        """The table's files in a folder; ``reader`` is a batch or a stream reader."""
        stem, dot, ending = spec.source_file.rpartition(".")
        reader = reader.format(self.fmt).option("pathGlobFilter", f"{stem}*{dot}{ending}")
        if self.fmt == "csv":
            for k, v in (("header", "true"), ("nullValue", ABSENT), *spec.csv_options):
                reader = reader.option(k, v)
        if spec.raw_schema:
            reader = reader.schema(spec.raw_schema)
        elif self.fmt == "csv":
            reader = reader.option("inferSchema", "true")
        df = reader.load(folder)
        if spec.is_fact and "landing_batch" in df.columns:
            parent = F.element_at(F.split("_metadata.file_path", "/"), -2)
            df = df.withColumns({
                "landing_batch": F.coalesce("landing_batch", F.when(parent.isin(*NUMBERED), parent).otherwise(LIVE)),
                "landed_at": F.coalesce(F.col("landed_at").cast(T.TimestampType()),
                                        F.col("_metadata.file_modification_time")),
            })
        return _normalise(df)

    def rows(self, spec: TableSpec, landing: str) -> DataFrame:
        """Raw rows of one landing."""
        return self._read(self.spark.read, spec, self.folder(landing))

    def all_rows(self, spec: TableSpec) -> DataFrame:
        """Raw rows of every landing (dimensions: those of batch 1)."""
        if not spec.is_fact:
            return self.rows(spec, NUMBERED[0])
        return self._read(self.spark.read, spec, self._every_landing())

    def arrivals(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """The table's files of every landing as a stream, each file once, however late it comes."""
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        return self._read(reader, spec, self._every_landing())

    def _every_landing(self) -> str:
        inside = self.live_root == f"{self.root}/{LIVE}"
        return f"{self.root}/*" if inside else f"{{{self.root}/*,{self.live_root}}}"
