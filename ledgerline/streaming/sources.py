"""Landing files as a stream.

Every landing drops one file per table into a folder. The stream reads the
folder with a declared schema (no inference), oldest file first by
modification time, a fixed number of files per micro-batch (one file = one
landing by default), and remembers the files it has taken in its checkpoint,
so a restarted query neither repeats nor skips a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def landing_stream(spark: SparkSession, folder: str, schema: str | T.StructType,
                   fmt: str = "parquet", files_per_batch: int = 1,
                   options: tuple[tuple[str, str], ...] = ()) -> DataFrame:
    """A streaming DataFrame over the files arriving in ``folder``."""
    reader = (spark.readStream.format(fmt).schema(schema)
              .option("maxFilesPerTrigger", str(files_per_batch))
              .option("latestFirst", "false").option("maxFileAge", "36500d"))
    if fmt == "csv":
        reader = reader.option("header", "true")
    for k, v in options:
        reader = reader.option(k, v)
    df = reader.load(folder)
    if "landed_at" in df.columns:
        df = df.withColumn("landed_at", F.col("landed_at").cast(T.TimestampType()))
    return df


# Query settings fixed at a stream's first start: the number of state partitions
# (kept in the checkpoint for the life of the query), no extra empty
# micro-batches, which only matter for append-mode sinks that wait on watermarks, and
# state in RocksDB, where a micro-batch costs the keys it changes. The default store
# copies the whole state in memory for each micro-batch. A stream has one stateful
# operator: with several allowed, Spark drops late rows one micro-batch too late.
STREAM_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_available(stream_writer, checkpoint: str, state_partitions: int | None = None):
    """Start ``stream_writer`` on everything available now; returns the running query."""
    spark = stream_writer._df.sparkSession
    settings = dict(STREAM_SETTINGS)
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def await_all(*queries) -> None:
    """Wait for queries started with ``start_available``; raise if any failed."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def run_available(stream_writer, checkpoint: str, state_partitions: int | None = None):
    """Run ``stream_writer`` on everything available now and wait for it."""
    query = start_available(stream_writer, checkpoint, state_partitions)
    await_all(query)
    return query
