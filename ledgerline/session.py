"""Session settings and the shared work folder.

Jobs write their layer tables under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage every executor and the driver can
reach), each run in a fresh sub-folder. A local session without that setting
gets a temporary folder; a cluster session without it is an error, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RUN_FOLDER = "ledgerline-runs"

# Settings every job relies on: UTC times, adaptive execution with skew splitting
# and partition coalescing, and a codec that also shrinks ids of random digits.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume."""
    for k, v in JOB_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


@contextmanager
def few_rows(spark: SparkSession) -> Iterator[None]:
    """Settings for jobs over few rows, where planning takes longer than the work.

    Each job is planned once, with as many partitions as there are cores, instead of
    again after every stage.
    """
    settings = {"spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (set for local sessions when missing)."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir appends a random sub-folder; its parent is the shared root.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(root)
    return root


def new_run_root(spark: SparkSession, label: str = "run") -> str:
    """A fresh, unique folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/{RUN_FOLDER}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    It is computed once, and a lost executor costs only the tasks it was running.
    """
    path = new_run_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def concurrently(*jobs: Callable[[], object]) -> list:
    """Run independent Spark jobs side by side; their results in order.

    One small table after the other would leave most executors idle. All jobs
    end before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        running = [pool.submit(job) for job in jobs]
    return [r.result() for r in running]


def build_session(app: str = "ledgerline", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the job settings applied; for scripts and tests."""
    b = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in JOB_SETTINGS.items():
        b = b.config(k, v)
    return configure(b.getOrCreate())


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Stateful stream functions run in Python workers, which import this package
    by name. The package is zipped once per session into the shared folder and
    added with ``addPyFile``, the same as ``spark-submit --py-files``.
    """
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    if getattr(sc, "_ledgerline_shipped", False):
        return
    package = Path(__file__).resolve().parent
    base = shared_dir(spark)
    local = base.startswith("/") or base.startswith("file:")
    folder = Path(base.removeprefix("file:") if local else tempfile.mkdtemp(prefix="ledgerline-code-"))
    target = folder / "ledgerline-code" / uuid.uuid4().hex[:12] / "ledgerline.zip"
    target.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(target, "w") as zf:
        for f in sorted(package.rglob("*.py")):
            zf.write(f, f.relative_to(package.parent).as_posix())
    sc.addPyFile(str(target))
    sc._ledgerline_shipped = True
