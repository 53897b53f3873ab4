"""Session settings, scratch locations and tuning defaults shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Rows of one key are split into blocks of this many consecutive offsets before any per-key
# ordered scan, so a key holding a large share of the log never lands whole in one task.
DEFAULT_OFFSETS_PER_BLOCK = 1 << 16

# Same idea for scans ordered by time (command log order): width of one time block.
DEFAULT_MICROS_PER_BLOCK = 3_600_000_000

# Spark's setting that removes a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configured_checkpoint_root(spark: SparkSession) -> str | None:
    """``spark.checkpoint.dir`` of the session (or the context's checkpoint folder), if set."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, versioned state tables and lineage cuts go below it.  The setting is
    read from the session; it is an error to run a job that needs it while it is unset.
    """
    root = configured_checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
            )
        # A single-machine session: every task sees the same disk, so a local folder is shared.
        root = tempfile.mkdtemp(prefix="pvrelay-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def build_session(app_name: str = "pvrelay", master: str | None = None) -> SparkSession:
    """Session with the settings the jobs assume: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Per-alarm state grows with every alarm ever registered; keep it on disk, not in heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers of a single-machine session.

    Jobs whose tasks run Python (Arrow-batched codecs, pandas state functions) need it there.  On
    a cluster the package is installed on the nodes or passed with ``--py-files`` and this does
    nothing; on a local master it is zipped once and added with ``addPyFile``.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if getattr(sc, "_pvrelay_shipped", False) or not sc.master.startswith("local"):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="pvrelay-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "pvrelay"), "zip", os.path.dirname(pkg_dir), "pvrelay"
    )
    sc.addPyFile(archive)
    sc._pvrelay_shipped = True


def spread_for_python(df):
    """Round-robin ``df`` over the cluster's cores before a Python step when its input has fewer
    splits than cores (one small file is one task).  Inputs of many files already arrive in
    many splits and pass through unchanged; so do streams."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _write_and_free(df, path: str) -> None:
    """Write ``df``, then free the shuffle files that it took.

    Spark otherwise keeps them until its driver happens to collect garbage, so a job of many steps
    would hold the shuffles of all of them on disk.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)


def written_copy(df, job: str):
    """Write ``df`` once below the checkpoint folder and read it back.

    Cuts lineage: a derived DataFrame consumed twice is computed once, and recovery after a lost
    executor restarts from the written table instead of the whole plan.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, job)
    _write_and_free(df, path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_copy(df, job: str) -> Iterator:
    """Like :func:`written_copy`, for the length of a ``with`` block: the copy is removed after it."""
    spark = df.sparkSession
    path = scratch_dir(spark, job)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    try:
        _write_and_free(df, path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
