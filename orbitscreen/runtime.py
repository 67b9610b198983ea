"""Spark session setup, shared scratch storage and common execution helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orbitscreen.sources.files import file_size

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000
# At this many input bytes per core, Spark splits the files itself and no repartition is needed.
SPREAD_BYTES = 128 << 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Limit coalescing: writing many small partitions and scoring pairs are slow relative to their data size.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A nightly run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site costs several JVM round trips for each column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Externally built sessions are also supported."""
    builder = SparkSession.builder.appName("orbitscreen").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session on the same cluster and catalog, with a copy of the config and isolated temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orbitscreen-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that downstream reads benefit from column pruning."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is small enough.

    Larger lookups use a sort-merge join. Checkpointing lets AQE split skewed partitions on the other side,
    which it can't do when joining directly to the output of an aggregation.
    """
    rows = materialize(rows)
    return rows.hint("broadcast" if rows.count() <= MAX_BROADCAST_ROWS else "merge")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame for reuse across several writes, and unpersist it on exit."""
    rows.persist()
    try:
        rows.write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def read_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist the DataFrame to disk, leaving memory free for joins, and unpersist it on exit."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a CPU-bound stage."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files so that downstream per-row work uses every core.

    Scans of many or large files, and DataFrames with no input files, are returned unchanged.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        0 < len(files) < num_cores
        and sum(file_size(spark, file) for file in files) < num_cores * SPREAD_BYTES
    )
    return df.repartition(num_cores) if is_small else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
