"""Fault injection helpers that simulate mid-job failures and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orbitscreen import runtime
from orbitscreen.sources.warehouse import Table, Warehouse


@contextmanager
def stops_after_writing(table: Table, occurrence: int = 1) -> Iterator[None]:
    """Inject a failure right after write number ``occurrence`` to the table, and assert that the block raises it."""
    original_write = Warehouse._write
    written_tables = []

    def write_then_fail(self, target_table, *args):
        original_write(self, target_table, *args)
        written_tables.append(target_table)
        if target_table == table and written_tables.count(table) == occurrence:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(Warehouse, "_write", write_then_fail)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate the loss of all executors by removing a local session's cached blocks and shuffle outputs."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def keeps_losing_executors(spark: SparkSession) -> Iterator[None]:
    """Run the block's table and checkpoint writes sequentially, calling ``simulate_executor_loss`` after each."""
    intercepted_writes = []

    def with_executor_loss(write_fn):
        def wrapper(*args):
            result = write_fn(*args)
            simulate_executor_loss(spark)
            intercepted_writes.append(write_fn)
            return result

        return wrapper

    dataframe_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            runtime, "ThreadPoolExecutor", partial(ThreadPoolExecutor, 1)
        )
        monkeypatch.setattr(Warehouse, "_write", with_executor_loss(Warehouse._write))
        monkeypatch.setattr(
            dataframe_class,
            "checkpoint",
            with_executor_loss(dataframe_class.checkpoint),
        )
        yield
    assert intercepted_writes, "the block must write something"


def data_files(
    warehouse: Warehouse, table: Table, partition: object = "*"
) -> set[Path]:
    return set(
        Path(warehouse.path(table)).glob(f"{table.partition}={partition}/part-*")
    )
