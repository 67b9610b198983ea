"""Streaming jobs for metric points. Duplicates share the same day, so deduplication needs only that partition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orbitscreen.functions.utc import utc_day
from orbitscreen.operators import metrics
from orbitscreen.runtime import materialize
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Table, Warehouse, partition_values
from orbitscreen.streaming.runner import Run


def roll_up(points: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Maintain hourly and daily sums and means, counting each point once despite late or duplicate delivery."""

    def process_batch(batch_df: DataFrame) -> None:
        daily_points = _store_and_read_daily_points(
            warehouse, tables.METRIC_POINTS, metrics.clean_metric_points(batch_df)
        )
        warehouse.replace(
            tables.METRIC_WINDOWS,
            metrics.rollup(daily_points).withColumn("day", utc_day("window_start")),
        )

    run.each_batch(points, process_batch)


def track_failure_bursts(points: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Maintain each component's incidents. A late failure may merge two incidents spanning any number of days.

    Incidents are therefore rebuilt from half-hour slots, of which a component has at most 48 a day.
    """

    def process_batch(batch_df: DataFrame) -> None:
        daily_points = _store_and_read_daily_points(
            warehouse, tables.FAILURE_POINTS, metrics.filter_failures(batch_df)
        )
        slots = tables.FAILURE_SLOTS.conform(metrics.failure_slots(daily_points))
        buckets = partition_values(slots, "bucket")
        warehouse.upsert(tables.FAILURE_SLOTS, slots, buckets)
        warehouse.replace(
            tables.FAILURE_BURSTS,
            metrics.failure_bursts(warehouse.read(tables.FAILURE_SLOTS, buckets)),
        )

    run.each_batch(points, process_batch)


def _store_and_read_daily_points(
    warehouse: Warehouse, history_table: Table, points: DataFrame
) -> DataFrame:
    """Append the points to the history table and return all rows in the affected day partitions."""
    points = materialize(points.withColumn("day", utc_day("ts")))
    warehouse.append(history_table, points)
    return warehouse.read(history_table, partition_values(points, "day"))
