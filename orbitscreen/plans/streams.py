"""Run each streaming job by replaying a full input table in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.operators.gold import LEVEL_COUNT_COLUMNS
from orbitscreen.runtime import new_scratch_path
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Warehouse
from orbitscreen.streaming import catalog, feeds, metrics, screening
from orbitscreen.streaming.runner import Run, replay_input

StreamingJob = Callable[[DataFrame, Warehouse, Run], None]


def stream_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest catalog downloads as they arrive, deduplicating records per run date."""
    return _replay_into_warehouse(
        spark, data_dir, "tle_files", catalog.ingest_distinct_records
    ).read(tables.BRONZE_DISTINCT_RECORDS)


def stream_nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run date's position counts and risk record as catalog downloads arrive."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, "tle_files", catalog.run_nights_on_arrival
    )
    runs_df = warehouse.read(tables.RISK_RECORDS).join(
        warehouse.read(tables.POSITION_REPORT), "run_date", "left"
    )
    return runs_df.fillna(0).selectExpr(
        "run_date",
        "clean_rows AS positioned",
        "quarantined_rows AS quarantined",
        *LEVEL_COUNT_COLUMNS,
        "alert_fired",
    )


def stream_screen_new_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the conjunction fact table complete as positions arrive across micro-batches."""
    return _replay_into_warehouse(
        spark, data_dir, "satellite_positions", screening.screen_on_arrival
    ).read(tables.CONJUNCTIONS)


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per run date and critical pair as soon as both positions have arrived."""
    return _replay_into_warehouse(
        spark, data_dir, "satellite_positions", screening.alert_on_arrival
    ).read(tables.PAIR_ALERTS)


def stream_orbit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect burns and sudden altitude drops between consecutive element sets as they arrive."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, "bronze_satellites", catalog.flag_orbit_changes
    )
    return warehouse.read(tables.ORBIT_CHANGES).drop("day")


def stream_metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metric points into hourly and daily sums and means."""
    return (
        _replay_into_warehouse(spark, data_dir, "run_metrics", metrics.roll_up)
        .read(tables.METRIC_WINDOWS)
        .drop("day")
    )


def stream_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each component's errors into failure bursts."""
    warehouse = _replay_into_warehouse(
        spark, data_dir, "run_metrics", metrics.track_failure_bursts
    )
    return warehouse.read(tables.FAILURE_BURSTS).drop("bucket")


def stream_flare_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak flux and flare class over a 24-hour window that slides hourly."""
    return (
        _replay_into_warehouse(
            spark, data_dir, "xray_readings", feeds.track_flare_class
        )
        .read(tables.FLARE_WINDOWS)
        .drop("month")
    )


def stream_asteroid_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the asteroids that were ever flagged as potentially hazardous."""
    return (
        _replay_into_warehouse(spark, data_dir, "neo_files", feeds.keep_watchlist)
        .read(tables.ASTEROID_WATCHLIST)
        .drop("bucket")
    )


def _replay_into_warehouse(
    spark: SparkSession, data_dir: str, name: str, job: StreamingJob
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    job(
        replay_input(spark, data_dir, name),
        warehouse,
        Run(new_scratch_path(spark, "stream")),
    )
    return warehouse
