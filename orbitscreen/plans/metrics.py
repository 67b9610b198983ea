"""Operational metrics for the job stages and the read API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.operators import metrics
from orbitscreen.sources.inputs import read_input


def daily_stage_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily invocations, errors and mean duration per stage."""
    return metrics.aggregate_daily_stage_metrics(
        read_input(spark, data_dir, "run_metrics")
    )


def hourly_api_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate API gateway requests and errors into a gap-filled hourly series."""
    return metrics.aggregate_hourly_gateway_metrics(
        read_input(spark, data_dir, "run_metrics")
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly latency percentiles per component."""
    return metrics.estimate_weekly_duration_percentiles(
        read_input(spark, data_dir, "run_metrics")
    )
