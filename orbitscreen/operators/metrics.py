"""Monitoring metrics for the job stages and the API gateway."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_sub, expr, percentile_approx, weekday

from orbitscreen.functions.numeric import is_finite
from orbitscreen.functions.utc import DAY_SECONDS, HOUR_SECONDS, period_start, utc_day
from orbitscreen.operators.ordering import with_session

GATEWAY_COMPONENT = "api-gateway"
GATEWAY_METRICS = ("requests", "client_errors", "server_errors")
STAGE_METRICS = ("invocations", "errors", "duration_ms")
FAILURE_METRICS = ("errors", "server_errors")
BURST_GAP_SECONDS = 1800

# Accuracy for percentile_approx: the relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


def clean_metric_points(points: DataFrame) -> DataFrame:
    """Deduplicate redelivered points and drop those without a component or a finite value."""
    valid = points.filter(is_finite("value") & expr("component IS NOT NULL"))
    return valid.select("point_id", "ts", "component", "metric", "value").distinct()


def aggregate_daily_stage_metrics(points: DataFrame) -> DataFrame:
    """Aggregate invocations, errors and mean duration per UTC day and component."""
    stage_points = clean_metric_points(points).filter(
        col("metric").isin(*STAGE_METRICS)
    )
    daily = stage_points.groupBy(utc_day("ts").alias("day"), "component")
    avg_duration = expr(
        "avg(value) FILTER (WHERE metric = 'duration_ms') AS avg_duration_ms"
    )
    return daily.agg(_sum_metric("invocations"), _sum_metric("errors"), avg_duration)


def aggregate_hourly_gateway_metrics(points: DataFrame) -> DataFrame:
    """Aggregate gateway requests and errors per hour, zero-filling gaps between the first and last point."""
    traffic = clean_metric_points(points).filter(
        (col("component") == GATEWAY_COMPONENT) & col("metric").isin(*GATEWAY_METRICS)
    )
    hourly = traffic.groupBy(period_start("ts", HOUR_SECONDS).alias("busy_hour")).agg(
        *map(_sum_metric, GATEWAY_METRICS)
    )
    # The unpartitioned window sees only one row per hour. Explode each row to fill the gap up to the next one.
    gap_end_sql = "coalesce(lead(busy_hour) OVER (ORDER BY busy_hour) - INTERVAL 1 HOUR, busy_hour) AS last_idle"
    series = hourly.selectExpr("*", gap_end_sql)
    series = series.selectExpr(
        "*", "explode(sequence(busy_hour, last_idle, INTERVAL 1 HOUR)) AS hour_start"
    )
    totals = (
        f"if(hour_start = busy_hour, {name}, 0) AS {name}" for name in GATEWAY_METRICS
    )
    filled = series.selectExpr("hour_start", *totals)
    return filled.selectExpr(
        "*", "try_divide(client_errors + server_errors, requests) AS error_rate"
    )


def rollup(points: DataFrame) -> DataFrame:
    """Compute the count, sum and mean of each component's metrics per hour and per UTC day."""
    hourly = clean_metric_points(points).groupBy(
        period_start("ts", HOUR_SECONDS).alias("hour"), "component", "metric"
    )
    hourly = hourly.agg(expr("count(*) AS n"), expr("sum(value) AS total"))
    periods = hourly.selectExpr(
        "*", f"explode(array({HOUR_SECONDS}, {DAY_SECONDS})) AS period_seconds"
    )
    window_start = period_start("hour", col("period_seconds")).alias("window_start")
    return periods.groupBy("period_seconds", window_start, "component", "metric").agg(
        expr("sum(n) AS points"),
        expr("sum(total) AS value_sum"),
        expr("sum(total) / sum(n) AS value_avg"),
    )


def filter_failures(points: DataFrame) -> DataFrame:
    """Keep valid points with a positive value for an error metric."""
    return clean_metric_points(points).filter(
        col("metric").isin(*FAILURE_METRICS) & (col("value") > 0)
    )


def failure_slots(points: DataFrame) -> DataFrame:
    """Aggregate each component's failures into 30-minute tumbling windows. A window never spans two bursts."""
    slots = filter_failures(points).groupBy(
        "component", period_start("ts", BURST_GAP_SECONDS).alias("slot")
    )
    return slots.agg(
        expr("min(ts) AS first_ts"),
        expr("max(ts) AS last_ts"),
        expr("count(*) AS points"),
        expr("sum(value) AS errors"),
    )


def failure_bursts(slots: DataFrame) -> DataFrame:
    """Sessionize each component's failures into bursts, with at most 30 minutes between consecutive failures."""
    bursts = with_session(
        slots, "component", "first_ts", "last_ts", BURST_GAP_SECONDS
    ).groupBy("component", "session")
    return bursts.agg(
        expr("min(first_ts) AS first_ts"),
        expr("max(last_ts) AS last_ts"),
        expr("sum(points) AS points"),
        expr("sum(errors) AS errors"),
    ).drop("session")


def estimate_weekly_duration_percentiles(points: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per component and week. Weeks start on Monday."""
    day = utc_day("ts")
    durations = clean_metric_points(points).filter("metric = 'duration_ms'")
    weekly = durations.groupBy(
        date_sub(day, weekday(day)).alias("week_start"), "component"
    ).agg(
        expr("count(*) AS points"),
        percentile_approx("value", [0.5, 0.95, 0.99], SKETCH_ACCURACY).alias("ms"),
    )
    return weekly.selectExpr(
        "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms"
    )


def _sum_metric(metric: str) -> Column:
    return expr(f"sum(if(metric = '{metric}', value, 0)) AS {metric}")
