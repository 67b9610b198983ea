"""DuckDB SQL equivalents of the ``metrics`` queries that can be expressed in SQL."""

from orbitscreen.plans.common_sql import METRIC_POINT_CTES


def _sum_metric_sql(metric: str) -> str:
    return f"coalesce(sum(value) FILTER (WHERE metric = '{metric}'), 0) AS {metric}"


DAILY_STAGE_METRICS = f"""
WITH {METRIC_POINT_CTES}
SELECT CAST(ts AS DATE) AS day, component, {_sum_metric_sql("invocations")}, {_sum_metric_sql("errors")},
    avg(value) FILTER (WHERE metric = 'duration_ms') AS avg_duration_ms
FROM metric_points WHERE metric IN ('invocations', 'errors', 'duration_ms') GROUP BY ALL"""

HOURLY_API_TRAFFIC = f"""
WITH {METRIC_POINT_CTES},
traffic AS (
    SELECT date_trunc('hour', ts) AS hour_start, metric, value FROM metric_points
    WHERE component = 'api-gateway' AND metric IN ('requests', 'client_errors', 'server_errors')),
hours AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM traffic)
SELECT hour_start, {_sum_metric_sql("requests")}, {_sum_metric_sql("client_errors")}, {_sum_metric_sql("server_errors")},
    (client_errors + server_errors) / nullif(requests, 0) AS error_rate
FROM hours LEFT JOIN traffic USING (hour_start) GROUP BY hour_start"""
