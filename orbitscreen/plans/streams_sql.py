"""DuckDB SQL batch queries that compute the final results of ``streams`` from the full input."""

from orbitscreen.plans.common_sql import (
    CONJUNCTION_CTES,
    ELEMENT_CTES,
    LINE_GROUP_CTES,
    NEO_LISTING_CTES,
    METRIC_POINT_CTES,
    PEAK_FLUX_EXPR,
    count_where,
    flare_class,
    strip_whitespace,
    to_utc,
)
from orbitscreen.plans.screening_sql import CONJUNCTION_SCREENING

STREAM_CATALOG_INGEST = f"""
WITH {LINE_GROUP_CTES}
SELECT DISTINCT run_date, name_line AS satellite_name, line_1 AS raw_line_1, line_2 AS raw_line_2,
    {strip_whitespace("substr(line_1, 3, 5)")} AS satellite_number
FROM records"""

STREAM_SCREEN_NEW_RUNS = CONJUNCTION_SCREENING

STREAM_CRITICAL_ALERTS = f"""
WITH {CONJUNCTION_CTES}
SELECT run_date, target_number, threat_number FROM meetings WHERE target_number < threat_number AND distance_km < 10"""

STREAM_ORBIT_CHANGES = f"""
WITH {ELEMENT_CTES},
altitudes AS (
    SELECT satellite_number, epoch, min(altitude) AS km FROM dated_elements WHERE altitude IS NOT NULL GROUP BY ALL),
steps AS (
    SELECT satellite_number, epoch, lag(epoch) OVER sets AS previous_epoch, km - lag(km) OVER sets AS change_km
    FROM altitudes WINDOW sets AS (PARTITION BY satellite_number ORDER BY epoch))
SELECT *, CASE WHEN change_km > 0 THEN 'raise' ELSE 'drop' END AS direction FROM steps WHERE abs(change_km) >= 1"""

STREAM_METRIC_ROLLUP = f"""
WITH {METRIC_POINT_CTES},
windows AS (
    SELECT 3600 AS period_seconds, date_trunc('hour', ts) AS window_start, * FROM metric_points
    UNION ALL SELECT 86400, date_trunc('day', ts), * FROM metric_points)
SELECT period_seconds, window_start, component, metric, count(*) AS points, sum(value) AS value_sum,
    avg(value) AS value_avg
FROM windows GROUP BY ALL"""

STREAM_FAILURE_BURSTS = f"""
WITH {METRIC_POINT_CTES},
failures AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY component ORDER BY ts) + INTERVAL 30 MINUTE AS begins
    FROM metric_points WHERE metric IN ('errors', 'server_errors') AND value > 0),
numbered AS (SELECT *, {count_where("begins")} OVER (PARTITION BY component ORDER BY ts) AS burst FROM failures)
SELECT component, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS points, sum(value) AS errors
FROM numbered GROUP BY component, burst"""

STREAM_FLARE_CLASS = f"""
WITH windows AS (
    SELECT date_trunc('hour', {to_utc("time_tag")}) + to_hours(unnest(range(1, 25))) AS window_end, flux
    FROM xray_readings WHERE time_tag IS NOT NULL)
SELECT window_end, count(*) AS record_count, {PEAK_FLUX_EXPR} AS peak_flux, {flare_class("peak_flux")} AS flare_class
FROM windows GROUP BY window_end"""

STREAM_ASTEROID_WATCHLIST = f"""
WITH {NEO_LISTING_CTES}
SELECT id, min(fetched_date) FILTER (WHERE is_potentially_hazardous) AS first_flagged, max(fetched_date) AS last_seen,
    count(DISTINCT close_approach_date) AS approaches, min(km) / 384400 AS closest_ld
FROM listings WHERE id IS NOT NULL GROUP BY id HAVING bool_or(is_potentially_hazardous)"""
