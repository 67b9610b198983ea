"""DuckDB SQL equivalents of the ``history`` queries that can be expressed in SQL."""

from orbitscreen.plans.common_sql import (
    CONJUNCTION_CTES,
    NEO_LISTING_CTES,
    LOCATED_CTES,
    PEAK_FLUX_EXPR,
    count_where,
    flare_class,
    risk_level,
)
from orbitscreen.plans.screening_sql import DEBRIS_NAME_PATTERN

_RUN_CTES = f"""{CONJUNCTION_CTES},
runs AS (
    SELECT run_date, rank() OVER (ORDER BY run_date) AS run_no, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM nights),
met AS (SELECT *, {risk_level("distance_km")} AS level FROM meetings WHERE target_number < threat_number)"""

CONJUNCTION_EPISODES = f"""
WITH {_RUN_CTES},
numbered AS (
    SELECT *, run_no - rank() OVER (PARTITION BY target_number, threat_number ORDER BY run_no) AS episode
    FROM met JOIN runs USING (run_date))
SELECT target_number, threat_number, min(run_date) AS first_date, max(run_date) AS last_date, count(*) AS nights,
    {count_where("distance_km < 10")} AS critical_nights, min(distance_km) AS closest_km,
    first(run_date ORDER BY distance_km, run_date) AS closest_date,
    max(run_date) = (SELECT max(run_date) FROM runs) AS ongoing
FROM numbered GROUP BY target_number, threat_number, episode"""

CONJUNCTION_CHANGES = f"""
WITH {_RUN_CTES},
former AS (SELECT met.* REPLACE (runs.run_date AS run_date) FROM met JOIN runs ON met.run_date = previous_date)
SELECT run_date, target_number, threat_number, previous_date, former.level AS previous_level, met.level AS risk_level,
    CASE WHEN former.level IS NULL THEN 'new' WHEN met.level IS NULL THEN 'cleared'
        WHEN met.distance_km < former.distance_km THEN 'escalated' ELSE 'eased' END AS change
FROM met FULL JOIN former USING (run_date, target_number, threat_number) JOIN runs USING (run_date)
WHERE previous_date IS NOT NULL AND former.level IS DISTINCT FROM met.level"""

CONGESTION_TREND = f"""
WITH {CONJUNCTION_CTES},
counts AS (
    SELECT run_date, (SELECT count(*) FROM located WHERE run_date = n.run_date AND altitude < 2000) AS low_rows,
        (SELECT count(*) FROM conjunctions WHERE run_date = n.run_date AND target.altitude < 2000) AS low_conjunctions
    FROM nights n)
SELECT *, 1000 * low_conjunctions / nullif(low_rows, 0) AS per_thousand,
    low_conjunctions - lag(low_conjunctions) OVER (ORDER BY run_date) AS change,
    (SELECT avg(low_conjunctions) FROM counts WHERE run_date BETWEEN c.run_date - 6 AND c.run_date) AS mean_7d,
    low_conjunctions > ALL (SELECT low_conjunctions FROM counts WHERE run_date < c.run_date) AS record_high
FROM counts c"""

SHELL_RISK_RATES = f"""
WITH {CONJUNCTION_CTES},
targets AS (SELECT target.row_id, count(*) AS threats, min(distance_km) AS km FROM conjunctions GROUP BY ALL),
tens AS (
    SELECT *, CASE WHEN inclination >= 0 AND inclination < 180 THEN CAST(floor(inclination) AS INT) // 10 END AS ten
    FROM located)
SELECT altitude_band, coalesce(10 * ten || '-' || 10 * ten + 10, 'unknown') AS inclination_band,
    count(*) AS position_rows, count(km) AS rows_at_risk, {count_where("km < 10")} AS rows_critical,
    CAST(coalesce(sum(threats), 0) AS BIGINT) AS conjunction_count, count(km) / count(*) AS risk_rate
FROM tens LEFT JOIN targets USING (row_id) GROUP BY ALL"""


def _family_sql(name_col: str) -> str:
    return f"translate(regexp_extract({name_col}, '^[^- ]*'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


FAMILY_CONJUNCTION_MATRIX = f"""
WITH {CONJUNCTION_CTES}
SELECT {_family_sql("target_sat")} AS target_family, {_family_sql("threat_sat")} AS threat_family,
    count(*) AS conjunction_count, {count_where("distance_km < 10")} AS critical_count,
    count(DISTINCT [target_number, threat_number]) AS object_pairs, count(DISTINCT run_date) AS nights,
    min(distance_km) AS closest_km
FROM conjunctions GROUP BY ALL"""

DEBRIS_GROWTH = f"""
WITH {LOCATED_CTES},
debuts AS (
    SELECT run_date, {_family_sql("satellite_name")} AS family, altitude FROM located
    WHERE satellite_number <> '' AND regexp_matches(satellite_name, {DEBRIS_NAME_PATTERN})
    QUALIFY row_number() OVER (PARTITION BY family, satellite_number ORDER BY run_date, altitude) = 1),
gains AS (
    SELECT run_date, family, count(*) AS new_pieces, min(altitude) AS lowest_km, max(altitude) AS highest_km
    FROM debuts GROUP BY ALL),
growth AS (
    SELECT *, (SELECT count(*) FROM debuts d WHERE d.family = g.family AND d.run_date < g.run_date) AS known_pieces
    FROM gains g)
SELECT *, run_date > (SELECT min(run_date) FROM nights) AND new_pieces >= 10 AND 4 * new_pieces >= known_pieces
    AS is_surge
FROM growth"""

DAILY_SITUATION_REPORT = f"""
WITH {CONJUNCTION_CTES}, {NEO_LISTING_CTES},
sun AS (
    SELECT run_date, {PEAK_FLUX_EXPR} AS peak_flux
    FROM nights LEFT JOIN xray_readings ON run_date = fetched_date GROUP BY ALL),
sky AS (
    SELECT run_date, count(DISTINCT id) AS asteroid_count,
        count(DISTINCT id) FILTER (WHERE is_potentially_hazardous) AS hazardous_count, min(km) AS nearest_asteroid_km
    FROM nights LEFT JOIN listings ON run_date = fetched_date GROUP BY ALL)
SELECT run_date, conjunction_count, critical_count, peak_flux, {flare_class("peak_flux")} AS flare_class,
    asteroid_count,
    hazardous_count, nearest_asteroid_km
FROM night_totals JOIN sun USING (run_date) JOIN sky USING (run_date)"""

APPROX_FREQUENT_THREATS = f"""
WITH {CONJUNCTION_CTES}
SELECT threat_sat, count(*) AS estimated_count, CAST(sum(count(*)) OVER () AS BIGINT) AS total_conjunctions
FROM conjunctions GROUP BY threat_sat QUALIFY 1000 * estimated_count > total_conjunctions"""

CONJUNCTION_CLUSTERS = f"""
WITH RECURSIVE {CONJUNCTION_CTES},
linked (run_date, satellite_number, other) AS (
    SELECT run_date, target_number, target_number FROM meetings
    UNION
    SELECT linked.run_date, satellite_number, threat_number
    FROM linked JOIN meetings ON linked.run_date = meetings.run_date AND other = target_number)
SELECT run_date, satellite_number, min(other) AS cluster_number, count(*) AS cluster_size FROM linked GROUP BY ALL"""
