"""DuckDB SQL equivalents of the ``gold`` queries."""

from orbitscreen.plans.common_sql import CONJUNCTION_CTES, LOCATED_CTES

GOLD_CTES = f"""{CONJUNCTION_CTES},
summary AS (
    SELECT run_date, conjunction_count AS total_conjunctions, * EXCLUDE (run_date, conjunction_count)
    FROM night_totals),
trends AS (SELECT * EXCLUDE (avg_distance_km) FROM night_totals),
density AS (SELECT run_date, altitude_band, count(*) AS satellite_count FROM located GROUP BY ALL),
distribution AS (
    SELECT run_date,
        CASE WHEN distance_km < 10 THEN '0-10' WHEN distance_km < 20 THEN '10-20' WHEN distance_km < 30 THEN '20-30'
            WHEN distance_km < 40 THEN '30-40' ELSE '40-50' END AS distance_bucket,
        count(*) AS pair_count, risk_level
    FROM conjunctions GROUP BY ALL),
dangerous AS (
    SELECT run_date, target_number AS satellite_number,
        CAST(row_number() OVER (PARTITION BY run_date ORDER BY count(*) DESC, target_number) AS INT) AS rank,
        min(target_sat) AS satellite, count(*) AS conjunction_count, min(distance_km) AS closest_approach_km,
        count(*) FILTER (WHERE distance_km < 10) AS critical_events
    FROM conjunctions GROUP BY run_date, target_number QUALIFY rank <= 100)"""

GOLD_LAYER_BUILD = f"""
WITH {GOLD_CTES}
SELECT run_date,
    (SELECT count(*) FROM conjunctions WHERE run_date = n.run_date) AS fact_rows,
    (SELECT count(*) FROM density WHERE run_date = n.run_date) AS density_rows,
    (SELECT count(*) FROM located WHERE run_date = n.run_date) AS density_total,
    (SELECT count(*) FROM distribution WHERE run_date = n.run_date) AS distribution_rows,
    (SELECT count(*) FROM conjunctions WHERE run_date = n.run_date) AS distribution_total,
    (SELECT count(*) FROM dangerous WHERE run_date = n.run_date) AS dangerous_rows,
    CAST(1 AS BIGINT) AS trend_rows, CAST(1 AS BIGINT) AS summary_rows
FROM nights n"""

TREND_ROLLUP = f"WITH {GOLD_CTES} SELECT * FROM trends"
RISK_SUMMARY = f"WITH {GOLD_CTES} SELECT * FROM summary"
DISTANCE_DISTRIBUTION = f"WITH {GOLD_CTES} SELECT * FROM distribution"
MOST_DANGEROUS_SATELLITES = f"WITH {GOLD_CTES} SELECT * FROM dangerous"
ORBITAL_DENSITY = f"WITH {GOLD_CTES} SELECT * FROM density"

RISK_BY_LEVEL = f"""
WITH {CONJUNCTION_CTES}
SELECT run_date, risk_level, CAST(rank() OVER (PARTITION BY run_date ORDER BY min(distance_km)) AS INT) AS rank,
    count(*) AS cnt, round(min(distance_km), 4) AS closest_km
FROM conjunctions GROUP BY run_date, risk_level"""

ALTITUDE_SHELL_HEATMAP = f"""
WITH {LOCATED_CTES},
objects AS (
    SELECT DISTINCT run_date, CAST(floor(altitude / 200) * 200 AS BIGINT) AS shell_km, satellite_number FROM located),
cells AS (SELECT run_date, unnest((SELECT list(DISTINCT shell_km) FROM objects)) AS shell_km FROM nights)
SELECT run_date, shell_km, count(satellite_number) AS object_count,
    object_count / nullif(sum(object_count) OVER (PARTITION BY run_date), 0) AS share
FROM cells LEFT JOIN objects USING (run_date, shell_km) GROUP BY run_date, shell_km"""

WAREHOUSE_CRAWL = f"""
WITH {CONJUNCTION_CTES},
stored AS (
    SELECT if(isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km), 'satellites_xyz', 'quarantine') AS table_name,
        run_date, satellite_number
    FROM satellite_positions
    UNION ALL SELECT 'fact_collision_risks', run_date, target_number FROM conjunctions)
SELECT table_name, run_date, count(*) AS row_count, count(DISTINCT satellite_number) AS object_count,
    if(run_date = (SELECT max(run_date) FROM nights), 2, 1) AS first_crawl
FROM stored GROUP BY table_name, run_date"""
