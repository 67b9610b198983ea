"""DuckDB SQL equivalents of the ``dashboard`` queries, computed from the full history."""

from orbitscreen.plans.advice_sql import ADVICE_CTES
from orbitscreen.plans.feeds_sql import NEO_MONITOR
from orbitscreen.plans.gold_sql import ALTITUDE_SHELL_HEATMAP, GOLD_CTES

_LATEST_RUN_FILTER = "run_date = (SELECT max(run_date) FROM conjunctions)"


def _rank_sql(order_by: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {order_by}) AS INT) AS rank"


LATEST_SUMMARY = f"WITH {GOLD_CTES} SELECT * FROM summary WHERE {_LATEST_RUN_FILTER}"

LATEST_CLOSEST_PAIRS = f"""
WITH {GOLD_CTES}
SELECT {_rank_sql("distance_km, target_number, threat_number, target_sat, threat_sat")}, run_date, target_sat, threat_sat,
    target_number, threat_number, distance_km, risk_level, distance_km / 50 AS proximity
FROM conjunctions WHERE {_LATEST_RUN_FILTER} QUALIFY rank <= 20"""

LATEST_DENSITY = f"""
WITH {GOLD_CTES}
SELECT {_rank_sql("satellite_count DESC, altitude_band")}, * FROM density WHERE {_LATEST_RUN_FILTER}"""

LATEST_DISTRIBUTION = f"""
WITH {GOLD_CTES}
SELECT {_rank_sql("pair_count DESC, distance_bucket")}, * FROM distribution WHERE {_LATEST_RUN_FILTER}"""

LATEST_DANGEROUS = f"""
WITH {GOLD_CTES}
SELECT {_rank_sql("critical_events DESC, satellite_number")}, *
FROM (SELECT * EXCLUDE (rank) FROM dangerous WHERE {_LATEST_RUN_FILTER}) QUALIFY rank <= 10"""

LATEST_RECOMMENDATIONS = f"""
WITH {ADVICE_CTES}
SELECT {_rank_sql("closest_km, target_number, threat_number")}, * FROM recommendations WHERE {_LATEST_RUN_FILTER} QUALIFY rank <= 10"""

RECENT_TRENDS = f"""
WITH {GOLD_CTES}
SELECT {_rank_sql("run_date DESC")}, * FROM trends QUALIFY rank <= 30"""

DASHBOARD_PUBLISH = f"""
WITH heatmap AS ({ALTITUDE_SHELL_HEATMAP}), monitor AS ({NEO_MONITOR}), {GOLD_CTES},
nearest AS (
    SELECT *, target_sat || ' || ' || threat_sat AS label FROM conjunctions
    QUALIFY row_number() OVER (
        PARTITION BY run_date ORDER BY distance_km, target_number, threat_number, target_sat, threat_sat) <= 20),
so_far AS (
    SELECT nights.run_date, CAST(trends.run_date AS VARCHAR) AS day, conjunction_count, critical_count
    FROM nights JOIN trends ON trends.run_date <= nights.run_date
    QUALIFY row_number() OVER (PARTITION BY nights.run_date ORDER BY trends.run_date DESC) <= 30)
SELECT run_date, 'status' AS panel,
    unnest(['total_conjunctions', 'critical_count', 'closest_km', 'avg_distance_km']) AS label,
    unnest([total_conjunctions, critical_count, closest_km, avg_distance_km]) AS value, NULL AS badge FROM summary
UNION ALL SELECT run_date, 'pairs', label, distance_km, risk_level FROM nearest
UNION ALL SELECT run_date, 'radar', label, distance_km / 50, risk_level FROM nearest
UNION ALL SELECT run_date, 'heatmap', CAST(shell_km AS VARCHAR), object_count, NULL FROM heatmap
UNION ALL SELECT run_date, 'distribution', distance_bucket, pair_count, risk_level FROM distribution
UNION ALL SELECT run_date, 'trend', day, conjunction_count, NULL FROM so_far
UNION ALL SELECT run_date, 'critical_trend', day, critical_count, NULL FROM so_far
UNION ALL SELECT fetched_date, 'asteroids', name, miss_ld, if(is_potentially_hazardous, 'HAZARDOUS', NULL)
FROM monitor"""
