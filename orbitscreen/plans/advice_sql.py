"""DuckDB reference queries for ``advice``."""

from orbitscreen.plans.common_sql import CONJUNCTION_CTES

_PAIR_KEYS = "run_date, target_number, threat_number"
_TARGET_POINT = "target.x_km, target.y_km, target.z_km"
_ROW_ORDER = (
    f"{_TARGET_POINT}, target_sat, threat.x_km, threat.y_km, threat.z_km, threat_sat"
)


def _path(side: str) -> tuple[str, str, str]:
    x, y, z = (f"{side}.{axis}_km" for axis in "xyz")
    r = f"sqrt({x} * {x} + {y} * {y} + {z} * {z})"
    displacement_scale = f"/ {r} * sqrt(398600 / {r}) * 3600 * hour"
    return f"({x} + -{y} {displacement_scale})", f"({y} + {x} {displacement_scale})", z


def _hourly_separations_sql(pairs_table: str) -> str:
    squared_diffs = (
        f"pow(round({a}, 2) - round({b}, 2), 2)"
        for a, b in zip(_path("target"), _path("threat"))
    )
    return f"""(SELECT *, sqrt({" + ".join(squared_diffs)}) AS km
        FROM (SELECT *, CAST(unnest(range(0, 73, 3)) AS INT) AS hour FROM {pairs_table}))"""


def _advice_sql(pairs_table: str) -> str:
    return f"""SELECT {_PAIR_KEYS}, rank, target_sat, threat_sat, round(min(km), 4) AS min_dist,
        first(hour ORDER BY km, hour) AS min_hour,
        first(hour ORDER BY round(km, 4) DESC, hour) FILTER (WHERE hour <= 24) AS best_hour,
        max(round(km, 4)) FILTER (WHERE hour <= 24) AS best_dist, greatest(min_hour - 6, 0) AS burn_before_hour,
        'Optimal maneuver window at T+' || best_hour || 'hr when separation is '
            || round(CAST(best_dist AS DECIMAL(18, 4)), 1) || ' km. Closest approach predicted at T+' || min_hour
            || 'hr (' || CAST(min_dist AS DECIMAL(18, 4)) || ' km). Execute delta-V burn before T+'
            || burn_before_hour || 'hr.' AS recommendation
    FROM {_hourly_separations_sql(pairs_table)} GROUP BY {_PAIR_KEYS}, rank, target_sat, threat_sat"""


ADVICE_CTES = f"""{CONJUNCTION_CTES},
critical AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY run_date
        ORDER BY distance_km, target_number, threat_number, {_ROW_ORDER}) AS INT) AS rank
    FROM conjunctions WHERE distance_km < 10),
critical_pairs AS (SELECT * FROM critical QUALIFY rank = min(rank) OVER (PARTITION BY {_PAIR_KEYS})),
advice AS ({_advice_sql("critical_pairs")}),
recommendations AS (
    SELECT {_PAIR_KEYS}, target_sat, threat_sat, recommendation, best_hour AS maneuver_hour, min_dist AS closest_km
    FROM advice)"""

_RISK_RECORD_CTES = f"""{CONJUNCTION_CTES},
nearest AS (
    SELECT run_date, list({{'target': target_sat, 'threat': threat_sat, 'distance_km': distance_km}}
        ORDER BY distance_km, target_number, threat_number, target_sat, threat_sat)[:5] AS pairs
    FROM conjunctions WHERE distance_km < 10 GROUP BY run_date),
risk_records AS (
    SELECT run_date, coalesce(round(pairs[1].distance_km, 4), 999) AS distance_km, critical_count, caution_count,
        safe_count, coalesce(pairs, []) AS top_pairs, critical_count > 0 AS alert_fired
    FROM night_totals LEFT JOIN nearest USING (run_date))"""

RISK_SCORING = f"WITH {_RISK_RECORD_CTES} SELECT * FROM risk_records"

CRITICAL_ALERT_OUTBOX = rf"""
WITH {_RISK_RECORD_CTES}
SELECT run_date, 'Alert: ' || critical_count || ' Critical Conjunctions on ' || run_date AS subject,
    list_transform(top_pairs, lambda p: p.target || ' ↔ ' || p.threat || ': '
        || CAST(p.distance_km AS DECIMAL(18, 4)) || ' km') AS pair_lines,
    'The screening of ' || run_date || ' found ' || critical_count || ' CRITICAL, ' || caution_count || ' CAUTION and '
        || safe_count || e' SAFE conjunctions.\n\nNearest pairs:\n' || array_to_string(pair_lines, e'\n')
        || e'\n' AS message
FROM risk_records WHERE alert_fired"""

AVOIDANCE_PLANNING = (
    f"WITH {ADVICE_CTES} SELECT * EXCLUDE (recommendation) FROM advice WHERE rank <= 10"
)
ALL_CRITICAL_AVOIDANCE = (
    f"WITH {ADVICE_CTES} SELECT * EXCLUDE (rank, recommendation) FROM advice"
)
RECOMMENDATION_TEXTS = f"WITH {ADVICE_CTES} SELECT * FROM recommendations"

AVOIDANCE_DIGEST = f"""
WITH {ADVICE_CTES}
SELECT run_date, count(rank) AS pairs_processed,
    coalesce((list(recommendation ORDER BY rank) FILTER (WHERE rank IS NOT NULL))[:3], []) AS recommendations
FROM nights LEFT JOIN (SELECT * FROM advice WHERE rank <= 10) USING (run_date) GROUP BY run_date"""

LINEAR_TRAJECTORIES = f"""
WITH {ADVICE_CTES},
starts AS (
    SELECT * FROM critical
    QUALIFY 1 = row_number() OVER (PARTITION BY run_date, target_number ORDER BY distance_km, {_TARGET_POINT})),
points (run_date, satellite_number, hour, x, y, z) AS (
    SELECT run_date, target_number, hour, {", ".join(_path("target"))} FROM {_hourly_separations_sql("starts")})
SELECT run_date, satellite_number, hour, round(x, 2) AS x_km, round(y, 2) AS y_km, round(z, 2) AS z_km,
    round(sqrt(x * x + y * y + z * z) - 6371, 2) AS altitude_km
FROM points"""

PAIR_SEPARATIONS = f"""
WITH {ADVICE_CTES}
SELECT {_PAIR_KEYS}, hour, round(km, 4) AS distance_km FROM {_hourly_separations_sql("critical_pairs")} WHERE target_number < threat_number"""
