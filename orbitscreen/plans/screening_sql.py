"""DuckDB SQL equivalents of the queries in ``screening``."""

from orbitscreen.plans.common_sql import (
    CONJUNCTION_CTES,
    LOCATED_CTES,
    count_where,
    risk_level,
)

DEBRIS_NAME_PATTERN = "' ([Dd][Ee][Bb]|[Rr]/[Bb])$'"
_FACT_COLUMNS = "run_date, target_sat, threat_sat, target_number, threat_number, distance_km, risk_level"

QUARANTINE_RATE = f"""
SELECT run_date, count(*) AS total_rows,
    {count_where("isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km)")} AS clean_rows,
    total_rows - clean_rows AS quarantined_rows, quarantined_rows / total_rows AS quarantine_rate
FROM satellite_positions GROUP BY run_date"""

CONJUNCTION_SCREENING = f"""
WITH {CONJUNCTION_CTES}
SELECT {_FACT_COLUMNS} FROM conjunctions"""

UNIQUE_CONJUNCTION_PAIRS = f"""
WITH {CONJUNCTION_CTES}
SELECT *, {risk_level("distance_km")} AS risk_level FROM meetings WHERE target_number < threat_number"""

DOCKED_FILTERED_CONJUNCTIONS = f"""
WITH {CONJUNCTION_CTES},
docked AS (
    SELECT run_date, satellite_number, left(trim(designator, ' '), 8) AS complex
    FROM docking_registry JOIN nights ON run_date >= docked_from AND run_date < coalesce(docked_until, 'infinity')
    WHERE complex <> ''),
mates AS (
    SELECT run_date, a.satellite_number AS target_number, b.satellite_number AS threat_number
    FROM docked a JOIN docked b USING (run_date, complex))
SELECT {_FACT_COLUMNS} FROM conjunctions ANTI JOIN mates USING (run_date, target_number, threat_number)"""

DEBRIS_THREAT_SCREENING = f"""
WITH {CONJUNCTION_CTES}
SELECT run_date, target_number AS satellite_number, count(DISTINCT threat_number) AS debris_count,
    count(DISTINCT threat_number) FILTER (WHERE distance_km < 10) AS critical_count, min(distance_km) AS closest_km,
    first(threat_number ORDER BY distance_km, threat_number) AS debris_number,
    first(threat_sat ORDER BY distance_km, threat_number, threat_sat) AS debris_name
FROM conjunctions WHERE regexp_matches(threat_sat, {DEBRIS_NAME_PATTERN}) AND NOT regexp_matches(target_sat, {DEBRIS_NAME_PATTERN})
GROUP BY ALL"""

NEAREST_NEIGHBOUR = f"""
WITH {LOCATED_CTES},
nearest AS (
    SELECT a.run_date, a.satellite_number,
        min({{'km': sqrt((a.x_km - b.x_km) * (a.x_km - b.x_km) + (a.y_km - b.y_km) * (a.y_km - b.y_km)
            + (a.z_km - b.z_km) * (a.z_km - b.z_km)), 'number': b.satellite_number}}) AS other
    FROM located a LEFT JOIN located b ON a.run_date = b.run_date AND a.satellite_number <> b.satellite_number
    GROUP BY ALL)
SELECT run_date, satellite_number, other.number AS neighbour_number, other.km AS distance_km FROM nearest"""

SCREENING_RADIUS_SWEEP = f"""
WITH {CONJUNCTION_CTES},
radii AS (SELECT run_date, unnest([1, 5, 10, 30, 50, 100]) AS radius_km FROM nights)
SELECT radii.run_date, radius_km, count(distance_km) AS pair_count, count(DISTINCT target_number) AS object_count
FROM radii LEFT JOIN pairs_within_100_km p ON p.run_date = radii.run_date AND distance_km < radius_km GROUP BY ALL"""
