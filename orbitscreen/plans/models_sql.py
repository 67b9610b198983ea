"""DuckDB SQL equivalents of the ``models`` queries that can be expressed in SQL."""

from orbitscreen.plans.common_sql import (
    CONJUNCTION_CTES,
    ELEMENT_CTES,
    finite_or_null,
    to_utc,
)


def _orbital_speed_sql(side: str) -> str:
    mean_motion = f"{side}.mean_motion"
    return f"CASE WHEN isfinite({mean_motion}) AND {mean_motion} > 0 THEN cbrt(398600 * {mean_motion} * 2 * pi() / 86400) END"


PAIR_FEATURES = f"""
WITH {CONJUNCTION_CTES}
SELECT run_date, target_number, threat_number, distance_km,
    abs({_orbital_speed_sql("target")} - {_orbital_speed_sql("threat")}) AS relative_speed_kms,
    abs({finite_or_null("target.inclination")} - {finite_or_null("threat.inclination")}) AS inclination_delta, target.altitude_band,
    {finite_or_null("target.eccentricity")} AS eccentricity
FROM conjunctions"""

GAUSSIAN_COLLISION_SCORE = f"""
WITH {CONJUNCTION_CTES}
SELECT *, exp(-distance_km * distance_km / 200) AS pc,
    CAST(rank() OVER (PARTITION BY run_date, target_number ORDER BY distance_km, threat_number) AS INT) AS threat_rank
FROM meetings"""

_DRAG_CTES = f"""{ELEMENT_CTES},
altitudes AS (
    SELECT satellite_number, run_date, min(altitude) AS km FROM elements
    WHERE satellite_number <> '' AND altitude IS NOT NULL GROUP BY ALL),
losses AS (
    SELECT a.run_date, a.km, a.km - b.km AS loss
    FROM altitudes a JOIN altitudes b ON a.satellite_number = b.satellite_number AND b.run_date = a.run_date + 1
    WHERE a.km < 2000),
daily_flux AS (
    SELECT CAST({to_utc("time_tag")} AS DATE) AS day, favg(flux) AS flux FROM xray_readings
    WHERE energy = '0.1-0.8nm' AND isfinite(flux) AND flux > 0 GROUP BY ALL)"""

ALTITUDE_DECAY_RATES = f"""
WITH {_DRAG_CTES}
SELECT satellite_number, count(*) AS nights, arg_max(km, run_date) AS latest_altitude_km,
    round(-regr_slope(km, run_date - DATE '2000-01-01'), 6) + 0 AS decay_km_per_day
FROM altitudes GROUP BY satellite_number HAVING nights >= 2 AND latest_altitude_km < 2000"""

SOLAR_DRAG_CORRELATION = f"""
WITH {_DRAG_CTES},
lags AS (SELECT CAST(range AS INT) AS lag_days FROM range(8)),
decay AS (SELECT run_date, favg(loss) AS decay FROM losses GROUP BY run_date),
series AS (
    SELECT run_date - day AS lag_days, decay, flux FROM decay JOIN daily_flux ON day BETWEEN run_date - 7 AND run_date)
SELECT lags.lag_days, count(flux) AS days,
    CASE WHEN days >= 3 AND min(flux) < max(flux) AND min(decay) < max(decay) THEN corr(decay, flux) END AS correlation
FROM lags LEFT JOIN series USING (lag_days) GROUP BY lags.lag_days"""

DRAG_RESPONSE_MODEL = f"""
WITH {_DRAG_CTES}
SELECT CAST(floor(km / 200) * 200 AS BIGINT) AS shell_km, count(*) AS samples,
    CASE WHEN min(flux) < max(flux) THEN round(regr_intercept(loss, log10(flux)), 8) END AS intercept,
    CASE WHEN min(flux) < max(flux) THEN round(regr_slope(loss, log10(flux)), 8) END AS slope
FROM losses JOIN daily_flux ON day = run_date - 1 GROUP BY ALL"""
