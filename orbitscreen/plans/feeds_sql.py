"""DuckDB SQL equivalents of the ``feeds`` queries."""

from orbitscreen.plans.common_sql import (
    FLUX_ENTRY_CTES,
    LINE_GROUP_CTES,
    NEO_LISTING_CTES,
    PEAK_FLUX_EXPR,
    count_where,
    finite_or_null,
    flare_class,
    to_utc,
)

ASTEROID_INGEST = f"""
WITH {NEO_LISTING_CTES}
SELECT file_id, fetched_date, id, name, is_potentially_hazardous, diameter_min_m, diameter_max_m, close_approach_date,
    coalesce(kph, 0) AS relative_velocity_kph, coalesce(km, 0) AS miss_distance_km, orbiting_body
FROM listings
WHERE CAST(try_cast(feed_date AS DATE) AS VARCHAR) = feed_date
    AND try_cast(feed_date AS DATE) BETWEEN fetched_date - 7 AND fetched_date"""

NEO_MONITOR = f"""
WITH {NEO_LISTING_CTES},
approaches AS (
    SELECT DISTINCT fetched_date, id, name, close_approach_date, km / 384400 AS miss_ld, is_potentially_hazardous
    FROM listings)
SELECT fetched_date, rank() OVER (PARTITION BY fetched_date ORDER BY miss_ld NULLS LAST) AS rank,
    * EXCLUDE (fetched_date)
FROM approaches"""

ASTEROID_APPROACH_UPSERT = f"""
WITH {NEO_LISTING_CTES}
SELECT id, close_approach_date, name, is_potentially_hazardous, coalesce(kph, 0) AS relative_velocity_kph,
    coalesce(km, 0) AS miss_distance_km, min(fetched_date) OVER approach AS first_fetched,
    max(fetched_date) OVER approach AS last_fetched
FROM listings WHERE id IS NOT NULL AND close_approach_date IS NOT NULL
WINDOW approach AS (PARTITION BY id, close_approach_date)
QUALIFY 1 = row_number() OVER (approach ORDER BY fetched_date DESC, file_id DESC, feed_date, list_place)"""

WEATHER_INGEST = f"""
WITH {FLUX_ENTRY_CTES},
days AS (SELECT fetched_date, {count_where("NOT is_array")} AS failed_files FROM flux_documents GROUP BY fetched_date)
SELECT fetched_date, count(file_id) AS record_count, {PEAK_FLUX_EXPR} AS peak_flux,
    {flare_class("peak_flux")} AS flare_class,
    failed_files
FROM days LEFT JOIN flux_entries USING (fetched_date) GROUP BY fetched_date, failed_files"""

FLUX_FEED_UNION = f"""
WITH {FLUX_ENTRY_CTES}
SELECT * REPLACE ({finite_or_null("flux")} AS flux) FROM flux_entries"""

FLARE_EVENTS = f"""
WITH strong AS (
    SELECT satellite, {to_utc("time_tag")} AS t, max(flux) AS flux FROM xray_readings
    WHERE satellite IS NOT NULL AND time_tag IS NOT NULL AND energy = '0.1-0.8nm' AND isfinite(flux) AND flux >= 1e-6
    GROUP BY ALL),
gaps AS (SELECT *, t > lag(t) OVER (PARTITION BY satellite ORDER BY t) + INTERVAL 5 MINUTE AS begins FROM strong),
numbered AS (SELECT *, {count_where("begins")} OVER (PARTITION BY satellite ORDER BY t) AS event FROM gaps)
SELECT satellite, min(t) AS start_time, max(t) AS end_time, count(*) AS readings,
    first(t ORDER BY flux DESC, t) AS peak_time, max(flux) AS peak_flux, {flare_class("peak_flux")} AS flare_class
FROM numbered GROUP BY satellite, event"""

FLUX_FEED_FAILOVER = f"""
WITH kept AS (
    SELECT * FROM xray_readings
    WHERE time_tag IS NOT NULL AND satellite IS NOT NULL AND energy IS NOT NULL AND isfinite(flux) AND flux > 0
        AND band IN ('short', 'long')
    QUALIFY 1 = row_number() OVER (PARTITION BY time_tag, energy, band, satellite
        ORDER BY fetched_date DESC, flux DESC)),
feeds AS (
    SELECT time_tag, energy, avg(flux) FILTER (WHERE band = 'short') AS primary_flux,
        avg(flux) FILTER (WHERE band = 'long') AS secondary_flux
    FROM kept GROUP BY ALL)
SELECT {to_utc("time_tag")} AS time_tag, energy, coalesce(primary_flux, secondary_flux) AS flux,
    CASE WHEN primary_flux IS NULL THEN 'long' ELSE 'short' END AS band, primary_flux, secondary_flux
FROM feeds"""

FEED_SCHEMA_AUDIT = f"""
WITH {NEO_LISTING_CTES}, {FLUX_ENTRY_CTES},
files AS (
    SELECT 'asteroids' AS feed, file_id, fetched_date, body, json_type(objects) = 'OBJECT' AS fits FROM neo_documents
    UNION ALL SELECT 'weather', file_id, fetched_date, body, is_array FROM flux_documents),
statuses AS (
    SELECT feed, file_id, fetched_date,
        CASE WHEN coalesce(body, '') = '' THEN 'missing' WHEN NOT json_valid(body) THEN 'malformed'
            WHEN fits THEN 'ok' ELSE 'wrong_shape' END AS status
    FROM files),
checked AS (
    SELECT 'asteroids' AS feed, file_id, id IS NULL OR diameter_min_m IS NULL OR diameter_max_m IS NULL
        OR close_approach_date IS NULL OR km_text IS NULL AS lacks FROM listings
    UNION ALL SELECT 'weather', file_id, time_tag IS NULL OR satellite IS NULL OR flux IS NULL OR energy IS NULL
    FROM flux_entries)
SELECT feed, file_id, fetched_date, status, count(lacks) AS entries, {count_where("lacks")} AS incomplete_entries
FROM statuses LEFT JOIN checked USING (feed, file_id) GROUP BY ALL"""

INGEST_RUN_COUNTS = f"""
WITH {LINE_GROUP_CTES}, {NEO_LISTING_CTES}, {FLUX_ENTRY_CTES},
downloads AS (
    SELECT 'catalog' AS feed, run_date, (SELECT count(*) FROM records WHERE file_id = f.file_id) AS n FROM tle_files f
    UNION ALL SELECT 'asteroids', fetched_date,
        (SELECT count(*) FROM listings WHERE file_id = f.file_id) FROM neo_files f
    UNION ALL SELECT 'weather', fetched_date, coalesce(len(entries), 0) FROM flux_documents),
expected AS (SELECT DISTINCT run_date, unnest(['catalog', 'asteroids', 'weather']) AS feed FROM downloads)
SELECT run_date, feed, count(n) AS files, {count_where("n = 0")} AS empty_files,
    CAST(coalesce(sum(n), 0) AS BIGINT) AS records
FROM expected LEFT JOIN downloads USING (run_date, feed) GROUP BY ALL"""
