"""Shared common table expressions for the DuckDB reference queries.

The reference queries define expected results for tests on small tables: they compare all pairs of rows and
use none of the library's optimizations. Each input table is registered as a view with the same name.
"""


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def risk_level(distance_km: str) -> str:
    return f"CASE WHEN {distance_km} < 10 THEN 'CRITICAL' WHEN {distance_km} < 30 THEN 'CAUTION' WHEN {distance_km} < 50 THEN 'SAFE' END"


def flare_class(flux: str) -> str:
    return f"""CASE WHEN {flux} >= 1e-4 THEN 'X' WHEN {flux} >= 1e-5 THEN 'M' WHEN {flux} >= 1e-6 THEN 'C'
        WHEN {flux} >= 1e-7 THEN 'B' ELSE 'A' END"""


def strip_whitespace(text: str) -> str:
    whitespace_pattern = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace_pattern}|{whitespace_pattern}$', '', 'g')"


def parse_number(text: str, pattern: str = r"[0-9]+\.[0-9]+") -> str:
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN try_cast({text} AS DOUBLE) END"


LOCATED_CTES = """
nights AS (SELECT DISTINCT run_date FROM satellite_positions),
located AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, sqrt(x_km * x_km + y_km * y_km + z_km * z_km) - 6371 AS altitude,
        CASE WHEN altitude < 400 THEN '<400' WHEN altitude < 600 THEN '400-600' WHEN altitude < 800 THEN '600-800'
            WHEN altitude < 1000 THEN '800-1000' WHEN altitude < 1200 THEN '1000-1200'
            WHEN altitude < 2000 THEN '1200-2000' WHEN altitude < 35000 THEN '2000-35000'
            ELSE '>=35000' END AS altitude_band
    FROM satellite_positions WHERE isfinite(x_km) AND isfinite(y_km) AND isfinite(z_km))"""

CONJUNCTION_CTES = f"""{LOCATED_CTES},
pairs_within_100_km AS MATERIALIZED (
    SELECT a.run_date, a.satellite_name AS target_sat, b.satellite_name AS threat_sat,
        a.satellite_number AS target_number, b.satellite_number AS threat_number, a AS target, b AS threat,
        sqrt((a.x_km - b.x_km) * (a.x_km - b.x_km) + (a.y_km - b.y_km) * (a.y_km - b.y_km)
            + (a.z_km - b.z_km) * (a.z_km - b.z_km)) AS distance_km
    FROM located a JOIN located b ON a.run_date = b.run_date AND a.satellite_number <> b.satellite_number
    WHERE distance_km < 100),
conjunctions AS (SELECT *, {risk_level("distance_km")} AS risk_level FROM pairs_within_100_km WHERE distance_km < 50),
meetings AS (
    SELECT run_date, target_number, threat_number, min(distance_km) AS distance_km FROM conjunctions GROUP BY ALL),
night_totals AS (
    SELECT run_date, count(distance_km) AS conjunction_count,
        {count_where("risk_level = 'CRITICAL'")} AS critical_count,
        {count_where("risk_level = 'CAUTION'")} AS caution_count, {count_where("risk_level = 'SAFE'")} AS safe_count,
        round(min(distance_km), 4) AS closest_km, round(avg(distance_km), 4) AS avg_distance_km
    FROM nights LEFT JOIN conjunctions USING (run_date) GROUP BY run_date)"""

LINE_GROUP_CTES = f"""
file_lines AS (
    SELECT *,
        list_filter(list_transform(string_split(body, chr(10)), lambda s: {strip_whitespace("s")}), lambda s: s <> '') AS lines
    FROM tle_files),
numbered_lines AS (SELECT file_id, run_date, unnest(lines) AS line, unnest(range(len(lines))) AS n FROM file_lines),
line_groups AS (
    SELECT file_id, CAST(n // 3 AS INT) AS record_no, run_date, max(line) FILTER (WHERE n % 3 = 0) AS name_line,
        max(line) FILTER (WHERE n % 3 = 1) AS line_1, max(line) FILTER (WHERE n % 3 = 2) AS line_2
    FROM numbered_lines GROUP BY ALL),
records AS (SELECT * FROM line_groups WHERE line_1 LIKE '1 %' AND line_2 LIKE '2 %')"""

ELEMENT_CTES = rf"""
cuts AS (
    SELECT *, substr(raw_line_1, 19, 14) AS epoch_text, trim(substr(raw_line_1, 54, 8), ' ') AS drag_text,
        try_cast(left(epoch_text, 2) AS INT) AS yy, nullif({parse_number("mean_motion")}, 0) AS listed_motion
    FROM bronze_satellites),
elements AS (
    SELECT run_date, landed_at, satellite_name, satellite_number, raw_line_1, raw_line_2,
        CASE WHEN regexp_full_match(epoch_text, '[0-9]{{5}}\.[0-9]{{8}}')
            THEN make_timestamp(yy + CASE WHEN yy >= 57 THEN 1900 ELSE 2000 END, 1, 1, 0, 0, 0)
                + to_days(CAST(substr(epoch_text, 3, 3) AS INT) - 1)
                + to_microseconds(CAST(right(epoch_text, 8) AS BIGINT) * 864) END AS epoch,
        CASE WHEN regexp_full_match(drag_text, '[+-]?[0-9]{{5}}[+-][0-9]')
            THEN CAST(left(drag_text, -2) || 'e' || (CAST(right(drag_text, 2) AS INT) - 5) AS DOUBLE) END AS bstar,
        {parse_number("substr(raw_line_2, 9, 8)")} AS inclination,
        {parse_number("substr(raw_line_2, 18, 8)")} AS ascending_node,
        {parse_number("substr(raw_line_2, 27, 7)", "[0-9]{7}")} / 1e7 AS eccentricity,
        {parse_number("substr(raw_line_2, 35, 8)")} AS perigee_argument,
        {parse_number("substr(raw_line_2, 44, 8)")} AS mean_anomaly,
        {parse_number("substr(raw_line_2, 53, 11)")} AS mean_motion,
        cbrt(398600 / pow(listed_motion * 2 * pi() / 86400, 2)) - 6371 AS altitude
    FROM cuts),
dated_elements AS (SELECT * FROM elements WHERE satellite_number <> '' AND epoch IS NOT NULL)"""

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

NEO_LISTING_CTES = f"""
neo_documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.near_earth_objects') END AS objects FROM neo_files),
neo_days AS (
    SELECT file_id, fetched_date, unnest(json_keys(objects)) AS feed_date,
        unnest(json_extract(objects, '$.*')) AS listed
    FROM neo_documents WHERE json_type(objects) = 'OBJECT'),
neo_objects AS (
    SELECT * EXCLUDE (listed), unnest(json_extract(listed, '$[*]')) AS o,
        unnest(range(CAST(json_array_length(listed) AS INT))) AS list_place
    FROM neo_days),
listings AS (
    SELECT file_id, fetched_date, feed_date, list_place, o ->> '$.id' AS id, o ->> '$.name' AS name,
        coalesce(CAST(o ->> '$.is_potentially_hazardous_asteroid' AS BOOLEAN), false) AS is_potentially_hazardous,
        CAST(o ->> '$.estimated_diameter.meters.estimated_diameter_min' AS DOUBLE) AS diameter_min_m,
        CAST(o ->> '$.estimated_diameter.meters.estimated_diameter_max' AS DOUBLE) AS diameter_max_m,
        o ->> '$.close_approach_data[0].close_approach_date' AS close_approach_date,
        o ->> '$.close_approach_data[0].orbiting_body' AS orbiting_body,
        o ->> '$.close_approach_data[0].relative_velocity.kilometers_per_hour' AS kph_text,
        o ->> '$.close_approach_data[0].miss_distance.kilometers' AS km_text,
        {finite_or_null(parse_number("kph_text", _DECIMAL_PATTERN))} AS kph, {finite_or_null(parse_number("km_text", _DECIMAL_PATTERN))} AS km
    FROM neo_objects)"""

FLUX_ENTRY_CTES = """
flux_documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END AS is_array,
        CASE WHEN is_array THEN json_extract(body, '$[*]') END AS entries
    FROM flux_files),
flux_entries AS (
    SELECT file_id, CAST(n AS INT) AS reading_no, e ->> '$.time_tag' AS time_tag,
        CAST(e ->> '$.satellite' AS BIGINT) AS satellite, CAST(e ->> '$.flux' AS DOUBLE) AS flux,
        e ->> '$.energy' AS energy, band, fetched_date
    FROM (SELECT file_id, band, fetched_date, unnest(entries) AS e, unnest(range(len(entries))) AS n
        FROM flux_documents))"""

PEAK_FLUX_EXPR = "coalesce(max(flux) FILTER (WHERE isfinite(flux) AND flux <> 0), 0)"

METRIC_POINT_CTES = f"""
metric_points AS (
    SELECT DISTINCT point_id, {to_utc("ts")} AS ts, component, metric, value
    FROM run_metrics WHERE component IS NOT NULL AND isfinite(value))"""
