"""DuckDB reference queries for ``catalog``."""

from orbitscreen.plans.common_sql import (
    ELEMENT_CTES,
    LINE_GROUP_CTES,
    count_where,
    strip_whitespace,
)

CATALOG_INGEST = f"""
WITH {LINE_GROUP_CTES}
SELECT file_id, record_no, run_date, name_line AS satellite_name,
    {strip_whitespace("substr(line_1, 3, 5)")} AS satellite_number, {strip_whitespace("substr(line_1, 8, 1)")} AS classification,
    line_1 AS raw_line_1, line_2 AS raw_line_2, {strip_whitespace("substr(line_2, 9, 8)")} AS inclination,
    {strip_whitespace("substr(line_2, 27, 7)")} AS eccentricity, {strip_whitespace("substr(line_2, 53, 11)")} AS mean_motion
FROM records"""

CATALOG_REJECTS = f"""
WITH {LINE_GROUP_CTES}
SELECT file_id, record_no, run_date,
    CASE WHEN line_2 IS NULL THEN 'incomplete' WHEN line_1 NOT LIKE '1 %' THEN 'bad_line_1'
        ELSE 'bad_line_2' END AS reason,
    name_line, line_1, line_2
FROM line_groups ANTI JOIN records USING (file_id, record_no)"""

CATALOG_REDOWNLOAD_REPLACE = f"""
WITH {LINE_GROUP_CTES},
usable AS (SELECT file_id, count(*) AS n FROM records GROUP BY file_id)
SELECT run_date, source, first(file_id ORDER BY landed_at DESC, file_id DESC) FILTER (WHERE n > 0) AS file_id,
    coalesce(first(n ORDER BY landed_at DESC, file_id DESC) FILTER (WHERE n > 0), 0) AS record_count,
    count(*) AS downloads
FROM tle_files LEFT JOIN usable USING (file_id) GROUP BY run_date, source"""

TYPED_ELEMENTS = f"""
WITH {ELEMENT_CTES}
SELECT run_date, satellite_number, epoch, bstar, inclination, ascending_node, eccentricity, perigee_argument,
    mean_anomaly, mean_motion, (epoch_us(run_date) - epoch_us(epoch)) / 6e7 AS minutes_since_epoch
FROM elements"""


def _invalid_checksum_sql(line: str) -> str:
    char_value = f"CASE WHEN {line}[i] BETWEEN '0' AND '9' THEN ascii({line}[i]) - 48 WHEN {line}[i] = '-' THEN 1 ELSE 0 END"
    total = f"list_sum(list_transform(range(1, 69), lambda i: {char_value}))"
    return f"length({line}) >= 69 AND {line}[69] <> CAST({total} % 10 AS VARCHAR)"


TLE_FORMAT_AUDIT = f"""
SELECT * FROM (
    SELECT run_date, satellite_number, raw_line_1, raw_line_2,
        length(raw_line_1) <> 69 OR length(raw_line_2) <> 69 AS bad_length,
        {_invalid_checksum_sql("raw_line_1")} OR {_invalid_checksum_sql("raw_line_2")} AS bad_checksum,
        substr(raw_line_1, 3, 5) <> substr(raw_line_2, 3, 5) AS number_mismatch
    FROM bronze_satellites)
WHERE bad_length OR bad_checksum OR number_mismatch"""

CURRENT_CATALOG_UPSERT = f"""
WITH {ELEMENT_CTES}
SELECT satellite_number, satellite_name, epoch, raw_line_1, raw_line_2,
    min(run_date) OVER (PARTITION BY satellite_number) AS first_seen,
    max(run_date) OVER (PARTITION BY satellite_number) AS last_seen
FROM dated_elements
QUALIFY 1 = row_number() OVER (PARTITION BY satellite_number
    ORDER BY epoch DESC, run_date DESC, landed_at DESC, raw_line_1 DESC, raw_line_2 DESC, satellite_name DESC)"""

CATALOG_DAILY_CHANGES = """
WITH runs AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS earlier FROM bronze_satellites GROUP BY run_date),
objects AS (
    SELECT run_date, satellite_number, min(satellite_name) AS name,
        list_sort(list(DISTINCT [raw_line_1, raw_line_2])) AS sets
    FROM bronze_satellites WHERE satellite_number <> '' GROUP BY ALL),
present AS (SELECT objects.* FROM objects JOIN runs USING (run_date) WHERE earlier IS NOT NULL),
former AS (SELECT runs.run_date, satellite_number, name, sets FROM objects JOIN runs ON objects.run_date = earlier)
SELECT run_date, satellite_number,
    CASE WHEN former.name IS NULL THEN 'added' WHEN present.name IS NULL THEN 'removed'
        WHEN former.name <> present.name THEN 'renamed' WHEN former.sets <> present.sets THEN 'updated' END AS change,
    former.name AS previous_name, present.name AS satellite_name
FROM present FULL JOIN former USING (run_date, satellite_number) WHERE change IS NOT NULL"""

ELEMENT_SET_HISTORY = f"""
WITH {ELEMENT_CTES}
SELECT satellite_number, epoch AS valid_from,
    lead(epoch) OVER (PARTITION BY satellite_number ORDER BY epoch) AS valid_to,
    first(raw_line_1 ORDER BY landed_at DESC, raw_line_1 DESC, raw_line_2 DESC) AS raw_line_1,
    first(raw_line_2 ORDER BY landed_at DESC, raw_line_1 DESC, raw_line_2 DESC) AS raw_line_2,
    min(run_date) AS first_listed, count(DISTINCT run_date) AS nights_listed
FROM dated_elements GROUP BY satellite_number, epoch"""

ELEMENT_STALENESS = f"""
WITH {ELEMENT_CTES},
ages AS (SELECT run_date, (epoch_us(run_date) - epoch_us(epoch)) / 3.6e9 AS age FROM elements),
shares AS (
    SELECT *, count(age) OVER (PARTITION BY run_date ORDER BY age) AS up_to,
        count(age) OVER (PARTITION BY run_date) AS n
    FROM ages)
SELECT run_date, count(*) AS total_rows, {count_where("age IS NULL")} AS unreadable_rows,
    {count_where("age < 0")} AS future_rows, {count_where("age > 168")} AS stale_rows,
    min(age) FILTER (WHERE 2 * up_to >= n) AS median_age_hours,
    min(age) FILTER (WHERE 20 * up_to >= 19 * n) AS p95_age_hours, max(age) AS max_age_hours
FROM shares GROUP BY run_date"""
