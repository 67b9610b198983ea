"""Warehouse table definitions.

* ``bronze``: the feeds as ingested.
* ``silver``: positions and the current state of each object.
* ``gold``: conjunctions and dashboard tables.
* ``advice`` and ``outbox``: recommendations and alerts for operators.
* ``quarantine``: rejected records, with the rejection reason.
* ``ops``: run reports, logs and metrics.
* ``ledger``: persisted state that lets streaming jobs handle arbitrarily late data.
"""

from __future__ import annotations

from orbitscreen.operators import asteroids, drag, elements
from orbitscreen.operators.screening import NEAREST_FIRST
from orbitscreen.sources.warehouse import Table

_OBJECT = "satellite_name STRING, satellite_number STRING"
_RAW_LINES = "raw_line_1 STRING, raw_line_2 STRING"
_RECORD = f"{_OBJECT}, classification STRING, {_RAW_LINES}, inclination STRING, eccentricity STRING, mean_motion STRING"
_PAIR = "run_date DATE, target_number STRING, threat_number STRING"
_PAIR_KEY = ("run_date", "target_number", "threat_number")
_LEVEL_COUNTS = "critical_count BIGINT, caution_count BIGINT, safe_count BIGINT"
_POINT = "x_km DOUBLE, y_km DOUBLE, z_km DOUBLE"
_METRIC_POINT = "day DATE, point_id BIGINT, ts TIMESTAMP, component STRING, metric STRING, value DOUBLE"
_BURST = "component STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, points BIGINT, errors DOUBLE"

BRONZE_SATELLITES = Table(
    "bronze/satellites",
    f"file_id BIGINT, record_no INT, run_date DATE, {_RECORD}",
    key=("file_id", "record_no"),
    format="json",
)
BRONZE_LATEST_DOWNLOADS = Table(
    "bronze/latest_downloads",
    f"run_date DATE, source STRING, landed_at TIMESTAMP, file_id BIGINT, record_no INT, {_RECORD}",
    key=("file_id", "record_no"),
)
BRONZE_DISTINCT_RECORDS = Table(
    "bronze/distinct_records",
    f"run_date DATE, satellite_name STRING, {_RAW_LINES}, satellite_number STRING",
    key=("run_date", "satellite_name", "raw_line_1", "raw_line_2"),
)
BRONZE_ASTEROIDS = Table(
    "bronze/asteroids",
    """file_id BIGINT, fetched_date DATE, id STRING, name STRING, is_potentially_hazardous BOOLEAN,
    diameter_min_m DOUBLE, diameter_max_m DOUBLE, close_approach_date STRING, relative_velocity_kph DOUBLE,
    miss_distance_km DOUBLE, orbiting_body STRING""",
    partition="fetched_date",
    format="json",
)
BRONZE_WEATHER = Table(
    "bronze/weather",
    """file_id BIGINT, reading_no INT, time_tag STRING, satellite BIGINT, flux DOUBLE, energy STRING,
    band STRING, fetched_date DATE""",
    partition="fetched_date",
    format="json",
)
BRONZE_WEATHER_DAYS = Table(
    "bronze/weather_days",
    """fetched_date DATE, record_count BIGINT, peak_flux DOUBLE, flare_class STRING, failed_files BIGINT,
    missing_feeds ARRAY<STRING>""",
    partition="fetched_date",
    format="json",
    is_summary=True,
)

SILVER_POSITIONS = Table(
    "silver/satellites_xyz",
    f"""run_date DATE, {_OBJECT}, classification STRING, inclination DOUBLE, eccentricity DOUBLE,
    mean_motion DOUBLE, {_POINT}""",
)
CURRENT_CATALOG = Table(
    "silver/current_catalog",
    f"""satellite_number STRING, satellite_name STRING, epoch TIMESTAMP, {_RAW_LINES}, first_seen DATE,
    last_seen DATE, run_date DATE, landed_at TIMESTAMP, bucket INT""",
    partition="bucket",
    key=("satellite_number",),
    bucket_by="satellite_number",
    fold=elements.newest_entries,
)
ASTEROID_APPROACHES = Table(
    "silver/asteroid_approaches",
    """id STRING, close_approach_date STRING, name STRING, is_potentially_hazardous BOOLEAN,
    relative_velocity_kph DOUBLE, miss_distance_km DOUBLE, first_fetched DATE, last_fetched DATE,
    file_id BIGINT, feed_date STRING, list_place INT, week DATE""",
    partition="week",
    key=("id", "close_approach_date"),
)
RADAR_OBSERVATIONS = Table(
    "silver/radar_observations",
    f"""run_date DATE, observation_id BIGINT, station STRING, {_POINT}, sigma_km DOUBLE, status STRING,
    satellite_number STRING, residual_km DOUBLE""",
    key=("run_date", "observation_id"),
)
GLOBE = Table(
    "silver/globe",
    f"""run_date DATE, satellite_number STRING, satellite_name STRING, as_of TIMESTAMP, {_POINT}, altitude_km DOUBLE,
    latitude DOUBLE, longitude DOUBLE""",
)

CONJUNCTIONS = Table(
    "gold/fact_collision_risks",
    """run_date DATE, target_sat STRING, threat_sat STRING, target_number STRING, threat_number STRING,
    distance_km DOUBLE, risk_level STRING""",
    order=NEAREST_FIRST,
)
ORBITAL_DENSITY = Table(
    "gold/orbital_density",
    "run_date DATE, altitude_band STRING, satellite_count BIGINT",
    is_summary=True,
)
DISTANCE_DISTRIBUTION = Table(
    "gold/distance_distribution",
    "run_date DATE, distance_bucket STRING, pair_count BIGINT, risk_level STRING",
    is_summary=True,
)
MOST_DANGEROUS = Table(
    "gold/most_dangerous_satellites",
    """run_date DATE, satellite_number STRING, rank INT, satellite STRING, conjunction_count BIGINT,
    closest_approach_km DOUBLE, critical_events BIGINT""",
    order=("rank",),
    is_summary=True,
)
TRENDS = Table(
    "gold/conjunction_trends",
    f"run_date DATE, conjunction_count BIGINT, {_LEVEL_COUNTS}, closest_km DOUBLE",
    is_summary=True,
)
RISK_SUMMARY = Table(
    "gold/risk_summary",
    f"run_date DATE, total_conjunctions BIGINT, {_LEVEL_COUNTS}, closest_km DOUBLE, avg_distance_km DOUBLE",
    is_summary=True,
)
GOLD_TABLES = (
    CONJUNCTIONS,
    ORBITAL_DENSITY,
    DISTANCE_DISTRIBUTION,
    MOST_DANGEROUS,
    TRENDS,
    RISK_SUMMARY,
)

OCCUPIED_SHELLS = Table(
    "gold/occupied_shells",
    "run_date DATE, shell_km BIGINT, object_count BIGINT",
    is_summary=True,
)
# All screening tables used by the dashboard.
SCREENING_TABLES = (*GOLD_TABLES, OCCUPIED_SHELLS)

ASTEROID_MONITOR = Table(
    "gold/asteroid_monitor",
    """fetched_date DATE, rank BIGINT, id STRING, name STRING, close_approach_date STRING, miss_ld DOUBLE,
    is_potentially_hazardous BOOLEAN""",
    partition="fetched_date",
)
PANEL_ITEMS = Table(
    "gold/panel_items",
    "run_date DATE, panel STRING, label STRING, value DOUBLE, badge STRING",
)
RADAR_CONJUNCTIONS = Table(
    "gold/radar_conjunctions", CONJUNCTIONS.schema, order=CONJUNCTIONS.order
)
COLLISION_SCORES = Table(
    "gold/collision_scores",
    f"{_PAIR}, distance_km DOUBLE, risk_level STRING, pc DOUBLE",
)
ORBIT_CHANGES = Table(
    "gold/orbit_changes",
    "satellite_number STRING, epoch TIMESTAMP, previous_epoch TIMESTAMP, change_km DOUBLE, direction STRING, day DATE",
    partition="day",
    key=("satellite_number", "epoch"),
)
FLARE_WINDOWS = Table(
    "gold/flare_windows",
    "window_end TIMESTAMP, record_count BIGINT, peak_flux DOUBLE, flare_class STRING, month DATE",
    partition="month",
    order=("window_end",),
    is_summary=True,
)
ASTEROID_WATCHLIST = Table(
    "gold/asteroid_watchlist",
    "id STRING, first_flagged DATE, last_seen DATE, approaches BIGINT, closest_ld DOUBLE, bucket INT",
    partition="bucket",
    key=("id",),
    bucket_by="id",
    fold=asteroids.fullest_entries,
)

RISK_RECORDS = Table(
    "advice/risk_records",
    f"run_date DATE, distance_km DOUBLE, {_LEVEL_COUNTS}, top_pairs STRING, alert_fired BOOLEAN",
    key=("run_date",),
    is_summary=True,
)
TRAJECTORY_SUMMARIES = Table(
    "advice/trajectory_summaries",
    f"""{_PAIR}, satellite_pair STRING, epoch_hour INT, trajectory_json STRING, closest_approach_km DOUBLE,
    maneuver_window_hour INT, written_by INT""",
    key=_PAIR_KEY,
)
RECOMMENDATIONS = Table(
    "advice/recommendations",
    f"""{_PAIR}, target_sat STRING, threat_sat STRING, recommendation STRING, maneuver_hour INT, closest_km DOUBLE,
    pc DOUBLE""",
    key=_PAIR_KEY,
)

NIGHT_ALERTS = Table(
    "outbox/night_alerts",
    "run_date DATE, subject STRING, pair_lines ARRAY<STRING>, message STRING",
    key=("run_date",),
    is_summary=True,
)
PAIR_ALERTS = Table("outbox/pair_alerts", _PAIR, key=_PAIR_KEY)

QUARANTINED_LINES = Table(
    "quarantine/catalog_lines",
    "file_id BIGINT, record_no INT, run_date DATE, reason STRING, name_line STRING, line_1 STRING, line_2 STRING",
)
QUARANTINED_DOCUMENTS = Table(
    "quarantine/documents",
    "feed STRING, file_id BIGINT, fetched_date DATE, status STRING, bad_body STRING",
    partition="fetched_date",
)
QUARANTINED_POSITIONS = Table(
    "quarantine/positions",
    f"run_date DATE, {_OBJECT}, {_RAW_LINES}, quarantine_reason STRING",
)
QUARANTINED_GLOBE = Table(
    "quarantine/globe", f"{QUARANTINED_POSITIONS.schema}, as_of TIMESTAMP"
)

CATALOG_REPORT = Table(
    "ops/catalog_ingest",
    "run_date DATE, record_count BIGINT, failed_downloads BIGINT",
    is_summary=True,
)
ASTEROID_REPORT = Table(
    "ops/asteroid_ingest",
    "fetched_date DATE, asteroid_count BIGINT, unreadable_documents BIGINT",
    partition="fetched_date",
    is_summary=True,
)
POSITION_REPORT = Table(
    "ops/positions",
    "run_date DATE, total_rows BIGINT, clean_rows BIGINT, quarantined_rows BIGINT, quarantine_rate DOUBLE",
    is_summary=True,
)
ADVICE_REPORT = Table(
    "ops/advice",
    "run_date DATE, pairs_processed BIGINT, recommendations ARRAY<STRING>",
    is_summary=True,
)
DOWNLOAD_LOG = Table(
    "ops/catalog_downloads",
    "file_id BIGINT, run_date DATE, source STRING, landed_at TIMESTAMP, failed BOOLEAN, record_count BIGINT",
    key=("file_id",),
)
BACKFILL_PROGRESS = Table(
    "ops/backfill_progress",
    "backfill STRING, run_date DATE, bucket INT",
    partition="bucket",
    bucket_by="backfill",
)
RUN_METRICS = Table("ops/run_metrics", _METRIC_POINT, partition="day")
METRIC_WINDOWS = Table(
    "ops/metric_windows",
    """period_seconds INT, window_start TIMESTAMP, component STRING, metric STRING, points BIGINT,
    value_sum DOUBLE, value_avg DOUBLE, day DATE""",
    partition="day",
)
FAILURE_BURSTS = Table(
    "ops/failure_bursts",
    f"{_BURST}, bucket INT",
    partition="bucket",
    bucket_by="component",
)

ARRIVED_POSITIONS = Table(
    "ledger/positions",
    f"run_date DATE, file_id BIGINT, row_no BIGINT, {_OBJECT}, {_POINT}",
    key=("file_id", "row_no"),
)
WATCHED_POINTS = Table(
    "ledger/watched_points", f"run_date DATE, satellite_number STRING, {_POINT}"
)
METRIC_POINTS = Table("ledger/metric_points", _METRIC_POINT, partition="day")
FAILURE_POINTS = Table("ledger/failure_points", _METRIC_POINT, partition="day")
FAILURE_SLOTS = Table(
    "ledger/failure_slots",
    f"{_BURST}, slot TIMESTAMP, bucket INT",
    partition="bucket",
    key=("component", "slot"),
    bucket_by="component",
)
EPOCH_ALTITUDES = Table(
    "ledger/epoch_altitudes",
    "satellite_number STRING, epoch TIMESTAMP, altitude_km DOUBLE, day DATE",
    partition="day",
)
NEWEST_ALTITUDES = Table(
    "ledger/newest_altitudes",
    "satellite_number STRING, first_epoch TIMESTAMP, epoch TIMESTAMP, altitude_km DOUBLE, bucket INT",
    partition="bucket",
    key=("satellite_number",),
    bucket_by="satellite_number",
    fold=drag.newest_altitudes,
)
ASTEROID_SIGHTINGS = Table(
    "ledger/asteroid_sightings",
    "id STRING, close_approach_date STRING, first_flagged DATE, last_seen DATE, closest_km DOUBLE, bucket INT",
    partition="bucket",
    key=("id", "close_approach_date"),
    bucket_by="id",
    fold=asteroids.combined_sightings,
)
