"""Input table schemas and readers. Each table is stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_SCHEMAS = {
    "tle_files": "file_id BIGINT, run_date DATE, source STRING, landed_at TIMESTAMP, body STRING",
    "neo_files": "file_id BIGINT, fetched_date DATE, landed_at TIMESTAMP, body STRING",
    "flux_files": "file_id BIGINT, fetched_date DATE, band STRING, landed_at TIMESTAMP, body STRING",
    "bronze_satellites": """
        satellite_name STRING, satellite_number STRING, classification STRING, raw_line_1 STRING,
        raw_line_2 STRING, inclination STRING, eccentricity STRING, mean_motion STRING,
        run_date DATE, landed_at TIMESTAMP""",
    "satellite_positions": """
        satellite_name STRING, satellite_number STRING, classification STRING, inclination DOUBLE,
        eccentricity DOUBLE, mean_motion DOUBLE, x_km DOUBLE, y_km DOUBLE, z_km DOUBLE,
        run_date DATE, landed_at TIMESTAMP""",
    "xray_readings": "time_tag TIMESTAMP, satellite BIGINT, flux DOUBLE, energy STRING, band STRING, fetched_date DATE",
    "run_metrics": "point_id BIGINT, ts TIMESTAMP, component STRING, metric STRING, value DOUBLE, landed_at TIMESTAMP",
    "past_encounters": """
        encounter_id BIGINT, run_date DATE, target_number STRING, threat_number STRING, miss_km DOUBLE,
        target_altitude_km DOUBLE, target_mean_motion DOUBLE, threat_mean_motion DOUBLE,
        target_inclination DOUBLE, threat_inclination DOUBLE, target_eccentricity DOUBLE,
        sigma_x_km DOUBLE, sigma_y_km DOUBLE, hard_body_m DOUBLE, confirmed INT""",
    "docking_registry": "satellite_number STRING, designator STRING, docked_from DATE, docked_until DATE",
    "radar_observations": """
        observation_id BIGINT, run_date DATE, station STRING, x_km DOUBLE, y_km DOUBLE, z_km DOUBLE,
        sigma_km DOUBLE, landed_at TIMESTAMP""",
}


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "satellite_positions")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "bronze_satellites")
