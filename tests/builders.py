"""Builders for test rows and tables. All objects, numbers and measurements are synthetic."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from orbitscreen.sources.inputs import INPUT_SCHEMAS, input_path

RUN_DATE = date(2025, 11, 1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def night(offset: int) -> date:
    return RUN_DATE + timedelta(offset)


def make_timestamp(day: date = RUN_DATE, minutes: float = 0) -> datetime:
    return datetime.combine(day, time(), UTC) + timedelta(minutes=minutes)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in INPUT_SCHEMAS[name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in fields]),
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), input_path(str(folder), name))
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(input_path(data_dir, name)).to_pylist()


def position(
    satellite_number: str,
    x,
    y=0.0,
    z=0.0,
    day: date = RUN_DATE,
    name: str | None = None,
    **others,
) -> dict:
    return {
        "satellite_name": f"SAT-{satellite_number}" if name is None else name,
        "satellite_number": satellite_number,
        "classification": "U",
        "inclination": 53.0,
        "eccentricity": 0.001,
        "mean_motion": 15.0,
        "x_km": x,
        "y_km": y,
        "z_km": z,
        "run_date": day,
        "landed_at": make_timestamp(day, 5),
    } | others


def make_radar_observation(
    observation_id: int,
    x,
    sigma_km,
    station: str = "NORTH",
    day: date = RUN_DATE,
    **others,
) -> dict:
    position_row = position("", x, day=day, **others)
    return position_row | {
        "observation_id": observation_id,
        "station": station,
        "sigma_km": sigma_km,
    }


def make_tle_lines(
    number: str,
    epoch: str = "25304.50000000",
    drag: str = " 10000-3",
    inclination: float = 53.0,
    node: float = 100.0,
    eccentricity: int = 1500,
    perigee: float = 90.0,
    anomaly: float = 10.0,
    motion: float = 15.05,
) -> tuple[str, str]:
    lines = (
        f"1 {number:>5}U 24001A   {epoch}  .00000000  00000+0 {drag} 0  999",
        f"2 {number:>5} {inclination:8.4f} {node:8.4f} {eccentricity:07d} {perigee:8.4f} {anomaly:8.4f}"
        f" {motion:11.8f}    1",
    )
    line1, line2 = (
        line + str((sum(map(int, filter(str.isdigit, line))) + line.count("-")) % 10)
        for line in lines
    )
    return line1, line2


def record(
    lines: tuple[str, str],
    day: date = RUN_DATE,
    name: str | None = None,
    landed_minutes: float = 5,
) -> dict:
    line1, line2 = lines
    return {
        "satellite_name": name or f"SAT-{line1[2:7].strip()}",
        "satellite_number": line1[2:7].strip(),
        "classification": line1[7:8],
        "raw_line_1": line1,
        "raw_line_2": line2,
        "inclination": line2[8:16].strip(),
        "eccentricity": line2[26:33].strip(),
        "mean_motion": line2[52:63].strip(),
        "run_date": day,
        "landed_at": make_timestamp(day, landed_minutes),
    }


def make_catalog_text(records: list[dict], newline: str = "\n") -> str:
    return "".join(
        row[field] + newline
        for row in records
        for field in ("satellite_name", "raw_line_1", "raw_line_2")
    )


def make_download(
    file_id: int,
    body: str | None,
    day: date = RUN_DATE,
    landed_minutes: float = 5,
    **others,
) -> dict:
    """Build a row compatible with the schemas of all three download tables."""
    return {
        "file_id": file_id,
        "run_date": day,
        "fetched_date": day,
        "source": "active",
        "band": "short",
        "landed_at": make_timestamp(day, landed_minutes),
        "body": body,
    } | others


def make_asteroid(
    asteroid_id: str | None,
    miss_km: str | None = "500000.5",
    on: str | None = "2025-11-01",
    **others,
) -> dict:
    approach = {
        "close_approach_date": on,
        "relative_velocity": {"kilometers_per_hour": "36000.25"},
        "miss_distance": {"kilometers": miss_km},
        "orbiting_body": "Earth",
    }
    return {
        "id": asteroid_id,
        "name": f"({asteroid_id})",
        "is_potentially_hazardous_asteroid": False,
        "estimated_diameter": {
            "meters": {"estimated_diameter_min": 10, "estimated_diameter_max": 22.5}
        },
        "close_approach_data": [
            approach,
            {"orbiting_body": "Mars", "miss_distance": {"kilometers": "1"}},
        ],
    } | others


def make_asteroid_feed(asteroids_by_date: dict[str, list[dict]], **json_options) -> str:
    return json.dumps(
        {"page": 1, "near_earth_objects": asteroids_by_date}, **json_options
    )


def make_flux_reading(minutes: float | None, flux: float | None, **others) -> dict:
    return {
        "time_tag": None if minutes is None else make_timestamp(RUN_DATE, minutes),
        "satellite": 16,
        "flux": flux,
        "energy": "0.1-0.8nm",
        "band": "short",
        "fetched_date": night(1 + int((minutes or 0) // 1440)),
    } | others


def make_metric_point(
    point_id: int,
    minutes: float,
    metric: str,
    value: float | None = 1.0,
    component: str | None = "score",
) -> dict:
    return {
        "point_id": point_id,
        "ts": make_timestamp(RUN_DATE, minutes),
        "component": component,
        "metric": metric,
        "value": value,
        "landed_at": make_timestamp(RUN_DATE, minutes + 2),
    }


def make_encounter(
    encounter_id: int,
    miss_km: float,
    confirmed: int | None = None,
    day: date = RUN_DATE,
    **others,
) -> dict:
    return {
        "encounter_id": encounter_id,
        "run_date": day,
        "target_number": "1",
        "threat_number": "2",
        "miss_km": miss_km,
        "target_altitude_km": 550.0,
        "target_mean_motion": 15.0,
        "threat_mean_motion": 15.1,
        "target_inclination": 53.0,
        "threat_inclination": 60.0,
        "target_eccentricity": 0.001,
        "sigma_x_km": 2.0,
        "sigma_y_km": 0.5,
        "hard_body_m": 20.0,
        "confirmed": confirmed,
    } | others
