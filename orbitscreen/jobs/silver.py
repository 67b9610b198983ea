"""Bronze-to-silver jobs: nightly positions and the current state of every object and approach."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from orbitscreen.jobs.scope import Dates, select_nights
from orbitscreen.operators import asteroids, elements, globe, positions
from orbitscreen.runtime import cached
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Warehouse


def import_bronze(
    warehouse: Warehouse, archive_df: DataFrame, dates: Dates | None = None
) -> Dates:
    """Import externally ingested records into the bronze layer and return their dates."""
    archive_df, dates = select_nights(archive_df, dates)
    warehouse.replace(tables.BRONZE_SATELLITES, archive_df, dates)
    return dates


def transform_positions(
    warehouse: Warehouse,
    dates: Dates,
    bronze_df: DataFrame | None = None,
    instant: datetime | None = None,
) -> None:
    """Compute and write positions at ``instant`` (default: midnight) from ``bronze_df`` (default: stored bronze)."""
    if bronze_df is None:
        bronze_df = warehouse.read(tables.BRONZE_SATELLITES, dates)
    with cached(
        positions.build_position_snapshot(
            bronze_df, None if instant is None else lit(instant)
        )
    ) as snapshot_df:
        write_snapshot(warehouse, snapshot_df, dates)


def publish_positions(warehouse: Warehouse, dates: Dates) -> DataFrame:
    """Run ``transform_positions``, then register the silver table for queries by name and return its contents."""
    transform_positions(warehouse, dates)
    return warehouse.register(tables.SILVER_POSITIONS)[tables.SILVER_POSITIONS]


def write_snapshot(
    warehouse: Warehouse, snapshot_df: DataFrame, dates: Dates | None = None
) -> None:
    """Write valid positions to silver, quarantine the rest, and report both row counts."""
    snapshot_df, dates = select_nights(snapshot_df, dates)
    outputs = {
        tables.SILVER_POSITIONS: positions.clean(snapshot_df),
        tables.QUARANTINED_POSITIONS: positions.quarantined(snapshot_df),
        tables.POSITION_REPORT: positions.quarantine_rate(snapshot_df),
    }
    warehouse.replace_all(outputs, dates)


def snapshot_globe(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    dates: Dates | None = None,
    instant: datetime | None = None,
) -> None:
    """Write every object's geocentric position at ``instant`` (default: each night's latest ``landed_at``)."""
    bronze_df, dates = select_nights(bronze_df, dates)
    as_of = F.max("landed_at") if instant is None else lit(instant)
    with cached(
        globe.build_geocentric_snapshot(
            bronze_df, bronze_df.groupBy("run_date").agg(as_of.alias("as_of"))
        )
    ) as snapshot_df:
        outputs = {
            tables.GLOBE: positions.clean(snapshot_df),
            tables.QUARANTINED_GLOBE: positions.quarantined(snapshot_df),
        }
        warehouse.replace_all(outputs, dates)


def merge_catalog(warehouse: Warehouse, bronze_df: DataFrame) -> None:
    """Upsert a batch of records into the current catalogue. An older element set never overwrites a newer one."""
    warehouse.fold_in(tables.CURRENT_CATALOG, elements.to_catalog_entries(bronze_df))


def merge_approaches(warehouse: Warehouse, neo_files: DataFrame) -> None:
    """Upsert downloaded approaches into their weekly partitions. An older download never overwrites newer values."""

    def get_latest_with_week(entries_df: DataFrame) -> DataFrame:
        return asteroids.get_latest_approaches(entries_df).withColumn(
            "week", asteroids.approach_week()
        )

    updates_df = get_latest_with_week(
        asteroids.to_approach_entries(
            asteroids.explode_listings(asteroids.parse_feed(neo_files))
        )
    )
    warehouse.merge(
        tables.ASTEROID_APPROACHES,
        updates_df,
        lambda target_df, source_df: get_latest_with_week(
            target_df.unionByName(source_df)
        ),
    )
