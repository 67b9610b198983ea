"""Streaming jobs for solar X-ray readings and asteroid downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import trunc

from orbitscreen.functions.utc import utc_day
from orbitscreen.operators import asteroids, weather
from orbitscreen.runtime import materialize_lookup, materialize
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Warehouse, partition_values
from orbitscreen.streaming.runner import Run


def track_flare_class(readings: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Maintain the peak flux and flare class for 24-hour sliding windows ending on each hour.

    Streaming state holds one row per hour (under 9,000 a year) regardless of input rate, so no watermark
    is needed. All windows are recomputed from that state after each batch.
    """

    def process_batch(hourly_peaks: DataFrame) -> None:
        windows = weather.compute_rolling_flare_class(hourly_peaks)
        warehouse.replace(
            tables.FLARE_WINDOWS,
            windows.withColumn("month", trunc(utc_day("window_end"), "month")),
        )

    run.each_state(
        weather.aggregate_hourly_peak_flux(readings), process_batch, state_partitions=4
    )


def keep_watchlist(files: DataFrame, warehouse: Warehouse, run: Run) -> None:
    """Maintain the watchlist of asteroids ever flagged. Sightings of others are stored in case they are flagged later.

    Each batch only appends, and reads historical sightings only for the flagged asteroids it contains.
    """

    def process_batch(batch_df: DataFrame) -> None:
        sightings = materialize(
            asteroids.to_sightings(
                asteroids.explode_listings(asteroids.parse_feed(batch_df))
            )
        )
        warehouse.fold_in(tables.ASTEROID_SIGHTINGS, sightings)
        candidates = warehouse.read(tables.ASTEROID_WATCHLIST).unionByName(
            sightings, allowMissingColumns=True
        )
        flagged = sightings.join(
            candidates.filter("first_flagged IS NOT NULL").select("id"),
            "id",
            "left_semi",
        )
        changed_keys = materialize_lookup(
            tables.ASTEROID_SIGHTINGS.conform(flagged).select("id", "bucket").distinct()
        )
        if buckets := partition_values(changed_keys, "bucket"):
            history = warehouse.read(tables.ASTEROID_SIGHTINGS, buckets).join(
                changed_keys, "id", "left_semi"
            )
            warehouse.fold_in(tables.ASTEROID_WATCHLIST, asteroids.watchlist(history))

    run.each_batch(files, process_batch)
