"""Load radar observations into silver and conjunctions of uncatalogued debris into gold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orbitscreen.functions.scales import CRITICAL_KM
from orbitscreen.jobs.scope import Dates, select_nights
from orbitscreen.operators import radar
from orbitscreen.operators.nights import filter_by_nights
from orbitscreen.runtime import materialize
from orbitscreen.sources import tables
from orbitscreen.sources.warehouse import Warehouse


def ingest_radar(
    warehouse: Warehouse,
    observations_df: DataFrame,
    positions_df: DataFrame,
    dates: Dates | None = None,
) -> DataFrame:
    """Match observations to catalogued positions, screen uncatalogued objects, and return nightly counts."""
    observations_df, dates = select_nights(observations_df, dates)
    positions_df = filter_by_nights(positions_df, dates)
    warehouse.replace(
        tables.RADAR_OBSERVATIONS,
        radar.classify_observations(observations_df, positions_df),
        dates,
    )
    classified_df = warehouse.read(tables.RADAR_OBSERVATIONS, dates)
    uncatalogued_df = materialize(radar.estimate_uncatalogued_positions(classified_df))
    warehouse.replace(
        tables.RADAR_CONJUNCTIONS,
        radar.screen_uncatalogued_objects(uncatalogued_df, positions_df),
        dates,
    )

    observation_counts = classified_df.groupBy("run_date").agg(
        expr("count(*) AS observations"),
        *(
            expr(f"count_if(status = '{status}') AS {status}")
            for status in radar.STATUSES
        ),
    )
    object_counts = uncatalogued_df.groupBy("run_date").agg(
        expr("count(*) AS new_objects")
    )
    conjunction_counts = warehouse.read(tables.RADAR_CONJUNCTIONS, dates).groupBy(
        "run_date"
    )
    conjunction_counts = conjunction_counts.agg(
        expr("count(*) AS new_conjunctions"),
        expr(f"count_if(distance_km < {CRITICAL_KM}) AS new_critical"),
    )
    return (
        observation_counts.join(object_counts, "run_date", "left")
        .join(conjunction_counts, "run_date", "left")
        .fillna(0)
    )
