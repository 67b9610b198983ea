"""Conjunction screening queries over nightly positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.jobs import gold, radar, silver
from orbitscreen.operators import docking, neighbours, screening
from orbitscreen.operators.nights import get_distinct_nights
from orbitscreen.runtime import materialize
from orbitscreen.sources import tables
from orbitscreen.sources.inputs import read_input, read_positions
from orbitscreen.sources.warehouse import Warehouse


def quarantine_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split rows into silver and quarantine, and return the nightly fraction without a valid position."""
    warehouse = Warehouse.scratch(spark)
    silver.write_snapshot(warehouse, read_positions(spark, data_dir))
    return warehouse.read(tables.POSITION_REPORT)


def conjunction_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the conjunction fact table: every ordered pair within 50 km per night, with its risk level."""
    published_tables = gold.publish_gold(
        Warehouse.scratch(spark),
        read_positions(spark, data_dir),
        wanted=[tables.CONJUNCTIONS],
    )
    return published_tables[tables.CONJUNCTIONS]


def unique_conjunction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate conjunctions by night and object pair, keeping the minimum distance."""
    return screening.meetings(read_positions(spark, data_dir))


def docked_filtered_conjunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conjunctions, excluding false positives between modules of the same docked complex."""
    conjunctions = materialize(screening.conjunctions(read_positions(spark, data_dir)))
    return docking.exclude_docked_pairs(
        conjunctions, read_input(spark, data_dir, "docking_registry")
    )


def debris_threat_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize debris conjunctions per payload and night, including the closest debris object."""
    return screening.debris_threats(read_positions(spark, data_dir))


def radar_debris_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest radar data and report each night's observations by status, uncatalogued objects and their conjunctions."""
    observations = read_input(spark, data_dir, "radar_observations")
    return radar.ingest_radar(
        Warehouse.scratch(spark), observations, read_positions(spark, data_dir)
    )


def nearest_neighbour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each object's nearest neighbour per night, with no distance limit."""
    return neighbours.nearest_neighbours(read_positions(spark, data_dir))


def screening_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs and objects that would be flagged each night at screening radii from 1 to 100 km."""
    positions = read_positions(spark, data_dir)
    return screening.compute_radius_sweep(positions, get_distinct_nights(positions))
