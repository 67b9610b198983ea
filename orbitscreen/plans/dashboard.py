"""Dashboard panel queries. Each writes the gold tables it needs, then reads its result from those tables only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.jobs.dashboard import (
    Dashboard,
    NightPanels,
    publish_dashboard,
    bootstrap_dashboard,
)
from orbitscreen.jobs.gold import build_gold
from orbitscreen.operators import avoidance
from orbitscreen.operators.nights import create_nights_df, filter_by_nights
from orbitscreen.operators.reports import TREND_LENGTH
from orbitscreen.sources import tables
from orbitscreen.sources.inputs import read_positions
from orbitscreen.sources.landing import read_downloads
from orbitscreen.sources.warehouse import Table, Warehouse, partition_values


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the latest night, defined as the most recent one with a conjunction."""
    return _build_dashboard(spark, data_dir).summary()


def latest_closest_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest night's 20 closest pairs, with their position on the 50 km radar display."""
    return _build_dashboard(spark, data_dir, tables.CONJUNCTIONS).conjunctions()


def latest_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest night's altitude bands, ranked by descending satellite count."""
    return _build_dashboard(spark, data_dir, tables.ORBITAL_DENSITY).density()


def latest_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest night's miss distance histogram, ranked by descending pair count."""
    return _build_dashboard(
        spark, data_dir, tables.DISTANCE_DISTRIBUTION
    ).distribution()


def latest_dangerous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 objects with the most critical events among the latest night's top 100 by conjunction count."""
    return _build_dashboard(spark, data_dir, tables.MOST_DANGEROUS).dangerous()


def latest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest night's recommendations and return the 10 with the smallest predicted separation."""
    dashboard = _build_dashboard(spark, data_dir)
    advice = avoidance.compute_full_advice(
        filter_by_nights(read_positions(spark, data_dir), dashboard.dates)
    )
    dashboard.warehouse.upsert(
        tables.RECOMMENDATIONS, avoidance.recommendations(advice), dashboard.dates
    )
    return dashboard.recommendations().drop("pc")


def recent_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend rows for the 30 most recent runs."""
    warehouse = Warehouse.scratch(spark)
    positions = read_positions(spark, data_dir)
    dates = partition_values(positions)[-TREND_LENGTH:]
    build_gold(
        warehouse, positions, dates, [tables.TRENDS], create_nights_df(spark, dates)
    )
    return Dashboard(warehouse).trends()


def dashboard_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard and return every night's panel items, including the heatmap and asteroid monitor."""
    warehouse = Warehouse.scratch(spark)
    publish_dashboard(
        warehouse,
        read_positions(spark, data_dir),
        read_downloads(spark, data_dir, "neo_files"),
    )
    return warehouse.read(tables.PANEL_ITEMS)


def _build_dashboard(spark: SparkSession, data_dir: str, *wanted: Table) -> NightPanels:
    return bootstrap_dashboard(
        Warehouse.scratch(spark), read_positions(spark, data_dir), wanted
    )
