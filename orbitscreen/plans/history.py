"""Conjunction history queries: episodes, trends, sketches and graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.operators import asteroids, history, network, sketches
from orbitscreen.operators.centrality import compute_pagerank
from orbitscreen.operators.nights import get_distinct_nights
from orbitscreen.operators.screening import find_conjunctions_with_counts, meetings
from orbitscreen.runtime import repartition_small_scan
from orbitscreen.sources.inputs import read_input, read_positions
from orbitscreen.sources.landing import read_downloads


def conjunction_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each pair's consecutive nights into episodes to separate persistent conjunctions from one-off passes."""
    positions = read_positions(spark, data_dir)
    return history.find_episodes(meetings(positions), get_distinct_nights(positions))


def conjunction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs that are new, escalated, eased or cleared since the previous run."""
    positions = read_positions(spark, data_dir)
    return history.detect_risk_level_changes(
        meetings(positions), get_distinct_nights(positions)
    )


def congestion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the congestion trend in low Earth orbit, normalized by catalogue size."""
    return history.compute_congestion_trend(read_positions(spark, data_dir))


def shell_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of positions with a conjunction per altitude and inclination band."""
    return history.compute_shell_risk_rates(read_positions(spark, data_dir))


def family_conjunction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conjunctions by target and threat family (constellation or debris family)."""
    return history.build_family_matrix(read_positions(spark, data_dir))


def debris_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nights on which each debris family grew, flagging surges from break-ups and search campaigns."""
    positions = read_positions(spark, data_dir)
    return history.compute_debris_growth(positions, get_distinct_nights(positions))


def daily_situation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join conjunction, solar activity and asteroid approach metrics into one row per night."""
    positions = read_positions(spark, data_dir)
    flux_series = read_input(spark, data_dir, "xray_readings")
    listings = asteroids.explode_listings(
        asteroids.parse_feed(
            repartition_small_scan(read_downloads(spark, data_dir, "neo_files"))
        )
    )
    return history.build_situation_report(
        find_conjunctions_with_counts(positions),
        get_distinct_nights(positions),
        flux_series,
        listings,
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate miss distance percentiles for each altitude band."""
    return sketches.estimate_distance_quantiles(read_positions(spark, data_dir))


def approx_objects_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 7-day and cumulative distinct counts of objects and pairs with a conjunction."""
    positions = read_positions(spark, data_dir)
    return sketches.estimate_objects_at_risk(positions, get_distinct_nights(positions))


def approx_frequent_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the object names that appear as the threat in more than 0.1% of conjunctions."""
    return sketches.find_frequent_threats(
        find_conjunctions_with_counts(read_positions(spark, data_dir))
    )


def conjunction_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in each night's conjunction graph: satellite trains, docked complexes, debris clouds."""
    return network.find_clusters(meetings(read_positions(spark, data_dir)))


def debris_cascade_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the objects reachable by a collision cascade starting from debris, and how soon each could be reached."""
    positions = read_positions(spark, data_dir)
    return network.compute_cascade_reach(
        network.meetings_with_spatial_key(positions),
        network.get_debris_numbers(positions),
    )


def conjunction_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank objects by PageRank in the conjunction graph across all nights."""
    return compute_pagerank(meetings(read_positions(spark, data_dir)))
