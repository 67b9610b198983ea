"""Queries for risk records, alerts and manoeuvre advice based on linear trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.jobs import advice
from orbitscreen.jobs.scope import split_late_arrivals
from orbitscreen.operators import alerts, avoidance
from orbitscreen.operators.nights import get_distinct_nights, filter_by_nights
from orbitscreen.operators.screening import find_conjunctions_with_counts
from orbitscreen.runtime import materialize
from orbitscreen.sources import tables
from orbitscreen.sources.inputs import read_positions
from orbitscreen.sources.warehouse import Warehouse, partition_values


def risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each night's stored risk record: counts by risk level, five nearest critical pairs and alert flag."""
    return advice.read_risk_records(_build_risk_warehouse(spark, data_dir))


def critical_alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert outbox, with one message for each night that has a critical conjunction."""
    return _build_risk_warehouse(spark, data_dir).read(tables.NIGHT_ALERTS)


def avoidance_planning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return advice for each night's ten nearest critical pairs, after writing their summaries and recommendations."""
    positions = read_positions(spark, data_dir)
    return advice.generate_advice(
        Warehouse.scratch(spark),
        positions,
        partition_values(positions),
        avoidance.PAIRS_PER_NIGHT,
    )


def avoidance_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of pairs processed and the first three recommendations per night."""
    positions = read_positions(spark, data_dir)
    return avoidance.digest(
        avoidance.compute_nearest_advice(positions), get_distinct_nights(positions)
    )


def all_critical_avoidance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest approach and manoeuvre window for every critical pair."""
    return avoidance.compute_full_advice(read_positions(spark, data_dir))


def recommendation_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a recommendation for every critical pair and return the stored rows."""
    warehouse = Warehouse.scratch(spark)
    warehouse.upsert(
        tables.RECOMMENDATIONS,
        avoidance.recommendations(all_critical_avoidance(spark, data_dir)),
    )
    return warehouse.read(tables.RECOMMENDATIONS).drop("pc")


def trajectory_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trajectory summaries after processing on-time positions and reprocessing nights with late arrivals."""
    warehouse = Warehouse.scratch(spark)
    positions = read_positions(spark, data_dir)
    on_time, late = split_late_arrivals(positions)
    for run_number, batch in enumerate(
        (on_time, filter_by_nights(positions, partition_values(late))), start=1
    ):
        summaries = avoidance.trajectory_summaries(
            avoidance.compute_full_advice(batch), run_number
        )
        warehouse.upsert(tables.TRAJECTORY_SUMMARIES, summaries)
    return warehouse.read(tables.TRAJECTORY_SUMMARIES)


def linear_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 72-hour linear trajectory of every object in a critical pair."""
    return avoidance.compute_trajectories(
        avoidance.critical_pairs(read_positions(spark, data_dir))
    )


def pair_separations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 72-hour separation curve of every critical pair."""
    return avoidance.compute_separations(
        avoidance.nearest_per_pair(
            avoidance.critical_pairs(read_positions(spark, data_dir))
        )
    )


def _build_risk_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    positions = read_positions(spark, data_dir)
    facts = materialize(
        alerts.preaggregate_facts(find_conjunctions_with_counts(positions))
    )
    advice.record_risks(warehouse, facts, partition_values(positions))
    return warehouse
