"""Gold layer queries and nightly aggregates."""

from __future__ import annotations

import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by

from orbitscreen.jobs.gold import (
    compute_reconciliation_totals,
    build_gold,
    count_catalog_objects,
    publish_gold,
)
from orbitscreen.operators import gold
from orbitscreen.operators.nights import (
    create_nights_df,
    get_distinct_nights,
    filter_by_nights,
)
from orbitscreen.operators.positions import clean, quarantined
from orbitscreen.operators.screening import conjunctions, find_conjunctions_with_counts
from orbitscreen.runtime import materialize, clone_session
from orbitscreen.sources import tables
from orbitscreen.sources.catalog import crawl
from orbitscreen.sources.inputs import read_positions
from orbitscreen.sources.warehouse import Warehouse, partition_values

_CRAWLED_NAMES = threading.Lock()


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six gold tables and read them back to compute nightly reconciliation totals."""
    return compute_reconciliation_totals(
        publish_gold(Warehouse.scratch(spark), read_positions(spark, data_dir))
    )


def trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trends table after backfilling earlier nights, then appending and rerunning the latest night."""
    warehouse = Warehouse.scratch(spark)
    positions = read_positions(spark, data_dir)
    dates = partition_values(positions)
    for batch_dates in (dates[:-1], dates[-1:], dates[-1:]):
        build_gold(
            warehouse,
            positions,
            batch_dates,
            [tables.TRENDS],
            create_nights_df(spark, batch_dates),
        )
    return warehouse.read(tables.TRENDS)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nightly conjunction counts by risk level, with the minimum and mean miss distance."""
    positions = read_positions(spark, data_dir)
    return gold.risk_summary(
        find_conjunctions_with_counts(positions), get_distinct_nights(positions)
    )


def risk_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conjunction count and minimum miss distance per night and risk level."""
    return gold.summarize_risk_by_level(
        find_conjunctions_with_counts(read_positions(spark, data_dir))
    )


def distance_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a nightly histogram of miss distances in 10 km buckets."""
    return gold.distance_distribution(
        find_conjunctions_with_counts(read_positions(spark, data_dir))
    )


def most_dangerous_satellites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each night's top 100 objects by conjunction count."""
    return gold.most_dangerous_satellites(
        find_conjunctions_with_counts(read_positions(spark, data_dir))
    )


def orbital_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count objects per night across eight altitude bands."""
    return gold.orbital_density(read_positions(spark, data_dir))


def altitude_shell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct objects per night and 200 km shell, including empty cells."""
    positions = read_positions(spark, data_dir)
    return gold.build_shell_heatmap(
        materialize(gold.occupied_shells(positions)), get_distinct_nights(positions)
    )


def warehouse_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and object counts per table and night, read through the catalog from another session.

    The warehouse is crawled twice: after loading the earlier nights, and again after adding the latest night.
    """
    warehouse = Warehouse.scratch(spark)
    positions = read_positions(spark, data_dir)
    transforms = {
        replace(tables.SILVER_POSITIONS, folder="satellites_xyz"): clean,
        replace(tables.SILVER_POSITIONS, folder="quarantine"): quarantined,
        replace(tables.CONJUNCTIONS, folder="fact_collision_risks"): conjunctions,
    }
    dates = partition_values(positions)
    crawl_counts = []
    # Catalog table names are shared across sessions, so lock to stop concurrent calls from overwriting them mid-run.
    with _CRAWLED_NAMES:
        for crawl_number, batch_dates in enumerate((dates[:-1], dates[-1:]), start=1):
            warehouse.replace_all(
                {
                    table: transform(filter_by_nights(positions, batch_dates))
                    for table, transform in transforms.items()
                },
                batch_dates,
            )
            table_names = crawl(spark, warehouse.root)
            crawl_counts.append(
                materialize(
                    count_catalog_objects(clone_session(spark), table_names).withColumn(
                        "crawl", lit(crawl_number)
                    )
                )
            )
    grouped = crawl_counts[0].union(crawl_counts[1]).groupBy("table_name", "run_date")
    latest_counts = (
        max_by(column, "crawl").alias(column)
        for column in ("row_count", "object_count")
    )
    return grouped.agg(*latest_counts, F.min("crawl").alias("first_crawl"))
