"""Nightly aggregates for the gold layer.

``facts`` is either of the conjunction views in ``screening``. ``run_dates`` lists every run, so that dates
with no conjunctions still get an output row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, when

from orbitscreen.functions.geometry import altitude, has_position
from orbitscreen.functions.numeric import floor_to
from orbitscreen.functions.scales import (
    ALTITUDE_BANDS,
    DISTANCE_BUCKETS,
    RISK_LEVELS,
    SHELL_KM,
    BinScale,
)
from orbitscreen.operators.nights import all_nights_array
from orbitscreen.operators.ordering import copies, top_k_per_group
from orbitscreen.operators.screening import IS_CRITICAL

LEVEL_COUNT_COLUMNS = [f"{level.lower()}_count" for level in RISK_LEVELS.labels]
DANGEROUS_OBJECTS_LIMIT = 100


def count_by_risk_level(facts: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Count conjunctions per run date, in total and by risk level, with the unrounded minimum and mean distance."""
    weight = copies(facts)
    distance = col("distance_km")
    totals = facts.groupBy("run_date").agg(
        F.sum(weight).alias("conjunction_count"),
        *(
            F.sum(when(expr(f"risk_level = '{level}'"), weight)).alias(name)
            for level, name in zip(RISK_LEVELS.labels, LEVEL_COUNT_COLUMNS)
        ),
        F.min(distance).alias("least_km"),
        (F.sum(distance * weight) / F.sum(weight)).alias("mean_km"),
    )
    return run_dates.join(totals, "run_date", "left").fillna(
        0, ["conjunction_count", *LEVEL_COUNT_COLUMNS]
    )


def risk_summary(facts: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Summarize conjunction counts and distances per run date, rounding distances to 0.1 m."""
    return count_by_risk_level(facts, run_dates).selectExpr(
        "run_date",
        "conjunction_count AS total_conjunctions",
        *LEVEL_COUNT_COLUMNS,
        "round(least_km, 4) AS closest_km",
        "round(mean_km, 4) AS avg_distance_km",
    )


def conjunction_trends(summary: DataFrame) -> DataFrame:
    """Convert the output of ``risk_summary`` to the trend history schema."""
    return summary.withColumnRenamed("total_conjunctions", "conjunction_count").drop(
        "avg_distance_km"
    )


def summarize_risk_by_level(facts: DataFrame) -> DataFrame:
    """Return the count and minimum distance of each risk level present on a run date, ranked nearest first."""
    levels = facts.groupBy("run_date", "risk_level")
    levels = levels.agg(
        F.sum(copies(facts)).alias("cnt"), F.min("distance_km").alias("least_km")
    )
    ranked = levels.withColumn(
        "rank", row_number().over(Window.partitionBy("run_date").orderBy("least_km"))
    )
    return ranked.selectExpr(
        "run_date", "risk_level", "rank", "cnt", "round(least_km, 4) AS closest_km"
    )


def distance_distribution(
    facts: DataFrame, buckets: BinScale = DISTANCE_BUCKETS
) -> DataFrame:
    """Count conjunctions per run date and miss distance bucket, omitting empty buckets."""
    histogram = facts.groupBy(
        "run_date", buckets.label("distance_km").alias("distance_bucket"), "risk_level"
    )
    histogram = histogram.agg(F.sum(copies(facts)).alias("pair_count"))
    return histogram.select("run_date", "distance_bucket", "pair_count", "risk_level")


def most_dangerous_satellites(
    facts: DataFrame, limit: int = DANGEROUS_OBJECTS_LIMIT
) -> DataFrame:
    """Return the objects with the most conjunctions per run date. Objects that share a name are ranked separately."""
    weight = copies(facts)
    # Take the minimum name in a second aggregation: min() on a string would force a sort aggregate over all facts.
    counts_by_name = facts.groupBy("run_date", "target_number", "target_sat").agg(
        F.sum(weight).alias("conjunctions"),
        F.min("distance_km").alias("km"),
        F.sum(when(expr(IS_CRITICAL), weight).otherwise(0)).alias("critical"),
    )
    objects = counts_by_name.groupBy(
        "run_date", expr("target_number AS satellite_number")
    ).agg(
        expr("min(target_sat) AS satellite"),
        expr("sum(conjunctions) AS conjunction_count"),
        expr("min(km) AS closest_approach_km"),
        expr("sum(critical) AS critical_events"),
    )
    top = top_k_per_group(
        objects, ["run_date"], [desc("conjunction_count"), "satellite_number"], limit
    )
    return top.select("run_date", "satellite_number", "rank", *objects.columns[2:])


def orbital_density(
    positions: DataFrame, bands: BinScale = ALTITUDE_BANDS
) -> DataFrame:
    """Count position rows per run date and altitude band, omitting empty bands."""
    valid = positions.filter(has_position()).withColumn("altitude_km", altitude())
    by_band = valid.groupBy(
        "run_date", bands.label("altitude_km").alias("altitude_band")
    )
    return by_band.agg(expr("count(*) AS satellite_count"))


def occupied_shells(positions: DataFrame, shell_km: int = SHELL_KM) -> DataFrame:
    """Count distinct objects per run date and altitude shell, omitting empty shells."""
    valid = positions.filter(has_position()).withColumn(
        "shell_km", floor_to(altitude(), shell_km)
    )
    return valid.groupBy("run_date", "shell_km").agg(
        expr("count(DISTINCT satellite_number) AS object_count")
    )


def build_shell_heatmap(shell_counts: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Return zero-filled object counts and shares for every run date and every shell occupied on any date.

    ``shell_counts`` is read twice.
    """
    shells = (
        shell_counts.select("shell_km")
        .distinct()
        .withColumn("nights", all_nights_array(run_dates))
    )
    cells = shells.selectExpr("explode(nights) AS run_date", "shell_km")
    filled = cells.join(shell_counts, ["run_date", "shell_km"], "left").fillna(
        0, ["object_count"]
    )
    return filled.selectExpr(
        "*",
        "try_divide(object_count, sum(object_count) OVER (PARTITION BY run_date)) AS share",
    )
