"""Aggregations over the full conjunction history whose state stays small as the history grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from orbitscreen.functions.geometry import altitude
from orbitscreen.functions.scales import ALTITUDE_BANDS, SCREENING_RADIUS_KM
from orbitscreen.operators.metrics import SKETCH_ACCURACY
from orbitscreen.operators.nights import run_order_window, trailing_days_window
from orbitscreen.operators.ordering import copies
from orbitscreen.operators.proximity import symmetrize_pairs, find_close_pairs

# 2^16 registers per HyperLogLog sketch: a standard error of 0.4%.
HLL_LOG_REGISTERS = 16
FREQUENT_SHARE_THRESHOLD = 0.001


def estimate_distance_quantiles(positions: DataFrame) -> DataFrame:
    """Compute approximate miss-distance percentiles by target altitude band, plus an ``all`` rollup row."""
    pairs = symmetrize_pairs(
        find_close_pairs(positions, SCREENING_RADIUS_KM, itemize=True)
    ).withColumn("km_up", altitude("target"))
    band_rollup = pairs.withColumn("band", ALTITUDE_BANDS.label("km_up")).rollup("band")
    quantiles = band_rollup.agg(
        expr("count(*) AS conjunction_count"),
        percentile_approx("distance_km", [0.1, 0.5, 0.9], SKETCH_ACCURACY).alias("km"),
    )
    return quantiles.filter("conjunction_count > 0").selectExpr(
        "coalesce(band, 'all') AS altitude_band",
        "conjunction_count",
        "km[0] p10_km",
        "km[1] p50_km",
        "km[2] p90_km",
    )


def estimate_objects_at_risk(positions: DataFrame, nights: DataFrame) -> DataFrame:
    """Estimate each night's trailing 7-day and cumulative distinct counts of objects and pairs in conjunctions.

    HyperLogLog sketches are built once per night. The windows merge sketches instead of scanning pairs.
    """
    pairs = symmetrize_pairs(find_close_pairs(positions, SCREENING_RADIUS_KM))
    pairs = pairs.selectExpr(
        "run_date", "target.satellite_number AS one", "threat.satellite_number AS other"
    )
    # Hash first so that an empty catalogue number is counted: the sketch ignores empty strings.
    sketches = pairs.groupBy("run_date").agg(
        hll_sketch_agg(xxhash64("one"), HLL_LOG_REGISTERS).alias("objects"),
        hll_sketch_agg(
            expr("if(one < other, xxhash64(one, other), NULL)"), HLL_LOG_REGISTERS
        ).alias("pairs"),
    )
    windows = {
        "7d": trailing_days_window(7),
        "to_date": run_order_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        ),
    }
    estimates = (
        hll_sketch_estimate(hll_union_agg(sketch_col).over(window)).alias(
            f"{sketch_col}_{suffix}"
        )
        for suffix, window in windows.items()
        for sketch_col in ("objects", "pairs")
    )
    return nights.join(sketches, "run_date", "left").select("run_date", *estimates)


def find_frequent_threats(
    facts: DataFrame, share_threshold: float = FREQUENT_SHARE_THRESHOLD
) -> DataFrame:
    """Return the threat names whose share of all conjunctions exceeds ``share_threshold``.

    Partial aggregation reduces a skewed key to one row per task before the shuffle.
    That costs no more than a frequency sketch would, so ``estimated_count`` is computed exactly.
    """
    threat_counts = facts.groupBy("threat_sat").agg(
        F.sum(copies(facts)).alias("estimated_count")
    )
    threat_counts = threat_counts.withColumn(
        "total_conjunctions", threat_counts.agg(F.sum("estimated_count")).scalar()
    )
    return threat_counts.filter(
        col("estimated_count") > col("total_conjunctions") * share_threshold
    )
