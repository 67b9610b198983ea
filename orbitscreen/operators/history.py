"""Conjunction analytics across runs: episodes, risk level changes, trends and risk concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lit,
    struct,
    when,
)

from orbitscreen.functions.geometry import XYZ, altitude, has_position
from orbitscreen.functions.scales import (
    ALTITUDE_BANDS,
    CRITICAL_KM,
    INCLINATION_BANDS,
    LOW_ORBIT_KM,
    RISK_LEVELS,
    SCREENING_RADIUS_KM,
)
from orbitscreen.functions.text import family, is_debris
from orbitscreen.operators import asteroids, weather
from orbitscreen.operators.elements import filter_identified_rows
from orbitscreen.operators.gold import count_by_risk_level
from orbitscreen.operators.nights import (
    stack_with_previous_run,
    run_order_window,
    trailing_days_window,
    with_calendar,
)
from orbitscreen.operators.proximity import symmetrize_pairs, find_close_pairs
from orbitscreen.operators.screening import PAIR_KEYS, with_pair_numbers

# A debris surge requires both a minimum count of new pieces and minimum growth relative to those already known.
SURGE_MIN_PIECES = 10
SURGE_GROWTH_THRESHOLD = 0.25

_PAIR_NUMBER_COLUMNS = ["target_number", "threat_number"]


def find_episodes(conjunctions: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Group each pair's conjunctions into episodes of consecutive runs (gaps and islands).

    A date with no run does not end an episode. ``conjunctions`` has one row per pair and run date, so each window
    partition is bounded by the number of run dates.
    """
    row_number = F.row_number().over(
        Window.partitionBy(_PAIR_NUMBER_COLUMNS).orderBy("run_no")
    )
    numbered = with_calendar(conjunctions, run_dates).withColumn(
        "runs_missed", col("run_no") - row_number
    )
    episodes = numbered.groupBy(*_PAIR_NUMBER_COLUMNS, "runs_missed").agg(
        expr("min(run_date) AS first_date"),
        expr("max(run_date) AS last_date"),
        expr("count(*) AS nights"),
        expr(f"count_if(distance_km < {CRITICAL_KM}) AS critical_nights"),
        expr("min(distance_km) AS closest_km"),
        expr("min(struct(distance_km, run_date)).run_date AS closest_date"),
        expr("bool_or(next_date IS NULL) AS ongoing"),
    )
    return episodes.drop("runs_missed")


def detect_risk_level_changes(
    conjunctions: DataFrame, run_dates: DataFrame
) -> DataFrame:
    """Return the pairs that are new, escalated, eased or cleared since the previous run."""
    compared = stack_with_previous_run(
        conjunctions.select(*PAIR_KEYS, "distance_km"), run_dates
    ).groupBy(*PAIR_KEYS, "previous_date")
    compared = compared.agg(
        expr("min(distance_km) FILTER (WHERE is_previous) AS old_km"),
        expr("min(distance_km) FILTER (WHERE NOT is_previous) AS new_km"),
    )
    old_level, new_level = (
        when(col(km).isNotNull(), RISK_LEVELS.label(km)) for km in ("old_km", "new_km")
    )
    change_sql = """CASE
        WHEN old_km IS NULL THEN 'new'
        WHEN new_km IS NULL THEN 'cleared'
        WHEN new_km < old_km THEN 'escalated'
        ELSE 'eased' END AS change"""
    return compared.filter(~old_level.eqNullSafe(new_level)).select(
        *PAIR_KEYS,
        "previous_date",
        old_level.alias("previous_level"),
        new_level.alias("risk_level"),
        expr(change_sql),
    )


def compute_congestion_trend(positions: DataFrame) -> DataFrame:
    """Count low Earth orbit (LEO) conjunctions per run date.

    Includes the rate per thousand objects, the change since the previous run, a 7-day mean and a record-high flag.
    """
    leo_row_count = count_if(has_position() & (altitude() < LOW_ORBIT_KM)).alias(
        "low_rows"
    )
    leo_pairs = symmetrize_pairs(
        find_close_pairs(positions, SCREENING_RADIUS_KM)
    ).filter(altitude("target") < LOW_ORBIT_KM)
    pair_counts = leo_pairs.groupBy("run_date").agg(
        expr("sum(copies) AS low_conjunctions")
    )
    nightly = (
        positions.groupBy("run_date")
        .agg(leo_row_count)
        .join(pair_counts, "run_date", "left")
        .fillna(0)
    )

    count = col("low_conjunctions")
    previous_max = F.max(count).over(
        run_order_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return nightly.withColumns(
        {
            "per_thousand": expr("try_divide(1000 * low_conjunctions, low_rows)"),
            "change": count - lag(count).over(run_order_window()),
            "mean_7d": avg(count).over(trailing_days_window(7)),
            "record_high": coalesce(count > previous_max, lit(True)),
        }
    )


def compute_shell_risk_rates(positions: DataFrame) -> DataFrame:
    """Compute the fraction of position rows with at least one conjunction, per altitude and inclination band."""
    row_keys = ["satellite_number", *XYZ, "inclination"]
    valid = positions.filter(has_position()).selectExpr(
        "run_date", *row_keys, "1 AS listed"
    )
    at_risk = symmetrize_pairs(
        find_close_pairs(positions, SCREENING_RADIUS_KM, ["inclination"])
    )
    at_risk = at_risk.select("run_date", "target.*", "copies", "distance_km")
    # Count the duplicates and conjunctions of each distinct row in a single aggregation.
    distinct = valid.unionByName(at_risk, allowMissingColumns=True).groupBy(
        "run_date", *row_keys
    )
    distinct = distinct.agg(
        expr("sum(listed) AS repeats"),
        expr("sum(copies) AS conjunctions"),
        expr("min(distance_km) AS km"),
    )

    by_band = distinct.withColumn("altitude_km", altitude()).groupBy(
        ALTITUDE_BANDS.label("altitude_km").alias("altitude_band"),
        INCLINATION_BANDS.label("inclination").alias("inclination_band"),
    )
    rates = by_band.agg(
        expr("sum(repeats) AS position_rows"),
        expr("sum(if(km IS NULL, 0, repeats)) AS rows_at_risk"),
        expr(f"sum(if(km < {CRITICAL_KM}, repeats, 0)) AS rows_critical"),
        expr("coalesce(sum(conjunctions), 0) AS conjunction_count"),
    )
    return rates.selectExpr("*", "rows_at_risk / position_rows AS risk_rate")


def build_family_matrix(positions: DataFrame) -> DataFrame:
    """Aggregate conjunctions for each pair of constellations or debris families, across all run dates."""
    family_keys = ["target_family", "threat_family"]
    pairs = find_close_pairs(
        positions.withColumn("family", family("satellite_name")),
        SCREENING_RADIUS_KM,
        ["family"],
    )
    pairs = with_pair_numbers(symmetrize_pairs(pairs))
    pairs = pairs.selectExpr(
        "*", "target.family AS target_family", "threat.family AS threat_family"
    )
    # Pre-aggregate by object pair to avoid skew from a large family. collect_set is bounded by the number of run dates.
    object_pairs = pairs.groupBy(*family_keys, *_PAIR_NUMBER_COLUMNS).agg(
        expr("sum(copies) AS conjunctions"),
        expr(f"sum(if(distance_km < {CRITICAL_KM}, copies, 0)) AS critical"),
        expr("min(distance_km) AS km"),
        expr("collect_set(run_date) AS dates"),
    )
    nightly = object_pairs.selectExpr("*", "posexplode(dates) AS (place, run_date)")
    return nightly.groupBy(family_keys).agg(
        expr("sum(conjunctions) FILTER (WHERE place = 0) AS conjunction_count"),
        expr("sum(critical) FILTER (WHERE place = 0) AS critical_count"),
        expr("count_if(place = 0) AS object_pairs"),
        expr("count(DISTINCT run_date) AS nights"),
        expr("min(km) AS closest_km"),
    )


def compute_debris_growth(positions: DataFrame, run_dates: DataFrame) -> DataFrame:
    """Count newly seen debris pieces per run date and family, with their altitude range and a surge flag.

    A surge at one altitude suggests a break-up; one across all altitudes suggests a survey that found old debris.
    The first run is never flagged, since every piece is new. Grouping by satellite number first avoids skew from
    a large family, and each family's window partition then has one row per run date.
    """
    debris = filter_identified_rows(positions).filter(
        has_position() & is_debris("satellite_name")
    )
    pieces = debris.groupBy(
        family("satellite_name").alias("family"), "satellite_number"
    )
    pieces = pieces.agg(
        F.min(struct("run_date", altitude().alias("km"))).alias("debut")
    )
    nightly = pieces.groupBy("debut.run_date", "family").agg(
        expr("count(*) AS new_pieces"),
        expr("min(debut.km) AS lowest_km"),
        expr("max(debut.km) AS highest_km"),
    )
    known_pieces_sql = "sum(new_pieces) OVER (PARTITION BY family ORDER BY run_date) - new_pieces AS known_pieces"
    is_surge_sql = f"new_pieces >= greatest({SURGE_MIN_PIECES}, {SURGE_GROWTH_THRESHOLD}D * known_pieces)"
    return with_calendar(
        nightly.selectExpr("*", known_pieces_sql), run_dates
    ).selectExpr(
        *nightly.columns, "known_pieces", f"run_no > 1 AND {is_surge_sql} AS is_surge"
    )


def build_situation_report(
    facts: DataFrame,
    run_dates: DataFrame,
    flux_series: DataFrame,
    approaches: DataFrame,
) -> DataFrame:
    """Join conjunctions, solar activity and asteroid approaches by run date, aggregating each feed before the join."""
    solar_summary, asteroid_summary = (
        summary.withColumnRenamed("fetched_date", "run_date")
        for summary in (
            weather.aggregate_peak_flux(flux_series, "fetched_date"),
            asteroids.nightly_summary(approaches),
        )
    )
    report = (
        count_by_risk_level(facts, run_dates)
        .join(solar_summary, "run_date", "left")
        .join(asteroid_summary, "run_date", "left")
    )
    return weather.with_flare_class(
        report.fillna(0, ["asteroid_count", "hazardous_count"])
    ).select(
        "run_date",
        "conjunction_count",
        "critical_count",
        "peak_flux",
        "flare_class",
        "asteroid_count",
        "hazardous_count",
        "nearest_asteroid_km",
    )
