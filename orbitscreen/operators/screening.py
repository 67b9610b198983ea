"""Conjunction screening: find pairs of objects that are close to each other on the same night.

Results are available at three grains:

* ``conjunctions`` is the fact table. Each pair of position rows appears in both directions, and duplicate
  rows are preserved;
* ``find_conjunctions_with_counts`` collapses identical rows into a ``copies`` count, for aggregation;
* ``meetings`` has one row per pair of catalogue numbers per night, with the minimum distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orbitscreen.functions.scales import (
    CRITICAL_KM,
    RISK_LEVELS,
    SCREENING_RADIUS_KM,
    BinScale,
)
from orbitscreen.functions.text import is_debris
from orbitscreen.operators.proximity import (
    symmetrize_pairs,
    find_close_pairs,
    find_pairs_between,
)

PAIR_KEYS = ["run_date", "target_number", "threat_number"]
IS_CRITICAL = "risk_level = 'CRITICAL'"

# Sort by ascending distance. Mirrored pairs always tie, so numbers and names are tiebreakers.
NEAREST_FIRST = (
    "distance_km",
    "target_number",
    "threat_number",
    "target_sat",
    "threat_sat",
)

SWEEP_RADII_KM = (1, 5, 10, 30, 50, 100)


def conjunctions(
    positions: DataFrame,
    radius_km: float = SCREENING_RADIUS_KM,
    risk_levels: BinScale = RISK_LEVELS,
) -> DataFrame:
    """Return one row per ordered pair of nearby position rows, with names, numbers, distance and risk level."""
    return to_fact_rows(
        symmetrize_pairs(
            find_close_pairs(positions, radius_km, ["satellite_name"], itemize=True)
        ),
        risk_levels,
    )


def find_conjunctions_with_counts(
    positions: DataFrame,
    radius_km: float = SCREENING_RADIUS_KM,
    risk_levels: BinScale = RISK_LEVELS,
) -> DataFrame:
    """Return the ``conjunctions`` columns plus ``copies``, the number of conjunctions each row represents."""
    return to_fact_rows(
        symmetrize_pairs(find_close_pairs(positions, radius_km, ["satellite_name"])),
        risk_levels,
    )


def to_fact_rows(pairs: DataFrame, risk_levels: BinScale = RISK_LEVELS) -> DataFrame:
    """Flatten the ``target`` and ``threat`` structs into the fact table schema."""
    flattened = pairs.selectExpr(
        "run_date",
        "target.satellite_name AS target_sat",
        "threat.satellite_name AS threat_sat",
        "target.satellite_number AS target_number",
        "threat.satellite_number AS threat_number",
        "* EXCEPT (run_date, target, threat)",
    )
    return flattened.withColumn("risk_level", risk_levels.label("distance_km"))


def with_pair_numbers(pairs: DataFrame) -> DataFrame:
    """Add the catalogue numbers of ``target`` and ``threat`` as top-level columns."""
    return pairs.selectExpr(
        "*",
        "target.satellite_number AS target_number",
        "threat.satellite_number AS threat_number",
    )


def meetings(positions: DataFrame, radius_km: float = SCREENING_RADIUS_KM) -> DataFrame:
    """Return the minimum distance per night and unordered pair. The target has the lower catalogue number."""
    pairs = with_pair_numbers(find_close_pairs(positions, radius_km))
    min_distances = pairs.groupBy(PAIR_KEYS).agg(
        expr("min(distance_km) AS distance_km")
    )
    return min_distances.withColumn("risk_level", RISK_LEVELS.label("distance_km"))


def critical(facts: DataFrame) -> DataFrame:
    return facts.filter(IS_CRITICAL)


def debris_threats(
    positions: DataFrame, radius_km: float = SCREENING_RADIUS_KM
) -> DataFrame:
    """Count nearby debris objects and identify the closest one, per night and payload.

    Payloads are joined only to debris, which avoids generating the many pairs within a debris cloud.
    """
    debris_filter = is_debris("satellite_name")
    pairs = find_pairs_between(
        positions.filter(~debris_filter),
        positions.filter(debris_filter),
        radius_km,
        ["satellite_name"],
    )
    per_pair = with_pair_numbers(pairs).groupBy(PAIR_KEYS)
    per_pair = per_pair.agg(
        expr("min(struct(distance_km, threat_number, threat.satellite_name)) AS pass")
    )
    per_payload = per_pair.groupBy(
        "run_date", expr("target_number AS satellite_number")
    ).agg(
        expr("count(*) AS debris_count"),
        expr(f"count_if(pass.distance_km < {CRITICAL_KM}) AS critical_count"),
        expr("min(pass) AS closest"),
    )
    return per_payload.selectExpr(
        "* EXCEPT (closest)",
        "closest.distance_km AS closest_km",
        "closest.threat_number AS debris_number",
        "closest.satellite_name AS debris_name",
    )


def compute_radius_sweep(
    positions: DataFrame, nights: DataFrame, radii_km: tuple[int, ...] = SWEEP_RADII_KM
) -> DataFrame:
    """Count ordered pairs and distinct objects per night and radius, using a single join at the largest radius."""
    pairs = symmetrize_pairs(find_close_pairs(positions, max(radii_km)))
    per_object = pairs.groupBy("run_date", "target.satellite_number").agg(
        *(
            expr(
                f"sum(copies) FILTER (WHERE distance_km < {radius}) AS within_{radius}"
            )
            for radius in radii_km
        )
    )
    totals_sql = ", ".join(
        f"struct({radius} AS radius_km, coalesce(sum(within_{radius}), 0) AS pair_count,"
        f" count(within_{radius}) AS object_count)"
        for radius in radii_km
    )
    # Union a null-filled row per night so that nights without pairs get zero counts.
    per_night = per_object.unionByName(nights, allowMissingColumns=True).groupBy(
        "run_date"
    )
    return per_night.agg(expr(f"array({totals_sql}) AS totals")).selectExpr(
        "run_date", "inline(totals)"
    )
