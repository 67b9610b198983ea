"""Approximate manoeuvre advice for critical pairs, computed from positions alone.

Each position is extrapolated linearly, at circular-orbit speed around the polar axis. This is cheap enough
to run for every pair, but is not physically accurate: ``forecast`` and ``burns`` use the orbit model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    format_string,
    lit,
    nullif,
    sort_array,
    sqrt,
    struct,
)

from orbitscreen.functions.geometry import EARTH_GM, XYZ, altitude, distance, norm
from orbitscreen.functions.scales import CRITICAL_KM
from orbitscreen.functions.utc import HOUR_SECONDS
from orbitscreen.operators.ordering import top_k_per_group
from orbitscreen.operators.proximity import symmetrize_pairs, find_close_pairs
from orbitscreen.operators.screening import PAIR_KEYS, with_pair_numbers

HORIZON_HOURS = 72
STEP_HOURS = 3
MANEUVER_WINDOW_HOURS = 24
BURN_LEAD_HOURS = 6
PAIRS_PER_NIGHT = 10
DIGEST_LENGTH = 3

# Recommendation message template.
RECOMMENDATION_TEMPLATE = (
    "Optimal maneuver window at T+%dhr when separation is %.1f km. "
    "Closest approach predicted at T+%dhr (%.4f km). "
    "Execute delta-V burn before T+%dhr."
)

_HOURS = tuple(range(0, HORIZON_HOURS + 1, STEP_HOURS))

# Tie-breaker for rows with the same satellite numbers and distance.
_ROW_ORDER = [
    f"{side}.{field}"
    for side in ("target", "threat")
    for field in (*XYZ, "satellite_name")
]


def critical_pairs(positions: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Find unordered critical pairs with both objects' names, positions and ``extra_cols``; see ``find_close_pairs``."""
    return find_close_pairs(positions, CRITICAL_KM, ["satellite_name", *extra_cols])


def nearest_per_night(
    pairs: DataFrame, pairs_per_night: int = PAIRS_PER_NIGHT
) -> DataFrame:
    """Return each night's nearest ordered pairs with ``rank``. Duplicates are dropped but count towards the limit."""
    order_by = ["distance_km", "target_number", "threat_number", *_ROW_ORDER]
    top_pairs = top_k_per_group(
        with_pair_numbers(symmetrize_pairs(pairs)),
        ["run_date"],
        order_by,
        pairs_per_night,
    )
    with_first_rank = top_pairs.selectExpr(
        "*", f"min(rank) OVER (PARTITION BY {', '.join(PAIR_KEYS)}) AS first_rank"
    )
    return with_first_rank.filter("rank = first_rank").drop("first_rank")


def nearest_per_pair(pairs: DataFrame) -> DataFrame:
    """Deduplicate by night and satellite numbers, keeping the nearest pair if a satellite has several positions."""
    return top_k_per_group(
        with_pair_numbers(pairs.drop("copies")),
        PAIR_KEYS,
        ["distance_km", *_ROW_ORDER],
        1,
    ).drop("rank")


def compute_trajectories(pairs: DataFrame) -> DataFrame:
    """Extrapolate each object's trajectory from its position in its nearest pair, with one row per time step."""
    objects = symmetrize_pairs(pairs).select(
        "run_date", "target.satellite_number", "target", "distance_km"
    )
    initial_positions = top_k_per_group(
        objects, ["run_date", "satellite_number"], ["distance_km", *_ROW_ORDER[:3]], 1
    )
    steps = _with_velocity(initial_positions, "target").selectExpr(
        "*", f"explode(array{_HOURS}) AS hour"
    )
    key_cols = ["run_date", "satellite_number", "hour"]
    points = steps.selectExpr(
        *key_cols,
        *(f"{_extrapolate_coordinate_sql('target', axis)} AS {axis}" for axis in XYZ),
    )
    with_altitude = points.withColumn("altitude_km", altitude())
    return with_altitude.selectExpr(
        *key_cols,
        *(f"{_round_sql(name, 2)} AS {name}" for name in (*XYZ, "altitude_km")),
    )


def with_extrapolated_position(steps: DataFrame, origin_col: str) -> DataFrame:
    """Add the ``straight`` struct: the position in ``origin_col`` extrapolated linearly to each row's ``hour``."""
    fields_sql = ", ".join(
        f"{_extrapolate_coordinate_sql(origin_col, axis)} AS {axis}" for axis in XYZ
    )
    return _with_velocity(steps, origin_col).selectExpr(
        *steps.columns, f"struct({fields_sql}) AS straight"
    )


def compute_separations(pairs: DataFrame) -> DataFrame:
    """Compute each pair's separation at every time step."""
    return _compute_hourly_separations(pairs).selectExpr(
        *PAIR_KEYS, "hour", f"{_round_sql('km', 4)} AS distance_km"
    )


def compute_advice(pairs: DataFrame) -> DataFrame:
    """Compute each pair's closest approach and manoeuvre time, the hour of maximum separation on the first day.

    ``pairs`` must have one row per night and pair of satellite numbers. Ties resolve to the earliest hour.
    """
    key_cols = [
        *PAIR_KEYS,
        *(["rank"] if "rank" in pairs.columns else []),
        "target_sat",
        "threat_sat",
    ]
    steps = _compute_hourly_separations(pairs).selectExpr(
        "*",
        "target.satellite_name AS target_sat",
        "threat.satellite_name AS threat_sat",
    )
    # Pivot to keep the calculation in whole-stage codegen, which higher-order array functions don't support.
    pivot_sql = ", ".join(f"max(if(hour = {hour}, km, NULL))" for hour in _HOURS)
    first_day_sql = f"slice(curve, 1, {MANEUVER_WINDOW_HOURS // STEP_HOURS + 1})"
    return (
        steps.groupBy(key_cols)
        .agg(F.expr(f"array({pivot_sql}) AS curve"))
        .selectExpr(
            "*", f"transform({first_day_sql}, km -> {_round_sql('km', 4)}) AS first_day"
        )
        .selectExpr(
            *key_cols,
            f"{_round_sql('array_min(curve)', 4)} AS min_dist",
            f"int(array_position(curve, array_min(curve)) - 1) * {STEP_HOURS} AS min_hour",
            f"int(array_position(first_day, array_max(first_day)) - 1) * {STEP_HOURS} AS best_hour",
            "array_max(first_day) AS best_dist",
        )
        .selectExpr(
            "*", f"greatest(min_hour - {BURN_LEAD_HOURS}, 0) AS burn_before_hour"
        )
    )


def compute_nearest_advice(
    positions: DataFrame, pairs_per_night: int = PAIRS_PER_NIGHT
) -> DataFrame:
    """Run ``compute_advice`` on each night's nearest critical pairs."""
    return compute_advice(nearest_per_night(critical_pairs(positions), pairs_per_night))


def compute_full_advice(positions: DataFrame) -> DataFrame:
    """Run ``compute_advice`` on every critical pair of satellite numbers, in both directions."""
    return compute_advice(nearest_per_pair(symmetrize_pairs(critical_pairs(positions))))


def recommendations(advice: DataFrame) -> DataFrame:
    """Return each pair's operator-facing recommendation, manoeuvre hour and predicted miss distance."""
    return advice.withColumn("recommendation", _format_recommendation()).selectExpr(
        *PAIR_KEYS,
        "target_sat",
        "threat_sat",
        "recommendation",
        "best_hour AS maneuver_hour",
        "min_dist AS closest_km",
    )


def trajectory_summaries(advice: DataFrame, run_number: int = 1) -> DataFrame:
    """Convert each pair's forecast to the storage schema. ``written_by`` is the run number within the night."""
    return advice.withColumn("recommendation", _format_recommendation()).selectExpr(
        *PAIR_KEYS,
        "concat(target_sat, ' || ', threat_sat) AS satellite_pair",
        "0 AS epoch_hour",
        "to_json(struct(min_dist, min_hour, best_hour, best_dist, recommendation)) AS trajectory_json",
        "min_dist AS closest_approach_km",
        "best_hour AS maneuver_window_hour",
        f"{run_number} AS written_by",
    )


def digest(
    advice: DataFrame, run_dates: DataFrame, limit: int = DIGEST_LENGTH
) -> DataFrame:
    """Return each night's count of processed pairs and its top ``limit`` recommendations by ``rank``."""
    ranked = sort_array(
        collect_list(struct("rank", _format_recommendation().alias("sentence")))
    )
    per_night = advice.groupBy("run_date").agg(
        count("*").alias("pairs"), ranked.alias("ranked")
    )
    return run_dates.join(per_night, "run_date", "left").selectExpr(
        "run_date",
        "coalesce(pairs, 0) AS pairs_processed",
        f"coalesce(slice(ranked.sentence, 1, {limit}), array()) AS recommendations",
    )


def _format_recommendation() -> Column:
    return format_string(
        RECOMMENDATION_TEMPLATE,
        "best_hour",
        "best_dist",
        "min_hour",
        "min_dist",
        "burn_before_hour",
    )


def _with_velocity(df: DataFrame, *position_cols: str) -> DataFrame:
    """Add x and y velocity columns in km/s for each position struct. The z component is assumed to be zero."""
    velocity_cols = {}
    for position_col in position_cols:
        radius = nullif(norm(position_col), lit(0.0))
        speed = sqrt(EARTH_GM / radius)
        velocity_cols[f"{position_col}_x_kms"] = (
            -col(f"{position_col}.y_km") / radius * speed
        )
        velocity_cols[f"{position_col}_y_kms"] = (
            col(f"{position_col}.x_km") / radius * speed
        )
    return df.withColumns(velocity_cols)


def _extrapolate_coordinate_sql(position_col: str, axis: str) -> str:
    return (
        f"{position_col}.{axis}"
        if axis == "z_km"
        else f"({position_col}.{axis} + {position_col}_{axis}s * {HOUR_SECONDS} * hour)"
    )


def _compute_hourly_separations(pairs: DataFrame) -> DataFrame:
    """Compute the separation ``km`` per pair and ``hour``, from extrapolated positions rounded to 10 m."""
    steps = _with_velocity(pairs, "target", "threat").selectExpr(
        "*", f"explode(array{_HOURS}) AS hour"
    )
    point_exprs = (
        f"struct({', '.join(f'{_round_sql(_extrapolate_coordinate_sql(side, axis), 2)} AS {axis}' for axis in XYZ)}) AS {side}_point"
        for side in ("target", "threat")
    )
    return steps.selectExpr("*", *point_exprs).withColumn(
        "km", distance("target_point", "threat_point")
    )


def _round_sql(expr: str, decimals: int) -> str:
    """Build SQL that rounds ``expr`` to ``decimals`` places, half away from zero and with no negative zero.

    Spark's ``round`` converts through a decimal string and is many times slower, so it is used only near ties.
    """
    scaled = f"({expr}) * 1e{decimals}"
    return f"(if(abs({scaled} - rint({scaled})) > 0.499D, round({expr}, {decimals}), rint({scaled}) / 1e{decimals}) + 0D)"
