"""Classify radar observations as catalogued objects or unknown debris, and screen the unknown debris.

Each observation has a position, adjusted to the night's snapshot time, and an RMS position error, ``sigma_km``.
Gating uses each observation's own uncertainty, so a precisely measured fragment is distinguished from a nearby payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, hypot, lit, trim, upper

from orbitscreen.functions.geometry import XYZ, has_position
from orbitscreen.functions.numeric import is_positive
from orbitscreen.functions.scales import SCREENING_RADIUS_KM
from orbitscreen.operators.components import connected_components
from orbitscreen.operators.ordering import top_k_per_group
from orbitscreen.operators.proximity import find_pairs_between
from orbitscreen.operators.reach import join_within_radius
from orbitscreen.operators.screening import PAIR_KEYS, to_fact_rows
from orbitscreen.runtime import materialize

# A 3D Gaussian error exceeds this multiple of its RMS in about six observations per million.
GATE_SIGMAS = 3.0

# Catalogue numbers never contain a hyphen, so provisional numbers cannot collide with them.
PROVISIONAL_PREFIX = "R-"
PROVISIONAL_NAME = "UNCATALOGUED DEB"
STATUSES = ("unusable", "matched", "repeated", "uncatalogued")

_ECHO_KEY = "observation_id"
_MIN_CELL_KM = 8
# Uncertainties are clamped to this range so that the inverse-variance weights cannot overflow.
_SIGMA_RANGE_KM = 1e-6, 1e6


def classify_observations(
    observations: DataFrame, positions: DataFrame, gate_sigmas: float = GATE_SIGMAS
) -> DataFrame:
    """Deduplicate observations and assign each a ``status`` and the ``satellite_number`` of the observed object.

    An observation is ``matched`` to the nearest catalogued object within its gate, at distance ``residual_km``. Each
    object accepts only the most likely observation per station, after trimming and upper-casing station names.
    The rest are clustered into tracks, which become ``uncatalogued`` objects with provisional numbers. If a track
    contains only surplus matches from a single station, they are marked ``repeated`` instead. Observations that
    lack a finite position or a positive uncertainty are ``unusable``.
    """
    station = upper(trim("station")).alias("station")
    echoes = observations.select(
        _ECHO_KEY, "run_date", station, *XYZ, "sigma_km"
    ).distinct()
    echoes = materialize(
        echoes.withColumn("is_usable", has_position() & is_positive("sigma_km"))
    )
    echoes = materialize(
        echoes.join(
            _match_to_catalog(echoes.filter("is_usable"), positions, gate_sigmas),
            _ECHO_KEY,
            "left",
        )
    )
    with_tracks = echoes.join(
        _build_new_tracks(echoes.filter("is_usable AND is_taken IS NULL"), gate_sigmas),
        _ECHO_KEY,
        "left",
    )

    status_sql = """CASE WHEN NOT is_usable THEN 'unusable' WHEN is_taken THEN 'matched'
        WHEN track IS NULL THEN 'repeated' ELSE 'uncatalogued' END AS status"""
    return with_tracks.selectExpr(
        "run_date",
        _ECHO_KEY,
        "station",
        *XYZ,
        "sigma_km",
        status_sql,
        f"coalesce(concat('{PROVISIONAL_PREFIX}', track), nearest_number) AS satellite_number",
        "if(track IS NULL, distance_km, NULL) AS residual_km",
    )


def estimate_uncatalogued_positions(classified: DataFrame) -> DataFrame:
    """Estimate each uncatalogued object's nightly position as the inverse-variance weighted mean of its observations."""
    weight = expr(
        f"pow(least(greatest(sigma_km, {_SIGMA_RANGE_KM[0]}), {_SIGMA_RANGE_KM[1]}), -2)"
    )
    by_object = classified.filter("status = 'uncatalogued'").groupBy(
        "run_date", "satellite_number"
    )
    weighted_means = (
        (F.sum(weight * col(axis)) / F.sum(weight)).alias(axis) for axis in XYZ
    )
    return by_object.agg(*weighted_means).withColumn(
        "satellite_name", lit(PROVISIONAL_NAME)
    )


def screen_uncatalogued_objects(
    objects: DataFrame, positions: DataFrame, radius_km: float = SCREENING_RADIUS_KM
) -> DataFrame:
    """Screen the output of ``estimate_uncatalogued_positions`` as targets against all objects, catalogued or not.

    If a satellite number has multiple rows on a night, the nearest is used. Only pairs involving those numbers are
    ranked, because a dense debris cloud has far more pairs than points.
    """
    object_key = ["run_date", "satellite_number"]
    all_objects = (
        positions.select(objects.columns).union(objects).filter(has_position())
    )
    all_objects = materialize(
        all_objects.withColumn(
            "is_single", count("*").over(Window.partitionBy(object_key)) == 1
        )
    )
    unique_pairs, duplicate_pairs = (
        to_fact_rows(
            find_pairs_between(
                objects, all_objects.filter(condition), radius_km, ["satellite_name"]
            )
        )
        for condition in ("is_single", "NOT is_single")
    )
    return unique_pairs.union(
        top_k_per_group(
            duplicate_pairs, PAIR_KEYS, ["distance_km", "threat_sat"], 1
        ).drop("rank")
    )


def _match_to_catalog(
    echoes: DataFrame, positions: DataFrame, gate_sigmas: float
) -> DataFrame:
    """Match each observation to the nearest catalogued object within its gate.

    ``is_taken`` flags the most likely observation for each night, object and station.
    """
    catalog = positions.filter(has_position()).select(
        "run_date", "satellite_number", *XYZ
    )
    candidates = join_within_radius(
        echoes.withColumn("reach_km", gate_sigmas * col("sigma_km")),
        catalog,
        _MIN_CELL_KM,
    )
    candidates = candidates.withColumn("nearest_number", col("found.satellite_number"))
    nearest = materialize(
        top_k_per_group(candidates, [_ECHO_KEY], ["distance_km", "nearest_number"], 1)
    )
    neg_log_likelihood = expr("1.5 * pow(distance_km / sigma_km, 2) + 3 * ln(sigma_km)")
    best_matches = top_k_per_group(
        nearest,
        ["run_date", "nearest_number", "station"],
        [neg_log_likelihood, _ECHO_KEY],
        1,
    )
    return nearest.select(_ECHO_KEY, "nearest_number", "distance_km").join(
        best_matches.selectExpr(_ECHO_KEY, "true AS is_taken"), _ECHO_KEY, "left"
    )


def _build_new_tracks(echoes: DataFrame, gate_sigmas: float) -> DataFrame:
    """Cluster observations of new objects, identifying each ``track`` by its lowest observation ID.

    Each observation links only to the nearest more precise observation within their combined gate. This prevents
    an imprecise observation from merging two precisely measured fragments.
    """
    points = echoes.select(_ECHO_KEY, "run_date", *XYZ, "sigma_km")
    queries = points.withColumn("reach_km", gate_sigmas * hypot("sigma_km", "sigma_km"))
    candidates = join_within_radius(queries, points, _MIN_CELL_KM).filter(
        f"""(found.sigma_km, found.{_ECHO_KEY}) < (sigma_km, {_ECHO_KEY})
        AND distance_km <= {gate_sigmas} * hypot(sigma_km, found.sigma_km)"""
    )
    links = top_k_per_group(
        candidates, [_ECHO_KEY], ["distance_km", f"found.{_ECHO_KEY}"], 1
    ).select(_ECHO_KEY, f"found.{_ECHO_KEY}")
    tracks = echoes.join(
        connected_components(links).toDF(_ECHO_KEY, "track"), _ECHO_KEY, "left"
    )
    tracks = materialize(tracks.withColumn("track", coalesce("track", _ECHO_KEY)))
    is_new = expr(
        "bool_or(nearest_number IS NULL) OR min(station) < max(station) AS is_new"
    )
    return tracks.join(
        tracks.groupBy("track").agg(is_new).filter("is_new"), "track", "left_semi"
    ).select(_ECHO_KEY, "track")
