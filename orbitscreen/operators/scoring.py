"""Closed-form collision risk metrics and feature engineering for the collision model."""

from __future__ import annotations

import math

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, shiftright, when

from orbitscreen.functions.geometry import altitude, orbital_speed
from orbitscreen.functions.numeric import finite_or_null, is_finite, is_positive
from orbitscreen.functions.scales import ALTITUDE_BANDS, SCREENING_RADIUS_KM
from orbitscreen.operators.ordering import magnitude_slice, with_total_before
from orbitscreen.operators.proximity import symmetrize_pairs, find_close_pairs
from orbitscreen.operators.screening import PAIR_KEYS, with_pair_numbers

FEATURES = (
    "distance_km",
    "relative_speed_kms",
    "inclination_delta",
    "altitude_band",
    "eccentricity",
)
ELEMENT_COLUMNS = ("mean_motion", "inclination", "eccentricity")
GAUSSIAN_SIGMA_KM = 10

# Number of Gauss-Legendre nodes across the collision disc, and the tail cutoff in standard deviations.
QUADRATURE_NODES = 48
TAIL_SIGMAS = 9

# The rational approximation of erf in Abramowitz and Stegun, formula 7.1.26.
_ERF_P = 0.3275911
_ERF_TERMS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def with_features(pairs: DataFrame) -> DataFrame:
    """Add features to pairs with the element columns of ``past_encounters``. Missing or invalid inputs yield null."""
    motion_cols = ("target_mean_motion", "threat_mean_motion")
    inclination_cols = ("target_inclination", "threat_inclination")
    speed_delta = orbital_speed(col(motion_cols[0])) - orbital_speed(
        col(motion_cols[1])
    )
    return pairs.withColumns(
        {
            "relative_speed_kms": when(is_positive(*motion_cols), F.abs(speed_delta)),
            "inclination_delta": when(
                is_finite(*inclination_cols),
                expr(f"abs({' - '.join(inclination_cols)})"),
            ),
            "altitude_band": when(
                is_finite("target_altitude_km"),
                ALTITUDE_BANDS.label("target_altitude_km"),
            ),
            "eccentricity": finite_or_null(col("target_eccentricity")),
        }
    )


def build_pair_features(
    positions: DataFrame, radius_km: float = SCREENING_RADIUS_KM
) -> DataFrame:
    """Build features for every conjunction. Element columns pass through the distance join to avoid two lookups."""
    return extract_features(
        symmetrize_pairs(
            find_close_pairs(positions, radius_km, ELEMENT_COLUMNS, itemize=True)
        )
    )


def extract_features(pairs: DataFrame) -> DataFrame:
    """Extract features from ordered pairs whose ``target`` and ``threat`` structs contain ``ELEMENT_COLUMNS``."""
    element_exprs = (
        f"{side}.{name} AS {side}_{name}"
        for side in ("target", "threat")
        for name in ELEMENT_COLUMNS
    )
    flattened = (
        with_pair_numbers(pairs)
        .selectExpr("*", *element_exprs)
        .withColumn("target_altitude_km", altitude("target"))
    )
    return with_features(flattened).select(*PAIR_KEYS, *FEATURES)


def gaussian_pc(distance_km: Column, sigma_km: float = GAUSSIAN_SIGMA_KM) -> Column:
    """Return a score that decays from 1 with miss distance. It ranks threats but is not a calibrated probability."""
    return exp(distance_km * distance_km / (-2 * sigma_km**2))


def rank_threats(
    unique_pairs: DataFrame, sigma_km: float = GAUSSIAN_SIGMA_KM
) -> DataFrame:
    """Score both directions of each pair and rank the threats by distance per target and night.

    ``unique_pairs`` is read twice.
    """
    threats = symmetrize_pairs(
        unique_pairs.select(*PAIR_KEYS, "distance_km"), "target_number", "threat_number"
    )
    order_cols = ["distance_km", "threat_number"]
    distance_bucket = shiftright(magnitude_slice("distance_km"), 4)
    ranked = with_total_before(
        threats, ["run_date", "target_number"], order_cols, distance_bucket, lit(1)
    )
    score = gaussian_pc(col("distance_km"), sigma_km).alias("pc")
    return ranked.select(
        *PAIR_KEYS, "distance_km", score, expr("int(total_before + 1) AS threat_rank")
    )


def compute_covariance_pc(encounters: DataFrame) -> DataFrame:
    """Compute the probability that each encounter's normally distributed miss falls inside the combined hard body.

    The integral perpendicular to the miss vector reduces to an error function. Along the miss vector,
    quadrature runs over the angle around the disc, which keeps the integrand smooth at the boundary. It covers
    only the range with non-negligible density, so it stays accurate when sigma is much smaller than the disc.
    """
    key_cols = ["encounter_id", "run_date"]
    measure_cols = ["miss_km", "sigma_x_km", "sigma_y_km", "hard_body_m"]
    is_valid = is_finite("miss_km") & is_positive(*measure_cols[1:])
    discs = encounters.select(*key_cols, *measure_cols).dropDuplicates(["encounter_id"])
    discs = discs.withColumn("radius", when(is_valid, expr("hard_body_m / 1000")))

    def angle_bound_sql(sign: str) -> str:
        return f"acos(greatest(least(try_divide(abs(miss_km) {sign} {TAIL_SIGMAS} * sigma_x_km, radius), 1), -1))"

    arcs = discs.selectExpr(
        "*",
        f"{angle_bound_sql('+')} AS start",
        f"{angle_bound_sql('-')} - {angle_bound_sql('+')} AS arc",
    )
    nodes = zip(*leggauss(QUADRATURE_NODES))
    nodes_sql = ", ".join(
        f"struct({(x + 1) / 2}D AS node, {weight / 2}D AS weight)"
        for x, weight in nodes
    )
    quadrature_points = (
        arcs.selectExpr("*", f"inline_outer(if(arc > 0, array({nodes_sql}), NULL))")
        .selectExpr(
            "*",
            "radius * cos(start + arc * node) AS along",
            "radius * sin(start + arc * node) AS half_chord",
        )
        .selectExpr(
            "*",
            "(along - abs(miss_km)) / sigma_x_km AS z",
            "half_chord / sigma_y_km / sqrt(2) AS across",
        )
    )
    density = f"exp(-z * z / 2) / sigma_x_km / {math.sqrt(math.tau)}D"
    integral = f"coalesce(sum(if(arc > 0, weight * arc * half_chord * {density} * {_erf_sql('across')}, NULL)), 0)"
    return quadrature_points.groupBy(key_cols).agg(
        expr(f"if(max(radius) IS NULL, NULL, least({integral}, 1)) AS pc")
    )


def _erf_sql(x: str) -> str:
    """Build SQL approximating erf(x) for x >= 0 to a relative error of 2e-6, using a Taylor series near zero."""
    series = f"{2 / math.sqrt(math.pi)}D * {x} * (1 - {x} * {x} / 3 + pow({x}, 4) / 10)"
    polynomial = "0"
    for coefficient in reversed(_ERF_TERMS):
        polynomial = f"({coefficient}D + {polynomial}) / (1 + {_ERF_P}D * {x})"
    return f"if({x} < 0.1, {series}, 1 - {polynomial} * exp(-{x} * {x}))"
