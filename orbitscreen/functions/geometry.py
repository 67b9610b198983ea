"""Distance and circular-orbit formulas. A point is three columns or struct fields, in km from the Earth's centre."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, expr, lit, try_divide

from orbitscreen.functions.numeric import is_finite
from orbitscreen.functions.utc import DAY_SECONDS

XYZ = ("x_km", "y_km", "z_km")

# Mean Earth radius (km), the Earth's gravitational parameter (km^3/s^2) and the Earth-Moon distance (km).
EARTH_RADIUS_KM = 6371
EARTH_GM = 398600
LUNAR_DISTANCE_KM = 384400


def has_position() -> Column:
    """Return true if all three coordinates are finite."""
    return is_finite(*XYZ)


def lacks_position() -> Column:
    """Negate ``has_position`` in a form that prevents predicate pushdown.

    Min/max statistics for Parquet files and cached batches exclude NaN, so filtering on the plain
    negation would skip batches whose only invalid values are NaN.
    """
    return ~expr(
        " AND ".join(f"coalesce(abs({axis}) < double('inf'), false)" for axis in XYZ)
    )


def norm(point: str | None = None) -> Column:
    """Return the Euclidean norm of the struct column ``point``, or of the top-level coordinates if omitted."""
    axes = [f"{point}.{axis}" if point else axis for axis in XYZ]
    return expr(f"sqrt({' + '.join(f'{axis} * {axis}' for axis in axes)})")


def altitude(point: str | None = None) -> Column:
    """Return the altitude in km above a spherical Earth. See ``norm`` for ``point``."""
    return norm(point) - EARTH_RADIUS_KM


def distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two points, each a struct column or a table alias."""
    deltas = [f"({left}.{axis} - {right}.{axis})" for axis in XYZ]
    return expr(f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})")


def angular_rate(mean_motion: Column) -> Column:
    """Convert revolutions per day to radians per second."""
    return mean_motion * math.tau / DAY_SECONDS


def orbital_speed(mean_motion: Column) -> Column:
    """Return the speed in km/s of a circular orbit with the given mean motion."""
    return cbrt(angular_rate(mean_motion * EARTH_GM))


def orbital_altitude(mean_motion: Column) -> Column:
    """Return the altitude in km of a circular orbit with the given mean motion, or null for zero mean motion."""
    return (
        cbrt(try_divide(lit(EARTH_GM), F.pow(angular_rate(mean_motion), 2)))
        - EARTH_RADIUS_KM
    )
