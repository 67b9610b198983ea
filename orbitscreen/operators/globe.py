"""Earth-fixed geocentric coordinates of each object at a given timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    atan2,
    broadcast,
    col,
    degrees,
    hypot,
    inline,
    lit,
    pmod,
    unix_micros,
)

from orbitscreen.functions.geometry import altitude
from orbitscreen.functions.orbit import track
from orbitscreen.functions.utc import DAY_SECONDS, MICROS
from orbitscreen.operators.forecast import nightly_records

# The J2000 epoch (noon on 1 January 2000) in Unix time, and the IAU 1982 coefficients for Greenwich mean sidereal
# time. The polynomial takes Julian centuries since J2000 and gives seconds to add to the elapsed time.
_J2000_SECONDS = 946_728_000
_SIDEREAL_TERMS = (67310.54841, 8640184.812866, 0.093104, -6.2e-6)
_CENTURY_DAYS = 36_525


def build_geocentric_snapshot(
    bronze: DataFrame, snapshot_times: DataFrame
) -> DataFrame:
    """Return each object's latest record per run date with position, altitude, geocentric latitude and east longitude.

    ``snapshot_times`` holds the ``as_of`` timestamp of each run date. Computed values are NaN where propagation fails.
    """
    # Safe to broadcast: there is one row per run date.
    records = nightly_records(bronze).join(broadcast(snapshot_times), "run_date")
    positions = records.select("*", inline(track("elements", col("as_of"), [0]))).drop(
        "elements"
    )
    east_longitude = degrees(atan2("y_km", "x_km")) - sidereal_degrees("as_of")
    return positions.withColumns(
        {
            "altitude_km": altitude(),
            "latitude": degrees(atan2("z_km", hypot("x_km", "y_km"))),
            "longitude": pmod(east_longitude + 180, lit(360)) - 180,
        }
    )


def sidereal_degrees(timestamp: Column | str) -> Column:
    """Return Greenwich mean sidereal time (GMST) in degrees, approximating UT1 with UTC."""
    seconds = (unix_micros(timestamp) - _J2000_SECONDS * MICROS) / MICROS
    centuries = seconds / (_CENTURY_DAYS * DAY_SECONDS)
    gmst_seconds = seconds + sum(
        coeff * centuries**power for power, coeff in enumerate(_SIDEREAL_TERMS)
    )
    return pmod(gmst_seconds, lit(DAY_SECONDS)) * 360 / DAY_SECONDS
