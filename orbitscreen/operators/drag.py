"""Orbital decay and its relationship to solar flux.

Altitudes are derived from an element set's mean motion assuming a circular orbit, so they reflect the size of
the orbit rather than the object's instantaneous position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lead, struct

from orbitscreen.functions.geometry import orbital_altitude
from orbitscreen.functions.numeric import bounded_mean, floor_to
from orbitscreen.functions.scales import LOW_ORBIT_KM, SHELL_KM
from orbitscreen.functions.tle import plain_decimal
from orbitscreen.operators.elements import filter_identified_rows, with_epoch
from orbitscreen.operators.ordering import with_adjacent_epoch

MAX_LAG_DAYS = 7
ALTITUDE_CHANGE_THRESHOLD_KM = 1


def compute_nightly_altitudes(bronze: DataFrame) -> DataFrame:
    """Return each object's minimum altitude per run date, limiting it to one row per calendar day."""
    return _aggregate_min_altitude(filter_identified_rows(bronze), "run_date")


def epoch_altitudes(bronze: DataFrame) -> DataFrame:
    """Return each object's minimum altitude per epoch."""
    return _aggregate_min_altitude(with_epoch(bronze), "epoch")


def newest_altitudes(altitudes: DataFrame) -> DataFrame:
    """Return each object's earliest ``first_epoch``, its latest epoch and its minimum altitude at that epoch."""
    per_object = altitudes.groupBy("satellite_number").agg(
        expr("min(first_epoch) AS first_epoch"),
        expr("max(struct(epoch, -altitude_km AS depth)) AS newest"),
    )
    return per_object.selectExpr(
        "satellite_number",
        "first_epoch",
        "newest.epoch",
        "-newest.depth AS altitude_km",
    )


def compute_decay_rates(altitudes: DataFrame) -> DataFrame:
    """Fit a least-squares decay rate in km/day to the nightly altitudes of each object currently in low orbit."""
    decay_rates = altitudes.groupBy("satellite_number").agg(
        expr("count(*) AS nights"),
        expr("max_by(altitude_km, run_date) AS latest_altitude_km"),
        expr(
            "round(-regr_slope(altitude_km, unix_date(run_date)), 6) AS decay_km_per_day"
        ),
    )
    return decay_rates.filter(f"nights >= 2 AND latest_altitude_km < {LOW_ORBIT_KM}")


def compute_daily_altitude_losses(altitudes: DataFrame) -> DataFrame:
    """Compute each low-orbit object's altitude loss in km between consecutive calendar days that both have data."""
    window = Window.partitionBy("satellite_number").orderBy("run_date")
    paired = altitudes.withColumn(
        "next", lead(struct("run_date", "altitude_km")).over(window)
    )
    paired = paired.filter(
        f"next.run_date = date_add(run_date, 1) AND altitude_km < {LOW_ORBIT_KM}"
    )
    return paired.selectExpr(
        "run_date", "altitude_km", "altitude_km - next.altitude_km AS loss_km"
    )


def compute_flux_correlation(
    losses: DataFrame, daily_flux: DataFrame, max_lag_days: int = MAX_LAG_DAYS
) -> DataFrame:
    """Compute the Pearson correlation between mean daily altitude loss and lagged solar flux, for each lag."""
    daily_decay = losses.groupBy("run_date").agg(bounded_mean("loss_km").alias("decay"))
    lagged = daily_decay.selectExpr(
        "*", f"explode(sequence(0, {max_lag_days})) AS lag_days"
    )
    samples = lagged.join(
        broadcast(daily_flux), expr("day = date_sub(run_date, lag_days)")
    )
    # Add a null-padded row per lag so that lags without samples still appear in the output.
    lags = losses.sparkSession.range(0, max_lag_days + 1, 1, 1).selectExpr(
        "int(id) AS lag_days"
    )
    is_defined = (
        "count(flux) >= 3 AND min(flux) < max(flux) AND min(decay) < max(decay)"
    )
    pearson = "try_divide(covar_pop(decay, flux), stddev_pop(decay) * stddev_pop(flux))"
    per_lag = samples.unionByName(lags, allowMissingColumns=True).groupBy("lag_days")
    return per_lag.agg(
        expr("count(flux) AS days"),
        expr(f"if({is_defined}, {pearson}, NULL) AS correlation"),
    )


def fit_flux_response(losses: DataFrame, daily_flux: DataFrame) -> DataFrame:
    """Fit a linear regression of daily altitude loss on log10 of the previous day's flux, per altitude shell."""
    samples = losses.join(broadcast(daily_flux), expr("day = date_sub(run_date, 1)"))
    coefficients = (
        expr(
            f"if(min(flux) < max(flux), round(regr_{name}(loss_km, log10(flux)), 8), NULL) AS {name}"
        )
        for name in ("intercept", "slope")
    )
    per_shell = samples.groupBy(
        floor_to(col("altitude_km"), SHELL_KM).alias("shell_km")
    )
    return per_shell.agg(expr("count(*) AS samples"), *coefficients)


def compute_altitude_changes(altitudes: DataFrame) -> DataFrame:
    """Compute ``change_km`` since each object's previous epoch, omitting its first epoch."""
    paired = with_adjacent_epoch(altitudes, ["epoch", "altitude_km"]).filter(
        "neighbour IS NOT NULL"
    )
    return paired.selectExpr(
        "satellite_number",
        "epoch",
        "neighbour.epoch AS previous_epoch",
        "altitude_km - neighbour.altitude_km AS change_km",
        "if(altitude_km > neighbour.altitude_km, 'raise', 'drop') AS direction",
    )


def orbit_changes(
    altitude_changes: DataFrame, threshold_km: float = ALTITUDE_CHANGE_THRESHOLD_KM
) -> DataFrame:
    """Return the altitude changes too large to be explained by normal drag: burns and sudden drops."""
    return altitude_changes.filter(f"abs(change_km) >= {threshold_km}")


def _aggregate_min_altitude(df: DataFrame, time_col: str) -> DataFrame:
    # The maximum mean motion gives the minimum altitude, so the cube root is computed only once per group.
    aggregated = df.groupBy("satellite_number", time_col).agg(
        F.max(plain_decimal("mean_motion")).alias("fastest")
    )
    altitude = orbital_altitude(col("fastest")).alias("altitude_km")
    return aggregated.filter("fastest > 0").select(
        "satellite_number", time_col, altitude
    )
