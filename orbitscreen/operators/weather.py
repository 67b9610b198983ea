"""Parse the two solar X-ray flux feeds and aggregate their time series of readings.

``band`` identifies the feed, not a wavelength: ``short`` is the primary feed and ``long`` the secondary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, transform, when, window

from orbitscreen.functions.numeric import (
    bounded_mean,
    finite_or_null,
    is_finite,
    is_positive,
)
from orbitscreen.functions.scales import FLARE_CLASSES
from orbitscreen.functions.utc import HOUR_SECONDS, period_start, utc_day
from orbitscreen.operators.documents import build_audit_rows, status, with_document
from orbitscreen.operators.ordering import with_session

PRIMARY, SECONDARY = "short", "long"
FEED_SCHEMA = (
    "ARRAY<STRUCT<time_tag: STRING, satellite: BIGINT, flux: DOUBLE, energy: STRING>>"
)

# A flare is a session of readings in this channel at class C or above, with gaps of up to five minutes.
FLARE_CHANNEL = "0.1-0.8nm"
FLARE_FLUX_THRESHOLD = 1e-6
FLARE_GAP_SECONDS = 300


def parse(files: DataFrame) -> DataFrame:
    """Parse each file into one row with its ``readings``, reading count (``entries``) and ``status``."""
    return with_document(files, FEED_SCHEMA).select(
        "file_id",
        "fetched_date",
        "band",
        expr("document AS readings"),
        status(expr("document IS NOT NULL")).alias("status"),
        expr("if(document IS NULL, body, NULL) AS bad_body"),
        expr("coalesce(array_size(document), 0L) AS entries"),
    )


def readings(documents: DataFrame) -> DataFrame:
    """Explode both feeds into one row per reading, keeping duplicates and replacing non-finite flux with null."""
    entries = documents.selectExpr(
        "file_id", "band", "fetched_date", "posexplode(readings) AS (reading_no, entry)"
    )
    flux = finite_or_null(col("entry.flux")).alias("flux")
    return entries.select(
        "file_id",
        "reading_no",
        "entry.time_tag",
        "entry.satellite",
        flux,
        "entry.energy",
        "band",
        "fetched_date",
    )


def build_daily_summary(documents: DataFrame, fetch_dates: DataFrame) -> DataFrame:
    """Summarize reading count, peak flux, flare class, failed files and feeds with no valid file per fetch date.

    Dates without any files are included.
    """
    file_peak_flux = array_max(
        transform("readings.flux", lambda flux: _valid_flux_or_null(flux))
    )
    per_day = documents.unionByName(fetch_dates, allowMissingColumns=True).groupBy(
        "fetched_date"
    )
    per_day = per_day.agg(
        expr("coalesce(sum(entries), 0) AS record_count"),
        F.max(file_peak_flux).alias("peak_flux"),
        expr("count_if(status != 'ok') AS failed_files"),
        *(
            expr(f"bool_or(band = '{feed}' AND status = 'ok') AS has_{feed}")
            for feed in (PRIMARY, SECONDARY)
        ),
    )
    missing_feeds_sql = ", ".join(
        f"if(has_{feed}, NULL, '{feed}')" for feed in (PRIMARY, SECONDARY)
    )
    return with_flare_class(per_day).selectExpr(
        "fetched_date",
        "record_count",
        "peak_flux",
        "flare_class",
        "failed_files",
        f"array_compact(array({missing_feeds_sql})) AS missing_feeds",
    )


def audit(documents: DataFrame) -> DataFrame:
    """Return each file's status, reading count and number of readings with any null field."""
    has_null_field = " OR ".join(
        f"entry.{name} IS NULL" for name in ("time_tag", "satellite", "flux", "energy")
    )
    return build_audit_rows(
        documents, "weather", f"array_size(filter(readings, entry -> {has_null_field}))"
    )


def aggregate_peak_flux(series: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the reading count and ``peak_flux`` per group. The peak is null if the group has no valid flux."""
    peak_flux = F.max(_valid_flux_or_null(col("flux"))).alias("peak_flux")
    return series.groupBy(*keys).agg(expr("count(*) AS record_count"), peak_flux)


def with_flare_class(df: DataFrame) -> DataFrame:
    """Fill missing ``peak_flux`` values with 0 and add the corresponding ``flare_class``."""
    return df.fillna(0.0, ["peak_flux"]).withColumn(
        "flare_class", FLARE_CLASSES.label("peak_flux")
    )


def aggregate_hourly_peak_flux(series: DataFrame) -> DataFrame:
    """Apply ``aggregate_peak_flux`` per UTC hour. Supports both batch and streaming DataFrames."""
    return aggregate_peak_flux(
        series.filter("time_tag IS NOT NULL"),
        period_start("time_tag", HOUR_SECONDS).alias("hour_start"),
    )


def compute_rolling_flare_class(hourly_peaks: DataFrame) -> DataFrame:
    """Compute peak flux and flare class over a 24-hour window that slides hourly.

    Windowing the hourly aggregates avoids processing the individual readings again.
    """
    windows = hourly_peaks.groupBy(window("hour_start", "24 hours", "1 hour"))
    windows = windows.agg(
        expr("sum(record_count) AS record_count"), expr("max(peak_flux) AS peak_flux")
    )
    return with_flare_class(
        windows.selectExpr("window.end AS window_end", "record_count", "peak_flux")
    )


def detect_flare_events(series: DataFrame) -> DataFrame:
    """Sessionize each satellite's readings into flare events with start, end, peak and class.

    Intervening readings below the threshold do not end an event.
    """
    flare_readings = series.filter(
        is_finite("flux")
        & (col("flux") >= FLARE_FLUX_THRESHOLD)
        & (col("energy") == FLARE_CHANNEL)
    )
    flare_readings = flare_readings.dropna(subset=["satellite", "time_tag"])
    time_buckets = flare_readings.groupBy(
        "satellite", period_start("time_tag", FLARE_GAP_SECONDS)
    ).agg(
        expr("min(time_tag) AS start_time"),
        expr("max(time_tag) AS end_time"),
        expr("count(DISTINCT time_tag) AS readings"),
        expr("min(struct(-flux AS negated_flux, time_tag)) AS peak"),
    )
    events = with_session(
        time_buckets, "satellite", "start_time", "end_time", FLARE_GAP_SECONDS
    )
    events = events.groupBy("satellite", "session").agg(
        expr("min(start_time) AS start_time"),
        expr("max(end_time) AS end_time"),
        expr("sum(readings) AS readings"),
        expr("min(peak).time_tag AS peak_time"),
        expr("-min(peak).negated_flux AS peak_flux"),
    )
    return with_flare_class(events.drop("session"))


def apply_feed_failover(series: DataFrame) -> DataFrame:
    """Average the primary feed's latest flux values per timestamp and channel, falling back to the secondary feed."""
    valid_readings = series.dropna(subset=["time_tag", "satellite", "energy"])
    valid_readings = valid_readings.filter(
        is_positive("flux") & col("band").isin(PRIMARY, SECONDARY)
    )
    latest_readings = valid_readings.groupBy("time_tag", "energy", "band", "satellite")
    latest_readings = latest_readings.agg(
        expr("max(struct(fetched_date, flux)).flux AS flux")
    )
    feed_averages = latest_readings.groupBy("time_tag", "energy").agg(
        expr(f"avg(flux) FILTER (WHERE band = '{PRIMARY}') AS primary_flux"),
        expr(f"avg(flux) FILTER (WHERE band = '{SECONDARY}') AS secondary_flux"),
    )
    return feed_averages.selectExpr(
        "time_tag",
        "energy",
        "coalesce(primary_flux, secondary_flux) AS flux",
        f"if(primary_flux IS NULL, '{SECONDARY}', '{PRIMARY}') AS band",
        "primary_flux",
        "secondary_flux",
    )


def daily_flux(series: DataFrame) -> DataFrame:
    """Return the mean flux in the flare channel, with one row per UTC calendar ``day``."""
    valid_readings = series.filter(
        is_positive("flux")
        & expr(f"time_tag IS NOT NULL AND energy = '{FLARE_CHANNEL}'")
    )
    return valid_readings.groupBy(utc_day("time_tag").alias("day")).agg(
        bounded_mean("flux").alias("flux")
    )


def _valid_flux_or_null(flux: Column) -> Column:
    """Return the flux if it is finite and non-zero, otherwise null. The feeds report an outage as zero."""
    return when(flux != 0, finite_or_null(flux))
