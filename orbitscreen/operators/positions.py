"""Build the nightly position snapshot from element sets and split it into clean and quarantined rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, inline, lit

from orbitscreen.functions.geometry import has_position, lacks_position
from orbitscreen.functions.orbit import track
from orbitscreen.functions.utc import midnight
from orbitscreen.operators.elements import RAW_LINE_COLUMNS, with_elements

QUARANTINE_REASON = "SGP4_error"


def build_position_snapshot(
    bronze: DataFrame, snapshot_time: Column | None = None
) -> DataFrame:
    """Compute a position for every bronze row. Coordinates are NaN if the row cannot be propagated.

    All rows for a night are propagated to the same ``snapshot_time``, which defaults to 00:00 UTC on the run date.
    Objects move at about 7 km/s, so positions at different times are not comparable.
    """
    start_time = midnight("run_date") if snapshot_time is None else snapshot_time
    return with_elements(bronze).select(
        "run_date",
        "satellite_name",
        "satellite_number",
        "classification",
        *RAW_LINE_COLUMNS,
        "elements.inclination",
        "elements.eccentricity",
        "elements.mean_motion",
        inline(track("elements", start_time, [0])),
    )


def clean(positions: DataFrame) -> DataFrame:
    """Return the rows with a valid position."""
    return positions.filter(has_position())


def quarantined(positions: DataFrame) -> DataFrame:
    """Return the rows without a valid position, with a quarantine reason and the raw lines (null if unavailable)."""
    missing_columns = {
        name: lit(None).cast("string")
        for name in RAW_LINE_COLUMNS
        if name not in positions.columns
    }
    return positions.filter(lacks_position()).withColumns(
        {**missing_columns, "quarantine_reason": lit(QUARANTINE_REASON)}
    )


def quarantine_rate(positions: DataFrame) -> DataFrame:
    """Compute the total, clean and quarantined row counts and the quarantine rate for each night."""
    by_night = positions.groupBy("run_date")
    counts = by_night.agg(
        expr("count(*) AS total_rows"), count_if(has_position()).alias("clean_rows")
    )
    return counts.selectExpr(
        "*",
        "total_rows - clean_rows AS quarantined_rows",
        "(total_rows - clean_rows) / total_rows AS quarantine_rate",
    )
