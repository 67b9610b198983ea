"""Skew-tolerant top-k, running totals, lag/lead and sessionisation.

A standard window function processes each group in a single task. These operators first process slices of each
group in parallel and then combine one or two rows per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from orbitscreen.functions.utc import HOUR_SECONDS, elapsed, period_start
from orbitscreen.runtime import get_target_parallelism

# A group is skewed if it exceeds both this fraction of the average rows per task and this row count.
CROWDED_SHARE = 0.25
CROWDED_ROWS = 10_000

# Slices per unit of natural logarithm, so each slice spans about 0.4% of its value.
_SLICES_PER_E_FOLD = 256
_LEAST_LOGARITHM = -746


def copies(df: DataFrame) -> Column:
    """Return each row's multiplicity: the ``copies`` column if present, otherwise 1."""
    return col("copies") if "copies" in df.columns else expr("1L")


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Collect the skewed values of ``key``. There are at most a few per task, regardless of input size."""
    key_counts = df.groupBy(key).count()
    rows_per_task = key_counts.agg(F.sum("count")).scalar() / get_target_parallelism(
        df.sparkSession
    )
    skewed_keys = key_counts.filter(
        col("count") > greatest(CROWDED_SHARE * rows_per_task, lit(CROWDED_ROWS))
    )
    return [row[key] for row in skewed_keys.collect()]


def top_k_per_group(
    df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank``. Each of a row's ``copies`` is ranked separately.

    When ``k`` is at most ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the per-group
    limit before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = df.withColumn("rank", rank).filter(f"rank <= {k}")
    if "copies" not in df.columns:
        return top_rows
    exploded = top_rows.selectExpr(
        "*", f"explode(array_repeat(0, int(least(copies, {k})))) AS copy"
    )
    return top_k_per_group(exploded.drop("copies", "copy", "rank"), keys, order, k)


def magnitude_slice(name: str) -> Column:
    """Return a log-scale slice ID that is non-decreasing in the named column. Null and NaN sort last."""
    log_magnitude = f"coalesce(ln(abs({name})) - {_LEAST_LOGARITHM}, 0)"
    slice_id = (
        f"floor(signum({name}) * least({log_magnitude}, 2000) * {_SLICES_PER_E_FOLD})"
    )
    return expr(f"if({name} IS NULL OR isnan({name}), {2**62}, {slice_id})")


def with_total_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column,
    weight: Column,
) -> DataFrame:
    """Add ``total_before``, the running total of ``weight`` within each group, excluding the current row.

    ``slice_by`` must be non-null and non-decreasing along ``order``. ``df`` is scanned twice.
    """
    sliced = df.withColumn("_slice", slice_by)
    slice_totals = sliced.groupBy(*keys, "_slice").agg(F.sum(weight).alias("_size"))
    offsets = slice_totals.select(
        *keys, "_slice", _sum_before(col("_size"), keys, ["_slice"]).alias("_offset")
    )
    running_total = col("_offset") + _sum_before(weight, [*keys, "_slice"], order)
    return sliced.join(offsets, [*keys, "_slice"]).select(
        *df.columns, running_total.alias("total_before")
    )


def _sum_before(
    weight: Column, keys: Sequence[str], order: Sequence[Column | str]
) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(weight).over(cumulative_window) - weight


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    slice_by: Column | None,
    columns: Sequence[str],
) -> DataFrame:
    """Add a ``neighbour`` struct with ``columns`` from the previous row in the group, or null for the first row.

    Each slice must be contiguous along ``order``. The lag is computed within slices first, so only each slice's
    first and last rows enter the group-wide window. ``slice_by`` can be None if the groups are not skewed.
    """
    previous_row = lag(struct(*columns))
    if slice_by is None:
        return df.withColumn(
            "neighbour", previous_row.over(Window.partitionBy(*keys).orderBy(*order))
        )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    lagged = df.withColumn("_slice", slice_by).withColumns(
        {
            "neighbour": previous_row.over(slice_window),
            "_has_next": lead(lit(True)).over(slice_window),
        }
    )
    interior_slice = expr("if(neighbour IS NOT NULL AND _has_next, _slice, NULL)")
    boundary_window = Window.partitionBy(*keys, interior_slice).orderBy(*order)
    return lagged.select(
        *df.columns,
        coalesce("neighbour", previous_row.over(boundary_window)).alias("neighbour"),
    )


def with_adjacent_epoch(
    element_sets: DataFrame,
    columns: Sequence[str],
    later: bool = False,
    sliced: bool = True,
) -> DataFrame:
    """Add each object's previous element set, or its next if ``later`` is set, using ``with_previous_row``.

    With ``sliced``, rows are sliced by hour and must be unique per object and epoch. Otherwise duplicate epochs
    are allowed, and all but one of the duplicates get a ``neighbour`` from that same epoch.
    """
    order = desc("epoch") if later else asc("epoch")
    slice_by = period_start("epoch", HOUR_SECONDS) if sliced else None
    return with_previous_row(
        element_sets, ["satellite_number"], [order], slice_by, columns
    )


def with_session(
    time_buckets: DataFrame, key: str, first: str, last: str, gap_seconds: int
) -> DataFrame:
    """Add a ``session`` number per key, starting a new session after any gap longer than ``gap_seconds``.

    ``time_buckets`` holds events pre-aggregated into fixed periods no longer than the gap, with each period's ``first``
    and ``last`` timestamp. This limits each key to one row per period, regardless of its event count.
    """
    window = Window.partitionBy(key).orderBy(first)
    is_session_start = coalesce(
        elapsed(lag(last).over(window), first, 1) > gap_seconds, lit(True)
    )
    return time_buckets.withColumn("session", is_session_start).withColumn(
        "session", count_if("session").over(window)
    )
