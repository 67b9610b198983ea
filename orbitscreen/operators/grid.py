"""Spatial joins on a cubic grid, with salting for skewed cells.

Each point is a *resident* of the cell that contains it and a *probe* of every cell within its search radius,
so two points within that radius match in exactly one cell. The cell is part of the join key, so a run date with
far more rows than the others is partitioned just as evenly. Widths and radii are SQL expressions in km and
can vary per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from orbitscreen.functions.geometry import XYZ
from orbitscreen.runtime import materialize_lookup

# Target points per join key on each side, and the maximum salt buckets (blocks) per cell on each side.
BLOCK_POINTS = 1024
MAX_BLOCKS = 256

# Up to this mean number of other points in a point's cell, pairwise comparison is cheaper than a shuffle.
SPARSE_COMPANIONS = 32

# Sampling fraction for estimating cell sizes. The sample affects partitioning only, never the join result.
CENSUS_SHARE = 1 / 64

# A cell ID packs three 21-bit indices. Out-of-range points are clamped to the outermost cells.
_AXIS_SHIFTS = dict(zip(XYZ, (42, 21, 0)))
_MAX_INDEX = 2**20 - 1


class Occupancy(NamedTuple):
    """Estimated size of the largest group, and the mean number of other rows in a row's group."""

    fullest: float
    companions: float

    @property
    def is_crowded(self) -> bool:
        return self.fullest > BLOCK_POINTS


def with_home_cell(points: DataFrame, width: str) -> DataFrame:
    """Add the ID of the ``cell`` that contains each point."""
    cell_sql = " + ".join(
        f"shiftleft({_cell_index_sql(axis, width)}, {shift})"
        for axis, shift in _AXIS_SHIFTS.items()
    )
    return points.selectExpr("*", f"{cell_sql} AS cell")


def explode_to_probe_cells(
    points: DataFrame, width: str, radius: str, forward_only: bool = False
) -> DataFrame:
    """Explode each point into one row per ``cell`` it probes, flagging its own cell with ``at_home``.

    ``radius`` must be less than half of ``width``. ``forward_only`` skips cells with lower IDs, since a self-join
    finds those pairs from the other side.
    """
    axis_offsets = [
        f"shiftleft(nullif({_cell_index_sql(f'({axis} - {radius})', width)} + {_cell_index_sql(f'({axis} + {radius})', width)}"
        f" - 2 * {_cell_index_sql(axis, width)}, 0), {shift}) AS d{axis[0]}"
        for axis, shift in _AXIS_SHIFTS.items()
    ]
    # An axis offset is null when the radius stays inside the cell, and the null propagates to any sum that uses it.
    cell_offsets = "explode(array(0L, dx, dy, dz, dx + dy, dx + dz, dy + dz, dx + dy + dz)) AS move"
    probes = (
        with_home_cell(points, width)
        .selectExpr("*", *axis_offsets)
        .selectExpr("*", cell_offsets)
    )
    probes = probes.filter("move >= 0" if forward_only else "move IS NOT NULL")
    return probes.selectExpr(
        *points.columns, "cell + move AS cell", "move = 0 AS at_home"
    )


def sample_points(points: DataFrame) -> DataFrame:
    """Sample points for estimating cell sizes."""
    return points.sample(CENSUS_SHARE, seed=0)


def estimate_occupancy(sample: DataFrame, keys: Sequence[str]) -> Occupancy:
    """Estimate group size statistics for ``keys`` from a sample."""
    groups = sample.groupBy(xxhash64(*keys)).count()
    max_size, mean_others = groups.agg(
        F.max("count"), expr("sum(count * (count - 1D)) / sum(count)")
    ).first()
    return Occupancy((max_size or 0) / CENSUS_SHARE, (mean_others or 0) / CENSUS_SHARE)


def find_skewed_cells(
    probe_sample: DataFrame, resident_sample: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the cells estimated to be too large for one task, with the number of salt buckets for each side."""
    probes = probe_sample.selectExpr(*scope, "cell", "true AS probing")
    residents = resident_sample.selectExpr(*scope, "cell", "false AS probing")
    bucket_counts = [
        expr(
            f"int(least(greatest(ceil(count_if({side}) / {BLOCK_POINTS * CENSUS_SHARE}D), 1), {MAX_BLOCKS}))"
        )
        for side in ("probing", "NOT probing")
    ]
    cells = probes.union(residents).groupBy(*scope, "cell")
    cells = cells.agg(
        bucket_counts[0].alias("probe_blocks"),
        bucket_counts[1].alias("resident_blocks"),
    )
    return materialize_lookup(cells.filter("probe_blocks > 1 OR resident_blocks > 1"))


def join_cells(
    probes: DataFrame,
    residents: DataFrame,
    scope: Sequence[str],
    skewed_cells: DataFrame | None,
) -> DataFrame:
    """Join probes (alias ``a``) to residents (alias ``b``) on the cell and the ``scope`` columns.

    In skewed cells, each row is hashed to one salt bucket on its side and replicated to every bucket on the other.
    """
    if skewed_cells is not None:
        probes = _salt_skewed_cells(probes, skewed_cells, scope, "probe", "resident")
        residents = _salt_skewed_cells(
            residents, skewed_cells, scope, "resident", "probe"
        )
        scope = [*scope, "probe_block", "resident_block"]
    # Spark radix-sorts a single 64-bit key about twice as fast as it sorts a composite key. Hash the scope columns
    # into that key, then check them exactly with range predicates so they don't become additional join keys.
    join_key = f"cell ^ xxhash64({', '.join(scope)}) AS key"
    same_scope = " AND ".join(
        f"a.{name} >= b.{name} AND a.{name} <= b.{name}" for name in scope
    )
    # Size estimates ignore replicated rows, so force a sort-merge join to stop Spark from broadcasting either side.
    residents = residents.selectExpr("*", join_key).hint("merge").alias("b")
    return (
        probes.selectExpr("*", join_key)
        .alias("a")
        .join(residents, expr(f"a.key = b.key AND {same_scope}"))
    )


def _salt_skewed_cells(
    df: DataFrame, skewed_cells: DataFrame, scope: Sequence[str], own: str, other: str
) -> DataFrame:
    return df.join(skewed_cells, [*scope, "cell"], "left").selectExpr(
        *df.columns,
        f"int(pmod(xxhash64({', '.join(df.columns)}), coalesce({own}_blocks, 1))) AS {own}_block",
        f"explode(sequence(0, coalesce({other}_blocks, 1) - 1)) AS {other}_block",
    )


def _cell_index_sql(coordinate: str, width: str) -> str:
    return (
        f"greatest(least(floor({coordinate} / {width}), {_MAX_INDEX}L), -{_MAX_INDEX}L)"
    )
