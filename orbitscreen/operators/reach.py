"""Distance join in which each query point has its own search radius.

Each query uses the finest level of a multi-resolution grid whose cells are wide enough for its radius. Candidate
points are replicated to every level in use. Most levels have few queries, so those queries are broadcast to avoid
shuffling the replicated points.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from orbitscreen import runtime
from orbitscreen.functions.geometry import distance
from orbitscreen.operators import grid

GROWTH_PER_LEVEL = 4

# Cap the level so that the cell width stays finite.
_MAX_LEVEL = 500
_SCOPE_COLUMNS = ["run_date", "level"]


def join_within_radius(
    queries: DataFrame, points: DataFrame, min_cell_km: float, margin: str | None = None
) -> DataFrame:
    """Join each query to all points on the same night within its ``reach_km``, adding a ``found`` struct and ``distance_km``.

    Both sides must have finite coordinates, and ``points`` should be cheap to rescan. ``margin`` optionally names a column
    of ``points`` with a lower bound on the distance to any query, used to prune points from levels with smaller radii.
    """

    def level_sql(radius_sql: str) -> str:
        # Use 2.01 rather than 2 so that rounding cannot drop a point exactly on the search radius.
        required_level = (
            f"ceil(log({GROWTH_PER_LEVEL}, 2.01 * {radius_sql} / {min_cell_km}))"
        )
        return f"int(least(greatest({required_level}, 0), {_MAX_LEVEL}))"

    width_sql = f"{min_cell_km}D * pow({GROWTH_PER_LEVEL}, level) AS width"
    with_levels = queries.selectExpr("*", f"{level_sql('reach_km')} AS level")
    probes = grid.explode_to_probe_cells(
        with_levels.selectExpr("*", width_sql),
        "width",
        "least(1.001 * reach_km, 0.499 * width)",
    )
    probes = runtime.materialize(probes.drop("width", "at_home"))

    def assign_cells(df: DataFrame, levels: Iterable[int]) -> DataFrame:
        levels_sql = ", ".join(
            f"({level}, {float(min_cell_km * GROWTH_PER_LEVEL**level)}D)"
            for level in levels
        )
        replicated = df.selectExpr(
            "*",
            f"inline(CAST(array({levels_sql}) AS ARRAY<STRUCT<level: INT, width: DOUBLE>>))",
        )
        if margin is not None:
            replicated = replicated.filter(f"level >= {level_sql(margin)}")
        return grid.with_home_cell(replicated, "width").drop("width")

    def filter_within_radius(joined: DataFrame) -> DataFrame:
        point_struct = struct(*(f"b.{name}" for name in points.columns)).alias("found")
        distance_km = distance("a", "b").alias("distance_km")
        pairs = joined.select(
            *(f"a.{name}" for name in queries.columns), point_struct, distance_km
        )
        return pairs.filter("distance_km <= reach_km")

    broadcast_levels, shuffle_levels = _split_levels_by_load(probes)
    broadcast_probes = broadcast(
        probes.filter(col("level").isin(broadcast_levels))
    ).alias("a")
    pairs = filter_within_radius(
        broadcast_probes.join(
            assign_cells(points, broadcast_levels).alias("b"), [*_SCOPE_COLUMNS, "cell"]
        )
    )
    if not shuffle_levels:
        return pairs
    shuffle_probes = probes.filter(col("level").isin(shuffle_levels))
    skewed_cells = grid.find_skewed_cells(
        grid.sample_points(shuffle_probes),
        assign_cells(grid.sample_points(points), shuffle_levels),
        _SCOPE_COLUMNS,
    )
    return pairs.union(
        filter_within_radius(
            grid.join_cells(
                shuffle_probes,
                assign_cells(points, shuffle_levels),
                _SCOPE_COLUMNS,
                skewed_cells,
            )
        )
    )


def _split_levels_by_load(probes: DataFrame) -> tuple[list[int], list[int]]:
    """Return (broadcast levels, shuffle levels). Broadcast levels have no skewed cells and jointly fit the broadcast limit."""
    by_level = probes.groupBy(*_SCOPE_COLUMNS, "cell").count().groupBy("level")
    loads = by_level.agg(
        expr("sum(count) AS total"), expr("max(count) AS fullest")
    ).collect()
    loads.sort(key=lambda load: load.total)
    unskewed = [load for load in loads if load.fullest <= grid.BLOCK_POINTS]
    running_totals = accumulate(load.total for load in unskewed)
    broadcast_levels = [
        load.level
        for load, total in zip(unskewed, running_totals)
        if total <= runtime.MAX_BROADCAST_ROWS
    ]
    return broadcast_levels, [
        load.level for load in loads if load.level not in broadcast_levels
    ]
