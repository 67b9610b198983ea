"""Grid-based distance join that finds all pairs of points within a radius without a cross join.

The input is sampled first to decide the cell width, whether to deduplicate rows, and which skewed cells to split
into blocks. These choices do not affect the result. Sampling runs eagerly when the join is built, so the input
should be a stored table or otherwise cheap to rescan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orbitscreen.functions.geometry import XYZ, distance, has_position
from orbitscreen.operators import grid
from orbitscreen.runtime import materialize, get_target_parallelism

# Cell widths as multiples of the radius. In a self-join, a point probes two wide cells or four narrow ones.
# Narrow cells need a sixth as many comparisons, which pays off above DENSE_COMPANIONS points per wide cell.
WIDE_CELL_RADII = 5
NARROW_CELL_RADII = 2.1
DENSE_COMPANIONS = 128

# Maximum number of copies of a pair to explode from a single row.
COPIES_PER_ROW = 65_536


def find_close_pairs(
    points: DataFrame,
    radius_km: float,
    extra_columns: Sequence[str] = (),
    scope: Sequence[str] = ("run_date",),
    itemize: bool = False,
) -> DataFrame:
    """Find all unordered pairs of rows with the same ``scope`` and different satellite numbers, closer than ``radius_km``.

    Returns the ``scope`` columns, ``distance_km``, and ``target`` and ``threat`` structs containing each
    row's satellite number, coordinates and ``extra_columns``. The target has the lower number.
    Each output row represents ``copies`` identical pairs. With ``itemize``, each pair gets its own row and
    ``copies`` is omitted. Rows without finite coordinates are ignored.
    """
    fields = ["satellite_number", *XYZ, *extra_columns]
    points = points.filter(has_position()).select(*scope, *fields)
    layout = _choose_layout([points], scope, radius_km)
    if layout.folds_repeats:
        points = points.groupBy(*scope, *fields).agg(expr("count(*) AS copies"))
    else:
        points = points.selectExpr("*", "1L AS copies")

    # Emit each pair once: same-cell pairs match in both directions, but adjacent-cell pairs match in only one.
    is_ordered = "a.satellite_number < b.satellite_number"
    dedup_condition = (
        f"{is_ordered} OR (NOT at_home AND a.satellite_number > b.satellite_number)"
    )
    left_struct, right_struct = (_struct_sql(alias, fields) for alias in "ab")
    pairs = layout.join(points, points, dedup_condition).select(
        *(f"a.{name}" for name in scope),
        expr(f"if({is_ordered}, {left_struct}, {right_struct}) AS target"),
        expr(f"if({is_ordered}, {right_struct}, {left_struct}) AS threat"),
        distance("a", "b").alias("distance_km"),
        expr("a.copies * b.copies AS copies"),
    )
    if not itemize:
        return pairs
    return _explode_copies(pairs) if layout.folds_repeats else pairs.drop("copies")


def find_pairs_between(
    targets: DataFrame,
    threats: DataFrame,
    radius_km: float,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Find all target-threat pairs with the same run date and different satellite numbers, closer than ``radius_km``.

    The schema matches ``find_close_pairs``, without ``copies``. Duplicate rows emit their pair at least once, so only
    distinct counts are reliable. ``targets`` is replicated to adjacent cells and should be the smaller side.
    """
    fields = ["satellite_number", *XYZ, *extra_columns]
    targets, threats = (
        side.filter(has_position()).select("run_date", *fields)
        for side in (targets, threats)
    )
    layout = _choose_layout([targets, threats], ["run_date"], radius_km)
    if layout.folds_repeats:
        targets, threats = targets.distinct(), threats.distinct()
    return layout.join(
        targets, threats, "a.satellite_number != b.satellite_number"
    ).select(
        "a.run_date",
        expr(f"{_struct_sql('a', fields)} AS target"),
        expr(f"{_struct_sql('b', fields)} AS threat"),
        distance("a", "b").alias("distance_km"),
    )


def symmetrize_pairs(
    pairs: DataFrame, first: str = "target", second: str = "threat"
) -> DataFrame:
    """Emit each row twice: once unchanged and once with the ``first`` and ``second`` columns swapped."""
    other_columns = [name for name in pairs.columns if name not in (first, second)]
    return pairs.selectExpr("*", "explode(array(false, true)) AS mirrored").selectExpr(
        *other_columns,
        f"if(mirrored, {second}, {first}) AS {first}",
        f"if(mirrored, {first}, {second}) AS {second}",
    )


@dataclass
class _JoinLayout:
    """Grid, deduplication and skew settings for a distance join."""

    scope: Sequence[str]
    radius_km: float
    is_self_join: bool
    cell_radii: float = WIDE_CELL_RADII
    folds_repeats: bool = False
    crowded: DataFrame | None = None

    @property
    def width(self) -> str:
        return f"{self.radius_km * self.cell_radii}D"

    def residents(self, points: DataFrame) -> DataFrame:
        return grid.with_home_cell(points, self.width)

    def probes(self, points: DataFrame) -> DataFrame:
        return grid.explode_to_probe_cells(
            points, self.width, f"{self.radius_km}D", forward_only=self.is_self_join
        )

    def join(
        self, probe_side: DataFrame, build_side: DataFrame, condition: str
    ) -> DataFrame:
        joined = grid.join_cells(
            self.probes(probe_side),
            self.residents(build_side),
            self.scope,
            self.crowded,
        )
        return joined.filter((distance("a", "b") < self.radius_km) & expr(condition))


def _choose_layout(
    sides: list[DataFrame], scope: Sequence[str], radius_km: float
) -> _JoinLayout:
    if not radius_km > 0:
        raise ValueError(f"The radius must be positive, not {radius_km}")
    layout = _JoinLayout(scope, radius_km, is_self_join=len(sides) == 1)
    samples = [grid.sample_points(side) for side in sides]
    cell_stats = grid.estimate_occupancy(
        layout.residents(reduce(DataFrame.union, samples)), [*scope, "cell"]
    )
    if not cell_stats.is_crowded and cell_stats.companions <= grid.SPARSE_COMPANIONS:
        return layout

    # Deduplication costs a shuffle, so enable it only when duplicates would multiply the comparisons.
    samples = [materialize(sample) for sample in samples]
    duplicate_stats = grid.estimate_occupancy(
        reduce(DataFrame.union, samples), sides[0].columns
    )
    if duplicate_stats.is_crowded or duplicate_stats.companions > 1:
        layout.folds_repeats = True
        samples = [sample.distinct() for sample in samples]
        cell_stats = grid.estimate_occupancy(
            layout.residents(reduce(DataFrame.union, samples)), [*scope, "cell"]
        )
    if cell_stats.companions > DENSE_COMPANIONS:
        layout.cell_radii = NARROW_CELL_RADII
    if cell_stats.is_crowded:
        layout.crowded = grid.find_skewed_cells(
            layout.probes(samples[0]), layout.residents(samples[-1]), scope
        )
    return layout


def _explode_copies(pairs: DataFrame) -> DataFrame:
    """Explode each pair into ``copies`` rows. Large counts are chunked and repartitioned first to avoid skew."""
    columns = [name for name in pairs.columns if name != "copies"]
    chunks = pairs.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {COPIES_PER_ROW})) AS first_copy"
    )
    partitioned = chunks.repartition(
        get_target_parallelism(pairs.sparkSession), "target", "threat", "first_copy"
    )
    explode_sql = (
        f"explode(array_repeat(0, int(least(copies - first_copy, {COPIES_PER_ROW}))))"
    )
    return partitioned.selectExpr(*columns, explode_sql).select(columns)


def _struct_sql(alias: str, fields: Sequence[str]) -> str:
    return f"struct({', '.join(f'{alias}.{field}' for field in fields)})"
