"""Exact nearest neighbour search for every object, with no distance limit.

No single radius suits both a dense debris cloud and an isolated high orbit, so each point gets its own. Points are
sorted along a Z-order curve, where adjacent rows give an upper bound on the nearest neighbour distance. Each grid cube
is a contiguous range of Z-values, so a task can resolve every point whose search region lies within its own range. The
few unresolved points fall back to a distance join up to their bound, which prunes candidates that are too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    explode,
    expr,
    least,
    struct,
    when,
)

from orbitscreen.functions import curve
from orbitscreen.functions.geometry import XYZ, distance, has_position
from orbitscreen.operators.ordering import top_k_per_group
from orbitscreen.operators.reach import join_within_radius
from orbitscreen.runtime import materialize_lookup, materialize, get_target_parallelism

# Points buffered per task at a time, and the maximum candidates compared with a query point in one cube.
BLOCK_POINTS = 200_000
CUBE_POINTS = 1_024

_OBJECT = ["run_date", "satellite_number"]
_POINT = [*_OBJECT, *XYZ]
_PAIRS_AT_ONCE = 1 << 20
# Cubes of 2^level cells per side, from a quarter of the curve's extent down to one cell.
_MARGIN_LEVELS = range(18, -1, -2)


def nearest_neighbours(positions: DataFrame) -> DataFrame:
    """Return each object's nearest neighbour and its distance per run date, or nulls if there is no other object."""
    points = positions.filter(has_position()).select(_POINT)
    z_value = curve.z_order()
    tiebreakers = [*XYZ, "satellite_number"]
    # The Z-value is derived from the coordinates, so add it as a column only after the shuffle.
    partitioned = points.repartitionByRange(
        get_target_parallelism(positions.sparkSession),
        "run_date",
        z_value,
        *tiebreakers,
    )
    # Spark sorts fastest when the first key decides most comparisons, so pack the run date and Z-value into one key.
    sort_prefix = expr(
        "shiftleft(bigint(unix_date(run_date)), 40) + shiftright(curve, 20)"
    )
    z_ordered = partitioned.withColumn("curve", z_value).sortWithinPartitions(
        sort_prefix, "curve", *tiebreakers
    )
    result_ddl = "neighbour_number STRING, distance_km DOUBLE, is_settled BOOLEAN, margin_km DOUBLE"
    local_results = materialize(
        z_ordered.mapInArrow(_search_blocks, f"{points.schema.toDDL()}, {result_ddl}")
    )

    candidates = local_results.select(*_OBJECT, "neighbour_number", "distance_km")
    unresolved = materialize(
        local_results.filter("NOT is_settled").select(_POINT).distinct()
    )
    if not unresolved.isEmpty():
        candidates = candidates.union(_expand_search(unresolved, local_results))
    nearest_first = [asc_nulls_last("distance_km"), "neighbour_number"]
    # Put the satellite number first because it decides most sort comparisons.
    return top_k_per_group(
        candidates, ["satellite_number", "run_date"], nearest_first, 1
    ).drop("rank")


def _expand_search(unresolved: DataFrame, local_results: DataFrame) -> DataFrame:
    """Find candidate neighbours for unresolved points, within the best distance found so far for their object."""
    object_points = local_results.join(
        materialize_lookup(unresolved.select(_OBJECT).distinct()), _OBJECT
    )
    bounds = materialize(
        object_points.groupBy(_OBJECT).agg(expr("min(distance_km) AS reach_km"))
    )
    if not bounds.filter("reach_km IS NULL").isEmpty():
        # An object that is alone in its blocks has no bound yet. Use the run's lowest and highest satellite numbers:
        # at least one of them is a different object, if any exists.
        point = struct("satellite_number", *XYZ)
        extremes = local_results.groupBy("run_date").agg(
            array(F.min(point), F.max(point)).alias("ends")
        )
        pairs = object_points.join(broadcast(extremes), "run_date").withColumns(
            {"own": point, "end": explode("ends")}
        )
        fallback_km = when(
            expr("end.satellite_number != satellite_number"), distance("own", "end")
        )
        bounds = materialize(
            pairs.groupBy(_OBJECT).agg(
                F.min(least("distance_km", fallback_km)).alias("reach_km")
            )
        )

    queries = unresolved.join(bounds.filter("reach_km IS NOT NULL"), _OBJECT)
    matches = join_within_radius(
        queries,
        local_results.select(*_POINT, "margin_km"),
        curve.CELL_KM,
        margin="margin_km",
    )
    candidates = matches.filter("found.satellite_number != satellite_number")
    return candidates.select(*_OBJECT, "found.satellite_number", "distance_km")


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), BLOCK_POINTS):
            buffer.append(batch.slice(start, BLOCK_POINTS))
            if sum(map(len, buffer)) >= BLOCK_POINTS:
                yield from _search_nights(pa.concat_batches(buffer))
                buffer = []
    if buffer:
        yield from _search_nights(pa.concat_batches(buffer))


def _search_nights(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    run_dates = block["run_date"].cast(pa.int32()).to_numpy()
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(run_dates)) + 1, len(block)]
    ):
        rows = block[start:end]
        object_ids = (
            pc.rank(rows["satellite_number"], tiebreaker="dense")
            .to_numpy()
            .astype(np.int64)
        )
        points = np.stack([rows[axis].to_numpy() for axis in XYZ])
        is_distinct = np.append(
            True,
            (np.diff(object_ids) != 0) | (points[:, 1:] != points[:, :-1]).any(axis=0),
        )
        rows = rows.filter(is_distinct)
        z_values = rows["curve"].to_numpy()
        # The block's first and last run dates may continue in other blocks.
        z_range = z_values[0] if start == 0 else -1, (
            z_values[-1] if end == len(block) else 2**62
        )
        search = _NearestNeighbourSearch(
            z_values, points[:, is_distinct], object_ids[is_distinct]
        )
        is_resolved = search.settle(z_range)
        nearest, distances = (
            pa.array(values, mask=search.nearest < 0)
            for values in (search.nearest, search.gaps)
        )
        neighbour_columns = rows["satellite_number"].take(nearest), distances
        margins = _distance_lower_bounds(
            z_values, points[:, is_distinct], is_resolved, z_range
        )
        names = [*_POINT, "neighbour_number", "distance_km", "is_settled", "margin_km"]
        yield pa.record_batch(
            [*rows.select(_POINT).columns, *neighbour_columns, is_resolved, margins],
            names,
        )


def _distance_lower_bounds(
    z_values: np.ndarray,
    points: np.ndarray,
    is_resolved: np.ndarray,
    z_range: tuple[int, int],
) -> np.ndarray:
    """Return a lower bound on each point's distance to any unresolved point, inside or outside ``z_range``.

    Tries decreasing distances, one per grid level of the distance join, on the points that have no bound yet.
    """
    margins = np.zeros(len(z_values))
    pending = np.arange(len(z_values))
    unresolved = points[:, ~is_resolved]
    corners = np.array(list(product((-1, 1), repeat=len(XYZ))))[:, :, None]
    for level in _MARGIN_LEVELS:
        # A point's bounding box is narrower than a cube, so every cube it overlaps contains one of its corners.
        km = 0.499 * curve.CELL_KM * 2**level
        overlapped_cubes = np.concatenate(
            [_places(unresolved + km * corner) >> 3 * level for corner in corners]
        )
        # Z-values are monotonic along each axis, so a box's lowest and highest corners bound its Z-range.
        is_inside = (_places(points[:, pending] - km) > z_range[0]) & (
            _places(points[:, pending] + km) < z_range[1]
        )
        is_clear = is_inside & ~np.isin(
            z_values[pending] >> 3 * level, overlapped_cubes
        )
        margins[pending[is_clear]] = km
        pending = pending[~is_clear]
    return margins


def _places(points: np.ndarray) -> np.ndarray:
    return curve.interleave_bits(curve.indices(points))


class _NearestNeighbourSearch:
    """Nearest neighbour search over one run date within a block.

    ``nearest`` holds the row index of each point's nearest other object, or -1, and ``gaps`` holds the distances.
    """

    def __init__(
        self, z_values: np.ndarray, points: np.ndarray, object_ids: np.ndarray
    ):
        self._points = points
        self._numbers = object_ids
        self._rows = np.arange(len(z_values))
        self.nearest = np.full(len(z_values), -1)
        self.gaps = np.full(len(z_values), np.inf)
        # Co-located objects are sorted by satellite number, so only the first two can be a nearest neighbour.
        self._residents = np.flatnonzero(
            (self._rows < 2) | (points != np.roll(points, 2, axis=1)).any(axis=0)
        )
        self._places = z_values[self._residents]

    def settle(self, z_range: tuple[int, int]) -> np.ndarray:
        """Run the search and return a mask of the points whose nearest neighbour is known to be exact.

        Assumes that every point strictly inside ``z_range`` is present. A cheap first pass resolves nearly all
        points. The second pass tightens the bound for the rest and searches denser cubes.
        """
        is_resolved = np.zeros(len(self._rows), bool)
        for max_offset, max_cube_points in (
            (2, CUBE_POINTS // 16 + 1),
            (16, CUBE_POINTS),
        ):
            queries = np.flatnonzero(~is_resolved)
            for offset in (*range(-max_offset, 0), *range(1, max_offset + 1)):
                self._compare(
                    queries, np.clip(queries + offset, 0, len(self._rows) - 1)
                )
            for chunk in np.array_split(
                queries, len(queries) * max_cube_points // _PAIRS_AT_ONCE + 1
            ):
                is_resolved[chunk] = self._search_cubes(chunk, max_cube_points, z_range)
        return is_resolved

    def _search_cubes(
        self, queries: np.ndarray, max_cube_points: int, z_range: tuple[int, int]
    ) -> np.ndarray:
        """Search the up to eight cubes covering each query's radius and return a mask of the exhaustive searches."""
        radius = 1.001 * self.gaps[queries]
        low, high = (
            curve.indices(self._points[:, queries] + sign * radius) for sign in (-1, 1)
        )
        level = np.ceil(np.log2(np.maximum((high - low).max(axis=0), 1))).astype(
            np.int64
        )
        low, straddles, is_complete = (
            low >> level,
            high >> level > low >> level,
            np.ones(len(queries), bool),
        )
        for corner in product((0, 1), repeat=len(XYZ)):
            offset = np.array(corner)[:, None]
            overlapping = np.flatnonzero((straddles >= offset).all(axis=0))
            z_start = curve.interleave_bits(
                (low[:, overlapping] + offset) << level[overlapping]
            )
            z_end = z_start + (1 << 3 * level[overlapping])
            starts = np.searchsorted(self._places, z_start)
            sizes = np.searchsorted(self._places, z_end) - starts
            is_complete[overlapping] &= (
                (z_start > z_range[0])
                & (z_end <= z_range[1])
                & (sizes <= max_cube_points)
            )
            sizes[sizes > max_cube_points] = 0
            candidates = np.arange(sizes.sum()) + np.repeat(
                starts - np.cumsum(sizes) + sizes, sizes
            )
            self._compare(
                np.repeat(queries[overlapping], sizes), self._residents[candidates]
            )
        return is_complete

    def _compare(self, own: np.ndarray, other: np.ndarray) -> None:
        """Update the nearest neighbours of query rows ``own`` from the paired candidate rows ``other``.

        ``own`` must be in ascending order. Ties are broken by the lowest satellite number.
        """
        object_ids = self._numbers
        with np.errstate(over="ignore"):
            km = np.sqrt(sum((axis[own] - axis[other]) ** 2 for axis in self._points))
        wins_tie = (km == self.gaps[own]) & (
            (self.nearest[own] < 0)
            | (object_ids[other] < object_ids[self.nearest[own]])
        )
        improved = np.flatnonzero(
            ((km < self.gaps[own]) | wins_tie) & (object_ids[own] != object_ids[other])
        )
        if (np.diff(own[improved]) == 0).any():
            improved = improved[
                np.lexsort((object_ids[other[improved]], km[improved], own[improved]))
            ]
            improved = improved[np.diff(own[improved], prepend=-1) != 0]
        self.nearest[own[improved]], self.gaps[own[improved]] = (
            other[improved],
            km[improved],
        )
