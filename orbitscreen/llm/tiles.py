"""Pairwise comparison within groups of any size, using tiles of bounded size.

An oversized group is split into blocks, and each pair of blocks forms a tile that one task compares. Members with the
same ``kin`` are known to be in the same component, so no tile pairs two blocks of a group's largest component. The
cost of a group dominated by one huge cluster of near-duplicates is therefore linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, shiftleft

from orbitscreen.runtime import materialize_lookup, get_target_parallelism

# Takes a batch of whole tiles and the row offsets of each tile: (start, start of the second block, end).
# For a tile that compares a block with itself, the two start offsets are equal.
Comparison = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def seats(members: DataFrame, block_load: int) -> DataFrame:
    """Assign members (``group``, ``id``, ``kin``, ``load``) to tiles, returning one row per member and tile."""
    component_loads = members.groupBy("group", "kin").agg(F.sum("load").alias("load"))
    group_loads = component_loads.groupBy("group").agg(
        expr("max(struct(load, kin)) AS main"), expr("sum(load) AS total")
    )
    is_oversized = f"total > {2 * block_load}"
    layouts = group_loads.filter("total > main.load").selectExpr(
        "group",
        f"if({is_oversized}, main.kin, NULL) AS main_kin",
        f"if({is_oversized}, ceil(main.load / {block_load}), 0) AS main_blocks",
        f"if({is_oversized}, ceil((total - main.load) / {block_load}), 1) AS other_blocks",
    )
    assignments = members.join(materialize_lookup(layouts), "group").selectExpr(
        *members.columns,
        "if(kin = main_kin, other_blocks + pmod(xxhash64(id), main_blocks), pmod(xxhash64(id), other_blocks)) AS block",
        "explode(sequence(0, other_blocks - 1 + if(kin = main_kin, 0, main_blocks))) AS partner",
    )
    tile_id = shiftleft(least("block", "partner"), 32) + greatest("block", "partner")
    return assignments.withColumns(
        {"tile": tile_id, "is_second": expr("block >= partner")}
    ).drop("load", "block", "partner")


def assign_single_tile(members: DataFrame) -> DataFrame:
    """Assign members of groups known to fit in one tile, skipping the group size aggregation done by ``seats``."""
    return members.selectExpr("*", "0L AS tile", "true AS is_second")


def compare_in_tiles(
    tiled_members: DataFrame, compare: Comparison, schema: str
) -> DataFrame:
    """Run ``compare`` on each tile, given the output of ``seats`` joined with the data to compare."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            starts = _find_tile_starts(batch)
            ends = np.append(starts[1:], len(batch))
            second_block_sizes = np.add.reduceat(
                batch["is_second"].to_numpy(zero_copy_only=False),
                starts,
                dtype=np.int64,
            )
            bounds = np.column_stack([starts, ends - second_block_sizes, ends])
            yield from compare(batch, bounds[_is_complete(batch, starts, ends)])

    repartitioned = tiled_members.repartition(
        get_target_parallelism(tiled_members.sparkSession), "group", "tile"
    )
    return repartitioned.sortWithinPartitions("group", "tile", "is_second").mapInArrow(
        compare_partition, schema
    )


def get_block_slices(start: int, second_start: int, end: int) -> tuple[slice, slice]:
    """Return the row slices of a tile's two blocks, which may be the same block."""
    return slice(start, end if second_start == start else second_start), slice(
        second_start, end
    )


def _is_complete(
    batch: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask over the tiles that is False for two-block tiles with one empty block."""
    tile_ids = batch["tile"].to_numpy()[starts]
    is_second = batch["is_second"].to_numpy(zero_copy_only=False)
    return (tile_ids >> 32 == tile_ids & 0xFFFFFFFF) | (
        is_second[starts] != is_second[ends - 1]
    )


def _find_tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    group_ids = batch["group"].to_numpy()
    tile_ids = batch["tile"].to_numpy()
    return np.flatnonzero(
        np.append(
            True, (group_ids[1:] != group_ids[:-1]) | (tile_ids[1:] != tile_ids[:-1])
        )
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the rows so that every batch ends on a tile boundary."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        if last_tile_start := _find_tile_starts(combined)[-1]:
            yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending
