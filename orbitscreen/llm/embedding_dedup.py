"""Find near-duplicate vectors using random-projection spill trees and exact cosine similarity within leaves."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from orbitscreen.llm.batches import to_list_array, from_list_array, concat_ranges
from orbitscreen.llm.corpus import with_representatives
from orbitscreen.llm.sieve import BitmapFilter
from orbitscreen.llm.tiles import (
    get_block_slices,
    compare_in_tiles,
    seats,
    assign_single_tile,
)
from orbitscreen.operators.components import connected_components, find_component_roots
from orbitscreen.runtime import (
    materialize_lookup,
    materialize,
    repartition_small_scan,
    stored,
)

BLOCK_VECTORS = 1_024
# Probability that the Hamming distance prefilter discards a pair at the threshold before verification.
SIDES_MISS_CHANCE = 1e-7

_MAX_DEPTH = 60
_LEVELS_PER_PASS = 4


@dataclass(frozen=True)
class ProjectionForestConfig:
    """Configuration for the random-projection forest.

    Nodes with more than ``leaf_size`` vectors are split by a random hyperplane, one per tree and level. A vector goes
    to both children if its absolute projection is at most ``spill`` times the distance threshold. With the defaults,
    a split separates a pair at the threshold with probability 0.9%, regardless of the data. At 24 levels, enough for
    billions of vectors, the whole forest misses two such pairs per million.
    """

    trees: int = 8
    leaf_size: int = 512
    spill: float = 0.6
    seed: int = 0


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: str | None = "label",
    forest: ProjectionForestConfig = ProjectionForestConfig(),
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose double-precision cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of linked rows), ``component_id`` (the minimum id in its
    connected component) and ``kept``. Only vectors with the same dimension and ``within`` column value are compared.

    Tree construction and the initial leaf comparison use signatures of a few hundred bits per vector. Only candidate
    vectors are then shuffled for verification. Tasks emit counts and a spanning forest per leaf instead of all pairs,
    and each pair is counted only in its first shared leaf. Exact duplicates are collapsed to one representative.
    Vectors within half the threshold angle of an oversized leaf's centroid are all linked by the triangle inequality,
    so they skip pairwise comparison.

    Vectors that are null, empty or zero, have a null or non-finite component, or have a null id or ``within`` value
    are kept and never linked. Repeated rows are treated as exact duplicates. Rows with the same id but different
    vectors each yield their own output row.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    # Upcast single precision only inside the tasks, which halves storage and shuffle size.
    vector_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    rows = vectors.select(
        col("vec_id").cast("long"),
        (col(within) if within else lit("")).cast("string").alias("scope"),
        coalesce(col("embedding").cast(vector_type), array()).alias("vector"),
    )
    projected = _with_projections(
        repartition_small_scan(rows), threshold, forest
    ).withColumn("id", monotonically_increasing_id())
    projected = with_representatives(stored(projected, "projections"))
    points = projected.filter("digest IS NOT NULL AND id = representative")

    max_angle = math.acos(threshold)
    leaves = _build_leaves(points, max_angle, forest)
    oversized_leaves = _find_oversized_leaves(leaves, forest)
    leaves = _refine_candidate_groups(
        leaves, oversized_leaves, points, max_angle, forest
    )
    candidates, _ = BitmapFilter(leaves.select("id")).split(
        points.select("id", "vector", "copies"), col("id")
    )
    balls = materialize_lookup(
        _assign_balls(
            leaves.join(oversized_leaves, "group", "left_semi"),
            candidates,
            max_angle / 2,
        )
    )
    members = leaves.join(balls, "id", "left").selectExpr(
        "group", "id", "coalesce(ball, id) AS kin", "1 AS load"
    )
    leaves_by_id = leaves.groupBy("id").agg(collect_list("group").alias("leaves"))
    tiled_candidates = candidates.join(leaves_by_id, "id").join(
        seats(members, BLOCK_VECTORS), "id"
    )
    edges = compare_in_tiles(
        tiled_candidates,
        partial(_compare, threshold),
        "id BIGINT, root BIGINT, links BIGINT",
    )
    edges = materialize(edges.union(balls))

    link_counts = edges.groupBy(col("id").alias("representative")).agg(
        F.sum("links").alias("links")
    )
    roots = connected_components(edges.select("id", "root").distinct()).toDF(
        "representative", "root"
    )
    linked = projected.join(
        materialize_lookup(link_counts.join(roots, "representative")),
        "representative",
        "left",
    )
    linked = linked.selectExpr(
        "vec_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(root, representative) AS root",
    )
    component_ids = (
        linked.filter("n_links > 0").groupBy("root").agg(F.min("vec_id").alias("least"))
    )
    return linked.join(materialize_lookup(component_ids), "root", "left").selectExpr(
        "vec_id",
        "n_links",
        "coalesce(least, vec_id) AS component_id",
        "coalesce(least = vec_id, true) AS kept",
    )


def _with_projections(
    rows: DataFrame, threshold: float, forest: ProjectionForestConfig
) -> DataFrame:
    """Add a ``digest`` for valid rows, plus per-tree ``sides`` and ``spills`` bitmasks with one bit per level."""
    margin = forest.spill * math.sqrt(2 - 2 * threshold)
    level_bits = 1 << np.arange(_MAX_DEPTH)

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, values = from_list_array(batch["vector"])
            dims = np.diff(offsets)
            scopes = batch["scope"].to_pylist()
            has_keys = np.array(batch["scope"].is_valid()) & np.array(
                batch["vec_id"].is_valid()
            )
            digests = np.full(len(batch), None)
            sides, spills = np.zeros((2, len(batch), forest.trees), np.int64)
            for dim in set(dims.tolist()) - {0}:
                row_indices = np.flatnonzero(has_keys & (dims == dim))
                matrix = values[offsets[row_indices, None] + np.arange(dim)]
                is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                row_indices = row_indices[is_valid]
                matrix = matrix[is_valid]
                for row, vector in zip(row_indices, matrix):
                    digests[row] = xxhash.xxh3_128_digest(
                        f"{dim} {scopes[row]}".encode() + vector.tobytes()
                    )
                normals = np.random.default_rng(forest.seed).standard_normal(
                    (dim, forest.trees, _MAX_DEPTH)
                )
                projections = np.tensordot(_normalize_rows(matrix), normals, 1)
                sides[row_indices] = (projections > 0) @ level_bits
                spills[row_indices] = (np.abs(projections) <= margin) @ level_bits
            list_offsets = np.arange(len(batch) + 1) * forest.trees
            new_columns = [
                pa.array(digests, pa.binary()),
                *(
                    to_list_array(list_offsets, bits.ravel())
                    for bits in (sides, spills)
                ),
            ]
            yield pa.record_batch(
                [*batch.columns, *new_columns],
                [*batch.column_names, "digest", "sides", "spills"],
            )

    return rows.mapInArrow(
        project_batches,
        f"{rows.schema.toDDL()}, digest BINARY, sides ARRAY<BIGINT>, spills ARRAY<BIGINT>",
    )


def _build_leaves(
    points: DataFrame, max_angle: float, forest: ProjectionForestConfig
) -> DataFrame:
    """Build all trees together from the compact bitmasks and return each leaf as a ``group`` of ids.

    Splitting also stops if the previous pass barely shrank a node and its mean pairwise angle is within
    ``max_angle``. That angle is estimated from the side bits, each of which differs with probability angle / pi.
    """
    nodes = points.selectExpr(
        "*", f"explode(sequence(0, {forest.trees - 1})) AS tree"
    ).selectExpr(
        "xxhash64(scope, size(vector), tree) AS group",
        "id",
        "sides[tree] AS sides",
        "spills[tree] AS spills",
        "CAST(NULL AS BIGINT) AS parent_size",
    )
    sample_levels = range(_MAX_DEPTH // 2, _MAX_DEPTH)
    bit_counts = expr(
        f"array({', '.join(f'sum(getbit(sides, {level}))' for level in sample_levels)}) AS ones"
    )
    mean_angle = f"aggregate(ones, 0D, (total, n) -> total + 2 * n / size * (1 - n / size)) * pi() / {len(sample_levels)}"
    is_stalled = (
        f"coalesce(size > 0.9 * parent_size, false) AND {mean_angle} <= {max_angle}"
    )
    leaves = []
    for depth in range(0, _MAX_DEPTH, _LEVELS_PER_PASS):
        node_stats = nodes.groupBy("group", "parent_size").agg(
            expr("count(*) AS size"), bit_counts
        )
        to_split = materialize_lookup(
            node_stats.filter(
                f"size > {forest.leaf_size} AND NOT ({is_stalled})"
            ).select("group", "size")
        )
        if to_split.isEmpty():
            break
        leaves.append(nodes.join(to_split, "group", "left_anti"))
        nodes = (
            nodes.join(to_split, "group")
            .withColumn("parent_size", col("size"))
            .drop("size")
        )
        for level in range(depth, depth + _LEVELS_PER_PASS):
            side_expr = f"explode(if(getbit(spills, {level}) = 1, array(0Y, 1Y), array(getbit(sides, {level})))) AS side"
            nodes = (
                nodes.selectExpr("*", side_expr)
                .withColumn("group", xxhash64("group", "side"))
                .drop("side")
            )
        nodes = stored(nodes, "tree-nodes")
    return materialize(
        reduce(DataFrame.unionByName, [*leaves, nodes]).select("group", "id")
    )


def _find_oversized_leaves(
    leaves: DataFrame, forest: ProjectionForestConfig
) -> DataFrame:
    """Return each ``group`` larger than ``forest.leaf_size``, with its minimum id as ``least``."""
    sizes = leaves.groupBy("group").agg(
        F.count("*").alias("size"), F.min("id").alias("least")
    )
    return materialize_lookup(sizes.filter(col("size") > forest.leaf_size).drop("size"))


def _refine_candidate_groups(
    leaves: DataFrame,
    oversized_leaves: DataFrame,
    points: DataFrame,
    max_angle: float,
    forest: ProjectionForestConfig,
) -> DataFrame:
    """Reduce the leaves to candidate groups that cover the same links with far fewer members.

    Two members of a leaf are neighbours if their signatures are close in Hamming distance or the leaf is oversized.
    Vectors without neighbours are dropped. A connected component that fits in a leaf becomes a single group,
    regardless of how many trees found it. Members of larger components keep their original leaves.
    """
    small_leaves = leaves.join(oversized_leaves, "group", "left_anti").join(
        points.select("id", "sides"), "id"
    )
    compare = partial(
        _compare_signatures, _max_hamming_distance(forest.trees * _MAX_DEPTH, max_angle)
    )
    neighbours = compare_in_tiles(
        assign_single_tile(small_leaves), compare, "id BIGINT, least BIGINT"
    )
    neighbours = neighbours.union(
        leaves.join(oversized_leaves, "group").select("id", "least")
    ).filter("id != least")

    components = connected_components(neighbours.distinct()).selectExpr(
        "xxhash64(root) AS group", "node AS id"
    )
    oversized_components = _find_oversized_leaves(components, forest)
    retained_leaves = leaves.join(
        components.join(oversized_components, "group", "left_semi"), "id", "left_semi"
    )
    return materialize(
        components.join(oversized_components, "group", "left_anti").unionByName(
            retained_leaves
        )
    )


def _max_hamming_distance(num_hyperplanes: int, max_angle: float) -> int:
    """Return the Hamming distance cutoff. Each hyperplane separates a pair with probability angle / pi."""
    log_p_differ = math.log(max_angle / math.pi)
    log_p_same = math.log1p(-max_angle / math.pi)
    binomial_pmf = (
        math.exp(
            math.log(math.comb(num_hyperplanes, count))
            + count * log_p_differ
            + (num_hyperplanes - count) * log_p_same
        )
        for count in range(num_hyperplanes)
    )
    return sum(cdf < 1 - SIDES_MISS_CHANCE for cdf in accumulate(binomial_pmf))


def _compare_signatures(
    max_distance: int, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Connect leaf members within Hamming distance ``max_distance`` and link each to its component's minimum id."""
    ids = rows["id"].to_numpy()
    bits = np.unpackbits(from_list_array(rows["sides"])[1].view(np.uint8))
    bits = bits.reshape(len(rows), -1)
    min_ids = ids.copy()
    for start, _, end in bounds:
        signs = 2 * bits[start:end].astype(np.float32) - 1
        left, right = np.nonzero(signs @ signs.T >= signs.shape[1] - 2 * max_distance)
        if len(left) > end - start:
            members, roots = find_component_roots(ids[start + left], ids[start + right])
            min_ids[start:end] = roots[np.searchsorted(members, ids[start:end])]
    yield pa.record_batch({"id": ids, "least": min_ids}).filter(ids != min_ids)


def _assign_balls(
    oversized_leaves: DataFrame, points: DataFrame, radius: float
) -> DataFrame:
    """Assign each vector within angular ``radius`` of an oversized leaf's centroid to a single ``ball``.

    A ball is identified by its minimum id. ``links`` counts its other rows, excluding the vector's exact duplicates.
    """
    members = oversized_leaves.join(points, "id")
    members = materialize(
        members.selectExpr(
            "*", "aggregate(vector, 0D, (total, x) -> hypot(total, x)) AS norm"
        )
    )
    coordinates = members.selectExpr(
        "group", "norm", "posexplode(vector) AS (axis, value)"
    )
    means = coordinates.groupBy("group", "axis").agg(expr("avg(value / norm) AS mean"))
    centroids = means.groupBy("group").agg(
        expr("sort_array(collect_list(struct(axis, mean))).mean AS centre"),
        expr("sqrt(sum(mean * mean)) AS reach"),
    )
    dot_product = "aggregate(zip_with(vector, centre, (x, c) -> x / norm * c), 0D, (total, x) -> total + x)"
    # The epsilon prevents rounding errors from linking a pair just outside the threshold.
    within_radius = members.join(materialize(centroids), "group").filter(
        f"{dot_product} > reach * {math.cos(radius) + 1e-9}D"
    )
    assignments = materialize(
        within_radius.groupBy("id", "copies").agg(F.min("group").alias("group"))
    )
    totals = assignments.groupBy("group").agg(
        F.min("id").alias("ball"), F.sum("copies").alias("total")
    )
    return assignments.join(materialize_lookup(totals), "group").selectExpr(
        "id", "ball", "total - copies AS links"
    )


def _compare(
    threshold: float, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    ids, ball_ids, copies, groups = (
        rows[name].to_numpy() for name in ("id", "kin", "copies", "group")
    )
    offsets, values = from_list_array(rows["vector"])
    leaf_offsets, leaves = from_list_array(rows["leaves"])
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start, right_start, end in bounds:
        left_slice, right_slice = get_block_slices(0, right_start - start, end - start)
        unit_vectors = _normalize_rows(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        tile_ball_ids = ball_ids[start:end]
        linked = (
            unit_vectors[left_slice] @ unit_vectors[right_slice].T >= threshold
        ) & (tile_ball_ids[left_slice, None] != tile_ball_ids[right_slice])
        if not linked.any():
            continue
        left = np.flatnonzero(linked.any(axis=1))
        right = np.flatnonzero(linked.any(axis=0))
        linked = linked[np.ix_(left, right)]
        left = left + start
        right = right + right_start
        linked &= ~_share_earlier_leaf(leaf_offsets, leaves, left, right, groups[start])
        link_counts[left], link_counts[right] = (
            linked @ copies[right],
            copies[left] @ linked,
        )
        pairs = np.nonzero(linked)
        members, member_roots = find_component_roots(left[pairs[0]], right[pairs[1]])
        roots[members] = member_roots
    yield pa.record_batch({"id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _share_earlier_leaf(
    offsets: np.ndarray,
    leaves: np.ndarray,
    one: np.ndarray,
    other: np.ndarray,
    current_leaf: int,
) -> np.ndarray:
    """Return whether each pair of rows from ``one`` and ``other`` shares a leaf with an id below ``current_leaf``."""
    rows = np.concatenate([one, other])
    counts = offsets[rows + 1] - offsets[rows]
    leaf_ids = leaves[concat_ranges(offsets[rows], counts)]
    row_indices = np.repeat(np.arange(len(rows)), counts)
    earlier_leaves, col_indices = np.unique(
        leaf_ids[leaf_ids < current_leaf], return_inverse=True
    )
    incidence = np.zeros((len(rows), len(earlier_leaves)), np.float32)
    incidence[row_indices[leaf_ids < current_leaf], col_indices] = 1
    return incidence[: len(one)] @ incidence[len(one) :].T > 0


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows in double precision, scaling them first to avoid overflow or underflow when squaring."""
    matrix = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
