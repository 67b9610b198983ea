from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from orbitscreen.llm import embedding_dedup
from tests.llm.corpora import (
    sort_rows,
    connected_components,
    table,
    collect_sorted_tuples,
)


def vectors(spark, rows, element_type: pa.DataType = pa.float64()):
    return table(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(element_type),
        label=pa.int32(),
    )


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to `vector`."""
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit_vector) * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_near_duplicates_match_brute_force_cosine_search(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(1)
    points = list(rng.standard_normal((700, 24)))
    points += [
        3 * make_vector_at_cosine(rng, point, rng.uniform(0.975, 0.985))
        for point in points[:300]
    ]
    points += [
        make_vector_at_cosine(rng, points[0], 1 - rng.exponential(0.002))
        for _ in range(400)
    ]
    points += [points[1]] * 50 + [points[-1]] * 3
    for _ in range(40):
        points.append(make_vector_at_cosine(rng, points[-1], 0.9801))
    points, ids = np.array(points), rng.permutation(len(points)).tolist()
    labels = (rng.random(len(points)) < 0.1).astype(int)

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    component_by_id = connected_components(
        ids, ((ids[i], ids[j]) for i, j in np.argwhere(adjacency))
    )
    expected = [
        (
            vec_id,
            int(degree),
            component_by_id[vec_id],
            component_by_id[vec_id] == vec_id,
        )
        for vec_id, degree in zip(ids, adjacency.sum(1))
    ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    edge_cases = [(-i - 1, vector, 0) for i, vector in enumerate(invalid_vectors)]
    edge_cases += [
        (-20, points[1].tolist(), None),
        (-21, points[1].tolist(), None),
        (None, points[1].tolist(), 0),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in edge_cases]
    edge_cases += [
        (-30, [1e300, 1e300], 0),
        (-31, [1e-300, 1e-300], 0),
        (-40, [1.0] * 3_000, 0),
        (-40, [1.0] * 3_000, 0),
    ]
    expected += [
        (-30, 1, -31, False),
        (-31, 1, -31, True),
        (-40, 1, -40, True),
        (-40, 1, -40, True),
    ]

    vectors_df = vectors(
        spark, [*zip(ids, points.tolist(), labels.tolist()), *edge_cases]
    )
    result_df = embedding_dedup.find_near_duplicate_vectors(
        vectors_df, forest=embedding_dedup.ProjectionForestConfig(leaf_size=64)
    )
    assert collect_sorted_tuples(result_df) == sort_rows(expected)


def test_verifies_only_candidates_once_each_in_double_precision(spark, monkeypatch):
    assigned_ids = []
    assign_tiles = embedding_dedup.seats

    def record_tile_assignments(members_df, block_load):
        assigned_ids.extend(row.id for row in members_df.collect())
        return assign_tiles(members_df, block_load)

    monkeypatch.setattr(embedding_dedup, "seats", record_tile_assignments)
    rng = np.random.default_rng(2)
    base_points = list(rng.standard_normal((1_000, 96)))
    # Rounding to float32 puts each pair's similarity slightly above or below the threshold.
    points = np.array(
        [
            *base_points,
            *(make_vector_at_cosine(rng, point, 0.98) for point in base_points[:200]),
        ],
        np.float32,
    ).astype(float)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    matched_ids = np.flatnonzero(
        (unit_vectors[:200] * unit_vectors[1_000:]).sum(axis=1) >= 0.98
    ).tolist()

    vectors_df = vectors(
        spark,
        ((vec_id, point, 0) for vec_id, point in enumerate(points.tolist())),
        pa.float32(),
    )
    result_df = embedding_dedup.find_near_duplicate_vectors(vectors_df).filter(
        "n_links > 0"
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (base_id + offset, 1, base_id, offset == 0)
        for base_id in matched_ids
        for offset in (0, 1_000)
    )
    assert (
        50 < len(matched_ids) < 150
        and len(assigned_ids) == len(set(assigned_ids)) == 400
    )


def test_handles_empty_input(spark):
    assert embedding_dedup.find_near_duplicate_vectors(
        vectors(spark, []), within=None
    ).isEmpty()
