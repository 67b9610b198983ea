from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from orbitscreen.llm import set_sketch, text_dedup, tiles
from orbitscreen.llm.batches import splitmix64, counts_to_offsets
from tests.faults import keeps_losing_executors
from tests.llm.corpora import (
    documents,
    sort_rows,
    connected_components,
    random_words,
    collect_sorted_tuples,
    with_edge_case_rows,
)


def registers(*sets: np.ndarray, num_registers: int = 240) -> np.ndarray:
    hashes = splitmix64(np.concatenate(sets).astype(np.uint64))
    return set_sketch.compute_registers(
        counts_to_offsets([len(members) for members in sets]), hashes, num_registers
    )


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    edit_indices = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if i in edit_indices else word for i, word in enumerate(words)
    )


def test_union_sketch_equals_elementwise_maximum():
    left, right, union, empty = registers(
        np.arange(3), np.arange(2, 5_000), np.arange(5_000), np.arange(0)
    )
    assert (np.maximum(left, right) == union).all()
    assert left.all() and not empty.any()


@pytest.mark.parametrize(
    ("shared", "only_ours", "only_theirs"),
    [(3, 0, 1), (300, 50, 50), (300, 100, 0), (60, 40, 50)],
)
def test_jaccard_estimate_is_unbiased_and_keeps_pairs_at_threshold(
    shared, only_ours, only_theirs
):
    starts = np.arange(300) * 10_000
    left = registers(*(start + np.arange(shared + only_ours) for start in starts))
    right = registers(
        *(start + only_ours + np.arange(shared + only_theirs) for start in starts)
    )
    estimate, log_ratio = set_sketch.estimate_jaccard(
        left, right, shared + only_ours, shared + only_theirs, 0.75
    )
    similarity = shared / (shared + only_ours + only_theirs)
    assert estimate.mean() == pytest.approx(similarity, abs=0.01)
    assert estimate.std() <= 1.1 * np.sqrt(similarity * (1 - similarity) / 240)
    assert ((log_ratio <= text_dedup.MAX_LOG_RATIO) == (similarity >= 0.75)).all()


def test_components_match_brute_force_with_skewed_buckets_and_executor_loss(
    spark, monkeypatch
):
    monkeypatch.setattr(text_dedup, "BLOCK_SKETCHES", 8)
    monkeypatch.setattr(text_dedup, "BLOCK_SHINGLES", 2_000)
    cluster_words = random_words(1, 200)
    passage = random_words(2, 100)
    chain_words = random_words(3, 600)
    threshold_words = random_words(4, 45)
    rows = with_edge_case_rows(
        [
            *(
                replace_random_words(cluster_words, seed % 9, seed)
                for seed in range(120)
            ),
            *(
                " ".join(passage + random_words(seed + 200, 10 + seed))
                for seed in range(40)
            ),
            *(
                " ".join(chain_words[start : start + 104])
                for start in random.Random(1).sample(range(0, 480, 12), 40)
            ),
            # Jaccard similarity is exactly 0.75 for texts 1 and 2, and 0.77 for texts 2 and 3; text 4 has no match.
            *(" ".join(threshold_words[:length]) for length in (44, 34, 27, 20)),
            *["Two  WORDS", "two\twords", "two\u00a0words", "É", "é", "", None],
            replace_random_words(random_words(99, 60_000), 500, 1),
        ]
    )
    rows += rows[1:2] * 150
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (left, right)
        for left, right in combinations(shingles_by_id.keys() - {None}, 2)
        if (overlap := len(shingles_by_id[left] & shingles_by_id[right]))
        and 7 * overlap >= 3 * (len(shingles_by_id[left]) + len(shingles_by_id[right]))
    ]
    component_by_id = connected_components(shingles_by_id, edges)
    with keeps_losing_executors(spark):
        actual = collect_sorted_tuples(
            text_dedup.find_near_duplicates(documents(spark, rows))
        )
    assert actual == sort_rows(
        (
            doc_id,
            len(shingles_by_id[doc_id]),
            component_by_id[doc_id],
            component_by_id[doc_id] == doc_id,
        )
        for doc_id, _ in rows
    )


def test_tile_assignments_scale_linearly_with_cluster_size(spark):
    members_df = spark.range(20_000).selectExpr(
        "1L AS group", "id", "if(id < 5, id, 5L) AS kin", "1 AS load"
    )
    tile_sizes = [
        row["count"]
        for row in tiles.seats(members_df, 100).groupBy("tile").count().collect()
    ]
    assert sum(tile_sizes) < 22_000 and max(tile_sizes) < 200


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    monkeypatch.setattr(text_dedup, "BLOCK_SKETCHES", 16)
    assign_tiles, assignment_dfs = tiles.seats, []
    monkeypatch.setattr(
        text_dedup,
        "seats",
        lambda *args: assignment_dfs.append(assign_tiles(*args)) or assignment_dfs[-1],
    )
    # With the passage's 96 shingles in common, a pair matches only if it has at most 32 unshared shingles in total.
    passage = random_words(1, 100)
    suffix_lengths = [39 - doc_id % 30 for doc_id in range(3_000)]
    rows = [
        (doc_id, " ".join(passage + [f"w{doc_id}x{i}" for i in range(length)]))
        for doc_id, length in enumerate(suffix_lengths)
    ]
    actual = dict(
        text_dedup.find_near_duplicates(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert actual == {
        doc_id: suffix_lengths.index(22) if length <= 22 else doc_id
        for doc_id, length in enumerate(suffix_lengths)
    }
    # An all-pairs comparison would replicate each document to about 50 tiles in each of its skewed buckets.
    assert sum(df.count() for df in assignment_dfs) < 10 * len(rows)
