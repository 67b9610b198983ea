"""Test clusters and cascades against reference results, on single-block and multi-block graphs."""

from __future__ import annotations

import heapq
from random import Random

import numpy as np
import pytest

from orbitscreen.operators import centrality, network
from orbitscreen.plans import history, history_sql
from tests.builders import night, position, read_rows, write_tables
from tests.compare import assert_same_rows, run_sql


def test_clusters_spanning_multiple_blocks_match_sql(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(network, "BLOCK_LINKS", 40)
    assert_same_rows(
        history.conjunction_clusters(spark, odd_dir),
        run_sql(history_sql.CONJUNCTION_CLUSTERS, odd_dir),
    )


@pytest.mark.parametrize(
    ("length", "block_links", "most_passes"),
    [(50, 1_500, 1), (500, 1_500, 1), (4_000, 3_000, 3)],
)
def test_long_chains_with_random_ids_converge_in_few_iterations(
    spark, tmp_path, monkeypatch, length, block_links, most_passes
):
    satellite_numbers = [f"{n:05d}" for n in Random(1).sample(range(4_000), 4_000)]
    rows = []
    expected = []
    for n, satellite_number in enumerate(satellite_numbers):
        chain_index, hops = divmod(n, length)
        rows.append(
            position(
                satellite_number,
                7000.0 + 200 * chain_index,
                45.0 * hops,
                name="X" if hops else "X DEB",
            )
        )
        if hops:
            expected_row = {
                "satellite_number": satellite_number,
                "reached_on": night(0),
                "hops": hops,
            }
            expected.append(
                expected_row | {"origin_number": satellite_numbers[n - hops]}
            )
    search_calls = []
    original_search = network._search
    monkeypatch.setattr(network, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(
        network,
        "_search",
        lambda edges: search_calls.append(edges) or original_search(edges),
    )
    assert_same_rows(
        history.debris_cascade_reach(
            spark, write_tables(tmp_path, satellite_positions=rows)
        ),
        expected,
    )
    assert len(search_calls) <= most_passes
