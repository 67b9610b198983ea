"""PageRank on the conjunction graph across all run dates, weighted by the number of dates on which a pair was close."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from orbitscreen.operators.proximity import symmetrize_pairs
from orbitscreen.runtime import materialize

DAMPING_FACTOR = 0.85
CHECKPOINT_INTERVAL = 6

# Maximum edges per join key. Higher-degree nodes are salted into slices to limit skew.
EDGES_PER_SLICE = 250_000


def compute_pagerank(conjunctions: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Return the partner count, conjunction count and PageRank ``score`` of every object with a conjunction.

    The graph is undirected, so Chebyshev acceleration applies and takes a third as many steps as power iteration.
    Iteration stops once no residual exceeds ``tolerance`` times the teleport term, which guarantees that every
    score's relative error is within ``tolerance``.
    """
    endpoint_cols = ("target_number", "threat_number")
    weights = symmetrize_pairs(
        materialize(
            conjunctions.groupBy(*endpoint_cols).agg(expr("count(*) AS weight"))
        ),
        *endpoint_cols,
    )
    nodes = weights.groupBy("target_number").agg(
        expr("count(*) AS partners"), expr("sum(weight) AS meetings")
    )
    nodes = materialize(
        nodes.selectExpr(
            "*",
            "monotonically_increasing_id() AS node",
            f"ceil(partners / {EDGES_PER_SLICE}) AS slices",
        )
    )
    node_count, has_hubs = nodes.selectExpr("count(*)", "max(slices) > 1").first()
    edges = materialize(_build_transition_edges(weights, nodes))

    # Scores are scaled to a mean of 1 until the final normalization.
    scores = nodes.selectExpr("node", "slices", "1D AS score", "1D AS earlier")
    for iteration, chebyshev_weight in enumerate(_chebyshev_weights(), start=1):
        scores = _run_pagerank_iteration(scores, edges, chebyshev_weight, has_hubs)
        if iteration % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
            if scores.filter(
                f"abs(plain - earlier) > {tolerance * (1 - DAMPING_FACTOR)}"
            ).isEmpty():
                break
    return nodes.join(scores, "node").selectExpr(
        "target_number AS satellite_number",
        "partners",
        "meetings",
        f"try_divide(plain, {node_count}) AS score",
    )


def _build_transition_edges(weights: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build edges with the transition probability (``share``) from each node to each receiver.

    Every node also gets a zero-weight self-loop, which carries its state forward without a second join.
    """
    receivers = nodes.selectExpr("target_number AS threat_number", "node AS receiver")
    indexed_edges = weights.join(nodes, "target_number").join(
        receivers, "threat_number"
    )
    out_edges = indexed_edges.selectExpr(
        "node",
        "receiver",
        "pmod(hash(receiver), slices) AS slice",
        "weight / meetings AS share",
    )
    return out_edges.union(
        nodes.selectExpr("node", "node AS receiver", "0 AS slice", "0D AS share")
    )


def _chebyshev_weights() -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - DAMPING_FACTOR**2 * weight / 4)
        yield weight


def _run_pagerank_iteration(
    scores: DataFrame, edges: DataFrame, chebyshev_weight: float, has_hubs: bool
) -> DataFrame:
    """Run one iteration. In the result, ``plain`` is the unaccelerated score and ``earlier`` is the input score."""
    if has_hubs:
        scores = scores.selectExpr("*", "explode(sequence(0, slices - 1)) AS slice")
    contributions = edges.join(
        scores.hint("merge"), ["node", "slice"] if has_hubs else ["node"]
    )
    state_aggs = (
        expr(f"max(if(node = receiver, {name}, NULL)) AS {name}")
        for name in ("slices", "score", "earlier")
    )
    unaccelerated_score = expr(
        f"{1 - DAMPING_FACTOR}D + {DAMPING_FACTOR}D * sum(share * score) AS plain"
    )
    aggregated = contributions.groupBy("receiver").agg(unaccelerated_score, *state_aggs)
    return aggregated.selectExpr(
        "receiver AS node",
        "slices",
        "plain",
        f"earlier + {chebyshev_weight}D * (plain - earlier) AS score",
        "score AS earlier",
    )
