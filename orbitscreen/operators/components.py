"""Connected components of an edge list, including graphs with long paths and high-degree nodes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, collect_set

from orbitscreen.runtime import materialize

# Maximum number of edges that one task holds in memory.
BLOCK_LINKS = 250_000


def connected_components(
    edges: DataFrame, edges_per_partition: int = BLOCK_LINKS
) -> DataFrame:
    """Label each ``node`` in a two-column edge list with ``root``, the smallest node in its component.

    The edges are counted and partitioned, and each task finds the components of its partition. Where partitions
    assign a node different roots, those roots are linked into a much smaller graph, which is solved recursively.
    """
    edges = materialize(edges.toDF("one", "other"))
    edge_count = edges.count()
    node_type = edges.schema["one"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}"
    if edge_count <= edges_per_partition:
        return materialize(edges.coalesce(1).mapInPandas(_find_roots_in_block, schema))

    symmetric_edges = edges.union(edges.select("other", "one"))
    partitioned = symmetric_edges.repartitionByRange(
        math.ceil(2 * edge_count / edges_per_partition), "one", "other"
    )
    # A node has at most one root per partition.
    roots = (
        partitioned.mapInPandas(_find_roots_in_block, schema)
        .groupBy("node")
        .agg(collect_set("root").alias("roots"))
    )
    roots = materialize(roots.withColumn("root", array_min("roots")))
    root_edges = roots.selectExpr(
        "root", "explode(array_remove(roots, root))"
    ).distinct()
    final_roots = connected_components(root_edges, edges_per_partition).toDF(
        "root", "final_root"
    )
    return materialize(
        roots.join(final_roots, "root", "left").selectExpr(
            "node", "coalesce(final_root, root) AS root"
        )
    )


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find within a task, returning the distinct nodes and the smallest node in each one's component."""
    codes, nodes = pd.factorize(np.concatenate([src, dst]), sort=True)
    src, dst = codes[: len(src)], codes[len(src) :]
    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return nodes, nodes[parent]


def _find_roots_in_block(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    if frames := list(batches):
        edges = pd.concat(frames)
        nodes, roots = find_component_roots(
            edges["one"].to_numpy(), edges["other"].to_numpy()
        )
        yield pd.DataFrame({"node": nodes, "root": roots})
