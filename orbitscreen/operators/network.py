"""Graph analysis of meetings (close approaches): clusters and debris cascade reachability.

Satellite trains form paths of hundreds of edges, far too many to run one Spark stage per hop. Both algorithms
therefore partition the edges into blocks of bounded size. Each task traverses every path within its block,
and Spark merges the per-block results until they converge.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from orbitscreen.functions.curve import z_order
from orbitscreen.functions.geometry import XYZ
from orbitscreen.functions.scales import SCREENING_RADIUS_KM
from orbitscreen.functions.text import is_debris
from orbitscreen.operators.components import connected_components
from orbitscreen.operators.proximity import symmetrize_pairs, find_close_pairs
from orbitscreen.operators.screening import PAIR_KEYS, with_pair_numbers
from orbitscreen.runtime import (
    materialize_lookup,
    materialize,
    stored,
    get_target_parallelism,
)

# Maximum number of edges that one task holds in memory.
BLOCK_LINKS = 250_000

_UNREACHED = 2**31 - 1
_ENDS = ("target_number", "threat_number")
_OBJECT = ["run_date", "satellite_number"]


def find_clusters(meetings: DataFrame) -> DataFrame:
    """Return the cluster ID (its lowest satellite number) and cluster size for each night and satellite in a meeting."""
    # The date prefix is always ten characters, so node IDs within a night sort by satellite number.
    roots = connected_components(
        meetings.selectExpr(*(f"concat(string(run_date), {end})" for end in _ENDS)),
        BLOCK_LINKS,
    )
    # Salt the key so that a very large cluster does not skew the count or the join back to its members.
    members = roots.selectExpr(
        "date(left(node, 10)) AS run_date",
        "substr(node, 11) AS satellite_number",
        "substr(root, 11) AS cluster_number",
        f"pmod(hash(node), {get_target_parallelism(meetings.sparkSession)}) AS share",
    )
    salted_key = ["run_date", "cluster_number", "share"]
    cluster_size = F.sum("count").over(Window.partitionBy("run_date", "cluster_number"))
    sizes = (
        members.groupBy(salted_key)
        .count()
        .select(*salted_key, cluster_size.alias("cluster_size"))
    )
    return members.join(sizes, salted_key).select(
        *_OBJECT, "cluster_number", "cluster_size"
    )


def get_debris_numbers(positions: DataFrame) -> DataFrame:
    """Return the distinct satellite numbers that have a debris name in at least one row."""
    return (
        positions.where(is_debris("satellite_name"))
        .select("satellite_number")
        .distinct()
    )


def meetings_with_spatial_key(
    positions: DataFrame, radius_km: float = SCREENING_RADIUS_KM
) -> DataFrame:
    """Return the same pairs as ``screening.meetings``, with a Z-order sort key in ``place``."""
    pairs = with_pair_numbers(find_close_pairs(positions, radius_km)).groupBy(PAIR_KEYS)
    midpoints = pairs.agg(
        *(expr(f"min(target.{axis} / 2 + threat.{axis} / 2) AS {axis}") for axis in XYZ)
    )
    return midpoints.select(
        *PAIR_KEYS, struct(z_order(radius_km).alias("curve"), *XYZ).alias("place")
    )


def compute_cascade_reach(meetings: DataFrame, debris: DataFrame) -> DataFrame:
    """Find the non-debris objects reachable from debris through a chronological path of meetings.

    Returns the first date each object is reached, with the fewest ``hops`` and lowest origin number on that date.

    A connected component that fits in one block is resolved in a single pass, regardless of path length. Oversized
    components are split by night and, if present, by ``place``. Each time a shortest path crosses a block boundary,
    another pass is needed, but only the blocks with improved paths are recomputed.
    """
    meetings = (
        meetings
        if "place" in meetings.columns
        else meetings.withColumn("place", lit(0))
    )
    links = _assign_blocks(
        materialize(_build_candidate_edges(meetings, materialize_lookup(debris)))
    )
    paths = _with_best_path(_search(links))
    resolved_paths = paths.where("NOT is_cut")
    paths = paths.where("is_cut")
    while not (
        stale := materialize_lookup(
            paths.where("leads_on AND own > best").select("block").distinct()
        )
    ).isEmpty():
        best_paths = paths.selectExpr(
            "block", "run_date", "satellite_number AS target_number", "best"
        )
        seeded_links = links.join(stale, "block").join(
            best_paths.join(stale, "block"), ["block", "run_date", "target_number"]
        )
        updated_paths = _search(seeded_links.withColumn("chain", col("best")))
        paths = _with_best_path(
            paths.drop("best")
            .join(stale, "block", "left_anti")
            .unionByName(updated_paths)
        )

    reached = resolved_paths.unionByName(paths).where(
        f"best.hops > 0 AND best.hops < {_UNREACHED}"
    )
    first_reached = reached.groupBy("satellite_number").agg(
        expr("min(struct(run_date, best)) AS first")
    )
    return first_reached.selectExpr(
        "satellite_number",
        "first.run_date AS reached_on",
        "first.best.hops",
        "first.best.origin AS origin_number",
    )


def _build_candidate_edges(meetings: DataFrame, debris: DataFrame) -> DataFrame:
    """Build the target-to-threat edges that a shortest path could use, initialising ``chain`` on edges from debris.

    Edges into debris are pruned because a shorter path starts there. Once debris has met an object directly,
    any indirect path is longer, so edges into it from non-debris objects are also pruned from that date on.
    """
    links = symmetrize_pairs(meetings.select(*PAIR_KEYS, "place"), *_ENDS).join(
        debris.toDF("threat_number"), "threat_number", "anti"
    )
    initial_path_sql = "struct(0 AS hops, satellite_number AS origin) AS chain"
    sources = debris.selectExpr("satellite_number AS target_number", initial_path_sql)
    links = materialize(links.join(sources, "target_number", "left"))
    direct_hits = (
        links.where("chain IS NOT NULL")
        .groupBy("threat_number")
        .agg(expr("min(run_date) AS hit_on"))
    )
    links = links.join(materialize_lookup(direct_hits), "threat_number", "left")
    return links.where("chain IS NOT NULL OR hit_on IS NULL OR run_date < hit_on").drop(
        "hit_on"
    )


def _assign_blocks(links: DataFrame) -> DataFrame:
    """Assign each edge a ``block`` and flag oversized components as ``is_cut``. Debris does not connect components."""
    non_debris_links = (
        links.where("chain IS NULL").select(least(*_ENDS), greatest(*_ENDS)).distinct()
    )
    roots = connected_components(non_debris_links, BLOCK_LINKS).toDF(
        "threat_number", "root"
    )
    with_roots = materialize(
        links.join(roots, "threat_number", "left").withColumn(
            "root", coalesce("root", _ENDS[1])
        )
    )
    oversized = (
        with_roots.groupBy("root")
        .count()
        .where(f"count > {BLOCK_LINKS}")
        .selectExpr("root", "true AS is_cut")
    )
    flagged = with_roots.join(materialize_lookup(oversized), "root", "left").fillna(
        False, ["is_cut"]
    )
    split_keys = (
        when(col("is_cut"), col(name)) for name in ("run_date", "place", *_ENDS)
    )
    num_blocks = max(math.ceil(with_roots.count() / BLOCK_LINKS), 2)
    return materialize(
        flagged.repartitionByRange(num_blocks, "root", *split_keys).withColumn(
            "block", spark_partition_id()
        )
    )


def _search(links: DataFrame) -> DataFrame:
    """Find the block-local shortest path (``own``) per night and object. ``leads_on`` flags objects with outgoing edges."""
    schema = """block INT, is_cut BOOLEAN, run_date DATE, satellite_number STRING,
        leads_on BOOLEAN, hops INT, origin STRING"""
    partitioned = links.select("block", "is_cut", *PAIR_KEYS, "chain.*").repartition(
        get_target_parallelism(links.sparkSession), "block"
    )
    paths = partitioned.groupBy("block", "is_cut").applyInPandas(
        _extend_paths_in_block, schema
    )
    return paths.selectExpr("* EXCEPT (hops, origin)", "struct(hops, origin) AS own")


def _with_best_path(paths: DataFrame) -> DataFrame:
    """Add ``best``, the shortest path across all blocks as of each night. Expects one row per object, block and night."""
    cumulative_window = Window.partitionBy("satellite_number").orderBy("run_date")
    return stored(
        paths.withColumn("best", F.min("own").over(cumulative_window)), "chains"
    )


def _extend_paths_in_block(block: pd.DataFrame) -> pd.DataFrame:
    """Extend known paths night by night with Dijkstra's algorithm, encoding (hops, origin) as one integer cost."""
    indices, numbers = pd.factorize(
        pd.concat([block[_ENDS[0]], block[_ENDS[1]], block.origin.fillna("")]),
        sort=True,
    )
    src_ids, dst_ids, origin_ids = indices.reshape(3, -1)
    hop_cost = len(numbers)
    initial_costs = (
        block.hops.fillna(_UNREACHED).to_numpy(np.int64) * hop_cost + origin_ids
    )
    best_costs = np.full(hop_cost, _UNREACHED * hop_cost)
    nightly_results = []
    for run_date, row_indices in sorted(block.groupby("run_date").indices.items()):
        sources = src_ids[row_indices]
        destinations = dst_ids[row_indices]
        np.minimum.at(best_costs, sources, initial_costs[row_indices])
        adjacency = defaultdict(list)
        for src, dst in zip(sources.tolist(), destinations.tolist()):
            adjacency[src].append(dst)
        queue = sorted((int(best_costs[src]), src) for src in adjacency)
        while queue:
            cost, src = heapq.heappop(queue)
            for dst in adjacency.pop(src, ()):
                if cost + hop_cost < best_costs[dst]:
                    best_costs[dst] = cost + hop_cost
                    heapq.heappush(queue, (cost + hop_cost, dst))

        nodes = np.union1d(sources, destinations)
        hops = (best_costs[nodes] // hop_cost).astype(np.int32)
        origins = np.where(hops < _UNREACHED, numbers[best_costs[nodes] % hop_cost], "")
        columns = {
            "satellite_number": numbers[nodes],
            "leads_on": np.isin(nodes, sources),
            "hops": hops,
            "origin": origins,
        }
        nightly_results.append(pd.DataFrame({"run_date": run_date, **columns}))
    return pd.concat(nightly_results).assign(
        block=block["block"].iloc[0], is_cut=block["is_cut"].iloc[0]
    )
