"""Near-duplicate detection: LSH banding of SetSketch registers, a likelihood filter, then exact Jaccard verification."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit

from orbitscreen.llm import set_sketch
from orbitscreen.llm.batches import (
    CHUNK_BYTES,
    bytes_to_array,
    counts_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    split_by_weight,
    iter_text_chunks,
    to_utf8_buffer,
)
from orbitscreen.llm.corpus import select_texts, with_representatives
from orbitscreen.llm.sieve import BitmapFilter, bitmap_filtered_join
from orbitscreen.llm.tiles import get_block_slices, compare_in_tiles, seats
from orbitscreen.operators.components import connected_components, find_component_roots
from orbitscreen.runtime import materialize_lookup, materialize, stored

# Block sizes within a tile: sketches for sketch comparison, shingles and documents for exact verification.
BLOCK_SKETCHES = 1_024
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 512
# A pair is verified unless its sketches are e^12 times more likely below the threshold. This misses one link in a million.
MAX_LOG_RATIO = 12

_LINKS = "one BIGINT, other BIGINT"
_PAIRS_AT_ONCE = 4_096
_CELLS_AT_ONCE = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    With the default LSH bands, a pair at exactly 75% has a two-in-a-million chance of matching on no band.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 48
    band_registers: int = 5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    Text is split on ASCII whitespace, with A-Z lowercased. Documents with identical shingle sets are collapsed to one
    representative, and documents that match on a band of registers share an LSH bucket. Each document is first
    compared with the most frequent leader (minimum id) of its buckets, which clusters near-duplicates at one
    comparison per member. Buckets that remain oversized are pruned of members that provably have no link there.
    Buckets that still span several connected components are compared pairwise, in tiles. Every link is verified
    against the full shingle sets.

    Rows with no words or a null id are never linked and are always kept. Rows that share an id are treated as one
    document, which has the links of all of its texts.
    """
    texts = select_texts(docs)
    doc_sketches = with_representatives(stored(sketches(texts, similarity), "sketches"))
    representatives = doc_sketches.filter("digest IS NOT NULL AND id = representative")
    # Deduplicate rows repeated with the same id, which would otherwise represent their set more than once.
    unique_sketches = representatives.filter("copies = 1").union(
        representatives.filter("copies > 1").distinct()
    )
    unique_sketches = unique_sketches.select("id", "n_shingles", "registers")
    buckets = _build_lsh_buckets(unique_sketches, similarity)

    def verify_leader_links(leaders: DataFrame) -> DataFrame:
        return materialize(
            _find_verified_links(
                _build_star_groups(leaders), unique_sketches, texts, similarity
            )
        )

    links = verify_leader_links(
        _find_candidate_links(
            _build_star_groups(_find_most_frequent_leaders(buckets)),
            unique_sketches,
            similarity,
        )
    )
    components = _build_component_lookup(links)
    if not (
        oversized_groups := _find_oversized_groups(_with_component(buckets, components))
    ).isEmpty():
        candidates = _prune_candidates(
            _with_component(buckets.join(oversized_groups, "group"), components),
            unique_sketches,
            texts,
            similarity,
        )
        links = links.union(
            verify_leader_links(candidates.groupBy("id").agg(F.min("smallest")["id"]))
        )
        components = _build_component_lookup(links)
        buckets = buckets.join(oversized_groups, "group", "left_anti").unionByName(
            candidates, allowMissingColumns=True
        )
    candidate_components = connected_components(
        _find_candidate_links(
            _with_component(buckets, components), unique_sketches, similarity
        )
    )
    links = links.union(
        _find_verified_links(
            _with_component(candidate_components.toDF("id", "group"), components),
            unique_sketches,
            texts,
            similarity,
        )
    )

    duplicate_links = doc_sketches.filter("id != representative").select(
        "id", "representative"
    )
    roots = connected_components(links.union(duplicate_links)).toDF("id", "root")
    return doc_sketches.join(materialize_lookup(roots), "id", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(root, id) AS component_id",
        "coalesce(root = id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` keeps, deduplicated by id and text.

    Only the few documents that might be dropped are shuffled.
    """
    grouped_by_id = find_near_duplicates(docs, similarity).groupBy(
        col("doc_id").alias("id")
    )
    dedup_status = grouped_by_id.agg(
        expr("bool_and(kept) AS kept"), expr("count(*) AS repeats")
    )
    duplicates = materialize(dedup_status.filter("NOT kept OR repeats > 1"))
    candidates, unaffected = BitmapFilter(duplicates.select("id")).split(
        docs, docs["doc_id"].cast("long")
    )
    retained = candidates.join(
        duplicates,
        (candidates["doc_id"] == duplicates["id"]) & ~duplicates["kept"],
        "left_anti",
    )
    return unaffected.union(retained.dropDuplicates(["doc_id", "text"]))


def sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each text's ``id``, ``n_shingles``, ``registers`` and shingle set ``digest`` (null if it can't be linked)."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            offsets, shingles = set_sketch.build_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            registers = set_sketch.compute_registers(
                offsets, shingles, similarity.registers
            )
            digests = [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
            yield pa.record_batch(
                {
                    "id": chunk["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "registers": bytes_to_array(
                        registers,
                        np.arange(len(chunk) + 1) * registers[0].nbytes,
                        pa.binary(),
                    ),
                }
            )

    doc_sketches = texts.mapInArrow(
        sketch_partition,
        "id BIGINT, n_shingles BIGINT, digest BINARY, registers BINARY",
    )
    return doc_sketches.withColumn(
        "digest", expr("if(n_shingles > 0 AND id IS NOT NULL, digest, NULL)")
    )


def _build_lsh_buckets(
    unique_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the members of each LSH bucket (``group``) that has multiple ids, with its minimum id as ``leader``."""
    band_bytes = similarity.band_registers * np.dtype(set_sketch.REGISTER_TYPE).itemsize
    bands = unique_sketches.selectExpr(
        "*", f"explode(sequence(0, {similarity.bands - 1})) AS band"
    )
    members = bands.selectExpr(
        f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS group",
        "id",
    )
    groups = members.groupBy("group").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    return materialize(
        members.join(
            materialize_lookup(groups.filter("leader < last").drop("last")), "group"
        )
    )


def _find_most_frequent_leaders(buckets: DataFrame) -> DataFrame:
    """Return each document's most frequent bucket leader, excluding itself."""
    leader_counts = buckets.filter("id != leader").groupBy("id", "leader").count()
    return leader_counts.groupBy("id").agg(
        expr("min_by(leader, struct(-count, leader)) AS leader")
    )


def _build_star_groups(leaders: DataFrame) -> DataFrame:
    """Build one group per leader. Its followers share a ``kin`` value, so they aren't compared with each other."""
    followers = materialize(leaders.toDF("id", "group").filter("id != group"))
    return followers.selectExpr("*", "1L AS kin").union(
        followers.selectExpr("group", "group", "0L").distinct()
    )


def _build_component_lookup(links: DataFrame) -> DataFrame:
    return materialize_lookup(connected_components(links).toDF("id", "family"))


def _find_oversized_groups(members: DataFrame) -> DataFrame:
    """Return the groups with more than ``BLOCK_SKETCHES`` members outside their largest component."""
    groups = (
        members.groupBy("group", "kin")
        .count()
        .groupBy("group")
        .agg(expr("sum(count) - max(count) AS others"))
    )
    return materialize_lookup(
        groups.filter(col("others") > BLOCK_SKETCHES).select("group")
    )


def _prune_candidates(
    members: DataFrame,
    unique_sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return members of oversized buckets that could still link to another component, with the bucket's ``smallest`` set.

    Oversized buckets are caused by boilerplate shared across many different documents. A document's overlap with
    another component is bounded by the number of its shingles that occur in any other component. If that bound is too
    low even against the smallest set in its bucket, it has no link there. The remaining members are most likely to
    link to that smallest set.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            offsets, shingles = set_sketch.build_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            yield chunk.drop_columns("text").take(
                offsets_to_segment_ids(offsets)
            ).append_column("shingle", shingles.view(np.int64))

    members = materialize(
        members.join(unique_sketches.select("id", "n_shingles"), "id")
    )
    member_texts = bitmap_filtered_join(
        texts.toDF("id", "text"), members.select("id", "kin").distinct(), "id"
    )
    member_shingles = stored(
        member_texts.mapInArrow(
            explode_shingles, "id BIGINT, kin BIGINT, shingle BIGINT"
        ),
        "shingles",
    )
    common_shingles = (
        member_shingles.groupBy("shingle")
        .agg(expr("min(kin) < max(kin) AS is_common"))
        .filter("is_common")
    )
    common_counts = (
        member_shingles.join(materialize_lookup(common_shingles), "shingle")
        .groupBy("id")
        .agg(count("*").alias("n_common"))
    )
    smallest_sets = members.groupBy("group").agg(
        expr("min(struct(n_shingles, id)) AS smallest")
    )

    percent = similarity.percent
    min_match_size = f"greatest(smallest.n_shingles, {percent} * n_shingles DIV 100)"
    member_stats = members.join(common_counts, "id").join(
        materialize_lookup(smallest_sets), "group"
    )
    candidates = member_stats.filter(
        f"{100 + percent} * n_common >= {percent} * (n_shingles + {min_match_size})"
    )
    return materialize(candidates.select("group", "id", "smallest"))


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    return members.join(components, "id", "left").selectExpr(
        "id", "group", "coalesce(family, id) AS kin"
    )


def _find_candidate_links(
    members: DataFrame, unique_sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return links connecting the members of each group whose sketches indicate they may meet the threshold."""
    tiled_sketches = unique_sketches.join(
        materialize_lookup(seats(members.withColumn("load", lit(1)), BLOCK_SKETCHES)),
        "id",
    )
    return compare_in_tiles(
        tiled_sketches, partial(_compare_sketches, similarity), _LINKS
    ).distinct()


def _find_verified_links(
    members: DataFrame,
    unique_sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return links connecting group members that pass the exact Jaccard check. Only member texts are shuffled."""
    load = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)).alias("load")
    members = materialize(members.join(unique_sketches.select("id", load), "id"))
    tiled_texts = bitmap_filtered_join(
        texts.toDF("id", "text"), seats(members, BLOCK_SHINGLES), "id"
    )
    return compare_in_tiles(tiled_texts, partial(_compare_sets, similarity), _LINKS)


def _compare_sketches(
    similarity: SimilarityConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    ids, component_ids, sizes = (
        rows[name].to_numpy() for name in ("id", "kin", "n_shingles")
    )
    registers = np.frombuffer(
        to_utf8_buffer(rows["registers"])[0], set_sketch.REGISTER_TYPE
    ).reshape(len(rows), -1)
    # Pair each row in a tile's first block with the rows in its second block that come after it.
    starts, second_starts, ends = bounds.T
    first_block_sizes = np.where(second_starts == starts, ends, second_starts) - starts
    first_block_rows = concat_ranges(starts, first_block_sizes)
    right_starts = np.maximum(
        np.repeat(second_starts, first_block_sizes), first_block_rows + 1
    )
    pair_counts = np.repeat(ends, first_block_sizes) - right_starts

    for start, end in split_by_weight(pair_counts, 64 * _PAIRS_AT_ONCE):
        left = np.repeat(first_block_rows[start:end], pair_counts[start:end])
        right = concat_ranges(right_starts[start:end], pair_counts[start:end])
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        is_candidate = (component_ids[left] != component_ids[right]) & (
            100 * min_sizes >= similarity.percent * max_sizes
        )
        for pair_indices in np.array_split(
            np.flatnonzero(is_candidate), is_candidate.sum() // _PAIRS_AT_ONCE + 1
        ):
            left_batch = left[pair_indices]
            right_batch = right[pair_indices]
            _, log_ratio = set_sketch.estimate_jaccard(
                registers[left_batch],
                registers[right_batch],
                sizes[left_batch],
                sizes[right_batch],
                similarity.percent / 100,
            )
            is_candidate[pair_indices] = log_ratio <= MAX_LOG_RATIO
        yield _build_spanning_links(ids, left[is_candidate], right[is_candidate])


def _compare_sets(
    similarity: SimilarityConfig, rows: pa.RecordBatch, bounds: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield links based on exact Jaccard similarity within each tile. Small tiles are batched for shingling."""
    text_offsets = counts_to_offsets(pc.binary_length(rows["text"]).to_numpy())
    for start, end in split_by_weight(
        text_offsets[bounds[:, 2]] - text_offsets[bounds[:, 0]], CHUNK_BYTES
    ):
        chunk = rows[bounds[start, 0] : bounds[end - 1, 2]]
        offsets, shingles = set_sketch.build_shingle_sets(
            chunk["text"], similarity.shingle_words
        )
        component_ids = chunk["kin"].to_numpy()
        sizes = np.diff(offsets)
        links = []
        for tile_bounds in bounds[start:end] - bounds[start, 0]:
            left, right = get_block_slices(*tile_bounds)
            overlap = _intersection_sizes(offsets, shingles, left, right)
            is_similar = 100 * overlap >= similarity.percent * (
                sizes[left, None] + sizes[right] - overlap
            )
            pairs = np.argwhere(
                is_similar
                & (overlap > 0)
                & (component_ids[left, None] != component_ids[right])
            )
            links.append(pairs + [left.start, right.start])
        yield _build_spanning_links(chunk["id"].to_numpy(), *np.concatenate(links).T)


def _intersection_sizes(
    offsets: np.ndarray, shingles: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Compute intersection sizes by multiplying two blocks' incidence matrices, omitting shingles unique to one set."""
    start, end = left.start, right.stop
    tile_shingles = shingles[offsets[start] : offsets[end]]
    order = np.argsort(tile_shingles)
    is_first = np.append(True, np.diff(tile_shingles[order]) != 0)[: len(tile_shingles)]
    is_shared = ~(is_first & np.roll(is_first, -1))
    row_indices = offsets_to_segment_ids(offsets[start : end + 1])[order[is_shared]]
    col_indices = np.cumsum(is_first[is_shared]) - 1

    sizes = np.zeros((left.stop - start, end - right.start), np.int64)
    n_cols = col_indices.max(initial=-1) + 1
    step = _CELLS_AT_ONCE // (end - start) + 1
    for col_start in range(0, n_cols, step):
        chunk = slice(*np.searchsorted(col_indices, [col_start, col_start + step]))
        incidence = np.zeros((end - start, min(n_cols - col_start, step)), np.float32)
        incidence[row_indices[chunk], col_indices[chunk] - col_start] = 1
        sizes += (
            incidence[: left.stop - start] @ incidence[right.start - start :].T
        ).astype(np.int64)
    return sizes


def _build_spanning_links(
    ids: np.ndarray, one: np.ndarray, other: np.ndarray
) -> pa.RecordBatch:
    """Reduce linked row pairs to one link from each row's id to the minimum id in its connected component."""
    rows, roots = find_component_roots(one, other)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids[rows])
    needs_link = ids[rows] != min_ids[roots]
    return pa.record_batch(
        {"one": ids[rows[needs_link]], "other": min_ids[roots[needs_link]]}
    )
