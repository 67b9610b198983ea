"""Token counting with a cache keyed by text digest, so the same tokenizer never encodes a text twice."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, replace, sha2, unhex

from orbitscreen.functions.evaluation import evaluate_once
from orbitscreen.llm.batches import iter_text_chunks
from orbitscreen.llm.corpus import broadcast, select_texts
from orbitscreen.llm.encoding import Encoder
from orbitscreen.llm.sieve import BitmapFilter
from orbitscreen.runtime import materialize
from orbitscreen.sources.files import FileSystem

CACHE_SCHEMA = "digest BINARY, n_tokens BIGINT"


def count_tokens(
    docs: DataFrame, tokenizer: str, cache_dir: str, unify_line_ends: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, the ``n_bytes`` and ``n_tokens`` of its normalised text, and ``was_cached``.

    Normalisation converts null to an empty string and, optionally, CRLF to LF; anything more would change the
    counts. The cache is partitioned by tokenizer version and keyed by the SHA-256 of the text. Cache misses are
    deduplicated, encoded once, and appended to the cache. Jobs may append sequentially; duplicate cache entries
    are harmless.

    An empty text has zero tokens. Duplicate rows and rows with a null id each get their own result row.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer)
    cache_path = f"{cache_dir.rstrip('/')}/tokenizer={encoder.version}"
    texts = select_texts(docs)
    if unify_line_ends:
        texts = texts.withColumn("text", replace("text", lit("\r\n"), lit("\n")))
    n_bytes = octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(
        texts.select("doc_id", _text_digest().alias("digest"), n_bytes)
    )

    digest_stats = digests.groupBy("digest").agg(count("*").alias("copies"))
    digest_stats = materialize(
        digest_stats.join(_read_cache(spark, cache_path), "digest", "left")
    )
    if not digest_stats.filter("n_tokens IS NULL").isEmpty():
        _compute_token_counts(
            _find_distinct_cache_misses(texts, digest_stats), encoder
        ).write.mode("append").parquet(cache_path)

    token_counts = digest_stats.selectExpr(
        "digest", "n_tokens IS NOT NULL AS was_cached"
    ).join(_read_cache(spark, cache_path), "digest")
    # Both sides are materialized so that Spark can split the skewed partition of a heavily duplicated text.
    return digests.join(materialize(token_counts), "digest").select(
        "doc_id", "n_bytes", "n_tokens", "was_cached"
    )


def _text_digest() -> Column:
    return unhex(sha2("text", 256))


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    exists = FileSystem(spark, cache_path).exists(cache_path)
    entries = spark.read.schema(CACHE_SCHEMA).parquet(*([cache_path] if exists else []))
    return entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))


def _find_distinct_cache_misses(texts: DataFrame, digest_stats: DataFrame) -> DataFrame:
    """Return the distinct texts that are missing from the cache.

    One bitmap filter drops nearly all cache hits, and a second lets nearly all new, unique texts skip the shuffle.
    Only the remaining texts are shuffled, for an exact lookup and deduplication.
    """
    misses, cached_or_duplicated = (
        digest_stats.filter(condition).select("digest")
        for condition in ("n_tokens IS NULL", "n_tokens >= 0 OR copies > 1")
    )
    candidate_misses, _ = BitmapFilter(misses).split(
        texts.select(evaluate_once(_text_digest()).alias("digest"), "text"),
        col("digest"),
    )
    unverified_misses, unique_misses = BitmapFilter(cached_or_duplicated).split(
        candidate_misses, col("digest")
    )
    return unique_misses.union(
        unverified_misses.distinct().join(misses, "digest", "left_semi")
    )


def _compute_token_counts(texts: DataFrame, encoder: Encoder) -> DataFrame:
    broadcast_encoder = broadcast(texts.sparkSession, encoder)

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            offsets, _ = broadcast_encoder.value.encode(chunk["text"])
            yield pa.record_batch(
                {"digest": chunk["digest"], "n_tokens": np.diff(offsets)}
            )

    return texts.mapInArrow(count_partition_tokens, CACHE_SCHEMA)
