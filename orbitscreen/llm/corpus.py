"""Corpus table access and helpers shared by multiple operators."""

import pickle
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, count, lit, xxhash64

from orbitscreen.llm.batches import CHUNK_BYTES, iter_text_chunks
from orbitscreen.runtime import materialize_lookup, repartition_small_scan
from orbitscreen.sources.inputs import input_path

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``2 * CHUNK_BYTES``, unless the session already configures a limit.

    The default allows 64 MB per batch, and each task holds several copies off-heap.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, 2 * CHUNK_BYTES)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(input_path(data_dir, table_name))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (nulls become empty strings), repartitioning small scans to use every core."""
    limit_arrow_batches(docs_df.sparkSession)
    return repartition_small_scan(
        docs_df.selectExpr(
            "CAST(doc_id AS BIGINT) AS doc_id", "coalesce(text, '') AS text"
        )
    )


def filter_by_text(
    docs_df: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Filter rows by applying ``predicate`` to text chunks. Only text goes to Python; the filter needs no shuffle."""

    @arrow_udf("BOOLEAN")
    def is_accepted(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks(
            [pa.record_batch({"text": texts.fill_null("")})], chunk_bytes
        )
        return pa.array(np.concatenate([predicate(chunk["text"]) for chunk in chunks]))

    limit_arrow_batches(docs_df.sparkSession)
    return repartition_small_scan(docs_df).filter(is_accepted("text"))


def bounded_sample(df: DataFrame, key_column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` narrow rows by key hash, so that the result is independent of partitioning."""
    return df.orderBy(xxhash64(key_column), *df.columns).limit(max_rows)


def with_representatives(df: DataFrame) -> DataFrame:
    """Add the minimum ``id`` and the row count per ``digest`` as the columns ``representative`` and ``copies``.

    A row with a null digest is its own representative. Only duplicate digests are joined back, so a very large
    duplicate group is aggregated map-side and never shuffled into a single task.
    """
    digest_groups = df.filter("digest IS NOT NULL").groupBy("digest")
    duplicates_df = digest_groups.agg(
        F.min("id").alias("representative"), count("*").alias("copies")
    ).filter("copies > 1")
    defaults = {
        "representative": coalesce("representative", "id"),
        "copies": coalesce("copies", lit(1)),
    }
    return df.join(materialize_lookup(duplicates_df), "digest", "left").withColumns(
        defaults
    )


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to all workers, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
