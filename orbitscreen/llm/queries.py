"""Named queries that each run one operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from orbitscreen.llm import (
    chat,
    decontamination,
    embedding_dedup,
    html_extraction,
    licenses,
    packing,
    quality,
    text_dedup,
    token_counts,
    toxicity,
)
from orbitscreen.llm.corpus import read_table
from orbitscreen.llm.encoding import tokenizer_path
from orbitscreen.runtime import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
# Selects the 20% of documents whose labels are held out for evaluation.
IS_HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(PACKING_TOKENIZER)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word overlap with the benchmark and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.measure_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "longest_match",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a cluster of near-duplicates with the same label."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of near-duplicates."""
    return text_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting from an empty cache."""
    docs = read_table(spark, data_dir, "documents")
    cache_dir = new_scratch_path(spark, "token-counts")
    counts = token_counts.count_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER), cache_dir
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples. Held-out labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(f"NOT {IS_HELD_OUT}"))
    )
    prediction_sql = f"CAST(score >= {toxicity.THRESHOLD} AS INT) AS predicted"
    return scores.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", prediction_sql, "evidence"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained only on heuristic labels, and flag rows that meet the threshold."""
    docs = read_table(spark, data_dir, "documents")
    scores = quality.score_quality(docs, quality.fit_quality(docs))
    return scores.withColumn("kept", col("score") >= quality.THRESHOLD)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with explicit article markup."""
    pages = read_table(spark, data_dir, "pages")
    texts = html_extraction.extract_text(
        pages, html_extraction.fit_content_model(pages)
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text, with the spans of the assistant turns."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))
