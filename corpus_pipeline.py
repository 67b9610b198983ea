"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is checkpointed to
Parquet, so losing an executor never recomputes an earlier stage.

Stages read only ``doc_id`` and ``text``, and all but the last pass every column through unchanged, regardless of its
name. Null text is treated as empty, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orbitscreen.llm import decontamination, packing, quality, text_dedup, toxicity
from orbitscreen.llm.corpus import read_table
from orbitscreen.llm.encoding import tokenizer_path
from orbitscreen.llm.queries import IS_HELD_OUT, PACKING_TOKENIZER
from orbitscreen.runtime import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the same documents with weak labels.

    Texts with no words are dropped. Each row is scored on its own text, including duplicates and rows with a null ID.
    """
    return quality.drop_low_quality(docs, quality.fit_quality(docs))


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are toxic.

    Null labels are ignored in training. Each row is scored on its own text, including duplicates and rows with a
    null ID.
    """
    train_labels = read_table(spark, sf_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, train_labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each near-duplicate cluster.

    Texts with no words and rows with a null ID are kept without clustering. Rows with the same ID and text are
    reduced to one.
    """
    return text_dedup.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text.

    Texts with no words are kept. Each row is checked on its own text, including duplicates and rows with a null ID.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the token IDs into training sequence segments.

    Empty text produces only the end token. Every row is packed, including duplicates and rows with a null ID.
    """
    return packing.pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
