"""Sequence packing: concatenate the token ids of all documents and split them into fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from orbitscreen.llm.batches import bytes_to_array, iter_text_chunks
from orbitscreen.llm.corpus import broadcast, select_texts
from orbitscreen.llm.encoding import Encoder
from orbitscreen.runtime import materialize_lookup, stored

SEQUENCE_TOKENS = 4096
END_ID = 2

# Token ids are stored as little-endian uint32 so that a trainer can memory-map them directly.
ID_TYPE = "<u4"
ID_BYTES = 4


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    sequence_length: int = SEQUENCE_TOKENS,
    eos_id: int = END_ID,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece. Only the last sequence can be partial.

    Each row has the ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` within that sequence, and its ``token_ids``.

    The first pass persists each document's token ids and partition-local offset. The second converts these to global
    offsets with a prefix sum over the partition totals, so the token ids are never sorted. Both passes use the
    persisted partition ids, which keeps them consistent across task retries.

    A null or empty text is encoded as just ``eos_id``. Every row is packed, including duplicates and null ids.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    encoded = stored(_encode_texts(select_texts(docs), tokenizer, eos_id), "token-ids")
    partition_totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    # This unpartitioned window only processes one row per input partition.
    partition_start = F.sum("total").over(Window.orderBy("part")) - col("total")
    doc_spans = encoded.join(
        materialize_lookup(
            partition_totals.select("part", partition_start.alias("part_start"))
        ),
        "part",
    )
    doc_spans = doc_spans.selectExpr(
        "*",
        "part_start + in_part AS begins",
        "part_start + in_part + doc_tokens AS ends",
    )

    size = int(sequence_length)
    pieces = doc_spans.selectExpr(
        "*",
        f"explode(sequence(begins DIV {size}, (ends - 1) DIV {size})) AS sequence_id",
    )
    sequence_start = col("sequence_id") * size
    piece_start = greatest("begins", sequence_start)
    start = piece_start - col("begins")
    length = least("ends", sequence_start + size) - piece_start
    token_ids = substring(
        "token_ids", (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int")
    )
    return pieces.select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        token_ids.alias("token_ids"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into one row per sequence, with ``n_tokens``, ``token_ids`` and document ``boundaries``.

    A short sequence is padded to ``sequence_length``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["token_ids"])
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_length
    )
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(token_ids, (padded_length * ID_BYTES).cast("int"), padding).alias(
            "token_ids"
        ),
        transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
            "boundaries"
        ),
    )


def _encode_texts(texts: DataFrame, tokenizer: str, eos_id: int) -> DataFrame:
    encoder = broadcast(texts.sparkSession, Encoder(tokenizer))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_start = 0
        for chunk in iter_text_chunks(batches):
            offsets, token_ids = encoder.value.encode(chunk["text"])
            token_ids = np.insert(token_ids.astype(ID_TYPE), offsets[1:], eos_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "part": np.full(
                        len(chunk), TaskContext.get().partitionId(), np.int32
                    ),
                    "in_part": chunk_start + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "token_ids": bytes_to_array(
                        token_ids, offsets * ID_BYTES, pa.binary()
                    ),
                }
            )
            chunk_start += offsets[-1]

    schema = (
        "doc_id BIGINT, part INT, in_part BIGINT, doc_tokens BIGINT, token_ids BINARY"
    )
    return texts.mapInArrow(encode_partition, schema)
