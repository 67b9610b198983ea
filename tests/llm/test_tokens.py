from __future__ import annotations

import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitscreen.llm import packing, queries
from orbitscreen.llm.corpus import read_table
from orbitscreen.llm.encoding import Encoder, tokenizer_path
from orbitscreen.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    random_words,
    collect_sorted_tuples,
    with_edge_case_rows,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u202f\u3000\u0301aZ1.'éΣİ中😀€à"
]
FRAGMENTS += ["'s", "  ", "word", ",", "<|endoftext|>"]


@cache
def library(name: str):
    if name == PIECES:
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    return Encoder(tokenizer_path(name))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECES])
@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
        | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    offsets, token_ids = encoder(name).encode(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(library(name), texts))


def test_encodes_unsplit_text_when_normalizer_crosses_word_boundaries(tmp_path):
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = tokenizers.normalizers.Replace("new york", "x")
    expected = tokenizer.encode("from new york today").ids
    tokenizer.enable_truncation(1)
    tokenizer.save(path := str(tmp_path / "across.json"))
    assert (
        Encoder(path).encode(pa.array(["from new york today"]))[1].tolist() == expected
    )


def test_packing_fills_sequences_and_round_trips_documents(spark):
    rows = with_edge_case_rows(
        " ".join(random_words(seed, 7 * seed + 1)) for seed in range(40)
    )
    seq_len = 100
    pieces_df = packing.pack_documents(
        documents(spark, rows), tokenizer_path(WORD_BPE), seq_len
    )
    sequences = sorted(
        packing.assemble_sequences(pieces_df, seq_len, pad_id=7).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {seq_len}

    unpacked = []
    for row in sequences:
        token_ids = np.frombuffer(row.token_ids, "<u4").tolist()
        position = 0
        assert set(token_ids[row.n_tokens :]) <= {7}
        for piece in row.boundaries:
            if piece.start == 0:
                unpacked.append((piece.doc_id, []))
            assert (piece.offset, piece.doc_id, piece.start) == (
                position,
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(
                token_ids[position : (position := position + piece.length)]
            )
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, [*library(WORD_BPE)(text or ""), 2]) for doc_id, text in rows
    )


@pytest.mark.parametrize(("document_count", "padded_length"), [(3, 16), (4, 4)])
def test_pads_only_non_power_of_two_lengths(spark, document_count, padded_length):
    pieces_df = packing.pack_documents(
        documents(spark, [(1, "")] * document_count), tokenizer_path(PIECES), 16
    )
    assert (
        len(packing.assemble_sequences(pieces_df, 16).first().token_ids)
        == 4 * padded_length
    )


def test_packing_query_reports_offsets_and_checksum_per_piece(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    packed_counts = defaultdict(int)
    tokens_by_doc = {
        row.doc_id: [*library(WORD_BPE)(row.text), 2]
        for row in read_table(spark, data_dir, "documents").collect()
    }
    for row in sorted(queries.packed_pieces(spark, data_dir).collect()):
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(tokens_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
            )
        )
        assert row.offset + row.length <= 4096
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    first_batch = with_edge_case_rows(["one text", *["a much copied text"] * 50])
    second_batch = [*first_batch, (100, "a new text"), (101, "a new text")]
    for rows, name, cached_rows in [
        (first_batch, BYTE_BPE, []),
        (second_batch, BYTE_BPE, first_batch),
        (first_batch[:2], PIECES, []),
    ]:
        counts_df = count_tokens(
            documents(spark, rows), tokenizer_path(name), str(tmp_path)
        )
        texts = [text or "" for _, text in rows]
        assert collect_sorted_tuples(counts_df) == sort_rows(
            (row[0], len(text.encode()), len(library(name)(text)), row in cached_rows)
            for row, text in zip(rows, texts)
        )
        assert spark.read.parquet(
            f"{tmp_path}/tokenizer={encoder(name).version}"
        ).count() == len(set(texts))


def test_normalizes_line_endings_when_enabled(spark, tmp_path):
    docs_df = documents(spark, [(1, "a\r\nb"), (2, "a\nb")])
    counts_df = count_tokens(
        docs_df, tokenizer_path(BYTE_BPE), str(tmp_path), unify_line_ends=True
    )
    assert collect_sorted_tuples(counts_df) == [(1, 3, 3, False), (2, 3, 3, False)]


def test_packing_and_token_counting_handle_empty_input(spark, tmp_path):
    assert packing.pack_documents(
        documents(spark, []), tokenizer_path(WORD_BPE)
    ).isEmpty()
    assert count_tokens(
        documents(spark, []), tokenizer_path(BYTE_BPE), str(tmp_path)
    ).isEmpty()
