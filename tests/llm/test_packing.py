"""Test Hilbert curve ordering and sequence packing."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_documents, load_sample_documents
from tidebook.llm import queries
from tidebook.llm.hilbert import hilbert_keys
from tidebook.llm.merges import get_tokenizer_path
from tidebook.llm.packing import (
    assemble_sequences,
    compute_document_hilbert_keys,
    pack_documents,
)
from tidebook.llm.word_bpe import WordTokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(get_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        get_tokenizer_path(queries.WORD_TOKENIZER)
    )
    return lambda text: (
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        1,
    )


def validate_and_sort_pieces(pieces, sequence_length):
    """Assert that the pieces fill the sequences contiguously and return them sorted by sequence and offset."""
    position = 0
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    for piece in sorted_pieces:
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_hilbert_order_clusters_documents_by_topic():
    rng = np.random.default_rng(1)
    topics = rng.integers(10, size=500)
    token_ids = np.concatenate(
        [topic * 1000 + rng.integers(100, size=300) for topic in topics]
    )
    ordered_topics = topics[
        np.argsort(
            compute_document_hilbert_keys(token_ids, np.full(500, 300), dimensions=4)
        )
    ]
    assert np.mean([left == right for left, right in pairwise(ordered_topics)]) > 0.8


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer, ids_of, no_broadcasts
):
    rows = make_edge_case_documents()
    pieces_df = pack_documents(
        documents(spark, rows), tokenizer, end_id=1, sequence_length=100
    )
    sorted_pieces = validate_and_sort_pieces(pieces_df.collect(), 100)
    reconstructed = []
    for piece in sorted_pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.start, piece.length) == (
            len(reconstructed[-1][2]),
            len(piece.ids),
        )
        reconstructed[-1][2].extend(piece.ids)
    expected = Counter(
        (doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in rows
    )
    assert (
        Counter(
            (doc_id, num_tokens, tuple(token_ids))
            for doc_id, num_tokens, token_ids in reconstructed
        )
        == expected
    )
    assert [piece.curve_key for piece in sorted_pieces] == sorted(
        piece.curve_key for piece in sorted_pieces
    )

    token_stream = [token for piece in sorted_pieces for token in piece.ids]
    sequences = (
        assemble_sequences(pieces_df, pad_id=0, sequence_length=100)
        .orderBy("sequence_id")
        .collect()
    )
    assert [
        token for sequence in sequences for token in sequence.ids
    ] == token_stream + [0] * (-len(token_stream) % 100)


def test_last_sequence_with_power_of_two_length_is_not_padded(spark, tokenizer):
    pieces_df = pack_documents(
        documents(spark, [(1, None), (2, "")]), tokenizer, end_id=70_000
    )
    assert assemble_sequences(pieces_df, pad_id=0).collect() == [
        (0, [70_000, 70_000], 2, [1, 2], [0, 1])
    ]


def test_long_document_is_not_copied_per_piece(spark, tokenizer):
    pieces_df = pack_documents(
        documents(spark, [(1, "word " * 1_000_000)]),
        tokenizer,
        end_id=1,
        sequence_length=16,
    )
    assert pieces_df.selectExpr("count(*)", "sum(size(ids))").first() == (
        62_501,
        1_000_001,
    )


def test_empty_input_returns_no_pieces(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, end_id=1).collect() == []


def test_report_covers_every_token_exactly_once(spark, sample_folder, ids_of):
    tokens_by_doc = {
        doc_id: ids_of(text) for doc_id, text in load_sample_documents(sample_folder)
    }
    report_df = queries.packed_pieces(spark, sample_folder)
    token_counts = Counter()
    assert {sql_type for _, sql_type in report_df.dtypes} == {"bigint"}
    for piece in validate_and_sort_pieces(report_df.collect(), 2048):
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.start, piece.doc_tokens) == (
            token_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{len(piece_tokens)}I", *piece_tokens)
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
