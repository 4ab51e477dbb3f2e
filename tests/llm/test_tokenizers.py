"""Test both BPE tokenizers against the Hugging Face tokenizers library as the reference implementation."""

from __future__ import annotations

import hashlib
import random
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    load_sample_documents,
)
from tidebook.llm import queries
from tidebook.llm.byte_bpe import ByteTokenizer, decode_documents, encode_documents
from tidebook.llm.merges import get_tokenizer_path
from tidebook.llm.word_bpe import WordTokenizer


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer(get_tokenizer_path(queries.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))


def make_edge_case_texts():
    """Generate random mixes of pre-tokenization edge cases, long unbroken runs and text from multiple Unicode planes."""
    rng = random.Random(1)
    parts = [
        *"ab1 .'\n\t\r\x1c\x85\xa0 ᠎Σİßé́日🙂",
        "'s",
        "'LL",
        "the",
        "  ",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(3000)]
    texts += [
        "a" * 5000,
        "=" * 97,
        " " * 300,
        "".join(rng.choices("etaoinsh", k=4000)),
        "<|startoftext|>x",
    ]
    characters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode // 5, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    return texts + [
        "a".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]


@pytest.mark.parametrize(
    ("kind", "name"),
    [(ByteTokenizer, queries.BYTE_TOKENIZER), (WordTokenizer, queries.WORD_TOKENIZER)],
)
@pytest.mark.parametrize("stretch_length", [2, 10_000])
def test_token_ids_match_reference(kind, name, stretch_length, monkeypatch):
    monkeypatch.setattr("tidebook.llm.documents._STRETCH_LENGTH", stretch_length)
    texts = make_edge_case_texts()
    path = get_tokenizer_path(name)
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    for text, actual_ids, expected_ids in zip(
        texts, kind(path).encode(pa.array(texts)).to_pylist(), expected, strict=True
    ):
        assert actual_ids == expected_ids, ascii(text)


@pytest.mark.parametrize(
    ("kind", "name"),
    [(ByteTokenizer, queries.WORD_TOKENIZER), (WordTokenizer, queries.BYTE_TOKENIZER)],
)
def test_rejects_mismatched_tokenizer_type(kind, name):
    with pytest.raises(ValueError, match="is not a"):
        kind(get_tokenizer_path(name))


def test_forced_splits_occur_within_words_but_only_at_token_boundaries(
    tokenizer, library
):
    word = "the\x01qjzxvq\x02\x03kqjxzthe"
    split_offsets = set(
        np.flatnonzero(
            tokenizer.forced_cuts(np.frombuffer(word.encode(), dtype=np.uint8))
        )
    )
    assert any(
        word[offset - 1 : offset + 1].isalpha() for offset in split_offsets - {0}
    )
    assert split_offsets <= {start for start, _ in library.encode(word).offsets}


def test_decoding_arbitrary_ids_matches_reference(tokenizer, library):
    rng = random.Random(2)
    id_sequences = [
        [rng.randrange(rng.choice([256, 50_300])) for _ in range(n % 9)]
        for n in range(500)
    ]
    decoded = tokenizer.decode(
        pa.array([*id_sequences, None, [None, -1, 64]], pa.list_(pa.int32()))
    ).to_pylist()
    assert decoded == [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_sequences),
        "",
        "a",
    ]


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), [(1, None)], []],
    ids=["odd", "only_null", "empty"],
)
def test_encode_decode_round_trip_preserves_documents(spark, tokenizer, library, rows):
    encoded_df = encode_documents(
        documents(spark, rows).selectExpr("*", "1 AS ids"), tokenizer
    )
    decoded_df = decode_documents(encoded_df, tokenizer)
    assert_extra_columns_preserved(decoded_df)
    actual = decoded_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.ids, row.decoded) == (
            library.encode(row.text or "").ids,
            row.text or "",
        )


def test_token_round_trip_query_matches_reference(spark, sample_folder, library):
    expected = []
    for doc_id, text in load_sample_documents(sample_folder):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(
        map(tuple, queries.token_round_trip(spark, sample_folder).collect())
    ) == sorted(expected)
