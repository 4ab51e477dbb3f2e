"""Test the counting quotient filter, and check exact deduplication against a group-by reference."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, run_duckdb_query
from tidebook.llm import queries, queries_sql
from tidebook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tidebook.llm.quotient_filter import CountingQuotientFilter

ROWS = [
    *make_edge_case_documents(),
    (20, "É"),
    (21, "é"),
    (30, "twin"),
    (30, "twin"),
    (30, "TWIN"),
]
ROWS += [(100 + n, generate_text(n % 40 if n % 3 else 0, 5)) for n in range(150)]
MULTISETS = st.dictionaries(st.integers(0, 2**62), st.integers(1, 300))


def normalize_case(text):
    return (text or "").encode().lower()


def max_id_by_text(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(normalize_case(text), []).append(doc_id)
    return {
        text: max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for text, ids in ids_by_text.items()
    }


@settings(deadline=None)
@given(st.integers(1, 62), st.lists(MULTISETS, min_size=1, max_size=4))
def test_serialized_filters_of_any_size_merge_losslessly(bits, partitions):
    multisets = [
        np.array(
            [key % 2**bits for key in Counter(partition).elements()], dtype=np.int64
        )
        for partition in partitions
    ]
    serialized = [
        CountingQuotientFilter.of(multiset, bits).to_bytes() for multiset in multisets
    ]
    fingerprints, counts = CountingQuotientFilter.merged(
        map(CountingQuotientFilter.from_bytes, serialized), bits
    ).entries()
    assert list(zip(fingerprints, counts, strict=True)) == sorted(
        Counter(np.concatenate(multisets)).items()
    )


def test_million_duplicate_fingerprints_use_two_slots():
    quotient_filter = CountingQuotientFilter.of(np.full(1_000_000, 12345), 40)
    assert np.count_nonzero(quotient_filter.slots) == 2 and quotient_filter.entries()[
        1
    ].tolist() == [1_000_000]


@pytest.mark.parametrize("bits", [3, 56], ids=["colliding_fingerprints", "default"])
def test_edge_case_documents_match_group_by_reference(spark, no_broadcasts, bits):
    keep_ids = max_id_by_text(ROWS)
    group_sizes = Counter(normalize_case(text) for _, text in ROWS)
    normalized_rows = [(doc_id, normalize_case(text)) for doc_id, text in ROWS]
    expected = Counter(
        (doc_id, keep_ids[text], group_sizes[text], hashlib.sha256(text).hexdigest())
        for doc_id, text in normalized_rows
    )
    actual = find_exact_duplicates(
        documents(spark, ROWS), fingerprint_bits=bits
    ).collect()
    assert (
        Counter(
            (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in actual
        )
        == expected
    )
    retained_counts = Counter(
        (row.text_sha256, row.doc_id) for row in actual if row.kept
    )
    assert retained_counts == Counter(
        (hashlib.sha256(text).hexdigest(), doc_id) for text, doc_id in keep_ids.items()
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_dedup_keeps_one_row_per_group_and_preserves_schema(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(
        (normalize_case(row.text), row.doc_id) for row in deduped_df.collect()
    ) == Counter(max_id_by_text(rows).items())


def test_report_matches_sql(spark, sample_folder):
    assert_same_rows(
        queries.exact_duplicate_groups(spark, sample_folder),
        run_duckdb_query(sample_folder, queries_sql.EXACT_DUPLICATE_GROUPS),
    )
