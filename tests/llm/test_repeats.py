"""Test repeated substring removal against a brute-force sliding-window reference."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tidebook.llm import queries
from tidebook.llm.repeats import remove_repeated_substrings
from tidebook.llm.suffixes import MAX_RUN_LENGTH, find_anchor_runs, find_tied_suffixes

SMALL_ALPHABET_BYTES = st.text("ab\0", max_size=400).map(str.encode)


def brute_force(rows, window_size):
    """Map each (doc_id, text) pair to its removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = (
            [match.span() for match in re.finditer(b"\1+", removal_mask)],
            kept_bytes,
        )
    return results


def assert_matches_brute_force(result_df, rows, window_size):
    expected = brute_force(rows, window_size)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected[
            row.doc_id, row.text
        ]


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 20))
def test_tied_suffix_groups_match_sorted_duplicate_windows(data, depth):
    starts = np.arange(max(len(data) - depth + 1, 0))
    tied_starts, is_group_start = find_tied_suffixes(
        np.frombuffer(data, dtype=np.uint8), starts, np.zeros_like(starts), depth
    )
    starts_by_window = {}
    for start in starts.tolist():
        starts_by_window.setdefault(data[start : start + depth], []).append(start)
    groups = [
        group.tolist()
        for group in np.split(tied_starts, np.flatnonzero(is_group_start))[1:]
    ]
    assert groups == [
        starts_by_window[window]
        for window in sorted(starts_by_window)
        if len(starts_by_window[window]) > 1
    ]


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 4), st.integers(1, 60))
def test_runs_cover_all_windows_and_equal_windows_share_anchor(
    pattern, num_repeats, window_size
):
    data = pattern * num_repeats
    anchor_by_window = {}
    covered_starts = []
    for anchor, start, count, may_repeat in find_anchor_runs(
        data, window_size
    ).T.tolist():
        windows = [
            data[offset : offset + window_size]
            for offset in range(start, start + count)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert count <= MAX_RUN_LENGTH and (may_repeat or len(set(windows)) == count)
        covered_starts += range(start, start + count)
    assert covered_starts == list(range(len(data) - window_size + 1))


def test_edge_case_documents_match_brute_force(spark):
    rows = make_edge_case_documents()
    longest_text = rows[-1][1]
    rows += [
        (12, longest_text[60_000:70_000]),
        (13, "x" * 100),
        (14, "y" * 101),
        (15, "x" * 99),
        (16, "z" * 70_000),
    ]
    result_df = remove_repeated_substrings(documents(spark, rows))
    assert_extra_columns_preserved(result_df)
    assert_matches_brute_force(result_df, rows, 100)


def test_splitting_skewed_anchors_preserves_result(spark, no_broadcasts):
    rng = random.Random(1)
    shared_text = generate_text(7, 3)[:11]
    contexts = ["".join(rng.choices("abc", k=rng.randint(0, 12))) for _ in range(400)]
    rows = [(i, contexts[i] + shared_text + contexts[-i]) for i in range(400)]
    assert_matches_brute_force(
        remove_repeated_substrings(documents(spark, rows), window=14, bucket_runs=5),
        rows,
        14,
    )


def test_detects_repeats_across_small_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (
            i,
            f"{generate_text(i % 2, 6)} {generate_text(i, 5)} {generate_text(i % 19, 6)}",
        )
        for i in range(40)
    ]
    assert_matches_brute_force(
        remove_repeated_substrings(documents(session, rows), window=20), rows, 20
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_report_matches_brute_force(spark, sample_folder):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in brute_force(
            load_sample_documents(sample_folder), 100
        ).items()
    ]
    assert any(num_removed for _, _, num_removed, _, _ in expected)
    assert sorted(
        map(tuple, queries.repeated_substring_stats(spark, sample_folder).collect())
    ) == sorted(expected)
