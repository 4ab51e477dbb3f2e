"""Test SimHash near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tidebook.llm import queries
from tidebook.llm.bit_slices import find_hamming_pairs
from tidebook.llm.components import find_component_roots
from tidebook.llm.frames import workspace
from tidebook.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tidebook.session import create_local_dataframe

ROWS = [
    *make_edge_case_documents(),
    *(
        (50 + n, f"{generate_text(9, 400)} {generate_text(n, n % 7)}")
        for n in range(30)
    ),
]


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_components(fingerprints):
    return find_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if a < b and hamming_distance(a, b) <= 3
        ],
    )


def brute_force(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = find_near_duplicate_components({fp for _, fp in fingerprints})
    fingerprints_with_id = [
        (doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in fingerprints_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def generate_clustered_fingerprints(count, max_bit_flips):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for _ in range(count)
    )
    return np.array(
        [rng.choice(centres) ^ mask for mask in flip_masks], dtype=np.uint64
    ).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 64])
def test_bit_sliced_hamming_pairs_match_brute_force_per_bucket(radius):
    fingerprints = generate_clustered_fingerprints(400, 5)
    bucket_ends = np.repeat([1, 3, 64, 129, 400], [1, 2, 61, 65, 271])
    actual = [
        pair
        for left, right in find_hamming_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(left, right, strict=True)
    ]
    candidate_pairs = [
        (left, right)
        for left in range(400)
        for right in range(left + 1, bucket_ends[left])
    ]
    assert sorted(actual) == [
        (a, b)
        for a, b in candidate_pairs
        if hamming_distance(int(fingerprints[a]), int(fingerprints[b])) <= radius
    ]


def test_splitting_skewed_buckets_preserves_connected_components(spark, no_broadcasts):
    nodes = set(generate_clustered_fingerprints(300, 4).tolist())
    with workspace(spark, "test") as materialize:
        nodes_df = create_local_dataframe(
            spark, [{"node": node} for node in nodes], "node bigint"
        )
        edges = build_fingerprint_edges(
            nodes_df, max_distance=3, key_parts=2, slice_rows=6, keep=materialize
        ).collect()
    assert find_connected_components(nodes, edges) == find_near_duplicate_components(
        nodes
    )


def test_component_root_is_min_node_in_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(100, 400)),
    ]
    edges_df = create_local_dataframe(
        spark,
        [{"high": max(edge), "low": min(edge)} for edge in edges],
        "high bigint, low bigint",
    )
    with workspace(spark, "test") as materialize:
        roots = dict(find_component_roots(edges_df, materialize).collect())
    assert roots == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )


def test_find_near_duplicates_matches_brute_force_on_edge_cases(spark, no_broadcasts):
    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert Counter(unsigned_rows) == Counter(brute_force(ROWS))
    assert len({row.fingerprint for row in actual if row.component_id == 50}) > 1


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_deduplication_keeps_one_row_per_component_and_preserves_schema(spark, rows):
    documents_df = documents(spark, rows)
    expected = brute_force(rows)
    components = find_near_duplicate_components({fp for _, fp, _ in expected})
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    actual = Counter(
        (components[reference_simhash(row.text)], row.doc_id)
        for row in deduplicated_df.collect()
    )
    assert actual == Counter(
        {(components[fp], component_id) for _, fp, component_id in expected}
    )


def test_near_duplicate_groups_query_matches_brute_force(spark, sample_folder):
    expected = [
        (doc_id, f"{fp:016x}", component_id)
        for doc_id, fp, component_id in brute_force(
            load_sample_documents(sample_folder)
        )
    ]
    assert sorted(
        map(tuple, queries.near_duplicate_groups(spark, sample_folder).collect())
    ) == sorted(expected)
