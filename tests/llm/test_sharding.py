"""Test minimax sharding against a dynamic programming reference implementation."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tidebook.llm import queries, sharding
from tidebook.llm.sharding import (
    assign_shards,
    find_minimax_boundaries,
    with_text_groups,
    write_shards,
)
from tidebook.session import create_local_dataframe


def min_shard_capacity(sizes, num_shards):
    prefix_sums = [0, *accumulate(sizes)]
    dp = prefix_sums
    for _ in range(num_shards - 1):
        dp = [
            min(
                max(dp[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(prefix_sums))
        ]
    return dp[-1]


def validate_shard_sizes(rows, num_shards, group_key):
    """Assert that slots are consecutive, no group is split and the largest shard is minimal; return bytes per shard."""
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    shard_sizes = Counter()
    row_counts = Counter()
    for row in sorted_rows:
        assert 0 <= row.shard < num_shards and row.slot == row_counts[row.shard]
        shard_sizes[row.shard] += row.size
        row_counts[row.shard] += 1
    group_sizes = [
        sum(row.size for row in group)
        for _, group in groupby(sorted_rows, lambda row: (row.shard, group_key(row)))
    ]
    assert len(group_sizes) == len(set(map(group_key, rows)))
    assert max(shard_sizes.values(), default=0) == min_shard_capacity(
        group_sizes, num_shards
    )
    return shard_sizes


def test_boundaries_are_optimal_with_coarse_initial_approximation(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_OUTLINE_BITS", 1)
    rng = random.Random(1)
    sizes = [int(8 * rng.paretovariate(1.2)) for _ in range(300)]
    prefix_sums = [
        {"end": end, "rows": row_count}
        for row_count, end in enumerate(accumulate(sizes), start=1)
    ]
    boundaries = find_minimax_boundaries(
        create_local_dataframe(spark, prefix_sums, "end bigint, rows bigint"),
        sum(sizes),
        7,
    )
    assert all(offset == sum(sizes[:row_count]) for offset, row_count in boundaries)
    shard_sizes = [
        end - start
        for start, end in pairwise([*(offset for offset, _ in boundaries), sum(sizes)])
    ]
    assert len(shard_sizes) == 7 and max(shard_sizes) == min_shard_capacity(sizes, 7)


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(make_edge_case_documents(), 4), (make_edge_case_documents(), 24), ([], 3)],
    ids=["few", "many", "empty"],
)
def test_assigns_shard_and_slot_to_every_edge_case_document(spark, rows, shards):
    sharded_df = assign_shards(with_text_groups(documents(spark, rows)), shards)
    assert_extra_columns_preserved(sharded_df)
    actual = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    validate_shard_sizes(actual, shards, lambda row: row.text or "")


def test_write_shards_isolates_skewed_group_and_balances_other_shards(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 3 else 0, 10))
        for doc_id in range(300)
    ]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 6)
    shard_sizes = validate_shard_sizes(
        spark.read.parquet(str(tmp_path / "shards")).collect(), 6, lambda row: row.text
    )
    other_sizes = [shard_sizes[shard] for shard in range(1, 6)]
    assert shard_sizes[0] == 100 * (len(generate_text(0, 10).encode()) + 8) and max(
        other_sizes
    ) < 1.1 * min(other_sizes)


def test_shard_layout_query_populates_all_shards(spark, sample_folder):
    texts = {
        doc_id: text.encode() for doc_id, text in load_sample_documents(sample_folder)
    }
    actual = queries.shard_layout(spark, sample_folder).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
        for row in actual
    ) == sorted(expected)
    assert len(validate_shard_sizes(actual, 24, lambda row: texts[row.doc_id])) == 24
