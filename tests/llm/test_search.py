"""Test top-k vector search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tidebook.llm import queries
from tidebook.llm.mtree import MTree
from tidebook.llm.search import quantize, top_k
from tidebook.session import create_local_dataframe


def brute_force(rows, is_query, k):
    valid_vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbors = []
    for query_id, query in {
        vec_id: vector for vec_id, vector in valid_vectors if is_query(vec_id)
    }.items():
        scores = [
            (-sum(a * b for a, b in zip(query, v, strict=False)), vec_id)
            for vec_id, v in valid_vectors
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(neighbors)


def make_vectors_df(spark, rows):
    records = [
        {"vec_id": vec_id, "embedding": vector, "score": 1, "shard": 2}
        for vec_id, vector in rows
    ]
    df = create_local_dataframe(
        spark, records, "vec_id bigint, embedding array<double>, score int, shard int"
    )
    return df.withColumn("vector", quantize("embedding"))


def test_mtree_finds_nearest_neighbors_and_prunes_most_distance_computations():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 6))[rng.integers(40, size=4000)] * 30 + rng.normal(
        size=(4000, 6)
    )
    tree = MTree(points, page_size=16)
    for query in points[:50] + 0.1:
        assert set(tree.nearest(query, 5)) == set(
            np.argsort(np.linalg.norm(points - query, axis=1))[:5]
        )
    assert tree.distances_computed < 0.1 * 50 * len(points)


def test_mtree_page_size_and_distance_invariants_hold_with_duplicates():
    points = np.concatenate(
        [np.random.default_rng(2).normal(size=(200, 3)), np.ones((3000, 3))]
    )

    def validate_and_collect_rows(page, parent_point):
        assert len(page.rows) <= 8
        assert page.parent_distances == pytest.approx(
            np.linalg.norm(page.points - parent_point, axis=1)
        )
        subtree_rows = [
            validate_and_collect_rows(child, point)
            for child, point in zip(page.children, page.points, strict=False)
        ]
        for rows, point, radius in zip(
            subtree_rows, page.points, page.covering_radii, strict=False
        ):
            assert np.linalg.norm(points[rows] - point, axis=1).max() == pytest.approx(
                radius
            )
        return np.concatenate(subtree_rows) if subtree_rows else page.rows

    assert sorted(
        validate_and_collect_rows(MTree(points, page_size=8).root, points[0])
    ) == list(range(len(points)))


def test_edge_case_vectors_match_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(3)
    rows = [
        (vec_id, (rng.integers(-2, 3, size=4) * rng.choice([0.3, 1, 40])).tolist())
        for vec_id in range(150)
    ]
    rows += [(vec_id, [1.0, 1.0, 1.0, 1.0]) for vec_id in range(150, 230)]
    rows += [
        (230, None),
        (240, [1.0, None]),
        (250, [math.nan]),
        (251, [-math.inf]),
        (260, []),
        (270, [0.0] * 4),
    ]
    rows += [
        (None, [9.0] * 4),
        (-10, [-0.0001, 2.0]),
        (280, [500.0] * 6),
        (280, [500.0] * 6),
    ]
    vectors_df = make_vectors_df(spark, rows)
    result_df = top_k(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        k=7,
        page_size=4,
        shard_rows=80,
        block_rows=16,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force(
        rows, lambda vec_id: vec_id % 10 == 0, 7
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0]), (1, [-2.0])]], ids=["empty", "fewer_than_k"]
)
def test_returns_all_neighbors_when_fewer_than_k(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert sorted(map(tuple, top_k(vectors_df, vectors_df).collect())) == brute_force(
        rows, lambda vec_id: True, 10
    )


def test_report_matches_brute_force(spark, sample_folder):
    table = pq.read_table(f"{sample_folder}/embeddings.parquet")
    rows = zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    report_df = queries.nearest_neighbors(spark, sample_folder)
    assert report_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, report_df.collect())) == brute_force(
        rows, lambda vec_id: vec_id % 100 == 0, 10
    )
