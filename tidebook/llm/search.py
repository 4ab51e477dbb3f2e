"""Exact top-k search by integer inner product, using one M-tree per shard of the vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.arrays import flatten_lists
from tidebook.llm.documents import row_key
from tidebook.llm.frames import materialize
from tidebook.llm.mtree import MTree
from tidebook.session import get_default_partitions

# Relative to the largest vector norms. Well above the rounding error of a distance, so pruning never drops a result.
_TOLERANCE = 1e-6
_MIN_SHARD_ROWS = 1024
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column | str, scale: int = 1024) -> Column:
    """Quantize each component to floor(scale * x), or to null if it is null, non-finite or overflows a bigint."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < float(2**63), F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    page_size: int = 256,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top k candidates by inner product, as query_id, rank (1-based), vec_id and score.

    Both inputs have `vec_id` and `vector` (array<bigint>). Candidates are hash-partitioned into shards of about
    `shard_rows` and queries into blocks of about `block_rows`. Each task indexes one shard, searches it for one
    block, and emits only its local top k per query. Neither side is broadcast.

    Rows with a null id, vector or component are dropped. A query never matches its own id. Ties go to the smaller
    id, and shorter vectors are zero-padded. Duplicate candidates match once per row; duplicate queries are
    deduplicated, and different vectors with the same query id share one ranking. Other columns are ignored, and
    empty input gives an empty result. A score that overflows a bigint raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_candidates = materialize(
        _filter_valid_vectors(candidates).select("*", row_key()), "search_candidates"
    )
    valid_queries = materialize(
        _filter_valid_vectors(queries).distinct().select("*", row_key()),
        "search_queries",
    )
    num_candidates = valid_candidates.count()
    num_shards = max(
        1,
        math.ceil(num_candidates / shard_rows),
        min(
            get_default_partitions(valid_candidates.sparkSession),
            num_candidates // _MIN_SHARD_ROWS,
        ),
    )
    num_blocks = max(1, math.ceil(valid_queries.count() / block_rows))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, page_size)

    query_tiles = _replicate_to_tiles(
        valid_queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_tiles = _replicate_to_tiles(
        valid_candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    hits = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _replicate_to_tiles(
    df: DataFrame,
    partition_col: str,
    num_partitions: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row to one partition of its own side and replicate it for every partition of the other side."""
    partition_id = F.pmod(F.xxhash64("row_key"), F.lit(num_partitions)).cast("int")
    replica_ids = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    return df.select(
        "vec_id",
        "vector",
        partition_id.alias(partition_col),
        replica_ids.alias(replica_col),
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padding all rows to a common width."""
    ragged = [flatten_lists(table["vector"]) for table in tables]
    width = max(lengths.max() for _, lengths in ragged)
    matrices = [
        np.zeros((len(lengths), width), dtype=np.int64) for _, lengths in ragged
    ]
    for matrix, (components, lengths) in zip(matrices, ragged, strict=True):
        matrix[np.arange(width) < lengths[:, None]] = components
    return matrices


def _search_shard(block: pa.Table, shard: pa.Table, k: int, page_size: int) -> pa.Table:
    if not (block.num_rows and shard.num_rows):
        return _HITS_SCHEMA.empty_table()
    queries, vectors = _to_padded_matrices(block, shard)
    ids = shard["vec_id"].to_numpy()
    sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    max_norm = np.sqrt(sq_norms.max())
    max_query_norm = np.linalg.norm(queries.astype(np.float64), axis=1).max()
    # An extra coordinate gives all candidates the same norm, so the nearest neighbours have the highest inner products.
    tree = MTree(
        np.column_stack([vectors, np.sqrt(sq_norms.max() - sq_norms)]), page_size
    )
    hits = []
    for query_id, query in zip(block["vec_id"].to_numpy(), queries, strict=True):
        fetch_k = k + np.count_nonzero(ids == query_id)
        rows = tree.nearest(
            np.append(query, 0.0), fetch_k, _TOLERANCE * (max_norm + max_query_norm)
        )
        rows = rows[ids[rows] != query_id]
        if (np.abs(vectors[rows] @ query.astype(np.float64)) >= 2.0**63).any():
            raise OverflowError(
                f"a score of query {query_id} fits no bigint; quantize the vectors more coarsely"
            )
        scores = vectors[rows] @ query
        top_idx = np.lexsort((ids[rows], -scores))[:k]
        hits.append(
            np.stack(
                [np.full(len(top_idx), query_id), ids[rows[top_idx]], scores[top_idx]]
            )
        )
    return pa.table(list(np.concatenate(hits, axis=1)), schema=_HITS_SCHEMA)
