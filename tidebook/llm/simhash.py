"""SimHash near-duplicate detection: documents are connected if their fingerprints are within a small Hamming distance.

Identical fingerprints collapse into one node up front, so exact duplicates add no comparisons. The bits are split
into interleaved parts; similar fingerprints agree on all but a few parts, so they share a bucket for at least one
combination of parts. Buckets are compared in bit-sliced form, and each task emits a spanning forest instead of all
matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidebook.llm.arrays import rebatch_by_key
from tidebook.llm.bit_slices import unpack_bits, find_hamming_pairs
from tidebook.llm.components import find_component_roots, union_components
from tidebook.llm.documents import (
    document_key,
    filter_kept_documents,
    row_key,
    iter_text_chunks,
    text_bytes,
)
from tidebook.llm.frames import (
    Materializer,
    make_arrow_udf,
    join_lookup,
    materialize,
    configure_arrow_batch_size,
    workspace,
)

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    words = chain.from_iterable(map(bytes.split, iter_text_chunks(text.lower())))
    first_words = list(islice(words, shingle_words))
    shifted_iters = (
        islice(word_iter, offset, None)
        for offset, word_iter in enumerate(
            tee(chain(first_words, words), len(first_words))
        )
    )
    shingles = map(b" ".join, zip(*shifted_iters, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), dtype=np.uint64)
    bit_counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLES_PER_BATCH]).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_parts: int = 2,
    slice_rows: int = 1024,
) -> DataFrame:
    """Return each row's `fingerprint` (bigint) and `component_id`, the smallest id in its connected component.

    The output also has doc_id, text_hash, and `kept`, which is true for exactly one row per component: the one with
    the smallest id. Fingerprints are connected if they differ in at most `max_distance` bits, with no false
    negatives. See `build_fingerprint_edges` for `key_parts` and `slice_rows`, which do not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched normally. A row with a null id is also matched,
    but is kept only if its component has no non-null id. Rows are matched by text only, never by id; duplicate rows
    share a component, and at most one of them is kept. Other input columns are ignored, and empty input returns
    no rows.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    configure_arrow_batch_size(documents.sparkSession)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    hashed = documents.select(
        document_key().alias("key"),
        make_arrow_udf(compute_fingerprints, "bigint")(text_bytes()).alias("node"),
    )
    with workspace(documents.sparkSession, "simhash") as materializer:
        rows = materializer(hashed.select("key.*", "node", row_key()))
        nodes = materializer(rows.select("node").distinct())
        roots = find_component_roots(
            build_fingerprint_edges(
                nodes, max_distance, key_parts, slice_rows, materializer
            ),
            materializer,
        )
        with_roots = join_lookup(rows, roots, "node", spread="row_key").withColumn(
            "root", F.coalesce("root", "node")
        )
        with_roots = materialize(with_roots, "simhash_rows")

    representative = F.min(
        F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "row_key"
        )
    )
    duplicate_groups = (
        with_roots.groupBy("root")
        .agg(representative.alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return join_lookup(
        with_roots,
        materialize(duplicate_groups, "simhash_groups"),
        "root",
        spread="row_key",
    ).selectExpr(
        "doc_id",
        "node AS fingerprint",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(first.row_key = row_key, true) AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to the one row per component selected by `find_near_duplicates`, preserving all columns."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle_words, max_distance)
    )


def build_fingerprint_edges(
    nodes: DataFrame,
    max_distance: int,
    key_parts: int,
    slice_rows: int,
    keep: Materializer,
) -> DataFrame:
    """Return edges (high, low) that span the near-duplicate components of the distinct fingerprints in `node`.

    The bits are split into `max_distance + key_parts` parts, and each combination of `key_parts` parts is a bucket
    key. At distance 3, two parts give 10 keys of 26 bits, and three give 20 keys of 32 bits, which is worthwhile above
    ten billion documents. Buckets with more than `slice_rows` fingerprints are split into slices, and each pair of
    slices is compared independently.
    """
    if max_distance < 0 or key_parts < 1 or max_distance + key_parts > 64:
        raise ValueError(
            "the distance and the key parts must fit the 64 bits of a fingerprint"
        )
    num_parts = max_distance + key_parts
    part_masks = [
        sum(1 << bit for bit in range(part, 64, num_parts)) for part in range(num_parts)
    ]
    key_masks = np.array(
        [sum(combo) for combo in combinations(part_masks, key_parts)], dtype=np.uint64
    ).view(np.int64)
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("node").bitwiseAND(mask))
        for mask in key_masks.tolist()
    ]
    bucketed = nodes.select("node", F.explode(F.array(*bucket_keys)).alias("bucket"))

    slice_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_rows).alias("slices")
    )
    sliced = join_lookup(
        bucketed, keep(slice_counts.filter("slices > 1")), "bucket", spread="node"
    )
    other_slices_expr = (
        "explode_outer(array_remove(sequence(0, slices - 1), own)) AS other"
    )
    slice_pairs = sliced.selectExpr(
        "*", "pmod(xxhash64(node), slices) AS own"
    ).selectExpr("*", other_slices_expr)
    tiles = slice_pairs.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile", "node"
    )
    partitioned = tiles.repartition("tile").sortWithinPartitions("tile")
    return partitioned.mapInArrow(
        partial(_find_spanning_edges, max_distance), "high bigint, low bigint"
    )


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["node"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        roots = np.arange(len(nodes))
        for left, right in find_hamming_pairs(
            fingerprints, np.searchsorted(tiles, tiles, "right"), max_distance
        ):
            union_components(roots, node_indices[left], node_indices[right])
        is_non_root = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"high": nodes[is_non_root], "low": nodes[roots[is_non_root]]}
        )
