"""Exact deduplication: find duplicate fingerprints with counting quotient filters, then verify byte for byte."""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import run_start_mask
from tidebook.llm.documents import (
    document_key,
    filter_kept_documents,
    row_key,
    sanitized_text,
)
from tidebook.llm.frames import broadcast_if_small, join_lookup, materialize, workspace
from tidebook.llm.quotient_filter import CountingQuotientFilter

# Target number of fingerprints per merged filter (about 40 MB). The number of filters scales with the input.
_FINGERPRINTS_PER_FILTER = 1 << 21
_MIN_FILTERS = 64
_BATCHES_PER_BUILD = 256


def ascii_lowercase_text() -> Column:
    """Return the text with A-Z lowercased and all other characters unchanged."""
    return F.translate(sanitized_text(), string.ascii_uppercase, string.ascii_lowercase)


def find_exact_duplicates(
    documents: DataFrame, normalized: Column | None = None, fingerprint_bits: int = 56
) -> DataFrame:
    """Return each row's duplicate group and whether the row is kept.

    The output columns are doc_id, keep_id, group_size, kept, text_sha256 (of the normalized text) and text_hash.
    Texts are compared on `normalized`, which defaults to `ascii_lowercase_text()`, and only if their fingerprint
    occurs more than once. Lowering `fingerprint_bits` (at most 60) gives smaller filters and more comparisons, but
    does not change the result.

    Exactly one row per group is kept: the one with the largest id, with null ids ranked last. Duplicate rows all
    count towards the group size. Null and empty texts are equal, and long texts are compared in full. Other columns
    are ignored, and empty input yields empty output.
    """
    if not 1 <= fingerprint_bits <= 60:
        raise ValueError("a fingerprint has 1 to 60 bits")
    content = (
        ascii_lowercase_text()
        if normalized is None
        else F.coalesce(normalized, F.lit(""))
    )
    texts = documents.select(
        document_key().alias("document"), content.cast("binary").alias("content")
    )
    digests = materialize(
        texts.select(
            "document", F.sha2("content", 256).alias("text_sha256"), row_key()
        ),
        "text_digests",
    )
    leading_bits = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("bigint")
    fingerprints = digests.withColumn(
        "fingerprint", F.shiftright(leading_bits, 60 - fingerprint_bits)
    )

    with workspace(documents.sparkSession, "exact_dedup") as checkpoint:
        duplicates = checkpoint(
            find_duplicate_fingerprints(fingerprints, fingerprint_bits)
        )
        matched = join_lookup(
            fingerprints, duplicates, "fingerprint", spread="row_key"
        ).filter("occurrences IS NOT NULL")
        candidates = checkpoint(
            matched.groupBy("document").agg(F.min("row_key").alias("row_key"))
        )
        # The hash comes first in the grouping key only so that the sort rarely compares the bytes of different texts.
        by_content = texts.join(broadcast_if_small(candidates), "document").groupBy(
            F.xxhash64("content"), "content"
        )
        groups = by_content.agg(
            F.count("*").alias("size"),
            F.max(F.struct("document", "row_key")).alias("keeper"),
        )
        verified = materialize(
            groups.select(
                F.sha2("content", 256).alias("text_sha256"), "size", "keeper"
            ),
            "equal_texts",
        )

    return join_lookup(digests, verified, "text_sha256", spread="row_key").selectExpr(
        "document.doc_id",
        "coalesce(keeper.document, document).doc_id AS keep_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(keeper.row_key = row_key, true) AS kept",
        "text_sha256",
        "document.text_hash",
    )


def drop_exact_duplicates(
    documents: DataFrame, normalized: Column | None = None
) -> DataFrame:
    """Return the row that `find_exact_duplicates` keeps from each group, with all its columns."""
    return filter_kept_documents(
        documents, find_exact_duplicates(documents, normalized)
    )


def find_duplicate_fingerprints(df: DataFrame, bits: int) -> DataFrame:
    """Return each `fingerprint` that occurs more than once, with its count as `occurrences`.

    Each partition builds one filter per fingerprint shard, and only the filters are shuffled. However frequent a
    fingerprint is, it is pre-aggregated within the partition to one remainder and a counter.
    """
    shards = max(_MIN_FILTERS, math.ceil(df.count() / _FINGERPRINTS_PER_FILTER))
    build_filters = partial(_build_filters, shards, bits)
    filters = df.select("fingerprint").mapInArrow(
        build_filters, "shard bigint, filter binary"
    )

    def merge_filters(shard: pa.Table) -> pa.Table:
        partial_filters = map(
            CountingQuotientFilter.from_bytes, shard["filter"].to_pylist()
        )
        fingerprints, counts = CountingQuotientFilter.merged(
            partial_filters, bits
        ).entries()
        return pa.table(
            {"fingerprint": fingerprints[counts > 1], "occurrences": counts[counts > 1]}
        )

    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint bigint, occurrences bigint"
    )


def _build_filters(
    shards: int, bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    while arrays := [
        batch["fingerprint"].to_numpy() for batch in islice(batches, _BATCHES_PER_BUILD)
    ]:
        fingerprints = np.concatenate(arrays)
        fingerprints = fingerprints[np.argsort(fingerprints % shards)]
        starts = np.flatnonzero(run_start_mask(fingerprints % shards))
        filters = [
            CountingQuotientFilter.of(shard, bits).to_bytes()
            for shard in np.split(fingerprints, starts)[1:]
        ]
        yield pa.record_batch(
            {
                "shard": fingerprints[starts] % shards,
                "filter": pa.array(filters, pa.binary()),
            }
        )
