"""Deduplicate substrings across the corpus using a depth-limited radix sort of its suffixes.

Suffixes that are still tied after `window` bytes start with the same window, so the sort stops at that depth, and all
but the first of each tied group are duplicates. Shuffling every suffix would move a hundred times the corpus size,
so the first radix digit is the window's anchor, which is shared by runs of consecutive windows:

1. Shuffle runs by anchor without their text, and prune those whose anchor is unique.
2. Join the candidate runs to their bytes and shuffle again. Split the runs of skewed anchors into single windows.
3. Deduplicate identical runs, keeping the earliest, and radix-sort each anchor's suffixes.
4. Mark a window as a duplicate if it was not pruned in step 1 and is not the first of its group in step 3.

Hashes only determine partitioning. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.arrays import (
    run_start_mask,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    offsets,
    ranges,
    rebatch_by_key,
)
from tidebook.llm.documents import document_key, text_bytes
from tidebook.llm.frames import (
    Materializer,
    make_arrow_udf,
    join_lookup,
    unique_column_name,
    materialize,
    configure_arrow_batch_size,
    workspace,
)
from tidebook.llm.suffixes import find_anchor_runs, find_tied_suffixes

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_RUNS_SCHEMA = "doc_id bigint, text_hash bigint, anchor bigint, start int, windows int, announced boolean, recurs boolean"
_RANGES_SCHEMA = (
    "document struct<doc_id: bigint, text_hash: bigint>, start int, end int"
)


def remove_repeated_substrings(
    documents: DataFrame, window: int = 100, bucket_runs: int = 1024
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also starts earlier in the corpus.

    Adds `removed_spans`, the maximal removed spans as UTF-8 byte offsets [start, end), and `kept_bytes`, the remaining
    text. The latter is binary because a span boundary can split a character. Substrings never cross documents, may
    overlap their earlier occurrence, and are matched against the original input. `bucket_runs` limits how much a task
    sorts at once and does not affect the result.

    Earlier means a smaller id, or a smaller offset in the same text. Null ids sort last, and different texts with
    the same id are ordered by hash. Duplicate rows count as one document and all get the same result. Nothing is
    removed from a null text or one shorter than the window.
    """
    join_key = unique_column_name(documents, "document_key")
    spans_col = unique_column_name(documents, "found_spans")
    spans = repeated_spans(documents, window, bucket_runs).toDF(join_key, spans_col)
    removed = F.coalesce(spans_col, F.array().cast(_SPANS_TYPE))
    new_cols = {
        "removed_spans": removed,
        "kept_bytes": make_arrow_udf(_remove_spans, "binary")(text_bytes(), removed),
    }
    return (
        documents.withColumn(join_key, document_key())
        .join(spans, join_key, "left")
        .withColumns(new_cols)
        .drop(join_key, spans_col)
    )


def repeated_spans(
    documents: DataFrame, window: int = 100, bucket_runs: int = 1024
) -> DataFrame:
    """Return the `spans` that `remove_repeated_substrings` removes from each affected `document` (id and text hash)."""
    if window < 1:
        raise ValueError("the window must be at least one byte")
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        document_key().alias("document"), text_bytes().alias("bytes")
    )
    with workspace(documents.sparkSession, "repeats") as materialize_temp:
        candidates = materialize_temp(_find_candidate_runs(texts, window))
        runs = texts.join(candidates, "document").select(
            "document", "bytes", F.inline("runs")
        )
        run_bytes = F.substring(
            "bytes", F.col("start") + 1, F.col("windows") + (window - 1)
        )
        runs_with_bytes = materialize_temp(
            runs.select("anchor", run_bytes.alias("bytes"), "document", "start")
        )

        buckets = _split_skewed_anchors(
            runs_with_bytes, window, bucket_runs, materialize_temp
        ).repartition("anchor")
        sorted_runs = buckets.sortWithinPartitions(
            "anchor", F.col("document.doc_id").isNull(), "document", "start"
        )
        first_occurrences = sorted_runs.mapInArrow(
            partial(_find_first_occurrences, window), _RANGES_SCHEMA
        )

        candidate_bounds = F.flatten(
            F.transform("runs", lambda run: F.array(run.start, run.start + run.windows))
        )
        bounds = candidates.select("document", candidate_bounds.alias("edges"))
        bounds = bounds.union(
            first_occurrences.select("document", F.array("start", "end"))
        )
        doc_bounds = bounds.groupBy("document").agg(
            F.flatten(F.collect_list("edges")).alias("edges")
        )
        spans = doc_bounds.select(
            "document",
            make_arrow_udf(partial(_compute_repeated_spans, window), _SPANS_TYPE)(
                "edges"
            ).alias("spans"),
        )
        return materialize(spans, "repeated_spans").filter(F.size("spans") > 0)


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return each document's `runs` that may contain a duplicate window or its first occurrence."""
    # A run's shuffle key depends on its batch. Sorting keeps the batches deterministic across task retries.
    sorted_texts = texts.select("document.*", "bytes").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    runs = sorted_texts.mapInArrow(partial(_find_runs, window), _RUNS_SCHEMA)
    salt = F.when(~F.col("announced"), F.xxhash64("doc_id", "text_hash", "start"))
    anchor_window = Window.partitionBy("anchor", salt)
    candidates = runs.withColumn("met", F.count("*").over(anchor_window) > 1).filter(
        "recurs OR met"
    )
    by_document = candidates.groupBy(F.struct("doc_id", "text_hash").alias("document"))
    return by_document.agg(
        F.collect_set(F.struct("anchor", "start", "windows")).alias("runs")
    )


def _find_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield anchor runs. When a task sees an anchor recur, it marks only one run `announced` for cross-task matching."""
    recurring_anchors = np.empty(0, dtype=np.int64)
    for batch in batches:
        runs_per_text = [
            find_anchor_runs(text, window) for text in batch["bytes"].to_pylist()
        ]
        anchors, starts, window_counts, periodic = np.concatenate(runs_per_text, axis=1)
        doc_idx = np.repeat(
            np.arange(len(runs_per_text)), [runs.shape[1] for runs in runs_per_text]
        )
        unique, first_idx, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        is_known = np.isin(unique, recurring_anchors, assume_unique=True)
        is_representative = np.zeros(len(anchors), dtype=bool)
        is_representative[first_idx[~is_known]] = True
        is_recurring = is_known | (counts > 1)
        recurring_anchors = unique[is_recurring]
        recurs = is_recurring[inverse] | (periodic > 0)
        doc_cols = {name: batch[name].take(doc_idx) for name in ("doc_id", "text_hash")}
        run_cols = {
            "anchor": anchors,
            "start": starts.astype(np.int32),
            "windows": window_counts.astype(np.int32),
        }
        yield pa.record_batch(
            {**doc_cols, **run_cols, "announced": is_representative, "recurs": recurs}
        )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Keep the earliest of identical runs. Partial aggregation collapses frequent substrings before the shuffle."""
    position = F.struct(F.col("document.doc_id").isNull(), "document", "start")
    earliest = runs.groupBy("anchor", "bytes").agg(F.min(position).alias("place"))
    return earliest.select("anchor", "bytes", "place.document", "place.start")


def _split_skewed_anchors(
    runs: DataFrame, window: int, bucket_runs: int, materialize_temp: Materializer
) -> DataFrame:
    """Split the runs of skewed anchors into single windows, each re-keyed by a hash of all its bytes."""
    skewed_anchors = materialize_temp(
        runs.groupBy("anchor").count().filter(F.col("count") > bucket_runs)
    )
    with_counts = join_lookup(runs, skewed_anchors, "anchor", spread="document")
    shifts = F.explode(F.sequence(F.lit(0), F.length("bytes") - window))
    exploded = _deduplicate_runs(with_counts.filter("count IS NOT NULL")).withColumn(
        "shift", shifts
    )
    window_bytes = F.substring("bytes", F.col("shift") + 1, F.lit(window))
    windows = exploded.withColumns(
        {
            "anchor": F.xxhash64(window_bytes),
            "bytes": window_bytes,
            "start": F.expr("start + shift"),
        }
    )
    return (
        with_counts.filter("count IS NULL")
        .drop("count")
        .unionByName(_deduplicate_runs(windows))
    )


def _find_first_occurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the start offset ranges of first-occurrence windows. Runs must be sorted by anchor and position."""
    for runs in rebatch_by_key(batches, "anchor"):
        _, first_idx = np.unique(
            runs["bytes"].dictionary_encode().indices.to_numpy(), return_index=True
        )
        batch = runs.take(np.sort(first_idx))
        data, lengths = flatten_bytes(batch["bytes"])
        window_counts = lengths - window + 1
        run_idx = np.repeat(np.arange(len(window_counts)), window_counts)
        buckets = np.cumsum(run_start_mask(batch["anchor"].to_numpy())) - 1
        tied, is_group_start = find_tied_suffixes(
            data, ranges(offsets(lengths)[:-1], window_counts), buckets[run_idx], window
        )
        is_first = np.ones(len(run_idx), dtype=bool)
        is_first[tied[~is_group_start]] = False

        start_idx = np.flatnonzero(run_start_mask(is_first) | run_start_mask(run_idx))
        start_idx, sizes = (
            start_idx[is_first[start_idx]],
            np.diff(start_idx, append=len(run_idx))[is_first[start_idx]],
        )
        starts = ranges(batch["start"].to_numpy(), window_counts)[start_idx]
        range_cols = {
            "start": starts.astype(np.int32),
            "end": (starts + sizes).astype(np.int32),
        }
        yield pa.record_batch(
            {"document": batch["document"].take(run_idx[start_idx]), **range_cols}
        )


def _compute_repeated_spans(window: int, edge_lists: pa.Array) -> pa.Array:
    """Compute the byte spans of duplicate windows from the bounds of candidate and first-occurrence ranges.

    A document's first-occurrence ranges lie within its candidate ranges, so the bounds of their set difference are
    exactly those that occur an odd number of times.
    """
    bounds, counts = flatten_lists(edge_lists)
    positions, frequencies = np.unique(
        np.repeat(np.arange(len(counts)) << 32, counts) | bounds, return_counts=True
    )
    starts, ends = positions[frequencies % 2 == 1].reshape(-1, 2).T
    ends = ends + (window - 1)
    is_span_start = np.ones(len(starts), dtype=bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return to_list_array(spans, np.bincount(starts >> 32, minlength=len(counts)))


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    cleaned_texts = []
    for text, spans in zip(texts.to_pylist(), span_lists.to_pylist(), strict=True):
        starts, ends = [0, *(span["end"] for span in spans)], [
            *(span["start"] for span in spans),
            len(text),
        ]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
        )
    return pa.array(cleaned_texts, pa.binary())
