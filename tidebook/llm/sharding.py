"""Partition a corpus into shards of nearly equal byte size, keeping identical texts in the same shard.

Groups are sorted, and each shard is a contiguous range of them. A capacity is feasible if greedy packing fits all
groups, so binary search finds the minimum. The search runs on a coarse histogram of group end offsets, and Spark
refines only the bins that contain a shard boundary, until every boundary is exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.documents import row_key, text_bytes
from tidebook.llm.frames import unique_column_name, add_prefix_sums, workspace

# Each record is stored as its text plus an eight-byte length.
RECORD_OVERHEAD = 8
# Each pass adds at most about 2^16 histogram bins, unless the number of boundaries requires more.
_OUTLINE_BITS = 16
_FEWEST_BITS_PER_PASS = 4


class _HistogramBin(NamedTuple):
    """The first and last group end offsets in an aligned 2^shift-byte range, and the row count up to the last."""

    first: int
    last: int
    rows: int
    shift: int


def with_text_groups(documents: DataFrame) -> DataFrame:
    """Add `size` (record size in bytes) and `group` (a digest of the text). Null and empty texts share a group."""
    digest = F.unhex(F.sha2(text_bytes(), 256))
    return documents.withColumns(
        {
            "size": F.length(text_bytes()).cast("bigint") + RECORD_OVERHEAD,
            "group": digest,
        }
    )


def assign_shards(rows: DataFrame, num_shards: int) -> DataFrame:
    """Add zero-based `shard` and `slot` (index in the shard) to rows with a doc_id, a `group` and a positive `size`.

    Groups are sorted by key, which randomizes the corpus order if the key is a digest. Groups larger than half the
    average shard size go first, in descending size order, so they do not skew the remaining shards. The maximum
    shard size is minimal for that order. The capacity is recomputed after each boundary so the last shards are not
    left nearly empty; a shard is empty only when no groups remain.

    A group is never split across shards, and never has to fit in a single task. Rows within a group are sorted by id,
    nulls first, and duplicate rows each get their own slot. A null `group` is treated as a regular key. Other columns
    pass through, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col, priority_col, offset_col, rank_col = (
        unique_column_name(rows, name)
        for name in ("row_key", "lead", "bytes_before", "rows_before")
    )
    with workspace(rows.sparkSession, "sharding") as materializer:
        keyed = materializer(rows.withColumn(key_col, row_key()))
        total_bytes = keyed.agg(F.sum("size")).first()[0] or 0
        group_sizes = keyed.groupBy("group").agg(F.sum("size").alias(priority_col))
        # Safe to broadcast: fewer than 2 * num_shards groups can exceed this threshold.
        large_groups = F.broadcast(
            materializer(
                group_sizes.filter(
                    F.col(priority_col) > total_bytes // (2 * num_shards)
                )
            )
        )
        sort_keys = [
            F.col(priority_col).desc(),
            F.col("group"),
            F.col("doc_id"),
            F.col(key_col),
        ]
        joined = keyed.join(
            large_groups, keyed["group"].eqNullSafe(large_groups["group"]), "left"
        ).drop(large_groups["group"])
        with_offsets = add_prefix_sums(
            joined, sort_keys, {offset_col: F.col("size"), rank_col: F.lit(1)}
        )
        group_end_aggs = [
            F.max(F.col(offset_col) + F.col("size")).alias("end"),
            (F.max(rank_col) + 1).alias("rows"),
        ]
        boundaries = find_minimax_boundaries(
            materializer(
                with_offsets.groupBy("group").agg(*group_end_aggs).drop("group")
            ),
            total_bytes,
            num_shards,
        )

    sharded = with_offsets.withColumn(
        "shard", _range_index(F.col(offset_col), [offset for offset, _ in boundaries])
    )
    first_ranks = F.array(
        *(F.lit(rows_before).cast("bigint") for _, rows_before in boundaries)
    )
    return sharded.withColumn(
        "slot", F.col(rank_col) - first_ranks[F.col("shard")]
    ).drop(key_col, priority_col, offset_col, rank_col)


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write Parquet to a new directory, partitioned by `shard`. Large shards span multiple files, in slot order."""
    sharded = assign_shards(with_text_groups(documents), num_shards).drop("group")
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(
    group_ends: DataFrame, total: int, num_shards: int
) -> list[tuple[int, int]]:
    """Return each shard's starting byte and row offsets, given each group's cumulative bytes (`end`) and `rows`."""
    origin_bin = _HistogramBin(0, 0, 0, 0)
    root_bin = _HistogramBin(0, total, 0, total.bit_length())
    histogram = [origin_bin, root_bin]
    coarse_bins = {root_bin}
    while coarse_bins:
        histogram = sorted(
            {
                origin_bin,
                *(set(histogram) - coarse_bins),
                *_refine_bins(group_ends, coarse_bins),
            }
        )
        boundary_bins, coarse_bins = _find_boundary_bins(histogram, total, num_shards)
    return [(hist_bin.last, hist_bin.rows) for hist_bin in boundary_bins]


def _refine_bins(
    group_ends: DataFrame, bins: Collection[_HistogramBin]
) -> list[_HistogramBin]:
    """Split each of the given histogram bins into finer bins."""
    split_bits = max(
        _FEWEST_BITS_PER_PASS, _OUTLINE_BITS - (len(bins) - 1).bit_length()
    )
    bin_ids_by_shift = defaultdict(list)
    for hist_bin in bins:
        bin_ids_by_shift[hist_bin.shift].append(hist_bin.first >> hist_bin.shift)
    refined_shifts = [
        F.when(F.shiftright("end", shift).isin(bin_ids), max(shift - split_bits, 0))
        for shift, bin_ids in bin_ids_by_shift.items()
    ]
    ends_in_bins = group_ends.withColumn("shift", F.coalesce(*refined_shifts)).filter(
        "shift IS NOT NULL"
    )
    bin_stats = ends_in_bins.groupBy("shift", F.expr("shiftright(end, shift)")).agg(
        F.min("end"), F.max("end"), F.max("rows")
    )
    return [
        _HistogramBin(first, last, rows, shift)
        for shift, _, first, last, rows in bin_stats.collect()
    ]


def _find_boundary_bins(
    histogram: Sequence[_HistogramBin], total: int, num_shards: int
) -> tuple[list[_HistogramBin], set[_HistogramBin]]:
    """Return the bins where shards start, and the bins used by the packing that still need refinement.

    The search optimistically assumes a group can end anywhere within a bin. The resulting capacity is therefore a
    lower bound, and is feasible if packing at that capacity never relies on the assumption.
    """
    bin_starts = [hist_bin.first for hist_bin in histogram]

    def pack_shards(
        start: int, capacity: int, count: int
    ) -> list[tuple[int, _HistogramBin]]:
        shard_ends = []
        for _ in range(count):
            hist_bin = histogram[bisect_right(bin_starts, start + capacity) - 1]
            start = min(start + capacity, hist_bin.last)
            shard_ends.append((start, hist_bin))
        return shard_ends

    def find_min_capacity(start: int, count: int, upper_bound: int) -> int:
        lower_bound = -(-(total - start) // count)
        return bisect_left(
            range(upper_bound),
            True,
            lower_bound,
            key=lambda size: pack_shards(start, size, count)[-1][0] == total,
        )

    boundary_bins, coarse_bins, start, capacity = [histogram[0]], set(), 0, total
    for remaining_shards in range(num_shards, 1, -1):
        capacity = find_min_capacity(start, remaining_shards, capacity)
        shard_ends = pack_shards(start, capacity, remaining_shards)
        coarse_bins.update(
            hist_bin for offset, hist_bin in shard_ends if offset < hist_bin.last
        )
        start, hist_bin = shard_ends[0]
        boundary_bins.append(hist_bin)
    return boundary_bins, coarse_bins


def _range_index(
    position: Column, starts: Sequence[int], base_index: int = 0
) -> Column:
    """Build a binary decision tree that returns the index of the last of the ascending `starts` <= `position`."""
    if len(starts) == 1:
        return F.lit(base_index)
    mid = len(starts) // 2
    lower = _range_index(position, starts[:mid], base_index)
    upper = _range_index(position, starts[mid:], base_index + mid)
    return F.when(position < starts[mid], lower).otherwise(upper)
