"""NumPy kernels for substring deduplication: bucketing windows and radix-sorting suffixes to a fixed depth."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tidebook.llm.arrays import run_start_mask, sliding_uint64, ranges

# Periodic text keeps the same anchor indefinitely, so cap the number of windows per run.
MAX_RUN_LENGTH = 256
_WINDOWS_PER_BATCH = 1 << 16
# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` items to `target_width` items by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_hash(values: np.ndarray) -> np.ndarray:
    mixed = values >> np.uint64(32)
    mixed ^= values
    mixed *= _HASH_MULTIPLIER
    return mixed


def _ngram_hashes(text: bytes, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of `ngram_size` bytes in the text."""
    prefix_size = min(ngram_size, 8)
    words = sliding_uint64(text)[: len(text) - prefix_size + 1] >> np.uint64(
        64 - 8 * prefix_size
    )
    return _mix_hash(
        _sliding_reduce(
            words, prefix_size, ngram_size, lambda left, right: _mix_hash(left) + right
        )
    ).view(np.int64)


def find_anchor_runs(text: bytes, window_size: int) -> np.ndarray:
    """Group a text's sliding windows into runs that share an anchor: the window's minimum n-gram hash (minimizer).

    An anchor depends only on the window's bytes, so identical windows have the same anchor regardless of position.
    Adjacent windows usually share an anchor, so there are about 30 times fewer runs than windows. Returns four rows:
    each run's anchor, start offset, window count, and whether the run may contain duplicate windows.
    """
    ngram_size = max(1, 2 * window_size // 5)
    ngrams_per_window = window_size - ngram_size + 1
    run_batches = [np.empty((4, 0), dtype=np.int64)]
    for batch_start in range(0, len(text) - window_size + 1, _WINDOWS_PER_BATCH):
        hashes = _ngram_hashes(
            text[batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1],
            ngram_size,
        )
        anchors = _sliding_reduce(hashes, 1, ngrams_per_window, np.minimum)
        starts = np.flatnonzero(run_start_mask(anchors))
        lengths = np.append(starts[1:], len(anchors)) - starts
        if lengths.max() > MAX_RUN_LENGTH:
            chunk_counts = -(-lengths // MAX_RUN_LENGTH)
            starts = np.repeat(starts, chunk_counts) + MAX_RUN_LENGTH * ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            lengths = np.append(starts[1:], len(anchors)) - starts
        run_batches.append(
            np.array(
                [
                    anchors[starts],
                    batch_start + starts,
                    lengths,
                    _has_repeated_anchor(hashes, anchors[starts]),
                ]
            )
        )
    return np.concatenate(run_batches, axis=1)


def _has_repeated_anchor(hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return a mask of the anchors that occur more than once in `hashes`.

    Identical windows have their anchor at the same offset, so a run can contain duplicates only if its anchor repeats.
    """
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    return (
        np.searchsorted(sorted_hashes, anchors, "right")
        - np.searchsorted(sorted_hashes, anchors)
        > 1
    )


def find_tied_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort the suffixes at `starts` by their first `depth` bytes, and return those that are still tied.

    `buckets` holds the zero-based ids of the groups to sort within. Each pass sorts every tied group by its next
    digit, most significant first, and drops singleton groups. Returns indices into `starts`, with tied suffixes
    adjacent and in their original order, and a mask marking the start of each group.
    """
    words = sliding_uint64(data)
    digit_bytes = (64 - max(len(starts), 1).bit_length()) // 8
    order = np.arange(len(starts))
    groups = buckets.astype(np.uint64)
    for offset in range(0, depth, digit_bytes):
        digit_bits = np.uint64(8 * min(digit_bytes, depth - offset))
        keys = groups << digit_bits | words[starts[order] + offset] >> (
            np.uint64(64) - digit_bits
        )
        sort_indices = np.argsort(keys, kind="stable")
        is_group_start = run_start_mask(keys[sort_indices])
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        order = order[sort_indices[is_tied]]
        groups = np.cumsum(is_group_start, dtype=np.uint64)[is_tied]
    return order, run_start_mask(groups)
