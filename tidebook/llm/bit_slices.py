"""Bit-sliced Hamming distance search that compares each 64-bit fingerprint with 64 others at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tidebook.llm.arrays import offsets, ranges

_LANES = 64
_ALL_LANES = np.uint64(2**_LANES - 1)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 4


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, _LANES
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes: word [b, k] holds bit b of the 64 fingerprints in block k, one per lane."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs i < j < ends[i] whose fingerprints are within Hamming distance `radius`."""
    planes = to_bit_planes(fingerprints)
    probes = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_blocks = (probes + 1) // _LANES
    block_counts = (ends[probes] - 1) // _LANES - first_blocks + 1
    block_offsets = offsets(block_counts)
    split_points = np.searchsorted(
        block_offsets,
        np.arange(_BLOCKS_PER_BATCH, block_offsets[-1], _BLOCKS_PER_BATCH),
    )
    for batch in np.split(np.arange(len(probes)), split_points):
        probe = np.repeat(probes[batch], block_counts[batch])
        block = ranges(first_blocks[batch], block_counts[batch])
        skipped_below = np.maximum(probe + 1 - block * _LANES, 0).astype(np.uint64)
        skipped_above = np.maximum((block + 1) * _LANES - ends[probe], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_LANES << skipped_below) & (_ALL_LANES >> skipped_above)
        matches, lane_masks = _within_radius(
            planes, fingerprints[probe], block, lane_masks, radius
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield probe[matches[row]], block[matches[row]] * _LANES + lane


def _within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the selected lanes of its block; return the indices with matches and their lane masks.

    Each lane has a bit-sliced counter of differing bits. The counter is initialized so that it overflows exactly
    when the distance exceeds `radius`, and an overflow clears the lane from the mask.
    """
    counter_width = max(1, radius.bit_length())
    bias = (1 << counter_width) - 1 - radius
    counter = np.array(
        [
            np.full(len(lane_masks), _ALL_LANES * (bias >> bit & 1))
            for bit in range(counter_width)
        ]
    )
    indices = np.arange(len(lane_masks))
    for bit in range(0, _LANES, 2):
        diff_low, diff_high = (
            planes[pos][blocks] ^ (-(probes >> pos & 1)).view(np.uint64)
            for pos in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the counter's lowest bit and propagates one carry to the higher bits.
        partial_sum = diff_low ^ diff_high
        carry = (diff_low & diff_high) | (partial_sum & counter[0])
        counter[0] ^= partial_sum
        for counter_plane in counter[1:]:
            counter_plane ^= carry
            carry &= ~counter_plane
        lane_masks = lane_masks & ~carry
        if (bit + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            indices, probes, blocks, lane_masks = (
                indices[active],
                probes[active],
                blocks[active],
                lane_masks[active],
            )
            counter = counter[:, active]
            if not len(active):
                break
    return indices, lane_masks
