"""A counting quotient filter, based on Pandey et al., "A general-purpose counting filter" (2017)."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tidebook.llm.arrays import run_start_mask, ranges

_MAX_LOAD_FACTOR = 0.95
_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An exact multiset of fingerprints of at most 62 bits.

    A fingerprint's high bits (the quotient) select its home slot, and only the remainder is stored. Remainders with
    the same quotient form a sorted run, which starts at the first free slot at or after the home slot. The n-th set
    bit in `occupied` and the n-th in `run_ends` belong to the same run. A remainder that occurs more than once is
    followed by counter slots, which hold the digits of count - 1.
    """

    fingerprint_bits: int
    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    is_counter: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, fingerprint_bits: int
    ) -> CountingQuotientFilter:
        return cls._from_sorted(
            *np.unique(fingerprints, return_counts=True), fingerprint_bits
        )

    @classmethod
    def merged(
        cls, filters: Iterable[CountingQuotientFilter], fingerprint_bits: int
    ) -> CountingQuotientFilter:
        """Merge filters of any size, summing counts. Each filter's entries are ordered, so this merges sorted runs."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters), strict=True)
        )
        order = np.argsort(fingerprints, kind="stable")
        starts = np.flatnonzero(run_start_mask(fingerprints[order]))
        return cls._from_sorted(
            fingerprints[order[starts]],
            np.add.reduceat(counts[order], starts),
            fingerprint_bits,
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        expected_slots = int(
            (len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD_FACTOR
        )
        remainder_bits = max(1, bits - expected_slots.bit_length())
        widths = 1 - (-np.frexp(counts - 1)[1] // remainder_bits)
        entry = np.repeat(np.arange(len(counts)), widths)
        digit = ranges(np.full(len(counts), -1), widths)
        values = np.where(
            digit < 0,
            fingerprints[entry],
            (counts[entry] - 1) >> (digit.clip(0) * remainder_bits),
        )
        quotients = fingerprints[entry] >> remainder_bits
        ranks = np.arange(len(entry))
        slot_idx = ranks + np.maximum.accumulate(quotients - ranks)

        size = slot_idx.max(initial=-1) + 1
        (occupied, run_ends, is_counter), slots = np.zeros(
            (3, size), dtype=bool
        ), np.zeros(size, dtype="<i8")
        occupied[quotients] = run_ends[
            slot_idx[np.roll(run_start_mask(quotients), -1)]
        ] = is_counter[slot_idx[digit >= 0]] = True
        slots[slot_idx] = values & ((1 << remainder_bits) - 1)
        return cls(bits, remainder_bits, occupied, run_ends, is_counter, slots)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.run_ends) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        slot_idx = ranges(starts, ends - starts)
        values = self.slots[slot_idx]
        entry_starts = np.flatnonzero(~self.is_counter[slot_idx])
        digit = ranges(
            np.full(len(entry_starts), -1), np.diff(entry_starts, append=len(slot_idx))
        )
        counts = np.add.reduceat(
            np.where(digit < 0, 1, values << (digit.clip(0) * self.remainder_bits)),
            entry_starts,
        )
        return (
            np.repeat(quotients, ends - starts)[entry_starts] << self.remainder_bits
            | values[entry_starts],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter, storing three flag bits per slot and each remainder rounded up to whole bytes."""
        flags = np.packbits(
            np.concatenate([self.occupied, self.run_ends, self.is_counter])
        )
        slots = self.slots.view(np.uint8).reshape(-1, 8)[
            :, : -(-self.remainder_bits // 8)
        ]
        header = struct.pack(
            _HEADER_FORMAT, self.fingerprint_bits, self.remainder_bits, len(self.slots)
        )
        return header + flags.tobytes() + slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountingQuotientFilter:
        bits, remainder_bits, size = struct.unpack_from(_HEADER_FORMAT, data)
        body = np.frombuffer(data, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
        packed_flags, packed_slots = np.split(body, [-(-3 * size // 8)])
        flags = np.unpackbits(packed_flags)[: 3 * size].reshape(3, size) > 0
        slots = np.zeros((size, 8), dtype=np.uint8)
        width = -(-remainder_bits // 8)
        slots[:, :width] = packed_slots.reshape(size, width)
        return cls(bits, remainder_bits, *flags, slots.view("<i8")[:, 0])
