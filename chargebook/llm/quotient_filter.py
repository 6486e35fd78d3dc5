"""Counting quotient filter, based on Pandey et al., "A General-Purpose Counting Filter" (2017).

A fingerprint's high bits (the quotient) select a home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot, or after any
preceding runs. A sequential scan therefore recovers every fingerprint in sorted order, and filters
of any size merge losslessly. This implementation is bulk-built and immutable.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from chargebook.llm.hashing import concat_ranges

_HEADER = struct.Struct("<BBQ")
# Slots also store counter digits, so they need a minimum width.
_MIN_REMAINDER_BITS = 2


@dataclass(frozen=True)
class CountingQuotientFilter:
    """Slots with three metadata bits each: home slot of a run, end of a run, and counter digit.

    A fingerprint that occurs once takes one slot. The count of additional occurrences is stored in
    the following slots, one digit per slot, so a billion duplicates take one or two extra slots.
    """

    fingerprint_bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    ends_run: np.ndarray
    is_counter: np.ndarray

    @staticmethod
    def of(
        fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> CountingQuotientFilter:
        """Build a filter from fingerprints of up to 63 `bits` and their counts.

        `fingerprints` must be non-empty, distinct and sorted in ascending order.
        """
        quotient_bits = (len(fingerprints) - 1).bit_length()
        width = max(bits - quotient_bits, _MIN_REMAINDER_BITS)
        home_slots = fingerprints >> width
        mask = (1 << width) - 1
        extra_counts = counts - 1
        n_digits = sum((extra_counts >> shift) > 0 for shift in range(0, 63, width))
        offsets = np.cumsum(n_digits + 1) - (n_digits + 1)
        positions = offsets + np.maximum.accumulate(home_slots - offsets)

        slots = np.zeros(positions[-1] + n_digits[-1] + 1, np.int64)
        occupied, ends_run, is_counter = np.zeros((3, len(slots)), bool)
        counter_slots = concat_ranges(positions + 1, n_digits)
        shifts = concat_ranges(np.zeros_like(n_digits), n_digits, width)
        slots[positions] = fingerprints & mask
        slots[counter_slots] = (np.repeat(extra_counts, n_digits) >> shifts) & mask
        occupied[home_slots] = is_counter[counter_slots] = True
        ends_run[(positions + n_digits)[np.diff(home_slots, append=-1) != 0]] = True
        return CountingQuotientFilter(
            bits, width, slots, occupied, ends_run, is_counter
        )

    @staticmethod
    def merge(filters: Sequence[CountingQuotientFilter]) -> CountingQuotientFilter:
        """Merge filters with the same fingerprint length, summing their counts."""
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        # The stable sort detects already sorted runs and merges them.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = np.flatnonzero(np.diff(fingerprints[order], prepend=-1))
        totals = np.add.reduceat(counts[order], group_starts)
        bits = filters[0].fingerprint_bits
        return CountingQuotientFilter.of(
            fingerprints[order[group_starts]], totals, bits
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, and their counts."""
        home_slots = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.ends_run) + 1
        starts = np.maximum(home_slots, np.append(0, ends[:-1]))
        used_slots = concat_ranges(starts, ends - starts)
        values = self.slots[used_slots]
        is_counter = self.is_counter[used_slots]
        offsets = np.flatnonzero(~is_counter)
        quotients = np.repeat(home_slots, ends - starts)[offsets]

        n_digits = np.diff(offsets, append=len(used_slots)) - 1
        counts = np.ones(len(used_slots), np.int64)
        shifts = concat_ranges(np.zeros_like(n_digits), n_digits, self.remainder_bits)
        counts[is_counter] = values[is_counter] << shifts
        return quotients << self.remainder_bits | values[offsets], np.add.reduceat(
            counts, offsets
        )

    def to_bytes(self) -> bytes:
        """Serialize with bit-packed metadata and the fewest bytes per slot that fit a remainder."""
        header = _HEADER.pack(
            self.fingerprint_bits, self.remainder_bits, len(self.slots)
        )
        slots = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        flags = np.packbits([self.occupied, self.ends_run, self.is_counter])
        return (
            header
            + slots[:, : (self.remainder_bits + 7) // 8].tobytes()
            + flags.tobytes()
        )

    @staticmethod
    def from_bytes(data: bytes) -> CountingQuotientFilter:
        bits, remainder_bits, size = _HEADER.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        width = (remainder_bits + 7) // 8
        slots = np.zeros((size, 8), np.uint8)
        slots[:, :width] = body[: size * width].reshape(size, width)
        flags = (
            np.unpackbits(body[size * width :], count=3 * size)
            .view(bool)
            .reshape(3, size)
        )
        return CountingQuotientFilter(
            bits, remainder_bits, slots.view("<i8").ravel(), *flags
        )
