"""A counting quotient filter (Pandey et al., 2017) with bulk construction, merging and enumeration."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tickledger.llm.batches import concat_ranges, run_starts

_HEADER_FORMAT = "<BBQ"


@dataclass(frozen=True)
class QuotientFilter:
    """A lossless multiset of 64-bit fingerprints.

    A fingerprint's leading bits (the quotient) select its home slot, and only the remainder is stored. Remainders with
    the same quotient form a sorted run that starts at the home slot, or right after the previous run. `occupied` flags
    the home slots that have a run, and `run_end` flags the last slot of each run. A count above one is stored in a
    `counter` slot after its remainder.
    """

    quotient_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_end: np.ndarray
    counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> QuotientFilter:
        """Build a filter from unsigned fingerprints in any order."""
        return cls._of_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge filters of any size, summing their counts. Entries are presorted, so the sort only merges runs."""
        fingerprints, counts = map(
            np.concatenate,
            zip(*(quotient_filter.entries() for quotient_filter in filters)),
        )
        order = fingerprints.argsort(kind="stable")
        group_starts = run_starts(fingerprints[order])
        return cls._of_sorted(
            fingerprints[order[group_starts]],
            np.add.reduceat(counts[order], group_starts),
        )

    @classmethod
    def _of_sorted(cls, fingerprints: np.ndarray, counts: np.ndarray) -> QuotientFilter:
        has_counter = counts > 1
        widths = 1 + has_counter
        quotient_bits = max(1, int(widths.sum()).bit_length() - 1)
        quotients, remainders = np.divmod(
            fingerprints, np.uint64(1 << 64 - quotient_bits)
        )
        quotients = quotients.astype(np.int64)
        packed_offsets = np.cumsum(widths) - widths
        slot_indices = packed_offsets + np.maximum.accumulate(
            quotients - packed_offsets
        )

        num_slots = int((slot_indices + widths).max(initial=0))
        slots, (occupied, run_end, counter) = np.zeros(num_slots, np.uint64), np.zeros(
            (3, num_slots), bool
        )
        slots[slot_indices], slots[slot_indices[has_counter] + 1] = (
            remainders,
            counts[has_counter],
        )
        occupied[quotients] = counter[slot_indices[has_counter] + 1] = True
        run_end[(slot_indices + has_counter)[np.diff(quotients, append=-1) != 0]] = True
        return cls(quotient_bits, slots, occupied, run_end, counter)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        quotients = np.flatnonzero(self.occupied)
        stops = np.flatnonzero(self.run_end) + 1
        starts = np.maximum(quotients, np.r_[0, stops][:-1])
        slot_indices = np.repeat(starts, stops - starts) + concat_ranges(stops - starts)
        high_bits = np.repeat(quotients, stops - starts).astype(np.uint64) << np.uint64(
            64 - self.quotient_bits
        )
        is_counter = self.counter[slot_indices]
        counts = np.ones(len(slot_indices), np.int64)
        counts[np.flatnonzero(is_counter) - 1] = self.slots[slot_indices[is_counter]]
        return (high_bits | self.slots[slot_indices])[~is_counter], counts[~is_counter]

    def to_bytes(self) -> bytes:
        """Serialize the filter. Each slot takes three metadata bits plus the bit width of the largest slot value."""
        bit_width = int(self.slots.max(initial=0)).bit_length()
        value_bits = np.unpackbits(self.slots.astype(">u8").view(np.uint8)).reshape(
            -1, 64
        )[:, 64 - bit_width :]
        slot_bits = np.column_stack(
            [self.occupied, self.run_end, self.counter, value_bits]
        )
        return (
            struct.pack(_HEADER_FORMAT, self.quotient_bits, bit_width, len(self.slots))
            + np.packbits(slot_bits).tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        """Deserialize a filter written by `to_bytes`."""
        quotient_bits, bit_width, num_slots = struct.unpack_from(_HEADER_FORMAT, data)
        payload = np.frombuffer(data, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
        slot_bits = np.unpackbits(payload)[: num_slots * (3 + bit_width)].reshape(
            num_slots, 3 + bit_width
        )
        slots = (
            np.packbits(np.pad(slot_bits[:, 3:], ((0, 0), (64 - bit_width, 0))))
            .view(">u8")
            .astype(np.uint64)
        )
        return cls(quotient_bits, slots, *slot_bits[:, :3].T.astype(bool))
