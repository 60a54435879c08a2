"""A counting quotient filter (Pandey et al., SIGMOD 2017), built and read in bulk.

A fingerprint's high bits (the quotient) index its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run, which earlier runs may shift to the right. A
remainder with a count above one is followed by a counter slot. Since slots preserve fingerprint
order, filters of any size can be merged losslessly, like sorted lists.
"""

import struct
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from studytrail.llm.batches import is_run_start, concat_ranges
from studytrail.session import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_LOAD_FACTOR = 0.9
_HEADER_FORMAT = "<qq"


@dataclass(frozen=True)
class CountingQuotientFilter:
    """A slot array with three metadata bits per slot: occupied quotient, run end and counter."""

    bits: int
    remainder_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    ends_run: np.ndarray
    is_counter: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build the smallest filter for fingerprints of `bits` bits (at most 63), in any order."""
        order = np.argsort(fingerprints, kind="stable")
        starts = np.flatnonzero(is_run_start(fingerprints[order]))
        fingerprints = fingerprints[order[starts]]
        counts = np.add.reduceat(counts[order], starts)

        widths = 1 + (counts > 1)
        quotient_bits = min(bits, int(widths.sum() / _MAX_LOAD_FACTOR).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = fingerprints >> remainder_bits
        packed_offsets = np.cumsum(widths) - widths
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        n_slots = (
            -(-max(1 << quotient_bits, (positions + widths).max(initial=0)) // 8) * 8
        )
        slots = np.zeros(n_slots, "<i8")
        occupied, ends_run, is_counter = np.zeros((3, n_slots), bool)
        slots[positions] = fingerprints & ((1 << remainder_bits) - 1)
        is_counter[positions[counts > 1] + 1] = True
        slots[is_counter] = counts[counts > 1]
        occupied[quotients] = True
        ends_run[(positions + widths - 1)[np.roll(is_run_start(quotients), -1)]] = True
        return cls(bits, remainder_bits, slots, occupied, ends_run, is_counter)

    @classmethod
    def merge(cls, filters: Iterable[Self]) -> Self:
        """Merge one or more filters with the same fingerprint length, summing their counts."""
        filters = list(filters)
        fingerprints, counts = map(
            np.concatenate, zip(*(cqf.entries() for cqf in filters))
        )
        # Each filter's entries are already sorted, so the stable sort only has to merge them.
        return cls.of(fingerprints, counts, filters[0].bits)

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order and their counts."""
        # The k-th occupied quotient corresponds to the k-th run.
        quotients = np.flatnonzero(self.occupied)
        ends = np.flatnonzero(self.ends_run) + 1
        starts = np.maximum(quotients, np.append(0, ends)[:-1])
        positions = concat_ranges(starts, ends - starts)
        quotients = np.repeat(quotients, ends - starts)
        values = self.slots[positions]
        is_counter = self.is_counter[positions]
        counts = np.where(np.roll(is_counter, -1), np.roll(values, -1), 1)
        return (quotients << self.remainder_bits | values)[~is_counter], counts[
            ~is_counter
        ]

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.bits, self.remainder_bits)
        flags = np.packbits([self.occupied, self.ends_run, self.is_counter])
        return header + self.slots.tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        body = np.frombuffer(data, np.uint8, offset=struct.calcsize(_HEADER_FORMAT))
        slots, flags = np.split(body, [len(body) * 64 // 67])
        flags = np.unpackbits(flags).view(bool).reshape(3, -1)
        return cls(*struct.unpack_from(_HEADER_FORMAT, data), slots.view("<i8"), *flags)
