"""A counting quotient filter (Pandey et al., 2017) that is built in bulk and serialised as a single table row."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

SCHEMA = "remainder_bits INT, occupied BINARY, run_ends BINARY, remainders BINARY, counts BINARY"

_MAX_LOAD_FACTOR = 0.95


def _pack_uints(values: np.ndarray) -> bytes:
    """Pack unsigned integers using the smallest byte width that fits the maximum value."""
    width = max((int(values.max()).bit_length() + 7) // 8, 1)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack_uints(packed: bytes, count: int) -> np.ndarray:
    value_bytes = np.frombuffer(packed, np.uint8).reshape(count, -1)
    padded = np.zeros((count, 8), np.uint8)
    padded[:, : value_bytes.shape[1]] = value_bytes
    return padded.view("<u8").ravel()


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


class QuotientFilter(NamedTuple):
    """A multiset of fingerprints. The high bits (quotient) select the home slot; the low bits (remainder) are stored.

    The sorted remainders of one quotient form a run, which starts at the home slot or directly after the previous run.
    The n-th set bit of `occupied` corresponds to the run ending at the n-th set bit of `run_ends`. Empty slots have a
    count of 0.
    """

    remainder_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> Self:
        """Build a filter from a non-empty, ascending array of distinct fingerprints, each `bits` bits wide."""
        quotient_bits = min(
            int(len(fingerprints) / _MAX_LOAD_FACTOR).bit_length(), bits
        )
        remainder_bits = bits - quotient_bits
        quotients = (fingerprints >> remainder_bits).astype(np.int64)
        ranks = np.arange(len(fingerprints))
        slots = ranks + np.maximum.accumulate(quotients - ranks)
        num_slots = (slots[-1] // 8 + 1) * 8
        occupied, run_ends = np.zeros((2, num_slots), bool)
        remainders, counters = np.zeros((2, num_slots), np.uint64)
        occupied[quotients] = True
        run_ends[slots[np.diff(quotients, append=-1) != 0]] = True
        remainders[slots], counters[slots] = (
            fingerprints & ((1 << remainder_bits) - 1),
            counts,
        )
        bitmaps = (np.packbits(occupied).tobytes(), np.packbits(run_ends).tobytes())
        return cls(
            remainder_bits, *bitmaps, _pack_uints(remainders), _pack_uints(counters)
        )

    @classmethod
    def merge(cls, filters: Iterable[Self], bits: int) -> Self:
        """Merge filters by summing their counts. Inputs may differ in size, as each yields sorted full fingerprints."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.contents() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        merged = fingerprints[order]
        group_starts = np.flatnonzero(
            np.concatenate([[True], merged[1:] != merged[:-1]])
        )
        return cls.build(
            merged[group_starts], np.add.reduceat(counts[order], group_starts), bits
        )

    def contents(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all fingerprints in ascending order, along with their counts."""
        num_slots = 8 * len(self.run_ends)
        counts = _unpack_uints(self.counts, num_slots)
        slots = np.flatnonzero(counts)
        quotients = _set_bit_positions(self.occupied)[
            np.searchsorted(_set_bit_positions(self.run_ends), slots)
        ]
        return (
            quotients.astype(np.uint64) << self.remainder_bits
            | _unpack_uints(self.remainders, num_slots)[slots],
            counts[slots],
        )
