"""A minimal perfect hash function over digests.

Implements the cascade of bit arrays from Limasset et al., "Fast and Scalable Minimal Perfect Hashing for
Massive Key Sets" (2017). Each key sets a bit at the first level where it has no collision, and its slot
is the rank of that bit (the number of set bits before it). This uses under four bits per key.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from ledgerflow.llm.arrays import LANES_PER_WORD, pack_bitmap, lengths_to_offsets

_SLOTS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Maps the n keys it was built from to 0 .. n - 1. Keys are the rows of an array of 64-bit words."""

    level_sizes: list[int]
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("A perfect hash needs distinct keys")
        levels = []
        while len(keys):
            size = -(-_SLOTS_PER_KEY * len(keys) // LANES_PER_WORD) * LANES_PER_WORD
            positions = _hash_to_slots(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            pack_bitmap(np.concatenate([np.zeros(0, np.bool_), *levels])),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key gets -1 or another key's slot, so callers must verify the match."""
        rank_offsets = lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes):
            word, lane = np.divmod(
                level_start + _hash_to_slots(keys[unresolved], level, size),
                LANES_PER_WORD,
            )
            bit_mask = np.uint64(1) << lane.astype(np.uint64)
            found = (self.bits[word] & bit_mask) != 0
            ranks = rank_offsets[word] + np.bitwise_count(
                self.bits[word] & (bit_mask - 1)
            )
            slots[unresolved[found]] = ranks[found]
            unresolved = unresolved[~found]
            level_start = level_start + size
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        # SplitMix64 increment and finaliser.
        hashes = (hashes + 0x9E3779B97F4A7C15) ^ word
        hashes = (hashes ^ hashes >> 30) * 0xBF58476D1CE4E5B9
        hashes = (hashes ^ hashes >> 27) * 0x94D049BB133111EB
        hashes ^= hashes >> 31
    return (hashes % size).astype(np.int64)
