"""Bit-sliced search for fingerprints within a small Hamming distance."""

import numpy as np

from ledgerflow.llm.arrays import (
    ALL_LANES_MASK,
    LANES_PER_WORD,
    to_bit_planes,
    full_adder,
    unpack_bitmap,
    concat_ranges,
)
from ledgerflow.llm.dedup.fingerprints import FINGERPRINT_BITS


def find_pairs_within_radius(
    values: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of `values` within Hamming distance `radius`, searching each contiguous bucket.

    Values are stored as bit planes, so each word holds one bit position for a block of 64 values. Each value
    is compared with every block in the rest of its bucket, using a bit-sliced counter of differing bits that
    a carry-save adder updates two planes at a time. The counter is initialised to overflow as soon as the
    distance exceeds the radius, and a block is pruned once all of its lanes have overflowed.
    """
    planes = to_bit_planes(values, FINGERPRINT_BITS)
    probes, blocks, active_lanes = _plan_block_comparisons(bucket_sizes)
    counter_bits = max(radius.bit_length(), 1)
    initial_count = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(probes), ALL_LANES_MASK * (initial_count >> digit & 1))
        for digit in range(counter_bits)
    ]
    for bit in range(0, FINGERPRINT_BITS, 2):
        probe_values = values[probes]
        low_diff, high_diff = (
            planes[pos, blocks] ^ ALL_LANES_MASK * (probe_values >> pos & 1)
            for pos in (bit, bit + 1)
        )
        counter[0], carry = full_adder(counter[0], low_diff, high_diff)
        for digit in range(1, counter_bits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        active_lanes &= ~carry
        if not active_lanes.all():
            remaining = np.flatnonzero(active_lanes)
            probes, blocks, active_lanes, *counter = (
                array[remaining] for array in (probes, blocks, active_lanes, *counter)
            )
    matches, lanes = np.nonzero(unpack_bitmap(active_lanes[:, None]))
    return probes[matches], blocks[matches] * LANES_PER_WORD + lanes


def _plan_block_comparisons(
    bucket_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each index with every block containing later members of its bucket, plus a lane mask for those members."""
    stops = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    starts = np.arange(1, len(stops) + 1)
    counts = np.where(
        starts < stops, (stops - 1) // LANES_PER_WORD - starts // LANES_PER_WORD + 1, 0
    )
    probes = np.repeat(starts - 1, counts)
    blocks = concat_ranges(starts // LANES_PER_WORD, counts)
    left_shift = np.maximum(starts[probes] - blocks * LANES_PER_WORD, 0).astype(
        np.uint64
    )
    right_shift = np.maximum((blocks + 1) * LANES_PER_WORD - stops[probes], 0).astype(
        np.uint64
    )
    return (
        probes,
        blocks,
        (ALL_LANES_MASK << left_shift) & (ALL_LANES_MASK >> right_shift),
    )


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, given the edges (`left`, `right`)."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots
