"""Arithmetic and top-k selection on bit-sliced indexes (Rinfret, O'Neil and O'Neil, 2001).

A `Number` is a list of bitmaps, least significant first, that stores one non-negative integer per lane.
A bitmap's last axis indexes the words of a block of rows, and its second-to-last axis indexes queries.
"""

import numpy as np

from ledgerflow.llm.arrays import LANES_PER_WORD, full_adder, unpack_bitmap

type Number = list[np.ndarray]


def add(left: Number, right: Number) -> Number:
    """Add two numbers lane by lane using a ripple-carry adder."""
    if not left or not right:
        return left or right
    total = [left[0] ^ right[0]]
    carry = left[0] & right[0]
    for a, b in zip(left[1:], right[1:], strict=False):
        sum_bits, carry = full_adder(a, b, carry)
        total.append(sum_bits)
    for plane in max(left, right, key=len)[len(total) :]:
        total.append(plane ^ carry)
        carry = plane & carry
    return [*total, carry] if carry.any() else total


def weighted_sum(attributes: np.ndarray, weights: np.ndarray) -> Number:
    """Sum the attributes multiplied by each query's non-negative `weights`, using shift-and-add.

    `attributes` is indexed by slice, attribute and word. For each weight bit, the attributes whose
    weight has that bit set are summed, and the result is added to the total starting at that bit's slice.
    """
    padded = np.pad(attributes, ((0, 0), (0, 1), (0, 0)))
    zero_plane = np.zeros((len(weights), attributes.shape[-1]), np.uint64)
    total = []
    for bit in range(int(weights.max(initial=0)).bit_length()):
        has_bit = weights >> bit & 1
        if max_terms := has_bit.sum(axis=1).max():
            # Queries that select fewer attributes are padded with the trailing all-zero attribute.
            indices = np.sort(
                np.where(has_bit, np.arange(weights.shape[1]), weights.shape[1]), axis=1
            )[:, :max_terms]
            total += [zero_plane] * (bit - len(total))
            total[bit:] = add(
                total[bit:], _sum_first_axis([plane[indices.T] for plane in padded])
            )
    return total


def _sum_first_axis(terms: Number) -> Number:
    """Sum along the first axis with an adder tree, adding the two halves in one vectorised step per level."""
    total = []
    while count := len(terms[0]):
        if count % 2:
            total = add(total, [plane[-1] for plane in terms])
        if count == 1:
            break
        half = count // 2
        terms = add(
            [plane[:half] for plane in terms],
            [plane[half : 2 * half] for plane in terms],
        )
    return total


def top_k_lanes(
    number: Number, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and lane indices of each query's `k` largest values among its `eligible` lanes.

    Slices are scanned from the most significant down, selecting or eliminating lanes that are still tied.
    Lanes tied at the end equal the cutoff value and fill the remaining slots in lane order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for plane in reversed(number):
        greater = tied & plane
        within_k = _count_set_lanes(selected | greater)[:, None] <= k
        selected = np.where(within_k, selected | greater, selected)
        tied = np.where(within_k, tied ^ greater, greater)
    selected_queries, selected_lanes = _find_set_lanes(selected)
    tied_queries, tied_lanes = _find_set_lanes(tied)
    tie_rank = np.arange(len(tied_queries)) - np.searchsorted(
        tied_queries, tied_queries
    )
    in_top_k = tie_rank < k - _count_set_lanes(selected)[tied_queries]
    return np.append(selected_queries, tied_queries[in_top_k]), np.append(
        selected_lanes, tied_lanes[in_top_k]
    )


def decode_lane_values(
    number: Number, queries: np.ndarray, lanes: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Decode the values at the given query and lane indices as integers."""
    words, bit_offsets = np.divmod(lanes.astype(np.uint64), LANES_PER_WORD)
    values = np.zeros(len(lanes), dtype)
    for plane in reversed(number):
        values = 2 * values + (plane[queries, words] >> bit_offsets & 1).astype(dtype)
    return values


def _count_set_lanes(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)


def _find_set_lanes(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    queries, words = np.nonzero(bitmaps)
    indices, bit_offsets = np.nonzero(unpack_bitmap(bitmaps[queries, words][:, None]))
    return queries[indices], words[indices] * LANES_PER_WORD + bit_offsets
