"""NumPy and Arrow helpers for ragged arrays, bitmaps and probabilities."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LANES_PER_WORD = 64
ALL_LANES_MASK = np.uint64(2**LANES_PER_WORD - 1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(
    rows: pa.Array, sizes: np.ndarray, max_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices of `rows` totalling at most `max_size`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(rows):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield rows[start:stop]
        start = stop


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, zero-padding the final word."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*packed.shape[:-1], -(-packed.shape[-1] // 8)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def unpack_bitmap(words: np.ndarray) -> np.ndarray:
    """Unpack words into one 0 or 1 per bit. This is the inverse of `pack_bitmap`."""
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8), axis=-1, bitorder="little"
    )


def to_bit_planes(values: np.ndarray, bit_width: int) -> np.ndarray:
    """Split integers into bit planes, where plane `b` packs bit `b` of every value along the last axis."""
    return np.stack(
        [pack_bitmap((values >> bit & 1).astype(np.uint8)) for bit in range(bit_width)]
    )


def full_adder(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bitmaps bitwise and return the sum bits and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2)
