"""SimHash fingerprints of word shingles (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from ledgerflow.llm.arrays import pack_bitmap, flat_bytes, unpack_bitmap
from ledgerflow.llm.pieces import iter_word_batches
from ledgerflow.llm.workers import BATCH_BYTES

FINGERPRINT_BITS = 64
SEED = 42
_BYTE_TO_BITS = unpack_bitmap(np.arange(256, dtype=np.uint8)[:, None]).astype(
    np.float64
)
_NOTHING = pa.scalar("", pa.large_string())
_SPACE = pa.scalar(" ", pa.large_string())


def compute_fingerprints(
    texts: pa.Array, shingle_words: int, batch_bytes: int = BATCH_BYTES
) -> np.ndarray:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its shingles.

    Words are split on ASCII whitespace and lower-cased in A-Z. A text with fewer than `shingle_words`
    words is treated as a single shingle, and a text with no words has fingerprint zero.
    """
    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS))
    shingle_counts = np.zeros(len(texts), np.int64)
    text_indices = np.empty(0, np.int64)
    words = pa.array([], pa.large_string())
    for batch_text_indices, batch_words in iter_word_batches(
        texts, batch_bytes=batch_bytes
    ):
        overlap_start = max(len(text_indices) - (shingle_words - 1), 0)
        text_indices = np.concatenate(
            [text_indices[overlap_start:], batch_text_indices]
        )
        words = pa.concat_arrays([words[overlap_start:], pc.ascii_lower(batch_words)])
        end_text_indices = text_indices[shingle_words - 1 :]
        starts = np.flatnonzero(
            text_indices[: len(end_text_indices)] == end_text_indices
        )
        bit_counts += _count_set_bits(
            _hash_shingles(words, starts, shingle_words),
            text_indices[starts],
            len(texts),
        )
        shingle_counts += np.bincount(text_indices[starts], minlength=len(texts))
    fingerprints = pack_bitmap(2 * bit_counts > shingle_counts[:, None])[:, 0]
    for index in np.flatnonzero(shingle_counts == 0):
        if short_text_words := texts[index].as_py().encode().lower().split():
            fingerprints[index] = xxh64_intdigest(b" ".join(short_text_words), SEED)
    return fingerprints


def _hash_shingles(
    words: pa.Array, starts: np.ndarray, shingle_words: int
) -> np.ndarray:
    """Hash each shingle as a slice of a single buffer in which every word is followed by a space."""
    data, offsets = flat_bytes(pc.binary_join_element_wise(words, _NOTHING, _SPACE))
    slices = map(
        slice, offsets[starts].tolist(), (offsets[starts + shingle_words] - 1).tolist()
    )
    shingles = map(data.tobytes().__getitem__, slices)
    return np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts)
    )


def _count_set_bits(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Count how often each bit is set in each text's hashes, using a histogram for each of the eight bytes."""
    bin_offsets = text_indices * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=num_texts * 256)
        for byte in hashes[:, None].view(np.uint8).T
    )
    return np.hstack(
        [histogram.reshape(num_texts, 256) @ _BYTE_TO_BITS for histogram in histograms]
    )
