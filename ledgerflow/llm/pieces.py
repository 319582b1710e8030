"""Vectorised splitting of text arrays into words or other pieces, without creating a Python object per piece."""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerflow.llm.arrays import flat_bytes
from ledgerflow.llm.workers import BATCH_BYTES

WHITESPACE = b" \t\n\v\f\r"
_MAX_CACHED_PIECE_LENGTH = 32

# Returns a mask of where a piece may start, covering every input byte except the first and last.
type Boundaries = Callable[[bytes], np.ndarray]
# The source text index of each piece, and the consecutive pieces themselves.
type Pieces = tuple[np.ndarray, pa.Array]


def isin_bytes(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `data` that are in `members`."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), np.bool_
    )


def iter_piece_batches(
    texts: pa.Array, find_boundaries: Boundaries, batch_bytes: int = BATCH_BYTES
) -> Iterator[Pieces]:
    """Split texts at every boundary and yield the pieces in order, in batches of roughly equal byte size.

    A batch may contain many short texts, and a long text may span many batches. Empty texts yield no pieces.
    """
    data, offsets = flat_bytes(texts)
    buffer, bytes_emitted = pa.py_buffer(data), 0
    for start in range(0, len(data), batch_bytes):
        end = min(start + batch_bytes, len(data))
        boundary_mask = find_boundaries(data[start : end + 2].tobytes())
        is_last_byte = np.pad(boundary_mask, (0, end - start - len(boundary_mask)))
        last_bytes = offsets - 1 - start
        # Discard any boundary just before a text's last byte, since its lookahead crossed into the next text.
        is_last_byte[
            last_bytes[(last_bytes >= 1) & (last_bytes <= end - start)] - 1
        ] = False
        is_last_byte[last_bytes[(last_bytes >= 0) & (last_bytes < end - start)]] = True
        piece_offsets = np.concatenate(
            [[bytes_emitted], np.flatnonzero(is_last_byte) + (start + 1)]
        )
        if len(piece_offsets) > 1:
            text_indices = np.repeat(
                np.arange(len(texts)),
                np.diff(np.searchsorted(piece_offsets[:-1], offsets)),
            )
            yield text_indices, pa.LargeStringArray.from_buffers(
                len(text_indices), pa.py_buffer(piece_offsets), buffer
            )
            bytes_emitted = piece_offsets[-1]


def iter_word_batches(
    texts: pa.Array, separators: bytes = WHITESPACE, batch_bytes: int = BATCH_BYTES
) -> Iterator[Pieces]:
    """Like `iter_piece_batches`, but yield the words delimited by the given ASCII separators."""

    def find_word_ends(data: bytes) -> np.ndarray:
        is_separator = isin_bytes(data, separators)
        return is_separator[1:-1] & ~is_separator[:-2]

    for text_indices, pieces in iter_piece_batches(texts, find_word_ends, batch_bytes):
        words = pc.ascii_trim(pieces, separators.decode())
        non_empty = pc.binary_length(words).to_numpy() > 0
        yield text_indices[non_empty], words.filter(non_empty)


class PieceCache:
    """Applies a batch function over strings to each distinct piece once, storing the results in a bounded cache."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        result_type: pa.DataType,
        capacity: int = 340_000,
    ):
        self._compute = compute
        self._result_type = result_type
        self._capacity = capacity
        self._known = {}

    def __call__(self, pieces: pa.Array) -> pa.Array:
        encoded = pieces.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(self._known.get, distinct))
        cache_misses = [index for index, result in enumerate(results) if result is None]
        if len(self._known) + len(cache_misses) > self._capacity:
            # Frequent pieces tend to appear early, so evict the newest entries and keep the oldest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        for index, result in zip(
            cache_misses,
            self._compute([distinct[index] for index in cache_misses]),
            strict=True,
        ):
            results[index] = result
            if len(distinct[index]) <= _MAX_CACHED_PIECE_LENGTH:
                self._known[distinct[index]] = result
        return pa.array(results, self._result_type).take(encoded.indices)
