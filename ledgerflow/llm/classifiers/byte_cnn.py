"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Each chunk passes through a byte embedding, a convolution,
max pooling and a dense layer to produce its features. These are mean- and max-pooled across all
chunks to compute the logit for the text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ledgerflow.llm.arrays import lengths_to_offsets, concat_ranges, sigmoid

CHUNK_BYTES = 128
FILTER_BYTES = 5
# Use the smallest overlap that keeps every window of FILTER_BYTES entirely within a chunk.
CHUNK_STRIDE = CHUNK_BYTES - FILTER_BYTES + 1
_EMBEDDING, _FILTERS, _FEATURES = 8, 32, 16
_PADDING_ID = 256
# Approximate maximum activation of a random filter over a chunk, subtracted to centre the pooled values.
_POOLING_OFFSET = 2.0
_CHUNKS_PER_BATCH = 32


class ByteCNN(NamedTuple):
    embedding: np.ndarray
    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator, prior: float) -> Self:
        """Initialise a network with random filters and an output layer that predicts `prior` for every text."""
        fan_in = FILTER_BYTES * _EMBEDDING
        params = (
            rng.normal(0, 1, (_PADDING_ID + 1, _EMBEDDING)),
            rng.normal(0, fan_in**-0.5, (fan_in, _FILTERS)),
            # Repetitive text activates few filters, so give each feature an initial weight on their mean activation.
            (rng.normal(0, 2, (_FILTERS, _FEATURES)) + np.linspace(-4, 2, _FEATURES))
            / _FILTERS,
            np.zeros(_FEATURES),
            np.zeros(2 * _FEATURES),
            np.array([np.log(prior / (1 - prior))]),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict a probability for each text delimited by `offsets` in `data`, using all of its bytes."""
        starts, stops, chunk_counts = compute_chunk_spans(offsets)
        pooled = [
            self._responses(self._windows(chunks)).max(axis=0)
            for chunks in _gathered(data, starts, stops)
        ]
        return sigmoid(
            _mean_max_pool(self._features(np.concatenate(pooled)), chunk_counts)
            @ self.output
            + self.output_bias
        )

    def gradient(
        self, chunks: np.ndarray, chunk_counts: np.ndarray, labels: np.ndarray
    ) -> Self:
        """Compute the gradient of the mean log loss. Text `i` spans `chunk_counts[i]` consecutive rows of `chunks`."""
        windows = self._windows(chunks)
        activations = self._responses(windows)
        # Max pooling backpropagates to only one position per chunk and filter.
        max_positions = activations.argmax(axis=0)
        chunk_ids = np.arange(len(chunks))[:, None]
        pooled = activations[max_positions, chunk_ids, np.arange(_FILTERS)]
        features = self._features(pooled)
        text_features = _mean_max_pool(features, chunk_counts)

        d_logits = (
            sigmoid(text_features @ self.output + self.output_bias) - labels
        ) / len(labels)
        text_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        is_max = features == text_features[text_ids, _FEATURES:]
        max_weights = (
            is_max
            / np.add.reduceat(is_max, lengths_to_offsets(chunk_counts)[:-1])[text_ids]
        )
        d_features = (
            self.output[:_FEATURES] / chunk_counts[text_ids, None]
            + self.output[_FEATURES:] * max_weights
        )
        d_dense = d_logits[text_ids, None] * d_features * (features > 0)
        d_pooled = d_dense @ self.dense.T
        d_windows = (d_pooled[:, :, None] * self.filters.T).reshape(-1, _EMBEDDING)
        max_window_bytes = sliding_window_view(chunks, FILTER_BYTES, axis=1)[
            chunk_ids, max_positions
        ].ravel()
        return ByteCNN(
            np.stack(
                [
                    np.bincount(max_window_bytes, column, _PADDING_ID + 1)
                    for column in d_windows.T
                ],
                axis=1,
            ),
            np.einsum("cfi,cf->if", windows[max_positions, chunk_ids], d_pooled),
            (pooled - _POOLING_OFFSET).T @ d_dense,
            d_dense.sum(axis=0),
            d_logits @ text_features,
            d_logits.sum(keepdims=True),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return sliding windows of byte embeddings, indexed by position and chunk."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, FILTER_BYTES * _EMBEDDING, axis=1)[
            :, ::_EMBEDDING
        ]
        return np.ascontiguousarray(windows.swapaxes(0, 1))

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        return (windows.reshape(-1, windows.shape[-1]) @ self.filters).reshape(
            *windows.shape[:2], _FILTERS
        )

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum((pooled - _POOLING_OFFSET) @ self.dense + self.dense_bias, 0)


def compute_chunk_spans(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and stop offsets of each chunk, and the chunk count of each text.

    A text's last chunk is shifted back to make it full length where possible.
    """
    last_starts = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    counts = -(-last_starts // CHUNK_STRIDE) + 1
    relative_starts = np.minimum(
        concat_ranges(np.zeros_like(counts), counts) * CHUNK_STRIDE,
        np.repeat(last_starts, counts),
    )
    starts = np.repeat(offsets[:-1], counts) + relative_starts
    return (
        starts,
        np.minimum(starts + CHUNK_BYTES, np.repeat(offsets[1:], counts)),
        counts,
    )


def extract_chunks(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return one row of byte values per chunk, padded with an id outside the byte range."""
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < stops[:, None]
    chunks = np.full(positions.shape, _PADDING_ID, np.uint16)
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks


def train(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, batch_size: int = 32
) -> ByteCNN:
    """Train a network with AdamW, where each example is an array of chunks. Training is deterministic."""
    rng = np.random.default_rng(0)
    model = ByteCNN.initial(rng, prior=(labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels)) < 2:
        return model
    first_moments, second_moments = (
        [np.zeros_like(param) for param in model] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        chunks = [examples[index] for index in batch]
        grads = model.gradient(
            np.concatenate(chunks), np.array(list(map(len, chunks))), labels[batch]
        )
        learning_rate = 0.015 * min(step / 20, 1 - step / (steps + 1))
        for param, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-7)
            )
            param -= learning_rate * (update + 0.05 * param)
    return model


def _gathered(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[np.ndarray]:
    for i in range(0, len(starts), _CHUNKS_PER_BATCH):
        yield extract_chunks(
            data, starts[i : i + _CHUNKS_PER_BATCH], stops[i : i + _CHUNKS_PER_BATCH]
        )


def _mean_max_pool(features: np.ndarray, chunk_counts: np.ndarray) -> np.ndarray:
    starts = lengths_to_offsets(chunk_counts)[:-1]
    return np.hstack(
        [
            np.add.reduceat(features, starts) / chunk_counts[:, None],
            np.maximum.reduceat(features, starts),
        ]
    )
