"""Weighted k-nearest-neighbour classification and probability calibration."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from ledgerflow.llm.arrays import sigmoid
from ledgerflow.llm.classifiers.block_max import BlockMaxIndex
from ledgerflow.llm.classifiers.terms import SparseMatrix

# Avoids division by zero when an example is identical to the query.
_MIN_DISTANCE = 0.05


class KnnResult(NamedTuple):
    """The nearest distinct example vectors, their cosine similarities and the log odds of label 1 from their votes."""

    neighbours: np.ndarray
    cosines: np.ndarray
    margin: float


class KnnClassifier:
    """A k-NN classifier over labelled examples. Duplicate vectors are indexed once, with a count per label."""

    def __init__(
        self,
        vectors: SparseMatrix,
        num_terms: int,
        label_counts: np.ndarray,
        num_neighbours: int,
    ):
        self._index = BlockMaxIndex(vectors, num_terms)
        self._label_counts = label_counts
        self._neighbours = num_neighbours
        self.prior = (label_counts.sum(axis=0) + [0.9, 0.1]) / (label_counts.sum() + 1)

    def polls(self, vectors: SparseMatrix, num_rows: int) -> Iterator[KnnResult]:
        """Yield the k-NN result for each row. Results are cached, so duplicate rows are searched only once."""
        cache = {}
        for start, stop in pairwise(
            np.searchsorted(vectors.rows, np.arange(num_rows + 1))
        ):
            term_ids = vectors.columns[start:stop]
            weights = vectors.values[start:stop]
            key = term_ids.tobytes() + weights.tobytes()
            if key not in cache:
                cache[key] = self.poll(term_ids, weights)
            yield cache[key]

    def poll(
        self,
        term_ids: np.ndarray,
        weights: np.ndarray,
        held_out_label: int | None = None,
    ) -> KnnResult:
        """Compute the k-NN vote for one vector, weighting neighbours by cosine similarity over cosine distance.

        The prior adds one extra vote. For leave-one-out scoring of an example, pass its label as `held_out_label`.
        """
        neighbours, cosines = self._index.nearest(
            term_ids, weights, self._neighbours + (held_out_label is not None)
        )
        counts = self._label_counts[neighbours]
        if held_out_label is not None and len(neighbours):
            counts[0, held_out_label] = max(counts[0, held_out_label] - 1, 0)
            top_k = np.flatnonzero(counts.any(axis=1))[: self._neighbours]
            neighbours = neighbours[top_k]
            cosines = cosines[top_k]
            counts = counts[top_k]
        # Each duplicate example counts towards the limit of k neighbours.
        group_sizes = counts.sum(axis=1)
        num_votes = np.diff(
            np.minimum(np.cumsum(group_sizes), self._neighbours), prepend=0
        )
        neg_score, pos_score = (
            num_votes / group_sizes * cosines / (1 - cosines + _MIN_DISTANCE)
        ) @ counts + self.prior
        return KnnResult(
            neighbours[num_votes > 0],
            cosines[num_votes > 0],
            float(np.log(pos_score / neg_score)),
        )


class PlattCalibrator(NamedTuple):
    """Map margins to probabilities using Platt scaling (Platt, 1999)."""

    slope: float
    offset: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> Self:
        """Fit by maximum likelihood, with weak L2 regularisation towards slope 1 and offset 0."""
        inputs = np.stack([margins, np.ones(len(margins))], axis=1)
        prior_params = np.array([1.0, 0.0])
        # Scale steps by the inverse of an upper bound on the Hessian so they cannot overshoot.
        preconditioner = np.linalg.inv(inputs.T * weights @ inputs / 4 + np.eye(2))
        params = prior_params
        for _ in range(500):
            params = params - preconditioner @ (
                (sigmoid(inputs @ params) - labels) * weights @ inputs
                + params
                - prior_params
            )
        return cls(*params)

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.offset)
