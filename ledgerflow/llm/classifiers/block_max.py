"""Exact top-k inner product search using a block-max inverted index (Ding and Suel, 2011).

Vectors are grouped into blocks by row id. Each term's posting list is split into runs at block boundaries,
and each run stores its maximum weight. These maxima give an upper bound on the scores in a block. Blocks
are scored in descending order of upper bound until no remaining block can reach the k-th best score.
"""

import numpy as np

from ledgerflow.llm.arrays import concat_ranges
from ledgerflow.llm.classifiers.terms import SparseMatrix

_BLOCK_SIZE = 32
_INITIAL_BLOCKS = 8


class BlockMaxIndex:
    """An inverted index over matrix rows with positive weights. Pruning works best when similar rows are adjacent."""

    def __init__(self, vectors: SparseMatrix, num_terms: int):
        term_order = np.lexsort((vectors.rows, vectors.columns))
        self._members = vectors.rows[term_order]
        self._weights = vectors.values[term_order]
        self._blocks = int(self._members.max(initial=0)) // _BLOCK_SIZE + 1
        run_keys, self._run_starts, self._run_lengths = np.unique(
            vectors.columns[term_order] * self._blocks + self._members // _BLOCK_SIZE,
            return_index=True,
            return_counts=True,
        )
        run_terms, self._run_blocks = np.divmod(run_keys, self._blocks)
        self._run_maxima = np.maximum.reduceat(self._weights, self._run_starts)
        self._first_runs = np.searchsorted(run_terms, np.arange(num_terms + 1))

    def nearest(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` positive-scoring rows and their scores, best first. Ties go to the lower row id."""
        run_counts = self._first_runs[term_ids + 1] - self._first_runs[term_ids]
        runs = concat_ranges(self._first_runs[term_ids], run_counts)
        run_weights = np.repeat(weights, run_counts)
        run_blocks = self._run_blocks[runs]
        upper_bounds = np.bincount(
            run_blocks, run_weights * self._run_maxima[runs], self._blocks
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            batch = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            new_rows, new_scores = self._score_blocks(batch, runs, run_weights)
            rows = np.append(rows, new_rows)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
        return rows, scores

    def _score_blocks(
        self, blocks: np.ndarray, runs: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute exact scores for the matching rows in `blocks`, reading only the query's runs in those blocks."""
        block_to_slot = np.full(self._blocks, -1)
        block_to_slot[blocks] = np.arange(len(blocks))
        slots = block_to_slot[self._run_blocks[runs]]
        runs = runs[slots >= 0]
        weights = weights[slots >= 0]
        slots = slots[slots >= 0]
        lengths = self._run_lengths[runs]
        postings = concat_ranges(self._run_starts[runs], lengths)
        score_indices = (
            np.repeat(slots * _BLOCK_SIZE, lengths)
            + self._members[postings] % _BLOCK_SIZE
        )
        scores = np.bincount(
            score_indices, np.repeat(weights, lengths) * self._weights[postings]
        )
        matches = np.flatnonzero(scores)
        return (
            blocks[matches // _BLOCK_SIZE] * _BLOCK_SIZE + matches % _BLOCK_SIZE,
            scores[matches],
        )
