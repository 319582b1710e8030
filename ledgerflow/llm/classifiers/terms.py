"""Convert texts to sparse TF-IDF vectors.

Each word is lowercased and expanded into terms: the word itself and its prefixes of three to eight
characters, so that inflections and compounds of the same stem share terms. All out-of-vocabulary words
(those with no known term) share one extra dimension. A vector therefore reflects the density of known
terms in its text as well as which ones occur.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerflow.llm.arrays import lengths_to_offsets, concat_ranges
from ledgerflow.llm.pieces import WHITESPACE, iter_word_batches

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_STEM_LENGTHS = range(3, 9)
# End-of-word marker that distinguishes a whole word from an identical prefix of a longer word.
_WORD_END = pa.scalar(".", pa.large_string())
_EMPTY_STRING = pa.scalar("", pa.large_string())


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row and then by column."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class Vectoriser:
    vocabulary: pa.Array
    # One weight per vocabulary term, plus a final one for out-of-vocabulary words.
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseMatrix:
        """Return L2-normalised vectors, weighting each term by `sqrt(count) * idf`.

        The out-of-vocabulary count uses the cube root, so a long text does not dilute a short passage too much.
        """
        rows, columns, counts = count_terms(texts, self.vocabulary)
        weights = (
            np.where(columns < len(self.vocabulary), np.sqrt(counts), np.cbrt(counts))
            * self.idf[columns]
        )
        return SparseMatrix(
            rows, columns, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
        )


def extract_distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct terms in the texts."""
    batches = (
        pc.utf8_lower(words.unique())
        for _, words in iter_word_batches(texts, _SEPARATORS)
    )
    return pa.chunked_array(
        [terms for words in batches for _, terms in _extract_terms(words)],
        pa.large_string(),
    ).unique()


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseMatrix:
    """Build a document-term count matrix. An extra last column holds the out-of-vocabulary word count (minimum 1)."""
    num_columns = len(vocabulary) + 1
    flat_indices, counts = [], []
    oov_counts = np.zeros(len(texts), np.int64)
    for text_ids, words in iter_word_batches(texts, _SEPARATORS):
        encoded = words.dictionary_encode()
        terms_per_word, columns = _lookup_terms(
            pc.utf8_lower(encoded.dictionary), vocabulary
        )
        word_ids = encoded.indices.to_numpy()
        in_vocabulary = terms_per_word[word_ids] > 0
        oov_counts += np.bincount(text_ids[~in_vocabulary], minlength=len(texts))
        text_ids = text_ids[in_vocabulary]
        word_ids = word_ids[in_vocabulary]
        term_ids = columns[
            concat_ranges(
                lengths_to_offsets(terms_per_word)[word_ids], terms_per_word[word_ids]
            )
        ]
        unique_indices, batch_counts = np.unique(
            np.repeat(text_ids, terms_per_word[word_ids]) * num_columns + term_ids,
            return_counts=True,
        )
        flat_indices.append(unique_indices)
        counts.append(batch_counts)
    flat_indices.append(np.arange(len(texts)) * num_columns + len(vocabulary))
    counts.append(np.maximum(oov_counts, 1))
    unique_indices, inverse = np.unique(
        np.concatenate(flat_indices), return_inverse=True
    )
    return SparseMatrix(
        *np.divmod(unique_indices, num_columns),
        np.bincount(inverse, np.concatenate(counts))
    )


def _lookup_terms(
    words: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of vocabulary terms per word and their column indices, grouped by word."""
    prefixes = [
        pc.utf8_slice_codeunits(values, 0, _STEM_LENGTHS[0])
        for values in (words, vocabulary)
    ]
    has_known_prefix = pc.is_in(
        prefixes[0], pc.ascii_rtrim(prefixes[1].unique(), _WORD_END.as_py())
    )
    candidates = pc.indices_nonzero(has_known_prefix).to_numpy().astype(np.int64)
    word_ids, columns = [], []
    for indices, terms in _extract_terms(words.take(candidates)):
        word_ids.append(candidates[indices])
        columns.append(terms)
    columns = (
        pc.index_in(pa.concat_arrays(columns), vocabulary).fill_null(-1).to_numpy()
    )
    word_ids = np.concatenate(word_ids)[columns >= 0]
    columns = columns[columns >= 0]
    return (
        np.bincount(word_ids, minlength=len(words)),
        columns[np.argsort(word_ids, kind="stable")],
    )


def _extract_terms(words: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield word indices and their terms, first for whole words and then for each prefix length."""
    yield np.arange(len(words)), pc.binary_join_element_wise(
        words, _WORD_END, _EMPTY_STRING
    )
    word_lengths = pc.utf8_length(words).to_numpy()
    for prefix_length in _STEM_LENGTHS:
        word_ids = np.flatnonzero(word_lengths >= prefix_length)
        yield word_ids, pc.utf8_slice_codeunits(words.take(word_ids), 0, prefix_length)
