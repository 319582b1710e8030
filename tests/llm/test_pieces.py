"""Tests for splitting text arrays into words and batches."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm.arrays import slice_by_size
from ledgerflow.llm.pieces import PieceCache, iter_piece_batches, iter_word_batches
from ledgerflow.llm.tokens.boundaries import between_words
from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=5), st.integers(1, 50))
def test_word_splitting_matches_reference_regex(texts, batch_bytes):
    sliced = pa.array(["left out", *texts, "too"])[1:-1]
    batches = iter_word_batches(sliced, batch_bytes=batch_bytes)
    result = [
        pair
        for row_indices, words in batches
        for pair in zip(row_indices, words.to_pylist(), strict=True)
    ]
    assert result == [
        (n, word)
        for n, text in enumerate(texts)
        for word in re.findall(r"[^ \t-\r]+", text)
    ]


def test_batch_byte_sizes_are_uniform_regardless_of_text_length():
    texts = ["short one"] * 30_000 + [LONG_TEXT, "漢字。\n" * 50_000]
    batches = [
        "".join(pieces.to_pylist())
        for _, pieces in iter_piece_batches(pa.array(texts), between_words, 100_000)
    ]
    assert "".join(batches) == "".join(texts)
    assert all(abs(len(batch.encode()) - 100_000) < 20 for batch in batches[:-1])


def test_oversized_row_gets_its_own_batch():
    sizes = np.array([2, 2, 9, 0, 1, 4])
    assert [
        batch.to_pylist() for batch in slice_by_size(pa.array(sizes), sizes, 4)
    ] == [[2, 2], [9], [0, 1], [4]]


def test_cache_memoizes_pieces_and_evicts_newest_when_full():
    calls = []
    cache = PieceCache(
        lambda pieces: calls.append(pieces) or list(map(len, pieces)),
        pa.int64(),
        capacity=2,
    )
    results = [
        cache(pa.array(pieces)).to_pylist()
        for pieces in (["a", "bb", "a"], ["bb", "ccc"], ["a", "bb"])
    ]
    assert results == [[1, 2, 1], [2, 3], [1, 2]]
    assert calls == [["a", "bb"], ["ccc"], ["bb"]]
