"""Boundaries at which text can be split without changing its tokenization."""

import string

import numpy as np

from ledgerflow.llm.pieces import WHITESPACE, isin_bytes

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_VISIBLE = _ALPHANUMERIC + string.punctuation.encode()
# The leading bytes of all UTF-8 sequences that any tokenizer treats as whitespace.
_SPACE_START_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
# The last byte of U+2581, which SentencePiece uses to represent a space.
_SPACE_MARKER_END_BYTES = b"\x81"
# Excludes the apostrophe, which starts contractions, and the underscore, which some patterns treat as a letter.
PUNCTUATION = string.punctuation.encode().translate(None, b"'_")


def between_words(data: bytes, punctuation: bytes = PUNCTUATION) -> np.ndarray:
    """Mark boundaries for tokenizers that pre-split into runs of letters, digits or symbols with one leading space.

    Splits before the first and last character of a whitespace run, and before punctuation that follows
    a letter or digit. These characters are all ASCII, so they never compose with the preceding character.
    """
    is_run_edge = (
        isin_bytes(data, _VISIBLE)[:-2] | ~isin_bytes(data, _SPACE_START_BYTES)[2:]
    )
    is_trailing_punctuation = (
        isin_bytes(data, _ALPHANUMERIC)[:-2] & isin_bytes(data, punctuation)[1:-1]
    )
    return (isin_bytes(data, WHITESPACE)[1:-1] & is_run_edge) | is_trailing_punctuation


def before_single_spaces(data: bytes) -> np.ndarray:
    """Mark boundaries before single spaces.

    For tokenizers that only guarantee that a word is never merged with the following space.
    """
    is_first_space = (
        ~isin_bytes(data, WHITESPACE + _SPACE_MARKER_END_BYTES)[:-2]
        & isin_bytes(data, b" ")[1:-1]
    )
    return is_first_space & ~isin_bytes(data, _SPACE_START_BYTES)[2:]


def nowhere(data: bytes) -> np.ndarray:
    """Return an all-false mask, for tokenizers with no known safe boundaries."""
    return isin_bytes(data, b"")[1:-1]
