"""Token counting with each tokenizer's own library, in Arrow UDFs that return only the counts.

Texts are split at boundaries that no token crosses and encoded in batches of equal byte size. A long
text therefore needs no more memory than many short ones, and repeated pieces are encoded only once.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from ledgerflow.llm.pieces import Boundaries, PieceCache, iter_piece_batches
from ledgerflow.llm.tokens.boundaries import (
    PUNCTUATION,
    before_single_spaces,
    between_words,
    nowhere,
)
from ledgerflow.llm.tokens.vocabulary import SPLIT_PATTERN, parse_ranks
from ledgerflow.llm.workers import BATCH_BYTES, map_texts, sanitised_text

# The split pattern for vocabularies that mark word ends and drop whitespace.
_WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"""
_CHARACTER_NORMALIZERS = ({"type": "NFC"}, {"type": "NFD"}, {"type": "Lowercase"})
_SPACE_NORMALIZER = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_PIECES_PER_CALL = 4096

type Lengths = Callable[[list[str]], list[int]]


def with_token_counts(documents: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each full text, without special tokens, truncation or padding.

    The file is read once and broadcast, and its suffix selects the backend: `.json`, `.model` or `.tiktoken`.
    Null and empty texts count as 0. Rows are counted independently, regardless of `doc_id`, without a shuffle.
    """
    spark = documents.sparkSession
    counter = spark.sparkContext.broadcast(TokenCounter(tokenizer_path))
    n_tokens = map_texts(spark, lambda texts: counter.value.count(texts), "long")
    return documents.withColumns(
        {"n_bytes": octet_length(sanitised_text()).cast("long"), "n_tokens": n_tokens}
    )


@dataclass(frozen=True)
class _TokenizerBackend:
    lengths: Lengths
    boundaries: Boundaries
    # Overrides `lengths` for the first piece of a text, if the tokenizer treats it differently.
    opening_lengths: Lengths | None = None


class TokenCounter:
    """Token counter that is serialised with the raw tokenizer file and loads it lazily on first use."""

    def __init__(self, path: str | Path):
        path = Path(path)
        if path.suffix not in _LOADERS:
            raise ValueError(
                f"{path} is not a tokenizer file: expected one of {', '.join(_LOADERS)}"
            )
        self._suffix = path.suffix
        self._content = path.read_bytes()

    def count(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        last_text_index = -1
        for text_indices, pieces in iter_piece_batches(
            texts, self._library.boundaries, batch_bytes
        ):
            lengths = np.array(self._cached_lengths(pieces))
            if self._library.opening_lengths:
                is_first_piece = np.diff(text_indices, prepend=last_text_index) > 0
                lengths[is_first_piece] = self._library.opening_lengths(
                    pieces.filter(is_first_piece).to_pylist()
                )
            np.add.at(counts, text_indices, lengths)
            last_text_index = text_indices[-1]
        return pa.array(counts)

    @cached_property
    def _library(self) -> _TokenizerBackend:
        return _LOADERS[self._suffix](self._content)

    @cached_property
    def _cached_lengths(self) -> PieceCache:
        return PieceCache(self._library.lengths, pa.int64())


def _load_tokenizers(content: bytes) -> _TokenizerBackend:
    from tokenizers import Tokenizer

    # A Spark task has one core, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_tokens(pieces: list[str]) -> list[int]:
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        return [
            len(encoding)
            for batch in batched(pieces, _PIECES_PER_CALL)
            for encoding in encode(batch)
        ]

    return _TokenizerBackend(count_tokens, _safe_boundaries(json.loads(content)))


def _safe_boundaries(config: dict) -> Boundaries:
    """Allow splitting between words only if it is known to be safe for every preprocessing step."""
    safe_normalizers = _CHARACTER_NORMALIZERS
    match _get_stage_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            pass
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ] if (
            pattern == _WORD_PATTERN
        ):
            safe_normalizers = (*safe_normalizers, _SPACE_NORMALIZER)
        case _:
            return nowhere
    added_tokens = config["added_tokens"]
    added_chars = "".join(token["content"] for token in added_tokens)
    is_context_sensitive = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in added_tokens
    )
    has_unknown_normalizer = any(
        step not in safe_normalizers
        for step in _get_stage_steps(config["normalizer"], "normalizers")
    )
    if (
        is_context_sensitive
        or has_unknown_normalizer
        or any(map(str.isspace, added_chars))
    ):
        return nowhere
    return partial(
        between_words, punctuation=PUNCTUATION.translate(None, added_chars.encode())
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _load_sentencepiece(content: bytes) -> _TokenizerBackend:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=content)

    def count_tokens(pieces: list[str]) -> list[int]:
        return list(map(len, model.encode(pieces, num_threads=1))) if pieces else []

    # Splitting is safe only if the model prepends a space, preserves all other spaces, and never merges across words.
    spans_words = any(
        "▁" in model.id_to_piece(index).lstrip("▁") for index in range(len(model))
    )
    if spans_words or model.normalize("a  b ") != "▁a▁▁b▁":
        return _TokenizerBackend(count_tokens, nowhere)
    return _TokenizerBackend(
        lambda pieces: count_tokens([piece[1:] for piece in pieces]),
        before_single_spaces,
        count_tokens,
    )


def _load_tiktoken(content: bytes) -> _TokenizerBackend:
    from tiktoken import Encoding

    encoding = Encoding(
        "ranks",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=parse_ranks(content),
        special_tokens={},
    )
    return _TokenizerBackend(
        lambda pieces: [len(encoding.encode_ordinary(piece)) for piece in pieces],
        between_words,
    )


_LOADERS = {
    ".json": _load_tokenizers,
    ".model": _load_sentencepiece,
    ".tiktoken": _load_tiktoken,
}
