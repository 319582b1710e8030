"""Test token counting and byte-level BPE against the reference tokenizer libraries."""

import hashlib
import json
import sys
import unicodedata
from array import array
from collections import Counter
from collections.abc import Callable
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import queries
from ledgerflow.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from ledgerflow.llm.tokens.bpe import BytePairCodec, with_decoded_text, with_token_ids
from ledgerflow.llm.tokens.counting import TokenCounter, with_token_counts
from ledgerflow.llm.tokens.transducer import MergeTransducer
from ledgerflow.llm.tokens.utf8 import Utf8StreamDecoder
from ledgerflow.llm.tokens.vocabulary import (
    SPLIT_PATTERN,
    parse_ranks,
    resolve_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    edge_case_documents,
    read_rows,
)
from tests.support.plans import physical_plan

TOKENIZERS = (
    COUNTING_TOKENIZER,
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
    TRAINING_TOKENIZER,
)
SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}

counter = cache(lambda name: TokenCounter(resolve_tokenizer_path(name)))
codec = cache(lambda: BytePairCodec(resolve_tokenizer_path(TRAINING_TOKENIZER)))
ranks = cache(
    lambda: parse_ranks(resolve_tokenizer_path(TRAINING_TOKENIZER).read_bytes())
)


def tiktoken_encoder(
    vocabulary: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> Callable[[str], list[int]]:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=vocabulary, special_tokens={}
    ).encode_ordinary


@cache
def library(name: str) -> Callable[[str], list[int]]:
    path = str(resolve_tokenizer_path(name))
    if name.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    return (
        sentencepiece.SentencePieceProcessor(path).encode
        if name.endswith(".model")
        else tiktoken_encoder(ranks())
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=200)
@given(st.lists(EDGE_CASE_TEXTS, max_size=8), st.integers(1, 200))
def test_counts_are_independent_of_batch_boundaries(name, texts, batch_bytes):
    counts = counter(name).count(pa.array(texts, pa.string()), batch_bytes)
    assert counts.to_pylist() == [len(library(name)(text)) for text in texts]


def test_text_is_not_split_when_tokenizer_has_multiword_tokens(tmp_path):
    config = json.loads(resolve_tokenizer_path("byte_bpe_50k.json").read_text())
    config["added_tokens"].append(
        config["added_tokens"][0] | {"id": 50257, "content": "New York"}
    )
    (tmp_path / "spanning.json").write_text(json.dumps(config))
    assert TokenCounter(tmp_path / "spanning.json").count(
        pa.array(["New York"])
    ).to_pylist() == [1]


def test_rejects_unsupported_tokenizer_format():
    with pytest.raises(ValueError, match="not a tokenizer file"):
        TokenCounter("vocabulary.txt")


@settings(deadline=None, max_examples=200)
@given(st.lists(EDGE_CASE_TEXTS, max_size=8), st.integers(1, 200))
def test_encoding_matches_reference_and_round_trips(texts, batch_bytes):
    token_ids = codec().encode(pa.array(texts, pa.string()), batch_bytes)
    assert token_ids.to_pylist() == list(map(library(TRAINING_TOKENIZER), texts))
    assert codec().decode(token_ids).to_pylist() == texts


def test_character_classes_match_reference():
    code_points = [*range(0x3100), *range(0x3100, sys.maxunicode, 97)]
    characters = [
        chr(code_point)
        for code_point in code_points
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    text = "".join(f"{character}'s  {character}" for character in characters)
    assert codec().encode(pa.array([text]))[0].as_py() == library(TRAINING_TOKENIZER)(
        text
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
    st.integers(1, 40),
)
def test_transducer_matches_reference_for_any_ranks_and_cache_size(
    tokens, text, max_arcs
):
    vocabulary = SINGLE_BYTES | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    encoded = MergeTransducer(vocabulary, max_arcs).encode(text.encode())
    assert array("i", encoded).tolist() == tiktoken_encoder(vocabulary)(text)


@pytest.mark.parametrize("unit", ["a", "-", "ab", "é", "0"])
def test_lookahead_does_not_grow_with_input_size(unit):
    transducer = MergeTransducer(ranks())
    transducer.encode(unit.encode() * 500)
    lookahead = transducer.lookahead
    assert array("i", transducer.encode(unit.encode() * 20_001)).tolist() == library(
        TRAINING_TOKENIZER
    )(unit * 20_001)
    assert transducer.lookahead == lookahead < 200


def test_supports_custom_split_pattern():
    text, pattern = "two words, or three.", r"[^,]+|,"
    encoded = BytePairCodec(resolve_tokenizer_path(TRAINING_TOKENIZER), pattern).encode(
        pa.array([text])
    )
    assert encoded.to_pylist() == [tiktoken_encoder(ranks(), pattern)(text)]


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    assert "".join(map(decoder.feed, chunks)) + decoder.finish() == b"".join(
        chunks
    ).decode(errors="replace")


def test_stream_decoding_buffers_incomplete_characters():
    single_token_chunks = [
        [ranks()[bytes([byte])]] for byte in "a😀".encode() + b"\xc3"
    ]
    assert list(codec().decode_stream(single_token_chunks)) == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "�",
    ]


def test_tokenization_handles_edge_cases_and_preserves_columns(spark):
    df = edge_case_documents(spark).selectExpr("*", "0 AS n_tokens")
    path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    result_df = with_decoded_text(
        with_token_ids(with_token_counts(df, path), path), path
    )
    assert result_df.columns == [*df.columns, "n_bytes", "token_ids", "decoded"]
    assert "Exchange" not in physical_plan(result_df)
    actual_rows = result_df.toArrow().to_pylist()
    assert Counter(
        (row["doc_id"], row["text"], row["source"]) for row in actual_rows
    ) == Counter(EDGE_CASE_ROWS)
    for row in actual_rows:
        text = row["text"] or ""
        token_ids = library(TRAINING_TOKENIZER)(text)
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(token_ids))
        assert (row["token_ids"], row["decoded"]) == (token_ids, text)


def test_handles_empty_and_malformed_input(spark):
    path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    assert (
        with_token_ids(with_token_counts(documents(spark, []), path), path).collect()
        == []
    )
    # Deliberately malformed input: out-of-vocabulary token IDs and a string that is not valid UTF-8.
    invalid_df = spark.sql(
        f"VALUES (array({ranks()[b'a']}, NULL, -1, 99999)), (NULL) AS ids(token_ids)"
    )
    assert [row.decoded for row in with_decoded_text(invalid_df, path).collect()] == [
        "a���",
        "",
    ]
    encoded_df = with_token_ids(
        spark.sql("SELECT CAST(X'61FF' AS string) AS text"), path
    )
    assert encoded_df.first().token_ids == library(TRAINING_TOKENIZER)("a�")


def test_counting_query_matches_reference(spark, data_root):
    counts_df = queries.token_counts(spark, str(data_root / "sf0.001"))
    expected = []
    for doc_id, text in read_rows(data_root / "sf0.001", "documents", "doc_id", "text"):
        token_count = len(library(COUNTING_TOKENIZER)(text))
        expected.append((doc_id, len(text.encode()), token_count, token_count > 2048))
    assert physical_plan(counts_df).count("ArrowEvalPython") == 1
    assert sorted(counts_df.collect()) == sorted(expected)


def test_encoding_query_matches_reference(spark, data_root):
    encoded_df = queries.bpe_round_trip(spark, str(data_root / "sf0.001"))
    expected = []
    for doc_id, text in read_rows(data_root / "sf0.001", "documents", "doc_id", "text"):
        token_ids = library(TRAINING_TOKENIZER)(text)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(text),
            )
        )
    assert physical_plan(encoded_df).count("ArrowEvalPython") == 1
    assert sorted(encoded_df.collect()) == sorted(expected)
