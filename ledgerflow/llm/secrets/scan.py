"""Secret scanning by pattern matching and structural validation.

Three kinds are detected by pattern alone: `assign`, a value assigned to a name such as `password`;
`access`, a cloud access key; and `hex`, a long hexadecimal string. Three more are reported only after
their base64 or hex has been decoded and parsed: `private_key`, `signed_token`, and `encoded`, encoded text
that contains a secret. Certificates, public keys, images and random strings fail that validation.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerflow.llm.secrets.encodings import (
    decode_utf8,
    from_base64,
    decode_hex,
    detect_jwt_algorithm,
)
from ledgerflow.llm.secrets.key_formats import detect_private_key_format
from ledgerflow.llm.workers import map_texts

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token", "encoded")

_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_HEX_PATTERN = r"[0-9a-f]{32,}"

_BASE64_PATTERN = r"[\w+/-]{20,}={0,2}"
# Whitespace, including line breaks, and line breaks escaped in a string literal.
_LINE_BREAK_PATTERN = r"\s|\\[rn]"
_WRAPPED_BASE64_PATTERN = r"(?<![\w+/])(?:[\w+/]{40,}+\r?\n)+[\w+/]+={0,2}"
_PEM_BLOCK_PATTERN = (
    r"-----BEGIN ([A-Z0-9 ]{1,40})-----((?:[^-]++|-(?!----))*+)-----END \1-----"
)
_CIPHER_HEADERS_PATTERN = r"Proc-Type:4,ENCRYPTEDDEK-Info:(?:AES-\d+-CBC,[0-9A-F]{32}|DES(?:-EDE3)?-CBC,[0-9A-F]{16})(.+)"
_JWT_PATTERN = r"(?<![\w-])e[wy][\w-]{8,}+\.[\w-]*+\.[\w-]{40,}"
# Texts matching none of these patterns are filtered out in Arrow by a single-pass regex matcher.
_PREFILTER_PATTERN = "|".join(
    [_ASSIGNMENT_PATTERN, _ACCESS_KEY_PATTERN, _BASE64_PATTERN, "-----BEGIN "]
)

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "format": pa.string()}
)


class Span(NamedTuple):
    kind: str
    # Offsets in code points; `end` is exclusive.
    start: int
    end: int
    # The detected format, for kinds that are validated by parsing.
    format: str | None = None


def with_secrets(documents: DataFrame) -> DataFrame:
    """Add `secrets`, the `find_secrets` spans for each full text. Spans hold offsets, never the secret values.

    Null and empty texts produce an empty array. Rows are scanned independently, without a shuffle.
    """
    result_type = "array<struct<kind: string, start: long, end: long, format: string>>"
    spans = map_texts(
        documents.sparkSession,
        lambda texts: pa.array(_scan_batch(texts), pa.list_(_SPAN_TYPE)),
        result_type,
    )
    return documents.withColumn("secrets", spans)


def find_secrets(text: str) -> list[Span]:
    """Return secret spans sorted by start offset, then by `KINDS` order. Spans of different kinds may overlap."""
    spans = [
        *_find_pattern_secrets(text),
        *_find_signed_tokens(text),
        *_drop_nested_spans([*_find_pem_keys(text), *_find_encoded_secrets(text)]),
    ]
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _scan_batch(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask, strict=True)
    ]


def _iter_matches(pattern: str, text: str) -> Iterator[re.Match]:
    return re.finditer(pattern, text, re.ASCII)


def _find_pattern_secrets(text: str) -> Iterator[Span]:
    for match in _iter_matches(_ASSIGNMENT_PATTERN, text):
        if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield Span("assign", *match.span())
    yield from (
        Span("access", *match.span())
        for match in _iter_matches(_ACCESS_KEY_PATTERN, text)
    )
    yield from (
        Span("hex", *match.span()) for match in _iter_matches(_HEX_PATTERN, text)
    )


def _find_signed_tokens(text: str) -> Iterator[Span]:
    for match in _iter_matches(_JWT_PATTERN, text):
        if algorithm := detect_jwt_algorithm(match[0]):
            yield Span("signed_token", *match.span(), algorithm)


def _find_pem_keys(text: str) -> Iterator[Span]:
    """Find private keys in PEM blocks, based on each block's content rather than its label."""
    for match in _iter_matches(_PEM_BLOCK_PATTERN, text):
        body = re.sub(_LINE_BREAK_PATTERN, "", match[2])
        if encrypted_match := re.fullmatch(_CIPHER_HEADERS_PATTERN, body):
            ciphertext = from_base64(encrypted_match[1])
            key_format = (
                "PEM encrypted" if ciphertext and len(ciphertext) % 8 == 0 else None
            )
        else:
            key_format = detect_private_key_format(from_base64(body) or b"")
        if key_format:
            yield Span("private_key", *match.span(), key_format)


def _find_encoded_secrets(text: str) -> Iterator[Span]:
    """Find bare hex or base64 that decodes to a private key or to text containing a secret.

    The recursion terminates because each decoding step shortens the text.
    """
    for start, end in _find_encoded_ranges(text):
        encoded = "".join(text[start:end].split())
        data = decode_hex(encoded) or from_base64(encoded) or b""
        if key_format := detect_private_key_format(data):
            yield Span("private_key", start, end, key_format)
        elif decoded := decode_utf8(data):
            nested_kinds = dict.fromkeys(
                span.kind for span in find_secrets(decoded) if span.kind != "hex"
            )
            if nested_kinds:
                yield Span("encoded", start, end, " ".join(nested_kinds))


def _find_encoded_ranges(text: str) -> Iterator[tuple[int, int]]:
    yield from (match.span() for match in _iter_matches(_BASE64_PATTERN, text))
    for match in _iter_matches(_WRAPPED_BASE64_PATTERN, text):
        yield match.span()
        # Also try without the last line, which may actually be the first word after the block.
        yield match.start(), match.start() + len(match[0].rsplit(maxsplit=1)[0])


def _drop_nested_spans(spans: list[Span]) -> Iterator[Span]:
    """Drop spans contained in other spans, such as a single line of a block that matched in full."""
    max_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > max_end:
            max_end = span.end
            yield span
