"""Tests for secret scanning. All keys, tokens and passwords are synthetic and grant no access."""

import base64
import hashlib
import json
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import queries
from ledgerflow.llm.secrets.key_formats import detect_private_key_format
from ledgerflow.llm.secrets.scan import PATTERN_KINDS, find_secrets, with_secrets
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    read_rows,
    write_rows,
)


def encode_der(tag: int, *parts: bytes) -> bytes:
    content = b"".join(parts)
    return (
        bytes(
            [tag, len(content)]
            if len(content) < 128
            else [tag, 0x82, *len(content).to_bytes(2)]
        )
        + content
    )


def integers(*numbers: int) -> bytes:
    return b"".join(
        encode_der(2, number.to_bytes(number.bit_length() // 8 + 1))
        for number in numbers
    )


def encode_ssh_strings(*strings: bytes) -> bytes:
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def armoured(data: bytes, label: str = "PRIVATE KEY", headers: str = "") -> str:
    return f"-----BEGIN {label}-----\n{headers}{base64.encodebytes(data).decode()}-----END {label}-----"


def token(header: object, signature_bytes: int) -> str:
    parts = (
        json.dumps(header).encode(),
        b'{"sub":"nobody"}',
        bytes(range(signature_bytes)),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


P, Q = 2**521 - 1, 2**607 - 1
RSA = encode_der(0x30, integers(0, P * Q, 65537, 3, P, Q, 5, 7, 11))
ED25519_ID = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
SSH_PARTS = encode_ssh_strings(
    encode_ssh_strings(b"ssh-ed25519"),
    b"samesame" + encode_ssh_strings(b"ssh-ed25519") + b"\1",
)
KEYS = {
    "PKCS#1 RSA": RSA,
    "DSA": encode_der(0x30, integers(0, 2 * P + 1, P, 2, 3, 4)),
    "SEC1 EC": encode_der(
        0x30,
        integers(1),
        encode_der(4, bytes(32)),
        encode_der(0xA0, encode_der(6, bytes.fromhex("2a8648ce3d030107"))),
    ),
    "PKCS#8 Ed25519": encode_der(
        0x30, integers(0), ED25519_ID, encode_der(4, encode_der(4, bytes(32)))
    ),
    "PKCS#8 encrypted": encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, bytes(48)),
    ),
    "OpenSSH": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + SSH_PARTS,
}


def confirmed(text: str) -> list[tuple[str, str, str]]:
    return [
        (kind, text[start:end], detected_format)
        for kind, start, end, detected_format in find_secrets(text)
        if detected_format
    ]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *m.span())
        for kind, pattern, group, min_len in rules
        for m in re.finditer(pattern, text)
        if len(m[group]) >= min_len
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("name", KEYS)
@pytest.mark.parametrize(
    "encode",
    [
        armoured,
        lambda key: armoured(key, "CERTIFICATE").replace("\n", "\\n"),
        lambda key: base64.urlsafe_b64encode(key).decode(),
        lambda key: base64.encodebytes(key).decode().strip(),
        lambda key: key.hex().upper(),
    ],
    ids=["PEM", "mislabelled PEM in a string", "base64", "wrapped base64", "hex"],
)
def test_key_is_confirmed_in_any_encoding(name, encode):
    encoded_key = encode(KEYS[name])
    assert confirmed(f"😀 before\n{encoded_key}\nafter") == [
        ("private_key", encoded_key, name)
    ]


@pytest.mark.parametrize("key", KEYS.values(), ids=KEYS)
def test_truncated_key_is_not_confirmed(key):
    assert not any(
        detect_private_key_format(key[:length]) for length in range(len(key))
    )


@pytest.mark.parametrize(
    "data",
    [
        encode_der(0x30, ED25519_ID, encode_der(3, bytes(33))),
        encode_der(0x30, integers(0, P * Q + 2, 65537, 3, P, Q, 5, 7, 11)),
        encode_der(
            0x30, integers(0), ED25519_ID, encode_der(4, b"\x04\x21" + bytes(32))
        ),
        RSA + b"\0",
        hashlib.shake_128(b"noise").digest(600),
    ],
    ids=["public key", "wrong modulus", "wrong inner length", "trailing byte", "noise"],
)
def test_invalid_private_key_is_not_confirmed(data):
    assert confirmed(armoured(data)) == []


def test_encrypted_pem_requires_complete_cipher_blocks():
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0F' * 16}\n\n"
    assert [
        len(confirmed(armoured(bytes(size), "RSA PRIVATE KEY", headers)))
        for size in (64, 63)
    ] == [1, 0]


def test_jwt_requires_header_algorithm_matching_signature_length():
    valid_token = token({"typ": "JWT", "alg": "HS256"}, 32)
    invalid_tokens = [
        token({"alg": "HS256"}, 33),
        token({"alg": "none"}, 32),
        token({"alg": [1]}, 32),
    ]
    invalid_tokens.append(f"ey{'x' * 20}..{'y' * 43}")
    assert confirmed(" ".join([*invalid_tokens, f"Bearer {valid_token}."])) == [
        ("signed_token", valid_token, "HS256")
    ]


def test_detects_secret_in_nested_encodings():
    encoded_secret = base64.b64encode(b"password=made-up-value".hex().encode()).decode()
    encoded_benign = base64.b64encode(b"nothing to be seen in this text").decode()
    assert confirmed(f"{encoded_benign} {encoded_secret}") == [
        ("encoded", encoded_secret, "encoded")
    ]


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 60), st.binary(max_size=4))
def test_parser_does_not_raise_on_corrupt_keys(key, offset, noise):
    assert isinstance(
        detect_private_key_format(key[:offset] + noise + key[offset + len(noise) :]),
        str | None,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                *"=: '\"é\n",
                "ToKen",
                "apikey",
                "ſecret",
                "AKIA",
                "ABC123",
                "0f" * 8,
                "x-y",
            ]
        )
    )
)
def test_pattern_spans_match_reference(parts):
    text = "".join(parts)
    assert [
        span[:3] for span in find_secrets(text) if span.kind in PATTERN_KINDS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "unit",
    ["-----BEGIN A-----", "ey", "eyAAAAAAAAAA.", "A" * 64 + "\n", "token ", "30"],
)
def test_scan_does_not_hang_on_adversarial_input(unit):
    assert confirmed(unit * (1_000_000 // len(unit))) == []


def test_query_matches_regex_reference(spark, data_root, tmp_path):
    rows = [
        *read_rows(data_root / "sf0.01", "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (-1, f"{LONG_TEXT} 😀 Passwd: made-up-1"),
        (-2, f"AKIA{'0' * 12}"),
        (-3, armoured(RSA)),
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        spans = reference_spans(text or "")
        serialised_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS]
        all_spans = f"private_key:0:{len(text)}" if doc_id == -3 else serialised_spans
        expected[
            doc_id,
            *counts,
            hashlib.sha256(serialised_spans.encode()).hexdigest(),
            all_spans,
        ] += 1
    assert (
        Counter(
            queries.secret_spans(
                spark, write_rows(tmp_path, "documents", rows)
            ).collect()
        )
        == expected
    )


def test_with_secrets_preserves_other_columns_and_handles_empty_input(spark):
    df = edge_case_documents(spark).selectExpr("*", "1 AS secrets")
    assert with_secrets(df).select("key", "secrets").collect() == [("mine", [])] * len(
        EDGE_CASE_ROWS
    )
    assert with_secrets(documents(spark, [])).collect() == []
