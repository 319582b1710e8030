"""Decoders for common text encodings of secrets. Each function returns None for invalid input."""

import base64
import json

# Valid signature lengths in bytes for each JSON Web Signature algorithm. RSA signatures match the key length.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025, 8)
    ),
}


def from_base64(text: str) -> bytes | None:
    """Decode standard or URL-safe base64, with or without padding."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars=b"-_", validate=True
        )
    except ValueError:
        return None


def decode_hex(text: str) -> bytes | None:
    try:
        return bytes.fromhex(text.removeprefix("0x"))
    except ValueError:
        return None


def decode_utf8(data: bytes) -> str | None:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None


def detect_jwt_algorithm(token: str) -> str | None:
    """Return the algorithm declared by a `header.payload.signature` token if the signature length is valid for it."""
    header, payload, signature = map(from_base64, token.split("."))
    if None in (header, payload, signature):
        return None
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return None
    match fields:
        case {"alg": str(algorithm)} if len(signature) in _SIGNATURE_BYTES.get(
            algorithm, ()
        ):
            return algorithm
    return None
