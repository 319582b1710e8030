"""Private key detection by parsing. Every nested length field is validated against the available bytes."""

from typing import NamedTuple

# ASN.1 tags.
_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED, _LONG_LENGTH = 0x20, 0x80
_MAX_NESTING = 16
_MIN_PRIVATE_VALUE_BYTES = 20

# Object identifiers in DER: the key algorithms of PKCS #8, and the password-based schemes of PKCS #5 and #12.
_ALGORITHMS = {
    bytes.fromhex("2a864886f70d010101"): "RSA",
    bytes.fromhex("2a864886f70d01010a"): "RSA-PSS",
    bytes.fromhex("2a864886f70d010301"): "DH",
    bytes.fromhex("2a8648ce380401"): "DSA",
    bytes.fromhex("2a8648ce3d0201"): "EC",
    bytes.fromhex("2b656e"): "X25519",
    bytes.fromhex("2b656f"): "X448",
    bytes.fromhex("2b6570"): "Ed25519",
    bytes.fromhex("2b6571"): "Ed448",
}
_PASSWORD_SCHEMES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c01"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\0"


class MalformedKeyError(ValueError):
    """Raised when the bytes do not match their declared structure."""


class DerElement(NamedTuple):
    tag: int
    content: "bytes | list[Element]"


def detect_private_key_format(data: bytes) -> str | None:
    """Return the format name if `data` is exactly one private key. Public keys and certificates return None."""
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return _detect_openssh_format(
                _ByteReader(data.removeprefix(_OPENSSH_MAGIC))
            )
        match parse_der(data):
            case [DerElement(tag, fields)] if tag == _SEQUENCE:
                return _detect_der_format(fields)
    except MalformedKeyError:
        pass
    return None


def parse_der(data: bytes, depth: int = 0) -> list[DerElement]:
    """Parse all of `data` into DER elements, recursing into constructed elements."""
    if depth > _MAX_NESTING:
        raise MalformedKeyError("nested too deeply")
    reader, elements = _ByteReader(data), []
    while reader.remaining:
        tag, length = reader.take(2)
        if length & _LONG_LENGTH:
            length = reader.number(length - _LONG_LENGTH)
            if length < _LONG_LENGTH:
                raise MalformedKeyError("indefinite or padded length")
        content = reader.take(length)
        elements.append(
            DerElement(
                tag, parse_der(content, depth + 1) if tag & _CONSTRUCTED else content
            )
        )
    return elements


class _ByteReader:
    def __init__(self, data: bytes):
        self._data = data
        self.remaining = len(data)

    def take(self, length: int) -> bytes:
        if length > self.remaining:
            raise MalformedKeyError("a length reaches beyond its container")
        start = len(self._data) - self.remaining
        self.remaining -= length
        return self._data[start : start + length]

    def number(self, length: int = 4) -> int:
        return int.from_bytes(self.take(length))

    def string(self) -> bytes:
        return self.take(self.number())


def _detect_der_format(fields: list[DerElement]) -> str | None:
    tags = [field.tag for field in fields]
    values = [field.content for field in fields]
    if tags[:9] == [_INTEGER] * 9:
        version, modulus, _, _, p, q = map(int.from_bytes, values[:6])
        return (
            "PKCS#1 RSA"
            if version <= 1 and 1 < p * q <= modulus and modulus % (p * q) == 0
            else None
        )
    if tags == [_INTEGER] * 6:
        version, p, q, _, _, private_value = map(int.from_bytes, values)
        return (
            "DSA"
            if version == 0 and 0 < private_value < q < p and (p - 1) % q == 0
            else None
        )
    if tags[:2] == [_INTEGER, _OCTET_STRING]:
        return (
            "SEC1 EC"
            if values[0] == b"\x01" and len(values[1]) >= _MIN_PRIVATE_VALUE_BYTES
            else None
        )
    if tags[:3] == [_INTEGER, _SEQUENCE, _OCTET_STRING]:
        algorithm = _ALGORITHMS.get(_get_algorithm_oid(values[1]), "other")
        return (
            f"PKCS#8 {algorithm}"
            if values[0] in (b"\x00", b"\x01") and len(parse_der(values[2])) == 1
            else None
        )
    if tags == [_SEQUENCE, _OCTET_STRING] and _get_algorithm_oid(values[0]).startswith(
        _PASSWORD_SCHEMES
    ):
        return "PKCS#8 encrypted"
    return None


def _get_algorithm_oid(algorithm: list[DerElement]) -> bytes:
    if not algorithm or algorithm[0].tag != _OBJECT_ID:
        raise MalformedKeyError("an algorithm has no identifier")
    return algorithm[0].content


def _detect_openssh_format(reader: _ByteReader) -> str | None:
    cipher = reader.string()
    _kdf_name = reader.string()
    _kdf_options = reader.string()
    public_keys = [_ByteReader(reader.string()) for _ in range(reader.number())]
    private_section = _ByteReader(reader.string())
    if (
        not public_keys
        or not private_section.remaining
        or private_section.remaining % 8
    ):
        return None
    if cipher != b"none":
        return "OpenSSH encrypted"
    checkint1 = private_section.number()
    checkint2 = private_section.number()
    key_type = private_section.string()
    return (
        "OpenSSH"
        if checkint1 == checkint2 and key_type == public_keys[0].string()
        else None
    )
