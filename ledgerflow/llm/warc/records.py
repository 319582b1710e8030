"""The WARC record format (ISO 28500): a version line, header fields, a blank line, and a length-delimited block."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 20
_MAX_HEADER_BYTES = 16 << 20
_BLANK_LINES = (b"\r\n", b"\n")


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated or contains data that is not a valid WARC record."""


@dataclass(frozen=True)
class Header:
    # Original header bytes, including the terminating blank line.
    raw: bytes
    # Keyed by lowercase field name.
    fields: dict[str, str]
    block_bytes: int


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete record, omitting fields whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def read_header(stream: BinaryIO) -> Header | None:
    """Parse the next header, leaving the stream at the start of its block. Return None on EOF between records."""
    while (line := stream.readline(_MAX_HEADER_BYTES)) in _BLANK_LINES:
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise DamagedArchiveError(f"a record starts with {line[:20]!r}")
    raw, fields, name = bytearray(line), {}, ""
    while (line := stream.readline(_MAX_HEADER_BYTES - len(raw))) not in _BLANK_LINES:
        if not line.endswith(b"\n"):
            raise DamagedArchiveError("a header does not end")
        raw += line
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            fields[name] += f" {text.strip()}"
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    if not fields.get("content-length", "").isdecimal():
        raise DamagedArchiveError("a record does not state its length")
    return Header(bytes(raw + line), fields, int(fields["content-length"]))


def iter_block_chunks(stream: BinaryIO, header: Header) -> Iterator[bytes]:
    """Yield the block after `header` in chunks. It is delimited only by length, so it may contain WARC-like data."""
    remaining = header.block_bytes
    while remaining:
        chunk = stream.read(min(remaining, _CHUNK_BYTES))
        if not chunk:
            raise DamagedArchiveError(f"a record lacks its last {remaining} bytes")
        remaining -= len(chunk)
        yield chunk


def extract_payload(header: Header, block: bytes) -> bytes:
    """Return the undecoded body if the block is an HTTP message, otherwise the whole block."""
    is_http = header.fields.get("content-type", "").startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if is_http else block
