"""Streaming files from and to shared storage inside a task."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

_BUFFER_BYTES = 1 << 20


def open_file(uri: str) -> pa.NativeFile:
    storage, path = _resolve_filesystem(uri)
    return storage.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[BinaryIO]:
    """Write a file that gets its name only when it is complete. Until then the name ends in `.open`."""
    storage, path = _resolve_filesystem(uri)
    storage.create_dir(dirname(path))
    with storage.open_output_stream(
        f"{path}.open", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    storage.move(f"{path}.open", path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Hadoop's paths are not percent-encoded, and it has a name of its own for S3."""
    if (path := uri.removeprefix("file:")).startswith("/"):
        return fs.LocalFileSystem(), f"/{path.lstrip('/')}"
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
