"""File I/O for Python workers, which cannot use the JVM's Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow import NativeFile, fs

# Maps Hadoop URI schemes to their Arrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified URI, as listed by Spark, to an Arrow filesystem and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )


def open_file(uri: str) -> NativeFile:
    filesystem, path = resolve_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def created(folder: str, name: str) -> Iterator[NativeFile]:
    """Yield an output stream to a hidden temporary file, renamed to ``name`` only once fully written."""
    filesystem, directory = resolve_uri(folder)
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{directory}/{name}")
