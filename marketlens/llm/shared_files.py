"""Binary files that tasks write and read in a folder all executors share."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def filesystem_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, prefix: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Open a file under a name that no other attempt of the same task uses.

    Only attempts that succeed report their files, so what a failed attempt has
    written is never read.
    """
    system, inner = filesystem_of(folder)
    system.create_dir(inner, recursive=True)
    name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{inner}/{name}", compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading at any position."""
    system, inner = filesystem_of(path)
    return system.open_input_file(inner)
