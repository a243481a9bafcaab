"""PyArrow-based file I/O for executor tasks, where the Hadoop FileSystem API is unavailable.

This module is pickled by value and sent to executors, so it must not import anything else from this package.
"""

import hashlib
import io
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow.fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 4 << 20


def locate(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and the path within it."""
    if path.startswith(("file:", "/")):
        return pyarrow.fs.LocalFileSystem(), path.removeprefix("file:")
    fs_uri, key = re.fullmatch(
        r"(?s)([^/]*//[^/]*)(.*)", re.sub(r"^s3[an]:", "s3:", path)
    ).groups()
    return pyarrow.fs.FileSystem.from_uri(fs_uri + quote(key))


def open_file(path: str, start: int = 0) -> BinaryIO:
    file_system, fs_path = locate(path)
    file = file_system.open_input_file(fs_path)
    file.seek(start)
    return io.BufferedReader(file, _BUFFER_BYTES)


def open_decompressed(path: str) -> BinaryIO:
    """Open a file for reading, decompressing it if its extension indicates a compression codec."""
    file_system, fs_path = locate(path)
    return io.BufferedReader(file_system.open_input_stream(fs_path))


def compute_file_digest(path: str) -> str:
    """Return a file's SHA-256 hex digest without loading the whole file into memory."""
    with open_file(path) as stream:
        return hashlib.file_digest(stream, "sha256").hexdigest()


def replace_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, overwriting any existing file at ``path``."""
    file_system, fs_path = locate(path)
    parent = fs_path.rpartition("/")[0]
    temp_path = f"{parent}/_{uuid.uuid4().hex}.draft"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    file_system.move(temp_path, fs_path)


def appendable_size(path: str, header: str) -> int | None:
    """Return the file's size, 0 if it is missing or empty, or None if it lacks ``header`` or a trailing newline."""
    file_system, fs_path = locate(path)
    if not (size := file_system.get_file_info(fs_path).size):
        return 0
    with file_system.open_input_file(fs_path) as file:
        return (
            size
            if (file.read(len(header)), file.read_at(1, size - 1))
            == (header.encode(), b"\n")
            else None
        )


def append_at_offset(path: str, size: int, chunks: Iterable[bytes]) -> None:
    """Write ``chunks`` after the first ``size`` bytes of a file. Retries are idempotent, even after a partial write.

    Files on a mounted file system are updated in place. Other stores cannot write at an offset, so the file is
    rewritten.
    """
    file_system, fs_path = locate(path)
    if size and isinstance(file_system, pyarrow.fs.LocalFileSystem):
        with open(fs_path, "r+b") as file:
            if file.seek(0, io.SEEK_END) < size:
                raise OSError(f"{path} has shrunk")
            file.seek(size)
            file.writelines(chunks)
    else:
        replace_file(path, chain(_read_prefix(path, size) if size else (), chunks))


def _read_prefix(path: str, size: int) -> Iterator[bytes]:
    with open_file(path) as stream:
        while size:
            if not (chunk := stream.read(min(size, _BUFFER_BYTES))):
                raise OSError(f"{path} has shrunk")
            size -= len(chunk)
            yield chunk
