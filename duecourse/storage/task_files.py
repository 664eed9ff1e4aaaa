"""Direct file I/O from tasks, on storage shared by all executors.

Uses PyArrow, which supports mounted disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return LocalFileSystem(), re.sub(r"^file:(//)?", "", uri)
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompression."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def open_input_stream(uri: str) -> pa.NativeFile:
    """Open a file as a stream, decompressing it according to its extension."""
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_stream(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file, and rename the file to ``uri`` on success.

    Readers never see partial output from a failed task, and a task that runs twice produces a single file.
    """
    file_system, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)
