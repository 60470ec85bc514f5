"""Executor-side I/O for file formats that Spark has no writer for.

Tasks use Arrow file systems, which support mounted folders, HDFS and object stores.
"""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from waybook.errors import StorageError
from waybook.sources.files import qualify_path, exists


def resolve_new_folder(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return the fully qualified path, rejecting existing folders to keep stale files out."""
    folder = qualify_path(spark, os.fspath(path))
    if exists(spark, folder):
        raise StorageError(f"{folder} exists already; name a new folder")
    return folder


@contextmanager
def creating(uri: str) -> Iterator[pa.NativeFile]:
    """Open a temporary file for writing and rename it to `uri` on success.

    A failed task leaves only a hidden temporary file, and its retry writes the same file to `uri`.
    """
    file_system, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    file_system.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    # Arrow does not recognize Hadoop's s3a and s3n URI schemes.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
