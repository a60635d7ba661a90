"""Direct file I/O from Spark tasks, on any shared file system that Arrow supports."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from commitloom.sources import files


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, as required by tasks."""
    (qualified_path,) = files.glob(spark, path)
    return qualified_path


def create_directory(spark: SparkSession, path: str) -> str:
    """Create a directory that must not already exist and return its qualified path."""
    return qualify_path(spark, files.ManagedFolder(spark, path).path)


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename on success, so failed or duplicate tasks are safe."""
    file_system, fs_path = _resolve_filesystem(path)
    temp_path = f"{fs_path}.{uuid.uuid4().hex}.open"
    with file_system.open_output_stream(temp_path, None, buffer_size=1 << 20) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_filesystem(path)
    return file_system.open_input_file(fs_path)


def memory_map_file(path: str) -> pa.NativeFile:
    """Memory-map a local file. Remote files cannot be mapped and are opened normally instead."""
    file_system, fs_path = _resolve_filesystem(path)
    return (
        pa.memory_map(fs_path)
        if isinstance(file_system, fs.LocalFileSystem)
        else open_file(path)
    )


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))
