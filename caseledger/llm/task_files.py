"""Streaming I/O between Spark tasks and shared storage, for formats that Spark cannot write."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from caseledger.filesystem import FileSystem

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
BUFFER_BYTES = 1 << 20


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its absolute URI. Raise if the folder is not empty."""
    filesystem = FileSystem(spark, folder)
    if filesystem.names_in(folder):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.hadoop.mkdirs(filesystem.path(folder))
    return filesystem.qualified(folder)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temp file, then move the file to ``uri`` on success.

    A failed task leaves the temp file behind.
    """
    filesystem, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/.pending-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open an input stream over a file's raw bytes, without decompression."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=BUFFER_BYTES
    )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
