"""Streaming file I/O for Spark tasks on shared storage: a mounted path or any filesystem that Arrow supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from playledger.sources import files

_BUFFER_BYTES = 2**20


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a new output folder. Raise if it exists, so nothing is overwritten."""
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    return files.qualify_path(spark, folder)


def resolve_committed_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of a committed folder. Raise if its write did not complete."""
    if not files.is_complete(spark, folder):
        raise FileNotFoundError(f"{folder} was not written to its end")
    return files.qualify_path(spark, folder)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    if address.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", address)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    filesystem, path = _resolve_filesystem(address)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)
