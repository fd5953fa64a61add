"""Binary file I/O on shared storage for Spark tasks, using Arrow file systems.

A task that may be retried gives each file a unique name and returns that name as a row. Spark keeps the output of only
one attempt, so partial files left by a lost executor are never read.
"""

import posixpath
import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from loadledger.paths import resolve_hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that resolves the same way on every node."""
    return resolve_hadoop_path(spark, path)[1].toUri().toASCIIString()


def generate_unique_filename(prefix: str) -> str:
    """Return a file name that is unique across tasks and attempts."""
    return f"{prefix}-{uuid.uuid4().hex}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow use different URI schemes for S3.
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def exists(uri: str) -> bool:
    """Return whether a file or directory exists at `uri`."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.get_file_info(path).type != fs.FileType.NotFound


def create(uri: str) -> pa.NativeFile:
    """Open a file for writing, creating its parent directory if needed."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(posixpath.dirname(path))
    return file_system.open_output_stream(path, compression=None)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access. Files on local or mounted storage are memory-mapped for zero-copy reads."""
    file_system, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(file_system, fs.LocalFileSystem)
        else file_system.open_input_file(path)
    )


def write_bytes(uri: str, content: bytes) -> None:
    """Write `content` to a file, overwriting any existing data."""
    with create(uri) as file:
        file.write(content)


def read_bytes(uri: str) -> bytes:
    """Read the full contents of a file."""
    with open_file(uri) as file:
        return file.read()


def save_arrays(
    uri: str,
    arrays: Mapping[str, np.ndarray | pa.Array],
    compression: str | None = None,
) -> None:
    """Write named arrays, which may differ in length, as a single-row Arrow IPC file."""
    table = pa.table(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    with create(uri) as file, pa.ipc.new_file(
        file, table.schema, options=options
    ) as writer:
        writer.write_table(table)


def load_arrays(uri: str) -> dict[str, pa.Array]:
    """Load arrays written by `save_arrays`. Uncompressed arrays in a memory-mapped file are not copied."""
    with open_file(uri) as file:
        batch = pa.ipc.open_file(
            file, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).get_batch(0)
    return {name: batch[name].values for name in batch.schema.names}
