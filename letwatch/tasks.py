"""Shared helpers for functions that run inside `mapInArrow` tasks."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

type Batches = Iterable[pa.RecordBatch]

READ_AHEAD_BYTES = 64 << 20

# Serialize the library's code with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path, with unescaped special characters, to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def prefetch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the batches unchanged through a read-ahead buffer.

    Buffering input before writing output makes it unlikely that the worker's socket fills up in
    both directions at once, which some kernels do not recover from.
    """
    for buffer in _buffer_batches(batches, READ_AHEAD_BYTES):
        yield from buffer


def joined(batches: Batches, size: int) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive small batches until they reach `size` bytes."""
    for buffer in _buffer_batches(batches, size):
        yield pa.concat_batches(buffer) if len(buffer) > 1 else buffer[0]


def _buffer_batches(batches: Batches, size: int) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
