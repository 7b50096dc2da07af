"""Serialize arrays into compressed binary blobs for exchange between tasks.

Each task sends a blob to every shard, so a large job produces many small blobs. All columns of a
blob are therefore compressed in a single call; keep similar columns adjacent. Columns of 64-bit
hashes barely compress, so they are appended uncompressed.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa

from letwatch.llm.batches import sizes_to_offsets, find_run_offsets
from letwatch.llm.keys import stable_sort_keys

type Columns = dict[str, np.ndarray]
# Maps each column name to its flattened values and row offsets.
type Lists = dict[str, tuple[np.ndarray, np.ndarray]]

# Blob header: row count, uncompressed payload size, compressed payload size.
_HEADER_FORMAT = "<qqq"
_HASH_DTYPE = np.dtype(np.uint64)


def serialize_columns(columns: Columns) -> bytes:
    """Serialize columns, which may differ in length, into a single blob."""
    lists = {
        name: (column, sizes_to_offsets([len(column)]))
        for name, column in columns.items()
    }
    return serialize_lists(lists, rows=1)[0].as_py()


def deserialize_columns(blobs: pa.ChunkedArray) -> Columns:
    """Deserialize one or more blobs, concatenating the values of each column."""
    return {name: values for name, (values, _) in deserialize_lists(blobs).items()}


def serialize_by_key(keys: Columns, columns: Columns) -> pa.Table:
    """Return one row per distinct key, with its values serialized in input order as `parcel`."""
    key_dims = [key.max(initial=0) + 1 for key in keys.values()]
    order, sorted_keys = stable_sort_keys(
        np.ravel_multi_index(tuple(keys.values()), key_dims)
    )
    offsets = find_run_offsets(sorted_keys)
    lists = {name: (column[order], offsets) for name, column in columns.items()}
    group_keys = {name: key[order[offsets[:-1]]] for name, key in keys.items()}
    return pa.table({**group_keys, "parcel": serialize_lists(lists, rows=1)})


def serialize_lists(lists: Lists, rows: int) -> pa.Array:
    """Serialize list columns into blobs of `rows` rows each."""
    columns = [np.ascontiguousarray(values) for values, _ in lists.values()]
    offsets = np.array([offsets for _, offsets in lists.values()]).T
    sizes = np.ascontiguousarray(np.diff(offsets, axis=0), "<i4")
    schema_json = json.dumps(
        {name: column.dtype.str for name, column in zip(lists, columns)}
    ).encode()
    codec, blobs = pa.Codec("zstd"), []
    hash_flags = [column.dtype == _HASH_DTYPE for column in columns]
    for i, (starts, ends) in enumerate(pairwise(offsets[::rows].tolist())):
        values, hashes = [schema_json, b"\n", sizes[i * rows : (i + 1) * rows]], []
        for column, is_hash, start, end in zip(columns, hash_flags, starts, ends):
            (hashes if is_hash else values).append(column[start:end])
        compressed = codec.compress(payload := b"".join(values), asbytes=True)
        header = struct.pack(_HEADER_FORMAT, rows, len(payload), len(compressed))
        blobs.append(b"".join([header, compressed, *hashes]))
    return pa.array(blobs, pa.binary())


def deserialize_lists(
    blobs: pa.ChunkedArray, only: Collection[str] | None = None
) -> Lists:
    """Deserialize and concatenate the rows of one or more `blobs` with the same schema."""
    codec, dtypes, sizes, values = pa.Codec("zstd"), {}, [], []
    for blob in blobs:
        rows, payload_size, compressed_size = struct.unpack_from(
            _HEADER_FORMAT, buffer := blob.as_buffer()
        )
        hash_offset = struct.calcsize(_HEADER_FORMAT) + compressed_size
        payload = codec.decompress(
            buffer[hash_offset - compressed_size : hash_offset],
            payload_size,
            asbytes=True,
        )
        offset = payload.index(b"\n") + 1
        dtypes = dtypes or {
            name: np.dtype(dtype)
            for name, dtype in json.loads(payload[:offset]).items()
        }
        sizes.append(
            np.frombuffer(payload, "<i4", rows * len(dtypes), offset).reshape(rows, -1)
        )
        offset += sizes[-1].nbytes
        for dtype, count in zip(dtypes.values(), sizes[-1].sum(axis=0).tolist()):
            if dtype == _HASH_DTYPE:
                values.append(np.frombuffer(buffer, dtype, count, hash_offset))
                hash_offset += count * dtype.itemsize
            else:
                values.append(np.frombuffer(payload, dtype, count, offset))
                offset += count * dtype.itemsize
    return {
        name: (np.concatenate(values[i :: len(dtypes)]), sizes_to_offsets(row_sizes))
        for i, (name, row_sizes) in enumerate(zip(dtypes, np.concatenate(sizes).T))
        if only is None or name in only
    }
