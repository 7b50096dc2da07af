from __future__ import annotations

import numpy as np
import pyarrow as pa

from letwatch.llm.parcels import deserialize_lists, serialize_lists


def test_serialization_round_trips_mixed_dtypes_and_lengths():
    lists = {
        "bytes": (np.arange(5, dtype=np.uint8), np.array([0, 3, 3, 3, 5])),
        "hashes": (np.array([2**64 - 1, 10], np.uint64), np.array([0, 0, 1, 2, 2])),
        "strided": (np.linspace(0, 1, 6)[::2], np.array([0, 0, 0, 1, 3])),
        "nothing": (np.empty(0, np.int16), np.zeros(5, np.int64)),
    }
    serialized = serialize_lists(lists, rows=2)
    assert len(serialized) == 2
    deserialized = deserialize_lists(pa.chunked_array([serialized]))
    assert list(deserialized) == list(lists)
    for name, input_arrays in lists.items():
        for actual, expected in zip(deserialized[name], input_arrays, strict=True):
            np.testing.assert_array_equal(actual, expected, strict=True)


def test_deserializes_only_selected_columns():
    dtypes = {"a": np.uint64, "b": np.int16, "c": np.uint64, "d": np.float64}
    lists = {
        name: (np.arange(n, n + 3).astype(dtype), np.array([0, 1, 3]))
        for n, (name, dtype) in enumerate(dtypes.items())
    }
    deserialized = deserialize_lists(
        pa.chunked_array([serialize_lists(lists, rows=1)]), only=("c", "d")
    )
    values = {name: column.tolist() for name, (column, _) in deserialized.items()}
    assert values == {"c": [2, 3, 4], "d": [3, 4, 5]}
