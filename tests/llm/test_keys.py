from __future__ import annotations

import numpy as np
import pytest

from letwatch.llm.keys import SortedHashIndex, stable_sort_keys, factorize_keys

MAX_UINT64 = 2**64 - 1


@pytest.mark.parametrize(
    "keys", [[], [0], [5, 3, 5, 0], [MAX_UINT64, 2, MAX_UINT64 - 1, 1, MAX_UINT64, 0]]
)
def test_keys_are_compared_at_full_uint64_precision(keys):
    key_array = np.array(keys, np.uint64)
    distinct_keys = sorted(set(keys))
    assert stable_sort_keys(key_array)[0].tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )
    codes, first_indices = factorize_keys(key_array)
    assert codes.tolist() == [distinct_keys.index(key) for key in keys]
    assert first_indices.tolist() == [keys.index(key) for key in distinct_keys]

    index_keys = distinct_keys[::-1]
    lookup_keys = [*keys, 0, 4, MAX_UINT64]
    positions = SortedHashIndex.of(np.array(index_keys, np.uint64)).places_of(
        np.array(lookup_keys, np.uint64)
    )
    assert positions.tolist() == [
        index_keys.index(key) if key in index_keys else -1 for key in lookup_keys
    ]
