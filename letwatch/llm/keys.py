"""Grouping and lookup of 64-bit keys within a task.

Both use NumPy's default sort, which takes a fraction of the time and memory of a hash table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from letwatch.llm.batches import sizes_to_offsets, owners, find_run_offsets

SLOT_BITS = 15


def stable_sort_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative `keys` in ascending order. Return the sort indices and sorted keys."""
    # Pack each key's high bits and its index into one integer, then sort the packed values.
    index_bits = len(keys).bit_length()
    key_bits = int(keys.max(initial=1)).bit_length()
    index_mask = np.uint64((1 << index_bits) - 1)
    shift = np.uint64(64 - key_bits)
    packed = keys.astype(np.uint64)
    if shift:
        packed <<= shift
    if shift < index_bits:
        packed &= ~index_mask
    order = np.arange(len(keys))
    packed |= order.view(np.uint64)
    packed.sort()
    np.bitwise_and(packed, index_mask, out=order.view(np.uint64))
    if shift >= index_bits:
        packed >>= shift
        return order, packed.view(np.int64).astype(keys.dtype, copy=False)
    sorted_keys = keys.take(order)
    if np.any(sorted_keys[1:] < sorted_keys[:-1]):
        full_key_order = np.argsort(sorted_keys, kind="stable")
        return order[full_key_order], sorted_keys[full_key_order]
    return order, sorted_keys


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's dense rank and the index of each distinct key's first occurrence."""
    order, sorted_keys = stable_sort_keys(keys)
    offsets = find_run_offsets(sorted_keys)
    ranks = np.empty_like(order)
    ranks[order] = owners(offsets)
    return ranks, order[offsets[:-1]]


def hash_pairs(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer. Pairs with the same input hash sort adjacently."""
    return hashes + (values.astype(np.uint64) << np.uint64(24))


def range_partition_ids(
    hashes: np.ndarray, num_partitions: np.ndarray | int
) -> np.ndarray:
    """Assign each hash to one of `num_partitions` equal ranges. Much faster than using modulo."""
    return (hashes >> np.uint64(32)).view(np.int64) * num_partitions >> 32


def assign_slots(
    rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode `rows` within each segment defined by `offsets`.

    Return each row's slot (its index in the segment's dictionary), the concatenated dictionaries
    and their offsets. Each value in `rows` must fit in `SLOT_BITS` bits.
    """
    slots = np.empty(len(rows), np.int16)
    slot_by_row = np.empty(1 << SLOT_BITS, np.int16)
    dictionaries = []
    for start, end in pairwise(offsets):
        segment = rows[start:end].astype(np.int64)
        is_present = np.zeros(len(slot_by_row), bool)
        is_present[segment] = True
        dictionaries.append(distinct_rows := np.flatnonzero(is_present))
        slot_by_row[distinct_rows] = np.arange(len(distinct_rows))
        slots[start:end] = slot_by_row.take(segment)
    return (
        slots,
        np.concatenate([rows[:0], *dictionaries]),
        sizes_to_offsets(list(map(len, dictionaries))),
    )


@dataclass(frozen=True)
class SortedHashIndex:
    """Lookup index over distinct hashes.

    Hashes are uniformly distributed, so their high bits give their approximate sorted position.
    """

    hashes: np.ndarray
    places: np.ndarray  # original input index of each sorted hash
    firsts: (
        np.ndarray
    )  # start offset per hash prefix; points to the sentinel for unused prefixes
    shift: np.uint64

    @classmethod
    def of(cls, hashes: np.ndarray) -> SortedHashIndex:
        (order, sorted_hashes), prefix_bits = stable_sort_keys(hashes), max(
            len(hashes).bit_length() + 2, 12
        )
        shift = np.uint64(64 - prefix_bits)
        prefixes = (sorted_hashes >> shift).view(np.int64)
        prefix_offsets = np.full(1 << prefix_bits, len(hashes), np.int32)
        run_starts = find_run_offsets(prefixes)[:-1]
        prefix_offsets[prefixes[run_starts]] = run_starts
        original_indices = np.append(order, -1).astype(np.int32)
        return cls(
            np.append(sorted_hashes, ~np.uint64(0)),
            original_indices,
            prefix_offsets,
            shift,
        )

    def likely(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions of all `hashes` that are in the index, plus a few false positives."""
        positions = self.firsts.take((hashes >> self.shift).view(np.int64))
        return np.flatnonzero(positions < len(self.hashes) - 1)

    def places_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the original index of each hash, or -1 if it is not found."""
        positions = self.firsts.take((hashes >> self.shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero((candidates := self.hashes.take(positions)) < hashes)
        while len(pending):
            positions[pending] = next_positions = positions[pending] + 1
            candidates[pending] = next_hashes = self.hashes.take(next_positions)
            pending = pending.compress(next_hashes < hashes[pending])
        # A miss sets all bits, which yields -1.
        return self.places.take(positions) | -(candidates != hashes).view(np.int8)
