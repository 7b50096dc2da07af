"""Vectorised tokenisation of text batches into flat arrays, avoiding per-word Python loops."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from letwatch.llm.batches import to_binary_array, sizes_to_offsets, get_string_buffers

SPACE = 0x20
# Odd multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)
# Hashing is vectorised across words, one block at a time. Rare long words are hashed individually.
_BLOCK_BYTES, _LONG_WORD_BYTES = 8, 64
_BLOCK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_BLOCK_BYTES + 1)], np.uint64
)
# A one-byte placeholder word marks the end of each text, padded with spaces to a full block.
_GAP, _END = (
    pa.scalar(marker, pa.large_binary()) for marker in (b" ", b".".ljust(_BLOCK_BYTES))
)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch."""

    joined: np.ndarray  # concatenated bytes of all words, each followed by one space
    offsets: np.ndarray  # byte offsets of the words in `joined`
    bounds: np.ndarray  # text boundaries, as word indices
    origins: np.ndarray  # byte offset of each word in its source text

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool = False) -> TokenizedTexts:
        """Split `texts` into words. If `lower` is set, lowercase ASCII letters only."""
        data, text_offsets = get_string_buffers(texts)
        data = np.insert(data, text_offsets[1:], SPACE)
        text_starts = text_offsets + np.arange(len(text_offsets))
        data[data - np.uint8(0x09) <= 0x0D - 0x09] = SPACE
        if lower:
            data[data - np.uint8(ord("A")) < 26] += ord("a") - ord("A")

        keep_mask = data != SPACE
        starts, ends = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
        )
        keep_mask[ends] = True
        bounds = np.searchsorted(starts, text_starts)
        origins = starts - np.repeat(text_starts[:-1], np.diff(bounds))
        return cls(
            data[keep_mask], sizes_to_offsets(ends - starts + 1), bounds, origins
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def coded(self) -> tuple[np.ndarray, pa.Array]:
        """Return each word's dictionary index, and the dictionary as bytes with trailing spaces."""
        encoded = to_binary_array(self.joined, self.offsets).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        codes, dictionary = self.coded()
        return hash_strings(dictionary)[codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def hash_lowercase_words(
    texts: pa.Array, end_hash: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, with `end_hash` after each text.

    Also returns the number of hashes per text, including `end_hash`.
    """
    binary_texts = texts.cast(pa.large_binary())
    data, text_offsets = get_string_buffers(
        pc.binary_join_element_wise(_GAP, binary_texts, _END, _GAP)
    )
    data = data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(
        ord("a") - ord("A")
    )
    in_word = (data != SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    sizes = edges[1::2] - edges[::2]
    blocks = np.ndarray(len(data) - _BLOCK_BYTES + 1, "<u8", data, strides=(1,))

    def mix_block(
        state: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        block = blocks[starts] & _BLOCK_MASKS.take(sizes, mode="clip")
        return extend_hashes(extend_hashes(state, block), sizes.view(np.uint64))

    hashes = mix_block(np.zeros(1, np.uint64), starts, sizes)
    pending = np.flatnonzero(sizes > _BLOCK_BYTES)
    for offset in range(_BLOCK_BYTES, _LONG_WORD_BYTES, _BLOCK_BYTES):
        if len(pending):
            hashes[pending] = mix_block(
                hashes[pending],
                starts[pending] + offset,
                remaining := sizes[pending] - offset,
            )
            pending = pending[remaining > _BLOCK_BYTES]
    long_words = (
        data[start : start + size]
        for start, size in zip(starts[pending], sizes[pending])
    )
    hashes[pending] = np.fromiter(
        map(xxh3_64_intdigest, long_words), np.uint64, len(pending)
    )
    bounds = np.searchsorted(starts, text_offsets)
    hashes[bounds[1:] - 1] = end_hash
    return hashes, np.diff(bounds)


def extend_hashes(sequence_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one more word."""
    mixed = sequence_hashes * _GOLDEN + word_hashes
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIXER
    return mixed
