"""Split texts into passages and extract language-agnostic features from each passage."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from letwatch.llm.batches import (
    sizes_to_offsets,
    get_string_buffers,
    owners,
    concat_ranges,
    find_run_offsets,
    translate_bytes,
)
from letwatch.llm.words import TokenizedTexts, extend_hashes

# Unlisted bytes (ASCII symbols and control codes) fall into a final catch-all class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    bytes(range(0x80, 0xE0)),  # most non-ASCII alphabets, and UTF-8 continuation bytes
    bytes(
        range(0xE0, 0x100)
    ),  # UTF-8 lead bytes of symbols, emoji and East Asian scripts
    string.digits.encode(),
    b" ",
    b"\t\n\x0b\x0c\r",
    b".,",
    b"!?",
    b";:'\"()-",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        _NUM_BYTE_CLASSES - 1,
    )
    for byte in range(256)
)
# Word length bins, in bytes: 1, 2-3, 4-7, 8-15, 16-31 and 32+.
_LENGTH_BIN_EDGES = (2, 4, 8, 16, 32)

NUM_FEATURES = 3 * _NUM_BYTE_CLASSES + len(_LENGTH_BIN_EDGES) + 1 + 5


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offsets into it.

    Each text is split evenly into passages of at most `passage_words` words; a text with no words
    yields a single empty passage. Features are square roots of proportions, covering byte classes
    (overall and for the first and last byte of each word), word lengths and repetition.
    """
    words = TokenizedTexts.of(texts)
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    offsets = sizes_to_offsets(passage_counts)
    text_ids = owners(words.bounds)
    local_passage_ids = (
        concat_ranges(0, words.counts)
        * passage_counts[text_ids]
        // words.counts[text_ids]
    )
    passage_ids = offsets[text_ids] + local_passage_ids
    num_passages = offsets[-1]

    def compute_proportions(
        row_ids: np.ndarray, class_ids: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_classes + class_ids, minlength=num_passages * num_classes
        ).reshape(-1, num_classes)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    data, byte_offsets = get_string_buffers(texts)
    first_words = find_run_offsets(passage_ids)[:-1]
    starts = byte_offsets[owners(offsets)]
    starts[passage_ids[first_words]] += np.where(
        local_passage_ids[first_words] > 0, words.origins[first_words], 0
    )
    byte_passage_ids = owners(np.append(starts, len(data)))

    codes = words.coded()[0].astype(np.uint64)
    passage_word_keys = passage_ids.astype(np.uint64) << np.uint64(32) | codes
    text_word_keys = text_ids.astype(np.uint64) << np.uint64(32) | codes
    trigram_hashes = extend_hashes(
        extend_hashes(text_word_keys, np.roll(codes, -1)), np.roll(codes, -2)
    )
    passage_sizes = np.bincount(passage_ids, minlength=num_passages)
    unique_keys, key_counts = np.unique(passage_word_keys, return_counts=True)
    key_passage_ids = (unique_keys >> np.uint64(32)).astype(np.int64)
    max_repeats = np.zeros(num_passages, np.int64)
    np.maximum.at(max_repeats, key_passage_ids, key_counts - 1)
    has_trigram = np.arange(len(codes)) + 2 < words.bounds[1:][text_ids]
    repetition_counts = (
        np.bincount(key_passage_ids, key_counts - 1, num_passages),
        max_repeats,
        np.bincount(
            passage_ids[1:],
            passage_word_keys[1:] == passage_word_keys[:-1],
            num_passages,
        ),
        np.bincount(
            passage_ids[has_trigram],
            _is_duplicated(trigram_hashes[has_trigram]),
            num_passages,
        ),
    )

    length_bins = np.searchsorted(
        _LENGTH_BIN_EDGES, np.diff(words.offsets) - 1, side="right"
    )
    word_edges = (words.joined[words.offsets[:-1]], words.joined[words.offsets[1:] - 2])
    features = np.column_stack(
        [
            compute_proportions(
                byte_passage_ids,
                translate_bytes(data, _BYTE_TO_CLASS),
                _NUM_BYTE_CLASSES,
            ),
            *(
                compute_proportions(
                    passage_ids,
                    translate_bytes(edge, _BYTE_TO_CLASS),
                    _NUM_BYTE_CLASSES,
                )
                for edge in word_edges
            ),
            compute_proportions(passage_ids, length_bins, len(_LENGTH_BIN_EDGES) + 1),
            *(count / np.maximum(passage_sizes, 1) for count in repetition_counts),
            passage_sizes / passage_words,
        ]
    )
    return np.sqrt(features).astype(np.float32), offsets


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1
