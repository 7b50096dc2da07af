"""Encode texts as token ids with the `tokenizers` library, caching the ids of distinct words.

A byte-level BPE never merges across certain boundaries, such as a space after a letter. A text can
be split there and encoded by concatenating the ids of its pieces. Most pieces repeat, and a cache
lookup is much faster than encoding. Other tokenizer types fall back to encoding whole texts.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from letwatch.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
    slice_text_batches,
    translate_bytes,
)
from letwatch.tasks import Batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Each worker caches the ids of the first pieces it sees, up to this many bytes of piece text.
_CACHE_BYTES = 4 << 20
_SLICE_BYTES = 4 << 20
_PIECES_PER_CALL = 64

_SPACES, _MARKS = " \n", ".,!?;:"
_IS_SPACE = bytes(chr(byte) in _SPACES for byte in range(256))
_IS_MARK = bytes(chr(byte) in _MARKS for byte in range(256))
_IS_ALPHANUMERIC = bytes(bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class Encoder:
    """A serialized tokenizer to send to the executors, and the end-of-document token id."""

    definition: str
    end_id: int = 0
    memory: Broadcast | None = None

    @classmethod
    def from_file(cls, path: str | None = None, end_id: int = 0) -> Encoder:
        """Load a `tokenizers` file, defaulting to the byte-level BPE in `$TOKENIZER_DIR`."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_text(encoding="utf-8"), end_id)

    def on_workers(self, spark: SparkSession) -> Encoder:
        """Return an encoder whose cache persists across tasks, since workers keep broadcast values."""
        return replace(self, memory=spark.sparkContext.broadcast({}))

    def encode(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the `text` column, yielding (batch slice, token ids, row offsets) tuples.

        No special tokens are added except `end_id` after each text. The ids are uint16, or uint32
        if the vocabulary requires it.
        """
        cache = self.memory.value if self.memory else {}
        if "lexicon" not in cache:
            cache["lexicon"] = _CachedTokenizer(self.definition, self.end_id)
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            ids, offsets = cache["lexicon"].ids_of(batch["text"])
            yield batch, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )
        # Release pooled memory so an idle worker does not hold it while others on the executor run.
        pa.default_memory_pool().release_unused()


class _CachedTokenizer:
    """A tokenizer that caches encoded pieces and their token ids, stored as raw bytes."""

    def __init__(self, definition: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        max_id = max(end_id, *vocabulary.values())
        self._id_type = np.dtype(np.uint16 if max_id < 2**16 else np.uint32)
        self._token_bytes = _token_bytes(self._tokenizer, vocabulary)
        self._pieces = self._ids = pa.array([], pa.binary())

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._token_bytes is None:
            return self._encoded(texts.to_pylist())
        data, text_offsets = get_string_buffers(texts)
        is_boundary = _find_safe_boundaries(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)

        num_cached = len(self._pieces)
        dict_array = pa.concat_arrays(
            [self._pieces, to_binary_array(data, piece_offsets)]
        ).dictionary_encode()
        all_ids = pa.concat_arrays(
            [self._ids, self._ids_of_new(dict_array.dictionary[num_cached:])]
        )
        num_to_cache = np.searchsorted(
            get_string_buffers(dict_array.dictionary)[1][1:], _CACHE_BYTES
        )
        self._pieces, self._ids = (
            dict_array.dictionary[:num_to_cache],
            all_ids[:num_to_cache],
        )

        ids, offsets = get_string_buffers(all_ids.take(dict_array.indices[num_cached:]))
        offsets = (
            offsets[np.searchsorted(piece_offsets, text_offsets)]
            // self._id_type.itemsize
        )
        return ids.view(self._id_type), offsets

    def _ids_of_new(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in bulk by joining them at safe boundaries, then split the ids by byte offset."""
        data, offsets = get_string_buffers(pieces)
        is_chunk_boundary = ~_find_safe_boundaries(data)[offsets]
        is_chunk_boundary[::_PIECES_PER_CALL] = True
        joined = data.tobytes()
        spans = pairwise(offsets[is_chunk_boundary].tolist())
        ids, _ = self._encoded(joined[start:end].decode() for start, end in spans)
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return to_binary_array(ids, id_offsets * self._id_type.itemsize)

    def _encoded(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.empty(0, self._id_type)], []
        for text_batch in batched(texts, 16):
            encodings = self._tokenizer.encode_batch_fast(
                text_batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(e.ids for e in encodings), self._id_type
                )
            )
            sizes.extend(map(len, encodings))
        return np.concatenate(ids), sizes_to_offsets(np.array(sizes, np.int64))


def _token_bytes(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> np.ndarray | None:
    """Return each token's byte length, or None if `_find_safe_boundaries` is unsafe for `tokenizer`."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return None
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder()
    is_splittable = (
        pre_tokenizer_config["type"] == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and set(pre_tokenizers.ByteLevel.alphabet()) <= vocabulary.keys()
        and not any(
            getattr(tokenizer.model, option, True)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(_SPACES + _MARKS)
            for token in added_tokens.values()
        )
    )
    if not is_splittable:
        return None
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    byte_lengths[list(added_tokens)] = [
        len(token.content.encode()) for token in added_tokens.values()
    ]
    return byte_lengths


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that always start a token, regardless of the wider context.

    A token starts at a punctuation mark after a letter or digit, and at a space or line feed after
    anything but whitespace. In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or
    three bytes starting with E1 to E3.
    """
    is_boundary = np.append(translate_bytes(data, _IS_SPACE).view(bool), False)
    is_boundary[1:] &= data > 0x20
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 0xE3 - 0xE1
    is_boundary[1:-1] |= (
        translate_bytes(data[1:], _IS_MARK)
        & translate_bytes(data[:-1], _IS_ALPHANUMERIC)
    ) > 0
    return is_boundary
