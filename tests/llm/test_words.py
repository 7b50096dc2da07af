"""Batch word splitting and encoding match the results of processing each text individually."""

from __future__ import annotations

import os
from itertools import pairwise
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from letwatch.llm.batches import slice_text_batches
from letwatch.llm.tokenizing import Encoder
from letwatch.llm.words import TokenizedTexts
from tests.llm.made_up import EDGE_CASE_TEXTS, lower, split_words

EDGE_CASE_FRAGMENTS = [
    *"aZé'1.,$\x00\x1c\x08\x0e \t\n\r\x0b\x0c\x85\xa0   　日🙂",
    "'s",
    " ",
    " ",
]


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), min_size=1)
)
def test_word_splitting_matches_reference_regex(texts):
    words = TokenizedTexts.of(pa.array(["sliced off", *texts])[1:], lower=True)
    actual = [words.joined[a : b - 1].tobytes() for a, b in pairwise(words.offsets)]
    for text, (start, end) in zip(texts, pairwise(words.bounds), strict=True):
        assert [word.decode() for word in actual[start:end]] == split_words(lower(text))
        for word, byte_offset in zip(actual[start:end], words.origins[start:end]):
            assert lower(text).encode().startswith(word, byte_offset)


def test_batch_slicing_does_not_split_texts():
    texts = ["a" * size for size in (0, 3, 50, 1, 0, 9, 9, 0)]
    slices = list(slice_text_batches([pa.record_batch({"text": texts})], size=10))
    assert len(slices) > 2
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    rng = Random(1)
    fragments = [*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "word", "\n\n"]
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(5_000)
    ]
    batches = pa.table({"text": ["", *texts]}).slice(1).to_batches(700)

    actual = [
        ids[start:end].tolist()
        for _, ids, bounds in Encoder.from_file(path, end_id=70_000).encode(batches)
        for start, end in pairwise(bounds)
    ]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert actual == [[*encoding.ids, 70_000] for encoding in expected]
