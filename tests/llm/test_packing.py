from __future__ import annotations

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from letwatch.llm import packing, queries
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
)
from tests.support import read_table


def test_sample_pieces_fill_sequences_without_gaps(spark, sample_dir, ids_of):
    tokens_by_id = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in read_table(sample_dir, "documents")
    }
    pieces = (
        queries.packed_pieces(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    position, packed_counts = 0, defaultdict(int)
    for piece in pieces:
        token_ids = np.array(
            tokens_by_id[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.sequence_id, piece.offset) == divmod(position, 1024)
        assert 0 < piece.length <= 1024 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_id[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(token_ids)
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_id.items()
    }


def test_sequences_concatenate_all_documents(
    spark, scattered, without_broadcasts, encoder, ids_of
):
    rng = Random(1)
    rows = [(n, generate_text(rng, rng.randrange(40))) for n in range(400)]
    rows += make_edge_case_rows() + [rows[0], rows[0]]
    pieces = packing.pack(make_documents_df(spark, rows), encoder, sequence_length=48)
    packed = (
        packing.assemble_sequences(pieces, sequence_length=48)
        .orderBy("sequence_id")
        .collect()
    )

    expected_tokens = [
        token for _, text in drop_null_ids(rows) for token in ids_of(text)
    ]
    assert [
        token for row in packed for token in row.input_ids[: row.n_tokens]
    ] == expected_tokens
    assert {row.n_tokens for row in packed[:-1]} == {48}
    tokens_by_id = {doc_id: ids_of(text) for doc_id, text in rows}
    for row in packed:
        for offset, doc_id, start, length in row.boundaries:
            assert (
                row.input_ids[offset : offset + length]
                == tokens_by_id[doc_id][start : start + length]
            )
    assert pieces.filter("doc_id = 0").select("doc_position").distinct().count() == 3


@pytest.mark.parametrize(("words", "padding"), [(3, 0), (4, 11), (15, 0)])
def test_pads_short_sequence_unless_length_is_power_of_two(
    spark, encoder, words, padding
):
    pieces = packing.pack(
        make_documents_df(spark, [(1, " a" * words)]), encoder, sequence_length=16
    )
    (row,) = packing.assemble_sequences(pieces, sequence_length=16, pad_id=-1).collect()
    assert row.input_ids[words:] == [0] + [-1] * padding


def test_empty_input_returns_no_sequences(spark, encoder):
    assert (
        packing.assemble_sequences(
            packing.pack(make_documents_df(spark, []), encoder)
        ).collect()
        == []
    )
