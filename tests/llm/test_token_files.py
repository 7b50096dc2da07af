from __future__ import annotations

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from letwatch.llm import queries, token_files
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
)
from tests.support import assert_same_rows, read_table


def test_sample_token_ids_round_trip(spark, sample_dir, ids_of):
    docs = sorted(read_table(sample_dir, "documents"), key=lambda doc: doc["doc_id"])
    token_ids = [np.array(ids_of(doc["text"]), "<u4") for doc in docs]
    starts = accumulate(map(len, token_ids), initial=0)
    assert_same_rows(
        queries.token_file_digests(spark, sample_dir),
        [
            (d["doc_id"], start, len(ids), zlib.crc32(ids))
            for d, start, ids in zip(docs, starts, token_ids)
        ],
    )


def test_edge_case_rows_round_trip(spark, scattered, tmp_path, encoder, ids_of):
    rng = Random(1)
    output_dir = tmp_path / "100% made up"
    rows = [
        (n, generate_text(rng, rng.randrange(30))) for n in rng.sample(range(300), 300)
    ]
    rows += make_edge_case_rows() + [(7, "a second text"), (7, "a second text")]
    token_files.write_token_files(
        make_documents_df(spark, rows),
        str(output_dir),
        encoder,
        sequence_length=16,
        batch_sequences=5,
    )
    # Simulate a partial file left by a failed task attempt.
    (output_dir / "shard-000000-lost.arrow").write_bytes(b"ARROW1")

    sorted_rows = sorted((doc_id, text or "") for doc_id, text in drop_null_ids(rows))
    token_ids = [ids_of(text) for _, text in sorted_rows]
    starts = accumulate(map(len, token_ids), initial=0)
    assert_same_rows(
        token_files.read_documents(spark, str(output_dir)),
        [
            (row[0], start, ids)
            for row, start, ids in zip(sorted_rows, starts, token_ids)
        ],
    )
    sequences = list(token_files.TokenFiles(output_dir))
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(16, 16)}
    unmasked = np.concatenate([ids[mask.to_pylist()] for ids, mask in sequences])
    assert np.array_equal(unmasked, np.concatenate(token_ids))


def test_random_access_reads_are_zero_copy(spark, tmp_path, encoder, ids_of):
    text = generate_text(Random(2), 5_000)
    docs = make_documents_df(spark, [(1, text)])
    token_files.write_token_files(docs, str(tmp_path), encoder, batch_sequences=3)
    files = token_files.TokenFiles(tmp_path)
    ids, mask = files[7]
    assert ids.tolist() == ids_of(text)[7 * 1024 : 8 * 1024]
    assert np.shares_memory(ids, files[7][0])
    assert mask.buffers()[1].address == files[7][1].buffers()[1].address
    assert files[len(files) - 1][1].true_count == len(ids_of(text)) % 1024

    (shard,) = tmp_path.glob("*.arrow")
    bytes_after_magic = shard.read_bytes()[8:]
    assert len(pa.ipc.open_stream(bytes_after_magic).read_all()) == len(files)
    with pytest.raises(FileExistsError):
        token_files.write_token_files(docs, str(tmp_path), encoder)


def test_empty_input_writes_empty_dataset(spark, tmp_path, encoder):
    assert token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path), encoder
    ).isEmpty()
    assert token_files.read_documents(spark, str(tmp_path)).collect() == []
    assert len(token_files.TokenFiles(tmp_path)) == 0
