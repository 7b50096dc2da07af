"""The readers that run inside tasks."""

from __future__ import annotations

import gzip
import subprocess
import sys
from random import Random
from unittest import mock

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from letwatch import tasks
from letwatch.sources import json_documents, unpack
from tests import by_hand

OUTCOME_TYPE = pa.struct(
    {"header": pa.list_(pa.string()), "rows": pa.int64(), "error": pa.string()}
)
PARSED_SCHEMA = pa.schema({"outcome": OUTCOME_TYPE, "block": pa.binary()})
RECORD_SCHEMA = pa.schema({"record_no": pa.int64(), "a": pa.string(), "b": pa.string()})


def make_gzip_batch(content: bytes) -> pa.RecordBatch:
    return pa.record_batch({"file_bytes": [gzip.compress(content)]})


def read(content: bytes, block_bytes: int) -> list[tuple] | None:
    """The cells beneath a and b; None if the file is unreadable."""
    with mock.patch.object(unpack, "CSV_BLOCK_BYTES", block_bytes):
        parsed = pa.Table.from_batches(
            unpack.read_gzip_csv([make_gzip_batch(content)], PARSED_SCHEMA)
        )
    last = parsed.to_pylist()[-1]
    if last["outcome"]["error"]:
        return None
    blocks = parsed.select(["block"]).drop_null().to_batches()
    batches = unpack.read_record_blocks(blocks, RECORD_SCHEMA, ["a", "b"])
    records = [row for batch in batches for row in batch.to_pylist()]
    assert [row["record_no"] for row in records] == list(
        range(1, last["outcome"]["rows"] + 1)
    )
    return [(row["a"], row["b"]) for row in records]


# The contents are made up for the test, and those without records are corrupted on purpose.
@pytest.mark.parametrize(
    ("content", "records"),
    [
        (b'b,a\r\n"1\r\n""2""", \\\r\n', [(" \\", '1\r\n"2"')]),
        (b"\xef\xbb\xbfa\n\nNA\n\n007", [("NA", None), ("007", None)]),
        (b'a,b\n,""\n5",x\n', [("", ""), ('5"', "x")]),
        (b"a,b\n", []),
        (b"", None),
        (b"a,b\n1,2\n3\n", None),
        (b"a,b\n1,\xff\n", None),
    ],
)
@pytest.mark.parametrize("block_bytes", [1, 5, 1 << 20])
def test_a_file_reads_alike_in_blocks_of_any_size(content, records, block_bytes):
    assert read(content, block_bytes) == records


def test_any_mix_of_quotes_and_line_breaks_reads_as_in_pythons_own_reader():
    draw = Random(1)
    pieces = ["x", "\ufeff", ",", ",", '"', '"', '""', "\n", "\r\n"]
    for _ in range(4_000):
        text = "a,b\n" + "".join(draw.choices(pieces, k=draw.randrange(9)))
        _, *records = by_hand.parse_csv_records(text)
        expected = list(map(tuple, records)) if {*map(len, records)} <= {2} else None
        assert read(text.encode(), draw.choice([1, 3, 100])) == expected, text


def test_a_task_takes_in_a_bounded_burst_of_files_before_it_answers():
    file = make_gzip_batch(b"a,b\n1,2\n")
    batches = iter([file] * 5)
    with (
        mock.patch.object(tasks, "READ_AHEAD_BYTES", 3 * file.nbytes),
        mock.patch.object(unpack, "CSV_BLOCK_BYTES", 1),
    ):
        next(unpack.read_gzip_csv(batches, PARSED_SCHEMA))
    assert len(list(batches)) == 2


def test_executors_can_load_the_readers_without_the_package():
    readers = (json_documents.cube_shape, unpack.read_gzip_csv, unpack.read_line_blocks)
    load = "import pickle, sys; sys.modules['letwatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load], input=cloudpickle.dumps(readers), check=True
    )
