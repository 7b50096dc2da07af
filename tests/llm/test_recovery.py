"""Test that retrying tasks that fail partway through does not affect results."""

from __future__ import annotations

import subprocess
import sys
from random import Random

import pytest
from pyspark import TaskContext, cloudpickle

from letwatch.llm import packing, token_files
from letwatch.llm.embedding_dedup import NNDescent
from letwatch.llm.language_model import LanguageModel
from letwatch.llm.quality import QualityModel
from letwatch.llm.tokenizing import Encoder
from letwatch.llm.toxicity import ToxicityModel
from tests.llm.made_up import make_documents_df, generate_text
from tests.support import collect_sorted_rows

ROWS = [(n, generate_text(Random(n), 60)) for n in range(200)]


@pytest.fixture
def dying(encoder) -> Encoder:
    """Return an encoder that fails each task's first attempt after producing output."""

    class FailingEncoder(Encoder):
        def encode(self, batches):
            for encoded in super().encode(batches):
                yield encoded
                if TaskContext.get().attemptNumber() == 0:
                    raise ConnectionError("made up for the test")

    return FailingEncoder(encoder.definition)


def test_ignores_files_from_failed_attempts(spark, scattered, tmp_path, dying, ids_of):
    manifest = token_files.write_token_files(
        make_documents_df(spark, ROWS),
        str(tmp_path),
        dying,
        sequence_length=32,
        batch_sequences=4,
    )
    assert len(list(tmp_path.glob("*.arrow"))) == 2 * manifest.count()
    actual_df = token_files.read_documents(spark, str(tmp_path))
    assert collect_sorted_rows(actual_df, "doc_id", "token_ids") == [
        (n, ids_of(text)) for n, text in ROWS
    ]


def test_packing_offsets_exclude_failed_attempts(spark, dying, ids_of):
    packed_df = packing.assemble_sequences(
        packing.pack(make_documents_df(spark, ROWS), dying)
    ).orderBy("sequence_id")
    actual_tokens = [
        token for row in packed_df.collect() for token in row.input_ids[: row.n_tokens]
    ]
    assert actual_tokens == [token for _, text in ROWS for token in ids_of(text)]


def test_models_unpickle_without_package_installed():
    pickled = cloudpickle.dumps(
        (QualityModel, ToxicityModel, LanguageModel, NNDescent, Encoder)
    )
    script = "import pickle, sys; sys.modules['letwatch'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)
