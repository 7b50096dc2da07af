from __future__ import annotations

import zlib
from random import Random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from letwatch.llm import queries
from letwatch.llm.attention import GatedAttention
from letwatch.llm.passages import extract_passage_features
from letwatch.llm.quality import QualityModel
from letwatch.session import summary_frame
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
)
from tests.support import read_table, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, label int"


def generate_text_with_spam(rng: Random, num_passages: int, spam_index: int) -> str:
    """Generate synthetic clean text with one 64-word spam passage at `spam_index`."""
    spam = " ".join(f"{word.upper()}!!$$" for word in generate_text(rng, 64).split())
    return " ".join(
        spam if i == spam_index else generate_text(rng, 64) for i in range(num_passages)
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rng = Random(1)
    sizes = [rng.randint(1, 12) for _ in range(200)]
    rows = [
        (
            n,
            (
                generate_text(rng, 64 * size)
                if n % 2
                else generate_text_with_spam(rng, size, rng.randrange(size))
            ),
        )
        for n, size in enumerate(sizes)
    ]
    labels = [(n, n % 2) for n, _ in rows] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return QualityModel.fit(
        make_documents_df(spark, rows), summary_frame(spark, labels, LABEL_SCHEMA)
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")}
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert len(scores) == len(read_table(sample_dir, "documents"))
    assert all(s.held_out == (zlib.crc32(b"%d" % s.doc_id) % 3 == 1) for s in scores)
    assert all(0 <= s.score <= 1 and s.predicted == (s.score >= 0.5) for s in scores)
    for label in (0, 1):
        predictions = [
            s.predicted for s in scores if s.held_out and labels.get(s.doc_id) == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions) > 0


def test_single_spam_passage_rejects_long_document_and_has_highest_attention(
    spark, model
):
    rng = Random(2)
    rows = [(i, generate_text_with_spam(rng, 30, i)) for i in (0, 17, 29)] + [
        (99, generate_text(rng, 64 * 30))
    ]
    *spam_rows, clean_row = (
        model.score(make_documents_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert clean_row.predicted == 1
    assert [(row.predicted, np.argmax(row.attention)) for row in spam_rows] == [
        (0, 0),
        (0, 17),
        (0, 29),
    ]


def test_edge_case_and_duplicate_row_scores_depend_only_on_text(spark, model):
    rows = make_edge_case_rows() + [
        (1, "the same words"),
        (1, "the same words"),
        (2, "the same words"),
    ]
    scores = model.score(make_documents_df(spark, rows)).collect()
    assert sorted(row.doc_id for row in scores) == sorted(
        row[0] for row in drop_null_ids(rows)
    )
    assert all(
        0 <= row.score <= 1 and sum(row.attention) == pytest.approx(1) for row in scores
    )
    for equivalent_ids in ((1, 2), (1_000, 1_001)):
        assert (
            len({round(row.score, 9) for row in scores if row.doc_id in equivalent_ids})
            == 1
        )


def test_drop_rejected_filters_rows_and_preserves_columns(spark, model):
    rng = Random(3)
    docs = make_documents_df(
        spark,
        [
            (1, generate_text(rng, 128)),
            (2, generate_text_with_spam(rng, 2, 1)),
            (None, "x"),
        ],
    )
    accepted_df = model.drop_rejected(docs)
    assert accepted_df.columns == docs.columns
    assert collect_sorted_rows(accepted_df, "doc_id", "score") == [(1, "extra")]


def test_training_sample_respects_document_and_passage_limits(spark):
    docs = make_documents_df(spark, [(n, "word " * 640) for n in range(50)])
    labels = summary_frame(spark, [(n, n % 2) for n in range(50)], LABEL_SCHEMA)
    with mock.patch.object(GatedAttention, "fit") as mock_fit:
        QualityModel.fit(docs, labels, sample_documents=20)
        QualityModel.fit(docs, labels, sample_passages=75)
    assert [len(call.args[0]) for call in mock_fit.call_args_list] == [200, 70]


def test_model_without_labels_accepts_all_documents(spark):
    empty_df = make_documents_df(spark, [])
    model = QualityModel.fit(empty_df, summary_frame(spark, [], LABEL_SCHEMA))
    assert model.score(empty_df).collect() == []
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, [(1, "a")])), "score", "predicted"
    ) == [(0.5, 1)]


def test_features_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] * 2 + [
        generate_text(Random(4), 100),
        "a a a a a",
        "",
    ]
    unbatched = [extract_passage_features(pa.array([text]), 8)[0] for text in texts]
    assert np.array_equal(
        extract_passage_features(pa.array(texts), 8)[0], np.vstack(unbatched)
    )


def test_gradients_match_finite_differences():
    instances = np.random.default_rng(1).normal(size=(9, 4))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])
    network = GatedAttention.fit(instances, offsets, labels, width=3, steps=30)

    def compute_loss() -> float:
        probability = network.predict(instances, offsets)[0]
        return -np.log(np.where(labels, probability, 1 - probability)).mean()

    for name, gradient in network.gradients(instances, offsets, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            network.weights[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
