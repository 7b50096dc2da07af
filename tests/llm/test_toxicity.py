from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from random import Random
from unittest import mock

import numpy as np
import pytest

from letwatch.llm import queries
from letwatch.llm.batches import sizes_to_offsets
from letwatch.llm.block_max import BlockMaxIndex
from letwatch.llm.toxicity import ToxicityModel
from letwatch.session import summary_frame
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
)
from tests.support import read_table, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, label int"
# Synthetic placeholders for real insults.
INSULTS = ["zorgle", "Zorglest!", "(quux)", "BLIXY", "fnördig", "wug"]


def generate_toxic_text(rng: Random, num_words: int) -> str:
    return f"{generate_text(rng, num_words)} {' '.join(rng.choices(INSULTS, k=rng.randint(1, 4)))}"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(1)
    return [
        (n, generate_text(rng, 60) if n % 4 else generate_toxic_text(rng, 60))
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, rows) -> ToxicityModel:
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (0, 1),
        (301, None),
        (None, 1),
    ]
    labels += [(304, 0), (304, 1)]
    return ToxicityModel.fit(
        make_documents_df(spark, rows), summary_frame(spark, labels, LABEL_SCHEMA)
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_table(sample_dir, "labels")}
    scores = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(scores) == len(read_table(sample_dir, "documents"))
    assert all(s.held_out == (zlib.crc32(b"%d" % s.doc_id) % 5 == 0) for s in scores)
    assert all(0 <= s.score <= 1 and s.predicted == (s.score >= 0.5) for s in scores)
    labeled_scores = [
        (s, labels[s.doc_id]) for s in scores if s.held_out and s.doc_id in labels
    ]
    assert np.mean([s.predicted == label for s, label in labeled_scores]) >= 0.95
    assert np.mean([(s.score - label) ** 2 for s, label in labeled_scores]) < 0.04


def test_evidence_matches_brute_force_nearest_neighbors(spark, rows, model):
    vocabulary = set(model.vocabulary.to_pylist())
    term_counts = {}
    for doc_id, text in rows:
        words = re.findall(r"\w+", text.lower())
        terms = words + [
            word[:n] + "*" for word in words for n in range(3, 9) if len(word) >= n
        ]
        term_counts[doc_id] = Counter(term for term in terms if term in vocabulary)
    doc_freqs = Counter(term for counts in term_counts.values() for term in counts)

    def compute_normalized_tfidf(counts: Counter) -> dict[str, float]:
        idf = {
            term: 1 + math.log((len(rows) + 1) / (doc_freqs[term] + 1))
            for term in counts
        }
        weights = {
            term: (1 + math.log(count)) * idf[term] for term, count in counts.items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    vectors = {
        doc_id: compute_normalized_tfidf(counts)
        for doc_id, counts in term_counts.items()
    }
    for row in model.score(make_documents_df(spark, rows[300:])).collect():
        query_weights = vectors[row.doc_id].items()
        cosines = {
            n: sum(w * vectors[n].get(term, 0) for term, w in query_weights)
            for n in range(300)
        }
        nearest = sorted(
            filter(cosines.get, cosines), key=lambda n: (-round(cosines[n], 10), n)
        )
        assert [tuple(example) for example in row.evidence] == [
            (n, n % 4 == 0, pytest.approx(cosines[n])) for n in nearest[:15]
        ]
        assert row.predicted == (row.doc_id % 4 == 0)


def test_flags_insult_at_end_of_long_text_but_not_edge_case_rows(spark, model):
    toxic_row = (1, generate_text(Random(2), 50_000) + " «Zorgling»")
    input_rows = [*make_edge_case_rows(), toxic_row, toxic_row]
    scores = model.score(make_documents_df(spark, input_rows))
    assert collect_sorted_rows(scores, "doc_id", "predicted") == sorted(
        (doc_id, doc_id == 1) for doc_id, _ in drop_null_ids(input_rows)
    )


def test_model_without_labels_returns_neutral_score(spark):
    empty_df = make_documents_df(spark, [])
    model = ToxicityModel.fit(empty_df, summary_frame(spark, [], LABEL_SCHEMA))
    assert model.score(empty_df).collect() == []
    assert collect_sorted_rows(
        model.score(make_documents_df(spark, [(1, "a")])), "score", "evidence"
    ) == [(0.5, [])]


def test_block_max_index_returns_exact_results_while_pruning_blocks():
    rng = np.random.default_rng(1)
    dense = (rng.random((3_000, 40)) < 0.06) * rng.integers(1, 4, (3_000, 40))
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    rows, terms = np.nonzero(dense)
    offsets = sizes_to_offsets(np.count_nonzero(dense, axis=1))
    index = BlockMaxIndex.of(terms, dense[rows, terms], offsets, 40, block_size=16)

    original_products = BlockMaxIndex._products
    with mock.patch.object(
        BlockMaxIndex, "_products", autospec=True, side_effect=original_products
    ) as spy:
        for query in dense[:200]:
            exact_scores = (dense @ query).round(12)
            expected = np.argsort(-exact_scores, kind="stable")[
                : min(5, np.count_nonzero(exact_scores))
            ]
            (query_terms,) = np.nonzero(query)
            assert (
                index.nearest(query_terms, query[query_terms], 5)[0].tolist()
                == expected.tolist()
            )
    num_scored_blocks = sum(
        len(set(index.blocks[call.args[1]])) for call in spy.call_args_list
    )
    assert num_scored_blocks < 0.3 * 200 * 3_000 / 16
