from __future__ import annotations

import math

import numpy as np
import pytest

from letwatch.llm import queries
from letwatch.llm.embedding_dedup import NNDescent
from tests import by_hand
from tests.llm.made_up import make_documents_df
from tests.support import assert_same_rows, read_table, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = by_hand.groups(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    return [
        (vec_id, degree, min(components[vec_id]), vec_id == min(components[vec_id]))
        for vec_id, degree in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]


def vectors_to_rows(vectors: np.ndarray, labels: int = 1) -> list[tuple]:
    return [(n, vector, n % labels) for n, vector in enumerate(vectors.tolist())]


def test_sample_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table(sample_dir, "embeddings")]
    expected = [(*row, 1.0) for row in brute_force_groups(rows)]
    assert_same_rows(queries.embedding_groups(spark, sample_dir), expected)


def test_saturated_neighbour_lists_grow_to_keep_all_cluster_edges(spark, scattered):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 24))
    # Two clusters connected only by edges with lower similarity than any intra-cluster edge.
    centres[1] = centres[0] + 0.42 * rng.normal(size=24)
    clusters = [
        c + 0.04 * rng.normal(size=(n, 24)) for c, n in zip(centres, (240, 100, 44, 24))
    ]
    duplicates = [clusters[0][:3]] * 4 + [clusters[2][:1]] * 5
    vectors = np.vstack([*clusters, *duplicates, rng.normal(size=(300, 24))])
    rows = vectors_to_rows(rng.permutation(vectors), labels=2)
    result = NNDescent(tile_size=50).near_duplicates(
        make_documents_df(spark, rows, VECTOR_SCHEMA), within="label"
    )
    assert_same_rows(result.groups, brute_force_groups(rows))


def test_dense_cluster_exceeding_local_join_size_forms_one_component(spark):
    rng = np.random.default_rng(3)
    rows = vectors_to_rows(rng.normal(size=8) + 1e-9 * rng.normal(size=(1_500, 8)))
    result = NNDescent(meeting_size=48).near_duplicates(
        make_documents_df(spark, rows, VECTOR_SCHEMA)
    )
    assert set(collect_sorted_rows(result.groups, "n_links", "component_id")) == {
        (1_499, 0)
    }


def test_vector_near_one_cluster_member_joins_its_component(spark):
    directions = np.random.default_rng(4).normal(size=(800, 63))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)

    def make_vectors(angle: float) -> np.ndarray:
        return np.insert(math.sin(angle) * directions, 0, math.cos(angle), axis=1)

    rows = vectors_to_rows(
        np.vstack([make_vectors(0.05), make_vectors(0.05 + math.acos(0.931))[:12]])
    )
    expected = brute_force_groups(rows)
    assert {row[1:] for row in expected[800:]} == {(1, 0, False)}
    result = NNDescent(meeting_size=48, tile_size=300).near_duplicates(
        make_documents_df(spark, rows, VECTOR_SCHEMA)
    )
    assert_same_rows(result.groups, expected)


def test_descent_finds_neighbours_missed_by_initialization(spark):
    rows = vectors_to_rows(np.random.default_rng(2).normal(size=(1_500, 5)))
    vectors_df = make_documents_df(spark, rows, VECTOR_SCHEMA)
    weak_init_options = {"projections": 2, "meeting_size": 24}
    true_degrees = {
        vec_id: degree for vec_id, degree, *_ in brute_force_groups(rows) if degree
    }

    def compute_recall(result) -> float:
        degrees = dict(collect_sorted_rows(result.groups, "vec_id", "n_links"))
        return np.mean(
            [degrees[vec_id] / degree for vec_id, degree in true_degrees.items()]
        )

    with pytest.warns(UserWarning, match="audited links"):
        initial_result = NNDescent(**weak_init_options, most_passes=0).near_duplicates(
            vectors_df
        )
    assert initial_result.recall == pytest.approx(compute_recall(initial_result))
    assert initial_result.recall < 0.8
    assert (
        0.97
        <= compute_recall(
            NNDescent(**weak_init_options, audit_size=300).near_duplicates(vectors_df)
        )
        <= 1
    )


def test_invalid_or_incomparable_vectors_have_no_edges(spark, without_broadcasts):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    singletons = [(row[0], 0, row[0], True) for row in rows[:-1]]
    rows += [(30, [1e300, 1e300], 1), (31, [1e-300, 1e-300], 1), (32, [1.0, 1.0], 1)]
    rows += [(32, [1.0, 1.0], 1), (32, None, 1)]
    result = NNDescent().near_duplicates(
        make_documents_df(spark, rows, VECTOR_SCHEMA), within="label"
    )
    assert_same_rows(
        result.groups, singletons + [(n, 2, 30, n == 30) for n in (30, 31, 32)]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        NNDescent()
        .near_duplicates(make_documents_df(spark, [], VECTOR_SCHEMA))
        .groups.collect()
        == []
    )
