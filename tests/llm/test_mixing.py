from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from letwatch.llm import mixing, queries
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    drop_null_ids,
    split_words,
)
from tests.support import read_table, collect_sorted_rows

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
ROUND_ROBIN_WEIGHTS = mixing.round_robin_weights((1, 2, 3))


def make_skewed_rows() -> list[tuple]:
    rng = Random(1)
    sources = (
        ["big"] * 300 + ["Zed"] * 60 + ["é"] * 8 + ["a"] * 45 + [None] * 70 + [""] * 3
    )
    return [
        (n, "w " * round(rng.lognormvariate(3, 1)), name)
        for n, name in enumerate(sources)
    ]


def reference_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted_sources)}
    targets, remaining = {}, sizes.total()
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 3 * sizes[name]]
        if not capped_sources:
            return targets | shares
        for name in capped_sources:
            targets[name] = 3 * sizes[name]
            remaining -= targets[name]
            del weights[name]


def assert_meets_targets(plan: list, rows: list[tuple], tolerance: float) -> None:
    source_by_id = {row[0]: row[2] for row in rows}
    sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    assert sorted(row[:1] + (row["size"],) for row in plan) == sorted(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    for row in plan:
        source = source_by_id[row.doc_id]
        assert (row.source_size, row.target) == (
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.copies in (math.floor(row.rate), math.ceil(row.rate))
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
        sampled_words[source] += row.taken
    assert sampled_words == pytest.approx(targets, rel=tolerance)


def test_sample_mix_plan_meets_targets(spark, sample_dir):
    rows = [
        (d["doc_id"], d["text"], d["source"])
        for d in read_table(sample_dir, "documents")
    ]
    assert_meets_targets(
        queries.source_mix_plan(spark, sample_dir).collect(), rows, tolerance=0.005
    )


def test_rates_are_exponentially_tilted_capped_and_partition_independent(
    spark, scattered
):
    rows = make_skewed_rows()
    plan = mixing.plan_mix(
        make_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), ROUND_ROBIN_WEIGHTS
    ).collect()
    assert_meets_targets(plan, rows, tolerance=0.005)

    expected_words = Counter()
    multipliers = defaultdict(list)
    for row in plan:
        expected_words[row.source, row.target] += row.rate * row["size"]
        if row["size"] and 1e-200 < row.rate < 3:
            multipliers[row.source].append(math.log(row.rate) / row["size"])
    assert all(
        words == pytest.approx(key[1], rel=1e-5)
        for key, words in expected_words.items()
    )
    assert all(
        max(values) == pytest.approx(min(values)) for values in multipliers.values()
    )
    assert {row.copies for row in plan if row.source == "é"} == {3}

    repartitioned_plan = mixing.plan_mix(
        make_documents_df(spark, rows[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(3),
        ROUND_ROBIN_WEIGHTS,
    )
    assert sorted(repartitioned_plan.collect()) == sorted(plan)


def test_handles_edge_cases_and_duplicate_rows_without_broadcasts(
    spark, without_broadcasts
):
    rows = [(*row, "odd") for row in make_edge_case_rows()] + [
        (1, "same row twice", "twice")
    ] * 2
    rows += [(2, None, "wordless"), (3, "", "wordless")]
    plan = mixing.plan_mix(
        make_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), ROUND_ROBIN_WEIGHTS
    ).collect()
    assert_meets_targets(plan, drop_null_ids(rows), tolerance=0.005)
    assert {row.copies for row in plan if row["size"] == 0} == {1}


def test_mix_replicates_full_rows_and_breaks_ties(spark):
    rows = [(n, "four words in each", "ab"[n % 2]) for n in range(40)] * 2 + [
        (99, "no", None)
    ]
    docs = make_documents_df(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    mixed_df = mixing.mix(docs, mixing.weights_by_name({"a": 1, "b": 3}))
    assert mixed_df.columns == docs.columns
    assert Counter(collect_sorted_rows(mixed_df, "source", *CONFLICTING_COLUMNS)) == {
        ("a", *["extra"] * len(CONFLICTING_COLUMNS)): 20,
        ("b", *["extra"] * len(CONFLICTING_COLUMNS)): 60,
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        mixing.mix(
            make_documents_df(spark, [], SOURCE_DOCUMENT_SCHEMA), ROUND_ROBIN_WEIGHTS
        ).collect()
        == []
    )
