from __future__ import annotations

from random import Random

import duckdb
import pytest

from letwatch.llm import queries, statements, substring_dedup
from tests.llm.made_up import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
    split_words,
)
from tests.support import assert_same_rows, collect_sorted_rows


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results_by_id = set(), {}
    for doc_id, text in sorted(set(drop_null_ids(rows))):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining = [word for index, word in enumerate(words) if index not in removed]
        results_by_id[doc_id] = (doc_id, remaining, len(words), len(removed))
    return [results_by_id[doc_id] for doc_id, _ in drop_null_ids(rows)]


def assert_matches_reference(
    spark, rows: list[tuple], window: int = 20, **options: int
) -> None:
    deduped_df = substring_dedup.drop_repeated_passages(
        make_documents_df(spark, rows), window=window, **options
    )
    actual = [
        (doc_id, split_words(text), *counts)
        for doc_id, text, *counts in deduped_df.collect()
    ]
    assert_same_rows(actual, reference_substring_dedup(rows, window))


def test_sample_matches_duckdb_reference_query(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statements.REPEATED_PASSAGES_SQL)
        actual_df = queries.repeated_passages(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


@pytest.mark.parametrize(
    ("window", "task_words"), [(20, 100_000), (20, 150), (3, 100_000)]
)
def test_overlapping_and_periodic_texts_match_reference(
    spark, scattered, window, task_words
):
    rng = Random(1)
    source = generate_text(rng, 400).split()

    def join_random_spans() -> str:
        starts = [rng.randrange(400) for _ in range(4)]
        return " ".join(
            word
            for start in starts
            for word in source[start : start + rng.randint(15, 30)]
        )

    texts = [join_random_spans() for _ in range(120)]
    texts += [
        " ".join(rng.choices("ab", [9, 1], k=rng.randrange(90))) for _ in range(80)
    ]
    texts += ["x " * 20, "y " * 21, "p q r " * 9, "z " * 10_000]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert_matches_reference(
        spark, rng.sample(rows, len(rows)), window, task_words=task_words
    )


def test_detects_duplicate_window_across_factor_boundary(spark):
    words = [f"w{n}" for n in range(40)]
    rows = [
        (1, " ".join(words[:22])),
        (2, " ".join(words[5:25])),
        (3, "\t\n".join(words)),
    ]
    docs = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        substring_dedup.find_duplicate_spans(docs), "doc_id", "start", "end"
    ) == [(3, 0, 25)]
    deduped_df = substring_dedup.drop_repeated_passages(docs)
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        *rows[:2],
        (3, "\t\n".join(words[25:])),
    ]


def test_handles_edge_cases_and_duplicate_rows(spark, without_broadcasts):
    text = "É \x00 日本 " + generate_text(Random(2), 40)
    rows = make_edge_case_rows() + [
        (1, text),
        (1, text),
        (2, f"new {text} end"),
        (3, text.upper()),
    ]
    assert_matches_reference(spark, rows + [(4, text), (4, text)])


def test_keeps_shared_passage_once_for_texts_with_same_id(spark):
    shared_passage = generate_text(Random(3), 30)
    docs = make_documents_df(
        spark, [(1, f"a {shared_passage}"), (1, f"b {shared_passage}")]
    )
    assert collect_sorted_rows(
        substring_dedup.drop_repeated_passages(docs), "n_removed"
    ) == [(0,), (30,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        substring_dedup.drop_repeated_passages(make_documents_df(spark, [])).collect()
        == []
    )
