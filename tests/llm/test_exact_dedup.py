from __future__ import annotations

import re
from random import Random
from unittest import mock

import duckdb
from pyspark.sql import functions as F

from letwatch.llm import exact_dedup, queries, statements
from tests.llm.made_up import make_documents_df, make_edge_case_rows, drop_null_ids
from tests.support import assert_same_rows, collect_sorted_rows, session_settings


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in drop_null_ids(rows):
        group_ids = [
            other_id
            for other_id, other_text in drop_null_ids(rows)
            if (other_text or "") == (text or "")
        ]
        results.append(
            (doc_id, max(group_ids), len(group_ids), doc_id == max(group_ids))
        )
    return results


def make_similar_text_rows() -> list[tuple]:
    """Build texts that are prefixes of others or have swapped blocks; a third are identical."""
    rng = Random(1)
    texts = [
        "".join(rng.choices(["ab", "ba", "é"], k=rng.randrange(7))) for _ in range(200)
    ]
    texts += ["a" * size for size in range(15)] + ["the common one"] * 110
    return list(enumerate(rng.sample(texts, len(texts))))


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statements.EXACT_DUPLICATES_SQL)
        actual_df = queries.exact_duplicate_groups(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())


def test_block_ids_are_consistent_across_partitions_and_levels(spark, scattered):
    rows = make_similar_text_rows()
    actual_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, rows), block_bytes=3
    )
    assert_same_rows(actual_df, reference_exact_dedup(rows))


def test_hash_collisions_do_not_affect_results(spark, scattered):
    rows = make_similar_text_rows()
    with mock.patch.object(
        F, "xxhash64", lambda key: F.pmod(F.hash(key), 2).cast("bigint")
    ):
        actual_df = exact_dedup.find_exact_duplicates(
            make_documents_df(spark, rows), block_bytes=5
        )
    assert_same_rows(actual_df, reference_exact_dedup(rows))


def test_handles_edge_case_rows_and_duplicate_ids(spark, without_broadcasts):
    long_text = "x" * 300_000
    rows = make_edge_case_rows() + [
        (1, long_text),
        (1, long_text),
        (2, long_text),
        (2, long_text[:-1] + "y"),
        (3, long_text + "x"),
    ]
    actual_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, rows), block_bytes=100_000
    )
    assert_same_rows(actual_df, reference_exact_dedup(rows))


def test_dedup_keeps_one_row_per_text(spark):
    rows = [
        (1, "a"),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (2, None),
        (3, ""),
        (5, "A"),
        (None, "c"),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (3, ""),
        (4, "a"),
        (4, "b"),
        (5, "A"),
    ]


def test_dedup_shuffles_full_rows_once(spark, tmp_path, capsys):
    make_documents_df(spark, [(1, "a"), (2, "a")]).write.parquet(
        f"{tmp_path}/documents"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = exact_dedup.drop_exact_duplicates(
            spark.read.parquet(f"{tmp_path}/documents")
        )
        deduped_df.explain("formatted")
    shuffle_widths = re.findall(
        r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out
    )
    assert sum(int(width) >= len(deduped_df.columns) for width in shuffle_widths) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).collect() == []
    )
