from __future__ import annotations

from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from letwatch.llm import queries, simhash
from letwatch.session import summary_frame
from tests import by_hand
from tests.llm.made_up import (
    make_documents_df,
    lower,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
    split_words,
)
from tests.support import assert_same_rows, read_table, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(
    fingerprints: list[tuple[int, int]], max_distance: int = 3
) -> list[tuple]:
    distinct = {value for _, value in fingerprints}
    edges = [
        (a, b)
        for a, b in combinations(distinct, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    components = by_hand.groups(distinct, edges)
    return [
        (
            doc_id,
            value,
            min(
                other_id
                for other_id, other_value in fingerprints
                if other_value in components[value]
            ),
        )
        for doc_id, value in fingerprints
    ]


def to_unsigned_fingerprints(rows: list[tuple]) -> list[tuple]:
    return [(doc_id, value % 2**64, component) for doc_id, value, component in rows]


def test_sample_groups_match_brute_force(spark, sample_dir):
    docs = read_table(sample_dir, "documents")
    expected = brute_force_groups(
        [(d["doc_id"], reference_fingerprint(d["text"])) for d in docs]
    )
    assert_same_rows(
        queries.simhash_groups(spark, sample_dir),
        [(a, f"{b:016x}", c) for a, b, c in expected],
    )


def test_handles_edge_cases_and_duplicate_ids(spark, without_broadcasts):
    long_text = generate_text(Random(1), 3_000)
    rows = make_edge_case_rows() + [
        (1, long_text),
        (1, long_text),
        (2, long_text + " more"),
        (2, "another text entirely"),
    ]
    fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text in drop_null_ids(rows)
    ]
    actual_df = simhash.near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        to_unsigned_fingerprints(collect_sorted_rows(actual_df)),
        brute_force_groups(fingerprints),
    )


@pytest.mark.parametrize(("distance", "list_size"), [(3, 2048), (3, 12), (6, 40)])
def test_finds_all_matches_in_chains_and_oversized_buckets(spark, distance, list_size):
    rng, values = Random(2), []
    for _ in range(40):
        values.append(rng.getrandbits(64))
        for _ in range(6):
            mutated_bytes = rng.sample(
                range(8), rng.choice([distance, distance, distance + 1])
            )
            values.append(
                values[-1]
                ^ sum(1 << 8 * byte + rng.randrange(8) for byte in mutated_bytes)
            )
    values += [values[0] ^ rng.getrandbits(20) << 44 for _ in range(150)]
    fingerprints = list(enumerate(rng.sample(values, len(values))))

    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints
    ]
    input_df = summary_frame(spark, signed_rows, "doc_id bigint, fingerprint bigint")
    with mock.patch.object(simhash, "fingerprints", return_value=input_df):
        actual_df = simhash.near_duplicates(
            input_df, max_distance=distance, list_size=list_size
        )
    assert_same_rows(
        to_unsigned_fingerprints(collect_sorted_rows(actual_df)),
        brute_force_groups(fingerprints, distance),
    )


def test_keeps_one_document_per_group(spark):
    rng = Random(3)
    text = generate_text(rng, 4_000)
    rows = [
        (5, text),
        (3, text.upper()),
        (9, text + " tail"),
        (7, generate_text(rng, 50)),
        (None, "x"),
    ]
    docs = make_documents_df(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "fingerprint") == [
        (3, "extra"),
        (7, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
