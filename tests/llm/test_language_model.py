from __future__ import annotations

import math
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from letwatch.llm import language_model, queries
from letwatch.llm.branches import Wave, deserialize_columns
from letwatch.llm.keys import SortedHashIndex
from letwatch.llm.language_model import LanguageModel
from letwatch.llm.suffix_tree import END_HASH, ROOT_HASH, Tokens
from letwatch.llm.words import extend_hashes
from letwatch.session import materialize
from tests.llm.made_up import (
    make_documents_df,
    lower,
    make_edge_case_rows,
    generate_text,
    drop_null_ids,
    split_words,
)
from tests.support import assert_same_rows, read_table

START, END = " start", " end"


def tokenize(text: str | None) -> list[str]:
    return [*split_words(lower(text)), END]


class ReferenceTreeModel:
    """Pure-Python reference implementation of LanguageModel, with contexts as word tuples."""

    def __init__(self, texts: list[str | None], depth: int):
        self.depth = depth
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.after[history[start:]][token] += 1
        self.tallies = {
            context: (
                next_counts.total(),
                *map(list(next_counts.values()).count, (1, 2)),
            )
            for context, next_counts in self.after.items()
        }
        gains = {
            context: self.divergence(context) - 3
            for context, next_counts in self.after.items()
            if context and next_counts.total() >= 2
        }
        for context in sorted(gains, key=len, reverse=True):
            if len(context) > 1:
                gains[context[1:]] += max(gains[context], 0)
        self.states = {()} | {
            c for c in gains if all(gains[c[n:]] > 0 for n in range(len(c)))
        }

    def steps(self, text: str | None) -> list[tuple]:
        tokens = (START, *tokenize(text))
        return [
            (tokens[max(n - self.depth, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context: tuple, token: str, leave_out: int = 0) -> float:
        next_counts, (total, singletons, doubletons) = (
            self.after[context],
            self.tallies[context],
        )
        count = next_counts[token] - leave_out
        total = total - leave_out
        if not context:
            return (count + 1) / (total + len(next_counts) + 1)
        discount = (singletons + 1) / (singletons + 2 * doubletons + 2)
        num_successors = len(next_counts) - (leave_out and not count)
        backoff_mass = (
            discount * num_successors * self.probability(context[1:], token, leave_out)
        )
        return (max(count - discount, 0) + backoff_mass) / total

    def divergence(self, context: tuple) -> float:
        return sum(
            n
            * math.log(
                self.probability(context, t, 1) / self.probability(context[1:], t, 1)
            )
            for t, n in self.after[context].items()
        )

    def figures(self, text: str | None) -> tuple:
        steps = self.steps(text)
        base_score = 0.0
        score = 0.0
        for history, token in steps:
            suffixes = (history[start:] for start in range(len(history) + 1))
            state = next(suffix for suffix in suffixes if suffix in self.states)
            base_score += math.log10(self.probability((), token))
            score += math.log10(self.probability(state, token))
        return (
            len(steps),
            sum(token in self.after[()] for _, token in steps),
            base_score,
            score,
        )


def get_retained_states(contexts: list[tuple], model: LanguageModel) -> set[tuple]:
    """Return the contexts retained in the model's trunk or branches along with every suffix."""
    trunk = model.branching.trunk
    branches = model.branches.toArrow()
    retained = {
        *trunk.hashes[trunk.retained],
        *deserialize_columns(branches["escapes"])["key"],
    }

    def is_state(context: tuple) -> bool:
        suffix_hash = np.array([ROOT_HASH], np.uint64)
        for word in reversed(context):
            word_hash = (
                END_HASH if word == START else Tokens.of(pa.array([word])).hashes[0]
            )
            if (suffix_hash := extend_hashes(suffix_hash, word_hash))[
                0
            ] not in retained:
                return False
        return True

    return set(filter(is_state, contexts))


def generate_patterned_text(rng: Random) -> str:
    """Generate phrases whose first word predicts the last, mixed with noise and a frequent word."""
    phrases = [
        "red the the apple",
        "Blue the the sky",
        "the",
        "green tea",
        generate_text(rng, 1),
    ]
    return " ".join(rng.choices(phrases, k=rng.randrange(12)))


def test_sample_scores_match_reference_and_beat_unigram_baseline(spark, sample_dir):
    tokens_by_id = {
        d["doc_id"]: tokenize(d["text"]) for d in read_table(sample_dir, "documents")
    }
    held_out = {
        doc_id for doc_id in tokens_by_id if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    counts = Counter(
        token
        for n, tokens in tokens_by_id.items()
        if n not in held_out
        for token in tokens
    )
    total = counts.total()

    def unigram_score(tokens: list[str]) -> float:
        return sum(
            math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
        )

    scores = queries.language_model_scores(spark, sample_dir).collect()
    assert_same_rows(
        [row[:-1] for row in scores],
        [
            (
                n,
                n in held_out,
                len(tokens),
                sum(t in counts for t in tokens),
                total,
                unigram_score(tokens),
            )
            for n, tokens in tokens_by_id.items()
        ],
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0

    texts = {d["doc_id"]: d["text"] for d in read_table(sample_dir, "documents")}
    reference = ReferenceTreeModel(
        [text for n, text in texts.items() if n not in held_out], depth=4
    )
    assert_same_rows(
        [(row.doc_id, row.score) for row in scores],
        [(n, reference.figures(text)[-1]) for n, text in texts.items()],
    )


@pytest.mark.parametrize("task_bytes", [16 << 20, 400])
def test_scores_match_reference_regardless_of_sharding(spark, scattered, task_bytes):
    rng = Random(1)
    train_rows = [(n, generate_patterned_text(rng)) for n in range(300)] + [
        (1, "twice"),
        (1, "twice"),
        (2, None),
    ]
    eval_rows = [
        (n, generate_patterned_text(rng)) for n in range(40)
    ] + make_edge_case_rows()
    model = LanguageModel.fit(
        make_documents_df(spark, train_rows), task_bytes=task_bytes
    )
    reference = ReferenceTreeModel([text for _, text in train_rows], depth=4)

    assert ("red", "the", "the") in reference.states
    assert get_retained_states(list(reference.after), model) == reference.states
    assert len(reference.states) < sum(
        counts.total() >= 2 for counts in reference.after.values()
    )
    for state in reference.states:
        all_tokens = [*reference.after[()], " unseen"]
        assert sum(
            reference.probability(state, token) for token in all_tokens
        ) == pytest.approx(1)
    assert_same_rows(
        model.score(make_documents_df(spark, eval_rows)),
        [
            (doc_id, *reference.figures(text))
            for doc_id, text in drop_null_ids(eval_rows)
        ],
    )


def test_retains_rare_but_informative_context(spark):
    train_rows = [(n, "the " * 1_000) for n in range(200)] + [
        (200, "the quartz clock")
    ] * 3
    reference = ReferenceTreeModel([text for _, text in train_rows], depth=4)
    assert ("quartz",) in reference.states

    eval_rows = [(1, "quartz clock"), (2, "the quartz the")]
    assert_same_rows(
        LanguageModel.fit(make_documents_df(spark, train_rows)).score(
            make_documents_df(spark, eval_rows)
        ),
        [(doc_id, *reference.figures(text)) for doc_id, text in eval_rows],
    )


def test_small_model_scores_much_larger_table(spark, without_broadcasts):
    rng = Random(2)
    phrases = [generate_text(rng, 4) for _ in range(60)]
    rows = [(n, " the ".join(rng.choices(phrases, k=4))) for n in range(600)]
    model = LanguageModel.fit(make_documents_df(spark, rows[:100]), task_bytes=4_000)
    reference = ReferenceTreeModel([text for _, text in rows[:100]], depth=4)
    assert_same_rows(
        model.score(make_documents_df(spark, rows)),
        [(n, *reference.figures(text)) for n, text in rows],
    )


def test_empty_model_handles_empty_input_and_duplicate_ids(spark):
    model = LanguageModel.fit(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [])).collect() == []
    assert_same_rows(
        model.score(make_documents_df(spark, [(1, "a b"), (1, None)])),
        [(1, 4, 0, 0.0, 0.0)],
    )


def test_shuffle_files_are_cleaned_up_between_waves(spark, monkeypatch):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    leaked_file_counts = defaultdict(list)

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    def materialize_spy(df, label: str, **options):
        before = list_shuffle_files()
        materialized_df = materialize(df, label, **options)
        deadline = time.monotonic() + 10
        if label in ("branches", "sums"):
            while list_shuffle_files() - before and time.monotonic() < deadline:
                time.sleep(0.1)
            leaked_file_counts[label].append(len(list_shuffle_files() - before))
        return materialized_df

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    rng = Random(3)
    docs = make_documents_df(
        spark, [(n, generate_patterned_text(rng)) for n in range(100)]
    )
    assert LanguageModel.fit(docs, task_bytes=1_500).score(docs).count() == 100
    assert leaked_file_counts == {"branches": [0, 0, 0], "sums": [0, 0, 0]}


def test_each_wave_scans_input_once(spark):
    rng = Random(3)
    rows_read = spark.sparkContext.accumulator(0)
    docs = make_documents_df(
        spark, [(n, generate_patterned_text(rng)) for n in range(100)]
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = docs.mapInArrow(count_rows, docs.schema)
    model = LanguageModel.fit(docs, task_bytes=1_500)
    fit_rows_read = rows_read.value
    assert model.score(docs).count() == 100
    # Fitting and scoring each scan once to size the input and once for each of three waves.
    # Fitting needs two more scans to find and count the trunk contexts.
    assert (fit_rows_read, rows_read.value - fit_rows_read) == (600, 400)


@pytest.mark.parametrize("task_bytes", [16 << 20, 3_000, 700])
def test_scores_are_independent_of_dictionary_encoding(spark, monkeypatch, task_bytes):
    monkeypatch.setattr(language_model, "CODED_WORDS", 3)
    rng = Random(7)
    rows = [(n, generate_patterned_text(rng)) for n in range(300)]
    model = LanguageModel.fit(
        make_documents_df(spark, rows[:40]), task_bytes=task_bytes
    )
    reference = ReferenceTreeModel([text for _, text in rows[:40]], depth=4)
    assert len(model.branching.coded_words) == 3 < len(reference.after[()])
    assert_same_rows(
        model.score(make_documents_df(spark, rows)),
        [(n, *reference.figures(text)) for n, text in rows],
    )


def test_task_deserializes_shard_in_chunks(spark):
    rng = Random(4)
    phrases = [
        " ".join(f"w{rng.randrange(20_000)}" for _ in range(5)) for _ in range(4_000)
    ]
    texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(800)]
    model = LanguageModel.fit(make_documents_df(spark, list(enumerate(texts))))
    model_shard = model.branches.filter("branch = 0").toArrow()
    wave = Wave(0, model.branching.shards)
    bundles = model.branching.bundles(
        Tokens.of(pa.array(texts)), wave, doc_id=np.arange(len(texts))
    )

    tracemalloc.start()
    try:
        doc_ids, gains = model.branching.gains(bundles, model_shard)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sorted(doc_ids) == list(range(len(texts))) and all(gains > 0)
    assert peak_bytes / len(deserialize_columns(bundles["parcel"])["stem"]) < 60


def test_shard_lookup_has_bounded_bucket_size(spark, monkeypatch):
    rng = Random(5)
    phrases = [
        " ".join(f"w{rng.randrange(500_000)}" for _ in range(3)) for _ in range(20_000)
    ]
    texts = [" ".join(rng.choices(phrases, k=100)) for _ in range(1_000)]
    model = LanguageModel.fit(make_documents_df(spark, list(enumerate(texts))))
    model_shard = model.branches.filter("branch = 0").toArrow()
    wave = Wave(0, model.branching.shards)
    bundles = model.branching.bundles(
        Tokens.of(pa.array(texts)), wave, doc_id=np.arange(len(texts))
    )
    original_lookup = SortedHashIndex.places_of
    max_bucket_sizes = []

    def lookup_spy(index: SortedHashIndex, hashes: np.ndarray) -> np.ndarray:
        max_bucket_sizes.append(
            np.unique_counts(index.hashes >> index.shift).counts.max()
        )
        return original_lookup(index, hashes)

    monkeypatch.setattr(SortedHashIndex, "places_of", lookup_spy)
    model.branching.gains(bundles, model_shard)
    assert max(max_bucket_sizes) <= 8


@pytest.mark.parametrize("max_depth", [0, 1, 6])
def test_scores_match_reference_across_depths_with_64_bit_ids(spark, max_depth):
    rng = Random(6)
    rows = [
        (rng.randrange(-(2**63), 2**63), generate_patterned_text(rng))
        for _ in range(300)
    ]
    model = LanguageModel.fit(make_documents_df(spark, rows), max_depth=max_depth)
    reference = ReferenceTreeModel([text for _, text in rows], max_depth)
    assert_same_rows(
        model.score(make_documents_df(spark, rows)),
        [(n, *reference.figures(text)) for n, text in rows],
    )


def test_token_hash_depends_on_every_byte_at_any_length():
    words = [
        "a" * position + char + "a" * (size - position - 1)
        for size in range(1, 75)
        for position in range(size)
        for char in "aAb\0é"
    ]
    texts = ["", " ".join(words), "\t\r\n", "\v\f".join(reversed(words))]
    tokens = [token for text in texts for token in tokenize(text)]
    hashes = Tokens.of(pa.array(texts)).hashes.tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )
