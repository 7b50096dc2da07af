"""Score texts with a variable-order language model: a probabilistic suffix tree over words.

Every context that occurs at least twice is a candidate. It is retained if its next-word
distribution diverges enough from its parent's. The divergence is a leave-one-out estimate;
otherwise sparse counts alone would pass the threshold. A context's frequency only determines where
it is stored:

- The *trunk* holds the few hot contexts that could overload a task. They are replicated to every
  executor, and their next-word counts are stored in a table sharded by the counted word.
- The *branches* hold all other contexts, in a table sharded by context that grows with the corpus
  and is never collected. The trunk probabilities they depend on are fetched with a join.

Scoring shuffles each token to its word's shard for its trunk score, and to its branch shard for the
gain from its longer retained suffixes. A frequent word whose trunk state is the root needs only the
branch lookup, because every executor has its count. The shards' partial sums are then aggregated by
document. Tokens and sums are both shuffled in bundles, one row per pair of tasks. Skewed shards are
salted by document.

Fitting and scoring run in waves, each covering a subset of the shards. A wave materializes its
result and frees its shuffle files before the next begins, which limits disk usage to the model plus
one wave. Every wave scans the texts once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.llm import corpus
from letwatch.llm.batches import (
    sizes_to_offsets,
    to_list_array,
    owners,
    lookup_indices,
    concat_ranges,
    find_run_offsets,
    slice_text_batches,
    flatten_list_array,
)
from letwatch.llm.branches import (
    CODED_WORDS,
    BRANCH_SCHEMA,
    BranchRouter,
    TokenAnnotations,
    Wave,
    trunk_lookup_keys,
)
from letwatch.llm.keys import (
    SLOT_BITS,
    SortedHashIndex,
    stable_sort_keys,
    factorize_keys,
    hash_pairs,
    range_partition_ids,
    assign_slots,
)
from letwatch.llm.parcels import (
    Columns,
    deserialize_lists,
    serialize_columns,
    serialize_by_key,
    serialize_lists,
    deserialize_columns,
)
from letwatch.llm.suffix_tree import (
    MIN_COUNT,
    ROOT,
    ROOT_HASH,
    NgramCounts,
    Smoothing,
    SuffixTree,
    Tokens,
)
from letwatch.llm.words import extend_hashes
from letwatch.session import materialize, eager_shuffle_cleanup, summary_frame
from letwatch.tasks import Batches, joined

_SLICE_BYTES = 4 << 20
_TOKENS_PER_CHUNK = 1 << 19
# Contexts are first counted by a hash prefix of this many bits, which filters out most rare ones.
_FILTER_BITS = 16
# Maximum number of a shard's partial counts that one task merges.
_MERGE_FAN_IN = 16
# A token takes more memory in a branch than in the trunk, so branches have more shards.
_BRANCH_SHARDS_PER_SHARD = 2
# A context is in the trunk if it precedes this share of all tokens, or would fill a branch shard.
_TRUNK_MIN_SHARE = 0.01
_BASE_WAVES = 3
# More shards produce more partial sums per document, up to two per token. Scoring therefore adds
# one wave per this many shards, capped at twice the number of waves used for fitting.
_SHARDS_PER_ADDED_WAVE = 128

_ROUTING_KEY = ("shard", "salt")
_ROUTED_SCHEMA = "shard bigint, salt bigint, parcel binary"
# Payload `kind` during scoring: tokens for the trunk, n-grams for a branch, or precomputed sums.
_FOR_TRUNK, _FOR_BRANCH, _FINISHED = range(3)
_COUNT_COLUMNS = ("total", "followers", "once", "twice")
_SUM_COLUMN_TYPES = {
    **dict.fromkeys(["doc_id", "n_tokens", "n_known"], "bigint"),
    **dict.fromkeys(["base_score", "score"], "double"),
}
_BUCKETED_SUMS_SCHEMA = ", ".join(
    [
        "bucket bigint",
        *(f"{name} array<{dtype}>" for name, dtype in _SUM_COLUMN_TYPES.items()),
    ]
)
_PAYLOAD_SCHEMA = "branch bigint, parcel binary"


@dataclass(frozen=True)
class _ShardRouting:
    """The number of vocabulary `shards` and the number of salts (tasks) for each shard."""

    shards: int
    usual_salts: int
    hot_shards: np.ndarray
    hot_salts: np.ndarray

    @classmethod
    def of(
        cls, num_shards: int, word_shares: dict[int, float], num_tasks: float
    ) -> _ShardRouting:
        """Build the routing for `num_tasks` tasks, given the token shares of the frequent words."""
        words = np.array(list(word_shares), np.uint64)
        shares = list(word_shares.values())
        shard_ids, shard_indices = np.unique(
            range_partition_ids(words, num_shards), return_inverse=True
        )
        rare_share_per_shard = max(1 - sum(shares), 0) / num_shards
        salts = np.rint(
            (np.bincount(shard_indices, shares) + rare_share_per_shard) * num_tasks
        ).astype(np.int64)
        default_salts = max(round(rare_share_per_shard * num_tasks), 1)
        return cls(
            num_shards,
            default_salts,
            shard_ids[salts > default_salts],
            salts[salts > default_salts],
        )

    @property
    def most_salts(self) -> int:
        return int(self.hot_salts.max(initial=self.usual_salts))

    def with_salts(self, rows: DataFrame) -> DataFrame:
        """Add a `salts` column with the salt count of each row's shard."""
        shard_salts = zip(self.hot_shards.tolist(), self.hot_salts.tolist())
        hot_shards_df = summary_frame(
            rows.sparkSession, shard_salts, "shard bigint, salts bigint"
        )
        return rows.join(F.broadcast(hot_shards_df), "shard", "left").fillna(
            {"salts": self.usual_salts}
        )

    def salts_of(self, shard_ids: np.ndarray) -> np.ndarray:
        salts = np.full(self.shards, self.usual_salts)
        salts[self.hot_shards] = self.hot_salts
        return salts[shard_ids]

    def dealt_out(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per `salt` of its shard."""
        salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        return self.with_salts(rows).withColumn("salt", salt)

    def bundles(
        self, tokens: Columns, doc_ids: np.ndarray, with_slots: bool = False
    ) -> pa.Table:
        """Count tokens by `word` and `context`, and serialize one payload per shard and salt.

        Each token's `row` is an index into `doc_ids`. If `with_slots` is set, a payload also lists
        its tokens' document IDs once, along with each token's index (`slot`) in that list.
        """
        words = tokens["word"]
        contexts = tokens["context"]
        rows = tokens["row"]
        shard_ids = range_partition_ids(words, self.shards)
        salts = range_partition_ids(
            _hash_doc_ids(doc_ids).take(rows), self.salts_of(shard_ids)
        )
        # This sort order makes lookups within the shard sequential.
        order, keys = stable_sort_keys(
            hash_pairs(words, contexts.astype(np.int64) * self.most_salts + salts)
        )
        first_indices = order[(group_offsets := find_run_offsets(keys))[:-1]]
        route_order, routes = stable_sort_keys(
            shard_ids[first_indices] * self.most_salts + salts[first_indices]
        )
        first_indices, counts, offsets = (
            first_indices[route_order],
            np.diff(group_offsets)[route_order],
            find_run_offsets(routes),
        )
        list_columns = {
            name: (tokens[name][first_indices], offsets) for name in ("word", "context")
        }
        list_columns["count"] = (counts.astype(np.int32), offsets)
        if with_slots:
            rows = rows.take(
                order.take(concat_ranges(group_offsets[route_order], counts))
            )
            slots, rows, row_offsets = assign_slots(
                rows, slot_offsets := sizes_to_offsets(counts)[offsets]
            )
            list_columns |= {
                "slot": (slots, slot_offsets),
                "doc_id": (doc_ids[rows], row_offsets),
            }
        shard_ids, salts = np.divmod(routes[offsets[:-1]], self.most_salts)
        return pa.table(
            {
                "shard": shard_ids,
                "salt": salts,
                "parcel": serialize_lists(list_columns, rows=1),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    branching: BranchRouter
    smoothing: Smoothing  # trunk smoothing parameters
    counts: DataFrame  # trunk counts, one bundle per shard
    coded_counts: np.ndarray  # root-context counts of the dictionary-encoded words
    branches: DataFrame  # one row per branch shard
    shards: int
    word_shares: dict[int, float]
    task_bytes: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        max_depth: int = 4,
        min_divergence: float = 3.0,
        task_bytes: int = 16 << 20,
    ) -> LanguageModel:
        """Fit the model on every row of `docs`, including duplicates.

        A retained context has at most `max_depth` tokens and occurs at least twice. Its
        count-weighted Kullback-Leibler divergence from its parent must exceed `min_divergence`
        nats, unless its extensions make up the shortfall. Each shard holds the counts for about
        `task_bytes` of text; this setting does not affect scores.
        """
        texts = corpus.select_texts(docs)
        total_bytes = _count_text_bytes(texts)
        # Coalesce first, because nearly every context looks frequent within a tiny partition.
        coalesced_df = texts.coalesce(max(total_bytes // (2 * _SLICE_BYTES), 1))
        num_shards = max(math.ceil(total_bytes / task_bytes), 1)
        num_branch_shards = num_shards * _BRANCH_SHARDS_PER_SHARD
        trunk, word_shares = _build_trunk(
            coalesced_df, max_depth, min(_TRUNK_MIN_SHARE, 1 / num_branch_shards)
        )
        routes = _ShardRouting.of(num_shards, word_shares, total_bytes / task_bytes)
        with eager_shuffle_cleanup(docs.sparkSession):
            counts = _counts(texts, trunk, routes)
        smoothing = _compute_smoothing(counts, len(trunk))

        coded_words, coded_counts = _most_frequent_words(counts, num_shards)
        branching = BranchRouter(trunk, num_branch_shards, coded_words)
        build_wave = partial(
            _build_branches, texts, branching, counts, smoothing, routes, min_divergence
        )
        with eager_shuffle_cleanup(docs.sparkSession):
            branches_df = reduce(
                DataFrame.union,
                map(build_wave, Wave.all_of(min(num_shards, _BASE_WAVES))),
            )
        compute_divergences = partial(
            _compute_divergences, tree=trunk, smoothing=smoothing
        )
        partial_divergences_df = counts.mapInArrow(
            compute_divergences, "context int, worth double"
        ).union(branches_df.select(F.inline(F.arrays_zip("stems", "worths"))))
        (divergences,) = _aggregate_by_context(
            partial_divergences_df, len(trunk), F.sum("worth")
        )
        branching = replace(branching, trunk=trunk.pruned(divergences - min_divergence))
        return cls(
            branching,
            smoothing,
            counts,
            coded_counts,
            branches_df,
            num_shards,
            word_shares,
            task_bytes,
        )

    @property
    def train_tokens(self) -> int:
        return int(self.smoothing.totals[ROOT])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score` per `doc_id`.

        Both scores are log10 probabilities of the words plus one end-of-text token: `base_score`
        uses only the root context, and `score` uses the full tree. An empty or null text has only
        the end token. Rows with the same ID are scored separately and their metrics are summed. A
        model fitted on no texts returns scores of zero.
        """
        texts = corpus.select_texts(docs)
        num_tasks = _count_text_bytes(texts) / self.task_bytes
        routes = _ShardRouting.of(self.shards, self.word_shares, num_tasks)
        salts = max(round(num_tasks / self.shards), 1)
        num_buckets = max(math.ceil(num_tasks), 1)
        num_waves = min(
            num_buckets,
            _BASE_WAVES + self.shards // _SHARDS_PER_ADDED_WAVE,
            2 * _BASE_WAVES,
        )

        def score_wave(wave: Wave) -> DataFrame:
            sums_df = (
                self._shard_sums(texts, wave, routes, salts, num_buckets)
                .groupBy("bucket")
                .applyInArrow(
                    _merge_sums, ", ".join(map(" ".join, _SUM_COLUMN_TYPES.items()))
                )
            )
            return materialize(sums_df, "sums")

        with eager_shuffle_cleanup(docs.sparkSession):
            partial_sums_df = reduce(
                DataFrame.union, map(score_wave, Wave.all_of(num_waves))
            )
        return partial_sums_df.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in partial_sums_df.columns[1:])
        )

    def _shard_sums(
        self,
        texts: DataFrame,
        wave: Wave,
        routes: _ShardRouting,
        salts: int,
        num_buckets: int,
    ) -> DataFrame:
        """Compute bucketed per-document partial sums for the trunk and branch shards in `wave`."""
        branching = self.branching
        smoothing = self.smoothing
        code_log_probs = np.append(0, np.log10(smoothing.in_root(self.coded_counts)))

        def build_payloads(batch: pa.RecordBatch, salt: int) -> dict[int, pa.Table]:
            tokens = Tokens.of(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            token_annotations = branching.marks(tokens, wave)
            ngrams = branching.bundles(tokens, wave, doc_ids, token_annotations)
            ngrams = ngrams.add_column(1, "salt", [np.full(len(ngrams), salt)])
            codes, trunk_lookups = _select_trunk_lookups(
                tokens, token_annotations, branching.trunk, routes, wave
            )
            payloads_by_kind = {
                _FOR_BRANCH: ngrams.rename_columns({"branch": "shard"}),
                _FOR_TRUNK: routes.bundles(trunk_lookups, doc_ids, with_slots=True),
            }
            if wave.number == 0:
                routing_key = {
                    "shard": range_partition_ids(
                        _hash_doc_ids(doc_ids[:1]), num_buckets
                    ),
                    "salt": [0],
                }
                sums = _sum_coded_tokens(tokens, codes, code_log_probs) | {
                    "doc_id": doc_ids
                }
                payloads_by_kind[_FINISHED] = pa.table(
                    routing_key
                    | {"parcel": [serialize_columns(_sum_by_document(sums))]}
                )
            return payloads_by_kind

        def route_batches(batches: Batches) -> Batches:
            for batch in _rebatch(batches, wave.count):
                row_salts = range_partition_ids(
                    _hash_doc_ids(batch["doc_id"].to_numpy()), salts
                )
                for salt in np.unique(row_salts):
                    salt_batch = batch.filter(row_salts == salt) if salts > 1 else batch
                    for kind, payloads in build_payloads(salt_batch, salt).items():
                        payloads = payloads.append_column(
                            "kind", [np.full(len(payloads), kind)]
                        )
                        yield from payloads.to_batches()

        def score_shard(bundles: pa.Table, model_shard: pa.Table) -> pa.Table:
            kind = bundles["kind"][0].as_py() if len(bundles) else None
            sums = {"doc_id": np.empty(0, np.int64)}
            if kind == _FINISHED:
                sums = deserialize_columns(bundles["parcel"])
            elif kind == _FOR_TRUNK:
                ngram_counts = _stored(model_shard["entries"], branching.trunk)
                sums = _score_tokens(bundles["parcel"], ngram_counts, smoothing)
            elif kind == _FOR_BRANCH and len(model_shard):
                sums["doc_id"], sums["score"] = branching.gains(bundles, model_shard)
            return _bucket_sums(sums, num_buckets)

        grouped_payloads = texts.mapInArrow(
            route_batches, f"{_ROUTED_SCHEMA}, kind bigint"
        ).groupBy("kind", *_ROUTING_KEY)
        cogrouped = grouped_payloads.cogroup(
            self._shards_of(wave, routes, salts).groupBy("kind", *_ROUTING_KEY)
        )
        return cogrouped.applyInArrow(score_shard, _BUCKETED_SUMS_SCHEMA)

    def _shards_of(self, wave: Wave, routes: _ShardRouting, salts: int) -> DataFrame:
        """Return the model shards in `wave`, replicated per `salt`. Branches get `salts` copies."""

        def filter_to_wave(
            shards_df: DataFrame, kind: int, num_shards: int
        ) -> DataFrame:
            # Unlike a modulo predicate, an IN list lets Spark skip the other shards' files.
            shard_ids = np.flatnonzero(wave.has(np.arange(num_shards))).tolist()
            filtered_df = shards_df.filter(F.col("shard").isin(shard_ids))
            return filtered_df.withColumn("kind", F.lit(kind).cast("bigint"))

        counts_df = routes.dealt_out(
            filter_to_wave(self.counts, _FOR_TRUNK, self.shards)
        )
        counts_df = counts_df.select(
            "kind", *_ROUTING_KEY, F.col("parcel").alias("entries")
        )
        salt = F.explode(F.sequence(F.lit(0), F.lit(salts - 1).cast("bigint")))
        branches_df = self.branches.select(
            F.col("branch").alias("shard"), "escapes", "entries"
        )
        branches_df = filter_to_wave(
            branches_df, _FOR_BRANCH, self.branching.shards
        ).withColumn("salt", salt)
        return branches_df.unionByName(counts_df, allowMissingColumns=True)


def _count_text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]


def _build_trunk(
    texts: DataFrame, max_depth: int, share: float
) -> tuple[SuffixTree, dict]:
    """Return a tree of the frequent contexts and the approximate token shares of frequent words.

    The tree includes every context that precedes at least `share` of all tokens. Each batch emits
    the contexts that reach half that share locally. The omitted counts total less than the other
    half, so no context is missed, and at most `2 / share` contexts per depth are collected.
    """
    find_contexts = partial(
        _find_frequent_contexts, max_depth=max_depth, share=share / 2
    )
    group_cols = ("depth", "context", "parent", "oldest")
    partial_counts_df = texts.mapInArrow(
        find_contexts, ", ".join(f"{name} bigint" for name in (*group_cols, "count"))
    )
    counts_df = materialize(
        partial_counts_df.groupBy(*group_cols).agg(F.sum("count").alias("count")),
        "contexts",
    )
    (total_tokens,) = (
        counts_df.filter(F.col("depth") == 0).agg(F.zeroifnull(F.sum("count"))).first()
    )
    min_count = max(total_tokens * share / 2, MIN_COUNT)
    frequent = counts_df.filter(
        (F.col("depth") > 0) & (F.col("count") >= min_count)
    ).toArrow()
    frequent = frequent.sort_by([("depth", "ascending"), ("count", "descending")])
    depths, contexts, parents, first_words, counts = (
        column.to_numpy() for column in frequent.columns
    )

    hashes = np.append(ROOT_HASH, contexts)
    tree = SuffixTree(
        hashes.view(np.uint64),
        np.append(ROOT, lookup_indices(parents, hashes)),
        np.append(0, depths),
        np.ones(len(hashes), bool),
        max_depth,
    )
    words = first_words[depths == 1].view(np.uint64)
    return tree, dict(
        zip(words.tolist(), (counts[depths == 1] / total_tokens).tolist())
    )


def _most_frequent_words(
    counts: DataFrame, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words to dictionary-encode and their counts, in descending order of count.

    Each shard has the same quota. Encoded words are shuffled less often and in fewer bytes, which
    does not affect scores.
    """
    words_per_shard = math.ceil(CODED_WORDS / num_shards)

    def select_top_words(batches: Batches) -> Batches:
        for bundle in _iter_single_rows(batches):
            entries = deserialize_columns(bundle["parcel"])
            root_indices = np.flatnonzero(entries["context"] == ROOT)
            top_indices = root_indices[
                stable_sort_keys(entries["count"][root_indices])[0][-words_per_shard:]
            ]
            words = entries["word"][top_indices].view(np.int64)
            yield pa.record_batch(
                {"word": words, "count": entries["count"][top_indices]}
            )

    top_words = counts.mapInArrow(
        select_top_words, "word bigint, count bigint"
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])[
        :CODED_WORDS
    ]
    return top_words["word"].to_numpy().view(np.uint64), top_words["count"].to_numpy()


def _build_branches(
    texts: DataFrame,
    branching: BranchRouter,
    counts: DataFrame,
    smoothing: Smoothing,
    routes: _ShardRouting,
    min_divergence: float,
    wave: Wave,
) -> DataFrame:
    """Materialize one row per branch shard in `wave`, looking up the trunk probabilities it needs."""
    trunk = branching.trunk

    def serialize_ngrams(batches: Batches) -> Batches:
        for batch in _rebatch(batches, wave.count):
            yield from branching.bundles(Tokens.of(batch["text"]), wave).to_batches()

    def build_requests(bundles: pa.Table) -> pa.Table:
        lookups = branching.needs(bundles)
        shard_ids = range_partition_ids(lookups["word"], routes.shards)
        branch_ids = np.full(len(shard_ids), bundles["branch"][0].as_py())
        routing_key = {
            "shard": shard_ids,
            "salt": branch_ids % routes.salts_of(shard_ids),
        }
        return serialize_by_key(routing_key, lookups | {"branch": branch_ids})

    def lookup_probabilities(requests: pa.Table, bundles: pa.Table) -> pa.Table:
        if not len(requests):
            return serialize_by_key({"branch": np.empty(0, np.int64)}, {})
        lookups = deserialize_columns(requests["parcel"])
        ngram_counts = _stored(bundles["parcel"], trunk)
        word_indices = SortedHashIndex.of(ngram_counts.words).places_of(lookups["word"])
        entry_indices = ngram_counts.entries(word_indices, lookups["stem"])
        responses = {
            "key": trunk_lookup_keys(lookups["word"], lookups["stem"]),
            "whole": smoothing.probabilities(ngram_counts)[entry_indices],
            "left_out": smoothing.probabilities(ngram_counts, leave_out=1)[
                entry_indices
            ],
        }
        return serialize_by_key({"branch": lookups["branch"]}, responses)

    def build_shard(bundles: pa.Table, responses: pa.Table) -> pa.Table:
        return branching.grown(bundles, responses, min_divergence)

    # The lookup requests and the shard build both reuse this shuffle.
    ngrams_df = texts.mapInArrow(serialize_ngrams, _PAYLOAD_SCHEMA).repartition(
        branching.shards, "branch"
    )
    requests_df = ngrams_df.groupBy("branch").applyInArrow(
        build_requests, _ROUTED_SCHEMA
    )
    cogrouped = requests_df.groupBy(*_ROUTING_KEY).cogroup(
        routes.dealt_out(counts).groupBy(*_ROUTING_KEY)
    )
    responses_df = cogrouped.applyInArrow(
        lookup_probabilities, _PAYLOAD_SCHEMA
    ).repartition(branching.shards, "branch")
    branches_df = (
        ngrams_df.groupBy("branch")
        .cogroup(responses_df.groupBy("branch"))
        .applyInArrow(build_shard, BRANCH_SCHEMA)
    )
    return materialize(branches_df, "branches", rows_per_file=1)


def _counts(texts: DataFrame, tree: SuffixTree, routes: _ShardRouting) -> DataFrame:
    """Materialize one bundle of counts per shard, merging salted partial counts in stages."""

    def merge_partial_counts(
        bundles: DataFrame, with_suffixes: bool = False
    ) -> DataFrame:
        grouped = bundles.groupBy(*_ROUTING_KEY)
        merged_df = grouped.applyInArrow(
            lambda group: _merge_counts(group, tree, with_suffixes), _ROUTED_SCHEMA
        )
        # Write one row per file: Spark reads thousands of rows at once, and each is megabytes in size.
        return materialize(merged_df, "counts", rows_per_file=1)

    partial_df = texts.mapInArrow(
        partial(_count_tokens_by_shard, tree=tree, routes=routes), _ROUTED_SCHEMA
    )
    partial_df = routes.with_salts(merge_partial_counts(partial_df, with_suffixes=True))
    unsalted_df = partial_df.filter(F.col("salts") == 1)
    partial_df = partial_df.filter(F.col("salts") > 1)
    salts = routes.most_salts
    while salts > 1:
        partial_df = merge_partial_counts(
            partial_df.withColumn("salt", F.floor(F.col("salt") / _MERGE_FAN_IN))
        )
        salts = math.ceil(salts / _MERGE_FAN_IN)
    return unsalted_df.drop("salts").union(partial_df.drop("salts"))


def _compute_smoothing(counts: DataFrame, num_contexts: int) -> Smoothing:
    partial_stats_df = counts.mapInArrow(
        _count_followers,
        ", ".join(f"{name} bigint" for name in ("context", *_COUNT_COLUMNS)),
    )
    return Smoothing.of(
        *_aggregate_by_context(
            partial_stats_df, num_contexts, *map(F.sum, _COUNT_COLUMNS)
        )
    )


def _aggregate_by_context(
    rows: DataFrame, num_contexts: int, *aggregates: Column
) -> np.ndarray:
    """Collect each aggregate into a dense array indexed by context, with zero for missing contexts."""
    aggregated = rows.groupBy("context").agg(*aggregates).toArrow()
    values = np.zeros((len(aggregates), num_contexts))
    values[:, aggregated["context"].to_numpy()] = [
        column.to_numpy() for column in aggregated.columns[1:]
    ]
    return values


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Hash each document ID."""
    return extend_hashes(doc_ids.view(np.uint64), np.uint64(0))


def _rebatch(batches: Batches, num_waves: int = 1) -> Batches:
    """Merge and split batches into similarly sized slices whose row indices fit in a 16-bit slot.

    With multiple waves, each one emits only a subset of the tokens, so larger slices are used to
    keep the bundles full.
    """
    target_bytes = _SLICE_BYTES * min(num_waves, _BASE_WAVES)
    for batch in slice_text_batches(joined(batches, target_bytes), target_bytes):
        for start in range(0, len(batch), 1 << SLOT_BITS):
            yield batch.slice(start, 1 << SLOT_BITS)


def _find_frequent_contexts(batches: Batches, max_depth: int, share: float) -> Batches:
    names = ["depth", "context", "parent", "oldest", "count"]
    for batch in _rebatch(batches):
        tokens = Tokens.of(batch["text"])
        num_tokens, contexts = len(tokens.hashes), tokens.shortest_contexts()
        positions, parents = np.arange(num_tokens), np.full(
            num_tokens, ROOT_HASH, np.uint64
        )
        yield pa.record_batch(
            [[0], [ROOT_HASH], [ROOT_HASH], [0], [num_tokens]], names=names
        )
        for depth in range(1, max_depth + 1):
            prefixes = (contexts >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
            candidates = np.flatnonzero(
                (np.bincount(prefixes) >= share * num_tokens).take(prefixes)
            )
            group_ids, first_indices = factorize_keys(contexts[candidates])
            counts = np.bincount(group_ids)
            is_frequent = counts >= share * num_tokens
            first_indices = candidates[first_indices[is_frequent]]
            first_words = tokens.hashes[positions[first_indices] - depth]
            hashes = (
                h.view(np.int64)
                for h in (contexts[first_indices], parents[first_indices], first_words)
            )
            depths = np.full(len(first_indices), depth)
            yield pa.record_batch([depths, *hashes, counts[is_frequent]], names=names)
            frequent_indices = candidates[is_frequent[group_ids]]
            positions, parents = positions[frequent_indices], contexts[frequent_indices]
            extendable, contexts = tokens.deepened(positions, parents, depth + 1)
            positions, parents = positions[extendable], parents[extendable]


def _count_tokens_by_shard(
    batches: Batches, tree: SuffixTree, routes: _ShardRouting
) -> Batches:
    """Emit bundles of partial counts, counting each token only under its longest context."""
    for batch in _rebatch(batches):
        tokens = Tokens.of(batch["text"])
        token_columns = {
            "word": tokens.hashes,
            "context": tree.states(tokens),
            "row": tokens.rows(),
        }
        yield from routes.bundles(
            token_columns, batch["doc_id"].to_numpy()
        ).to_batches()


def _select_trunk_lookups(
    tokens: Tokens,
    token_annotations: TokenAnnotations,
    tree: SuffixTree,
    routes: _ShardRouting,
    wave: Wave,
) -> tuple[np.ndarray, Columns]:
    """Return each token's code (zero if it needs a trunk lookup) and the lookups for this `wave`."""
    states = tree.state_of.take(token_annotations.stems)
    codes = token_annotations.codes * (states == ROOT)
    words = tokens.hashes.take(positions := np.flatnonzero(codes == 0))
    wave_indices = np.flatnonzero(
        wave.has(np.arange(routes.shards)).take(
            range_partition_ids(words, routes.shards)
        )
    )
    positions = positions.take(wave_indices)
    return codes, {
        "word": words.take(wave_indices),
        "context": states[positions],
        "row": tokens.rows()[positions],
    }


def _sum_coded_tokens(
    tokens: Tokens, codes: np.ndarray, code_log_probs: np.ndarray
) -> Columns:
    """Return each text's total token count, with the other metrics summed over encoded tokens only."""
    log_probs = np.add.reduceat(code_log_probs.take(codes), tokens.bounds[:-1])
    n_known = np.add.reduceat(codes > 0, tokens.bounds[:-1], dtype=np.int64)
    return {
        "n_tokens": np.diff(tokens.bounds),
        "n_known": n_known,
        "base_score": log_probs,
        "score": log_probs,
    }


def _stored(parcel: pa.ChunkedArray, tree: SuffixTree) -> NgramCounts:
    """Deserialize a shard's presorted counts. `parcel` is empty if the shard has no words."""
    if not len(parcel):
        return NgramCounts(
            tree, np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        )
    entries = deserialize_columns(parcel)
    offsets = find_run_offsets(entries["word"])
    keys = owners(offsets) * len(tree) + entries["context"]
    return NgramCounts(tree, entries["word"][offsets[:-1]], keys, entries["count"])


def _sum_counts_by_key(
    tree: SuffixTree, words: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> NgramCounts:
    order, keys = stable_sort_keys(keys)
    run_starts = find_run_offsets(keys)[:-1]
    return NgramCounts(
        tree, words, keys[run_starts], np.add.reduceat(counts[order], run_starts)
    )


def _propagate_to_suffixes(ngram_counts: NgramCounts) -> NgramCounts:
    """Add each context's next-word counts to all of its suffixes."""
    tree = ngram_counts.tree
    contexts = ngram_counts.contexts
    partial_counts = [(ngram_counts.keys, ngram_counts.counts)]
    while len(non_root := np.flatnonzero(contexts != ROOT)):
        (keys, counts), parents = partial_counts[-1], tree.parents[contexts[non_root]]
        partial_counts.append(
            (keys[non_root] - contexts[non_root] + parents, counts[non_root])
        )
        contexts = parents
    return _sum_counts_by_key(
        tree, ngram_counts.words, *map(np.concatenate, zip(*partial_counts))
    )


def _merge_counts(bundles: pa.Table, tree: SuffixTree, with_suffixes: bool) -> pa.Table:
    partial_counts = deserialize_columns(bundles["parcel"])
    word_indices, first_indices = factorize_keys(partial_counts["word"])
    keys = word_indices * len(tree) + partial_counts["context"]
    merged = _sum_counts_by_key(
        tree,
        partial_counts["word"][first_indices],
        keys,
        partial_counts["count"].astype(np.int64),
    )
    if with_suffixes:
        merged = _propagate_to_suffixes(merged)
    entries = {
        "word": merged.words[merged.keys // len(tree)],
        "context": merged.contexts.astype(partial_counts["context"].dtype),
        "count": merged.counts,
    }
    return pa.table(
        {name: bundles[name][:1] for name in _ROUTING_KEY}
        | {"parcel": [serialize_columns(entries)]}
    )


def _count_followers(batches: Batches) -> Batches:
    for bundle in _iter_single_rows(batches):
        entries = deserialize_columns(bundle["parcel"])
        contexts, counts = entries["context"].astype(np.int64), entries["count"]
        distinct_contexts = np.flatnonzero(np.bincount(contexts))
        stats = (
            np.bincount(contexts, weights)
            for weights in (counts, None, counts == 1, counts == 2)
        )
        columns = [
            distinct_contexts,
            *(stat[distinct_contexts].astype(np.int64) for stat in stats),
        ]
        yield pa.record_batch(columns, names=["context", *_COUNT_COLUMNS])


def _iter_single_rows(batches: Batches) -> Batches:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _compute_divergences(
    batches: Batches, tree: SuffixTree, smoothing: Smoothing
) -> Batches:
    """Emit each shard's contribution to every context's count-weighted divergence from its parent."""
    for bundle in _iter_single_rows(batches):
        ngram_counts = _stored(bundle["parcel"], tree)
        log_probs = np.log(smoothing.probabilities(ngram_counts, leave_out=1))
        gains = ngram_counts.counts * (
            log_probs - log_probs[ngram_counts.parent_entries]
        )
        sums = np.bincount(ngram_counts.contexts, gains)
        contexts = np.flatnonzero(sums)
        yield pa.record_batch(
            {"context": contexts.astype(np.int32), "divergence": sums[contexts]}
        )


def _score_tokens(
    payloads: pa.ChunkedArray, ngram_counts: NgramCounts, smoothing: Smoothing
) -> Columns:
    """Score tokens against a trunk shard and sum the metrics by payload and document."""
    # Out-of-vocabulary words have entry index -1, which selects the appended unseen probability.
    log_probs = np.log10(
        np.append(smoothing.probabilities(ngram_counts), smoothing.unseen)
    )
    base_log_probs = log_probs[
        np.append(np.flatnonzero(ngram_counts.contexts == ROOT), -1)
    ]
    log_backoffs = np.log10(smoothing.escapes)
    vocab_index = SortedHashIndex.of(ngram_counts.words)
    list_columns = deserialize_lists(payloads)
    sums = []
    (_, slot_offsets), (doc_ids, doc_offsets) = (
        list_columns["slot"],
        list_columns["doc_id"],
    )
    for start, end in pairwise(
        find_run_offsets(slot_offsets[:-1] // _TOKENS_PER_CHUNK)
    ):
        chunk = {
            name: values[offsets[start] : offsets[end]]
            for name, (values, offsets) in list_columns.items()
        }
        word_indices = vocab_index.places_of(chunk["word"])
        contexts = chunk["context"].astype(np.int64)

        scores = np.zeros(len(word_indices))
        pending = np.arange(len(word_indices))
        while len(pending):
            entry_indices = ngram_counts.entries(word_indices[pending], contexts)
            scores[pending] += np.where(
                entry_indices >= 0, log_probs[entry_indices], log_backoffs[contexts]
            )
            needs_backoff = (entry_indices < 0) & (contexts != ROOT)
            pending = pending[needs_backoff]
            contexts = ngram_counts.tree.parents[contexts[needs_backoff]]

        doc_starts = doc_offsets[start:end] - doc_offsets[start]
        rows = (
            np.repeat(doc_starts, np.diff(slot_offsets[start : end + 1]))
            + chunk["slot"]
        )
        ngram_indices, metrics = owners(sizes_to_offsets(chunk["count"])), (
            word_indices >= 0,
            base_log_probs[word_indices],
            scores,
        )
        sums.append(
            [np.bincount(rows, metric.take(ngram_indices)) for metric in metrics]
        )
    n_known, base_score, score = map(np.concatenate, zip(*sums))
    n_known = n_known.astype(np.int64)
    return {
        "doc_id": doc_ids,
        "n_known": n_known,
        "base_score": base_score,
        "score": score,
    }


def _sum_by_document(sums: Columns) -> Columns:
    """Sum the metrics by `doc_id`, ordering the result by ID hash."""
    # The ID hash is collision-free, so it is safe to use as the grouping key.
    order, keys = stable_sort_keys(_hash_doc_ids(sums["doc_id"]))
    run_starts = find_run_offsets(keys)[:-1]
    totals = {
        name: np.add.reduceat(sums[name][order], run_starts)
        for name in sums
        if name != "doc_id"
    }
    return {"doc_id": sums["doc_id"][order[run_starts]], **totals}


def _bucket_sums(sums: Columns, num_buckets: int) -> pa.Table:
    """Aggregate `sums` by document and pack the result into one row of arrays per bucket.

    Metrics missing from `sums` get empty arrays.
    """
    sums = _sum_by_document(sums)
    bucket_ids = range_partition_ids(_hash_doc_ids(sums["doc_id"]), num_buckets)
    offsets = find_run_offsets(bucket_ids)
    arrays = {
        name: to_list_array(
            np.empty(0, float if dtype == "double" else np.int64), 0 * offsets
        )
        for name, dtype in _SUM_COLUMN_TYPES.items()
    }
    arrays |= {name: to_list_array(values, offsets) for name, values in sums.items()}
    return pa.table({"bucket": bucket_ids[offsets[:-1]], **arrays})


def _merge_sums(bundles: pa.Table) -> pa.Table:
    list_columns = {
        name: flatten_list_array(bundles[name]) for name in _SUM_COLUMN_TYPES
    }
    doc_ids, doc_offsets = list_columns.pop("doc_id")
    doc_indices, first_indices = factorize_keys(_hash_doc_ids(doc_ids))
    sums = {"doc_id": doc_ids[first_indices]}
    for name, (values, offsets) in list_columns.items():
        has_value = np.repeat(np.diff(offsets) > 0, np.diff(doc_offsets))
        sums[name] = np.bincount(
            doc_indices[has_value], values, len(first_indices)
        ).astype(values.dtype)
    return pa.table(sums)
