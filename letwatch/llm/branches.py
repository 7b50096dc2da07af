"""Sharded training and scoring of suffix tree branches: contexts below the high-frequency trunk.

A branch is the subtree rooted at a *head*, a context that directly extends a trunk context.
Branches are sharded by head, so a single task can count, smooth and prune an entire branch.
Heads are never hot keys during training, because such frequent contexts belong to the trunk.

Each token is shuffled as an n-gram: its word, followed by the preceding words in reverse order.
The n-grams are larger than the source text, so shards are processed in sequential *waves*.
They grow further when deserialized, so each task processes its shard in chunks, split by head.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from letwatch.llm.batches import (
    sizes_to_offsets,
    owners,
    concat_ranges,
    find_run_offsets,
)
from letwatch.llm.keys import (
    SortedHashIndex,
    stable_sort_keys,
    factorize_keys,
    hash_pairs,
    range_partition_ids,
    assign_slots,
)
from letwatch.llm.parcels import (
    Columns,
    Lists,
    deserialize_lists,
    serialize_columns,
    serialize_lists,
    deserialize_columns,
)
from letwatch.llm.suffix_tree import (
    END_HASH,
    MIN_COUNT,
    ROOT,
    ROOT_HASH,
    Smoothing,
    SuffixTree,
    Tokens,
)
from letwatch.llm.words import extend_hashes

CODED_WORDS = (1 << 16) - 1
BRANCH_SCHEMA = "branch bigint, escapes binary, entries binary, stems array<int>, worths array<double>"
_NUM_CHUNKS = 32
# Number of leading hash bits used to look up a word's dictionary code.
_CODE_BITS = 20
# Indexed by count. A single sum tallies words seen once (low 32 bits) and twice (high 32 bits).
_PACKED_COUNT_INDICATORS = np.array([0, 1, 1 << 32, 0])


@dataclass(frozen=True)
class Wave:
    """One of `count` processing batches, with IDs assigned to batches by modulo."""

    number: int
    count: int

    @classmethod
    def all_of(cls, count: int) -> list[Wave]:
        return [cls(number, count) for number in range(count)]

    def has[Numbers](self, ids: Numbers) -> Numbers:
        return ids % self.count == self.number


@dataclass(frozen=True)
class TokenAnnotations:
    """Stems and codes of all tokens, plus positions (`sent`) and heads of those a wave shuffles."""

    stems: np.ndarray
    codes: np.ndarray  # 1-based dictionary codes; 0 for out-of-dictionary words
    sent: np.ndarray
    heads: np.ndarray  # low 32 bits of each head hash


@dataclass(frozen=True)
class _Level:
    """A shard's contexts at one depth, with an entry for each observed (context, word) pair."""

    hashes: np.ndarray
    parents: np.ndarray  # index into the previous level; -1 for a head
    stems: np.ndarray
    worths: np.ndarray
    owners: np.ndarray  # context index per entry; entries are sorted by (owner, answer)
    answers: np.ndarray  # index of the trunk lookup result for the entry's (stem, word)
    counts: np.ndarray


@dataclass(frozen=True)
class BranchRouter:
    """Routes tokens to branch shards. A token's *stem* is its longest suffix in the `trunk`."""

    trunk: SuffixTree
    shards: int
    coded_words: (
        np.ndarray
    )  # dictionary-encoded in two bytes; other words are shuffled as hashes

    def marks(self, tokens: Tokens, wave: Wave) -> TokenAnnotations:
        shard_mask = wave.has(np.arange(self.shards))
        batches = (
            self._marks(batch, offset, shard_mask) for offset, batch in tokens.parts()
        )
        return TokenAnnotations(*map(np.concatenate, zip(*batches)))

    def bundles(
        self,
        tokens: Tokens,
        wave: Wave,
        doc_id: np.ndarray | None = None,
        token_annotations: TokenAnnotations | None = None,
    ) -> pa.Table:
        """Serialize n-grams that extend a retained stem, one row per `branch` shard in the `wave`.

        Each n-gram includes its stem. If `doc_id` is given, each payload also stores the distinct
        document IDs of its n-grams, and each n-gram stores its index (`slot`) in that list.
        """
        token_annotations = token_annotations or self.marks(tokens, wave)
        max_depth = self.trunk.max_depth
        # Sorting by head improves compression and keeps each chunk and shard contiguous.
        order, heads = stable_sort_keys(token_annotations.heads)
        stems = token_annotations.stems.take(
            positions := token_annotations.sent.take(order).astype(np.int64)
        )
        chunk_ids = heads.astype(np.int64) * (self.shards * _NUM_CHUNKS) >> 32
        shard_ids = (
            chunk_ids[find_run_offsets(chunk_ids // _NUM_CHUNKS)[:-1]] // _NUM_CHUNKS
        )
        all_chunk_ids = (
            shard_ids[:, None] * _NUM_CHUNKS + np.arange(_NUM_CHUNKS)
        ).ravel()
        offsets = np.append(np.searchsorted(chunk_ids, all_chunk_ids), len(positions))

        low_bytes = {}
        high_bytes = {}
        rare_hashes = {}
        doc_columns = {}
        # An n-gram may overlap the previous document, but no context crosses the end marker.
        codes = np.append(
            token_annotations.codes.take(np.arange(-max_depth, 0), mode="wrap"),
            token_annotations.codes,
        )
        for lag in range(max_depth + 1):
            lagged_codes = codes[max_depth - lag :].take(positions)
            rare_indices = np.flatnonzero(lagged_codes == 0)
            hashes = tokens.hashes.take(positions.take(rare_indices) - lag, mode="wrap")
            low_bytes[f"low{lag}"] = (lagged_codes.astype(np.uint8), offsets)
            high_bytes[f"high{lag}"] = ((lagged_codes >> 8).astype(np.uint8), offsets)
            rare_hashes[f"rare{lag}"] = (hashes, rare_indices.searchsorted(offsets))
        if doc_id is not None:
            slots, rows, row_offsets = assign_slots(
                tokens.rows().take(positions), offsets[::_NUM_CHUNKS]
            )
            doc_columns["slot"] = (slots, offsets)
            # A payload's document IDs are stored in its last chunk.
            doc_columns["doc_id"] = (
                doc_id[rows],
                row_offsets.repeat(_NUM_CHUNKS)[: len(offsets)],
            )
        list_columns = (
            high_bytes
            | low_bytes
            | rare_hashes
            | doc_columns
            | {"stem": (stems, offsets)}
        )
        return pa.table(
            {"branch": shard_ids, "parcel": serialize_lists(list_columns, _NUM_CHUNKS)}
        )

    def needs(self, ngram_table: pa.Table) -> Columns:
        """Return the distinct (`stem`, `word`) pairs whose trunk probabilities a shard needs."""

        def deduplicate(
            words: np.ndarray, stems: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            order, sorted_keys = stable_sort_keys(hash_pairs(words, stems))
            first_indices = order[find_run_offsets(sorted_keys)[:-1]]
            return words[first_indices], stems[first_indices]

        shard = deserialize_lists(
            ngram_table["parcel"], only=("stem", "low0", "high0", "rare0")
        )
        chunk_pairs = [
            deduplicate(self._words(chunk, 0), chunk["stem"])
            for chunk in _pieces(shard)
        ]
        words, stems = deduplicate(*map(np.concatenate, zip(*chunk_pairs)))
        return {"stem": stems, "word": words}

    def grown(
        self, ngram_table: pa.Table, lookups: pa.Table, min_divergence: float
    ) -> pa.Table:
        """Train a shard and return one row with its retained contexts.

        `worths` holds the pruning scores they add to their `stems`. `escapes` lists the contexts,
        which back off to their parents for unseen words. `entries` holds the counts and trunk
        probabilities of observed words, which is far more compact than a hash and ratio per entry.
        """
        lookups = deserialize_columns(lookups["parcel"])
        key_index, lookups["word"] = SortedHashIndex.of(lookups["key"]), np.empty_like(
            lookups["key"]
        )
        stem_scores = np.zeros(len(self.trunk))
        pruned_chunks = []
        for chunk in _pieces(deserialize_lists(ngram_table["parcel"])):
            ngrams = self._grams(chunk)
            stems = chunk["stem"].astype(np.int64)
            lookup_ids = key_index.places_of(
                trunk_lookup_keys(ngrams[0], stems)
            ).astype(np.int64)
            lookups["word"][lookup_ids] = ngrams[0]
            levels = self._levels(ngrams, stems, lookups, lookup_ids)
            pruned_chunks.append(_prune_levels(levels, min_divergence, stem_scores))
        hashes, *entries = map(np.concatenate, zip(*pruned_chunks))
        chunk_sizes = np.array([len(contexts) for contexts, *_ in pruned_chunks])
        payloads = {
            "escapes": [serialize_columns({"key": hashes, "piece_size": chunk_sizes})],
            "entries": [_serialize_entries(*entries, lookups)],
        }
        stems = np.flatnonzero(stem_scores).astype(np.int32)
        score_columns = {"stems": [stems], "worths": [stem_scores[stems]]}
        return pa.table(
            {"branch": ngram_table["branch"][:1], **payloads, **score_columns}
        )

    def gains(
        self, ngram_table: pa.Table, shard_model: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return document IDs and their log-probability gains in this shard over the trunk."""
        contexts = deserialize_columns(shard_model["escapes"])
        entries = _deserialize_entries(shard_model["entries"])
        context_offsets, entry_offsets = map(
            sizes_to_offsets, (contexts["piece_size"], entries["followers"])
        )
        shard = deserialize_lists(ngram_table["parcel"])
        doc_ids, doc_offsets = shard.pop("doc_id")
        doc_gains = np.zeros(len(doc_ids))
        for chunk, (start, end) in zip(_pieces(shard), pairwise(context_offsets)):
            entry_slice = slice(entry_offsets[start], entry_offsets[end])
            lookup_ids = entries["answer"][entry_slice].astype(np.int64)
            chunk_entries = {
                "bounds": entry_offsets[start : end + 1] - entry_offsets[start],
                "count": entries["count"][entry_slice].astype(np.int64),
                **{name: entries[name].take(lookup_ids) for name in ("word", "whole")},
            }
            doc_indices = (
                np.repeat(doc_offsets[:-1:_NUM_CHUNKS], chunk["per_parcel"])
                + chunk["slot"]
            )
            np.add.at(
                doc_gains,
                doc_indices,
                self._token_gains(chunk, contexts["key"][start:end], chunk_entries),
            )
        return doc_ids, doc_gains

    @cached_property
    def _word_of_code(self) -> np.ndarray:
        return np.append(np.uint64(0), self.coded_words)

    @cached_property
    def _code_of_bits(self) -> np.ndarray:
        """Map hash prefixes to codes. On collision, all but the first word are treated as rare."""
        codes = np.zeros(1 << _CODE_BITS, np.uint16)
        prefixes, first_indices = np.unique(
            self.coded_words >> np.uint64(64 - _CODE_BITS), return_index=True
        )
        codes[prefixes] = first_indices + 1
        return codes

    def _marks(
        self, tokens: Tokens, offset: int, shard_mask: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute the `TokenAnnotations` fields for a document batch starting at token `offset`."""
        stems, heads = self.trunk.forks(tokens)
        # Partition on the low bits: lookups use the leading bits, so those must vary in a chunk.
        in_wave = shard_mask.take(range_partition_ids(heads << 32, self.shards))
        positions = np.flatnonzero(in_wave & (heads != ROOT_HASH))
        positions = positions[self.trunk.retained.take(stems[positions])]
        codes = self._code_of_bits.take(
            (tokens.hashes >> 64 - _CODE_BITS).view(np.int64)
        )
        codes *= self._word_of_code.take(codes) == tokens.hashes
        stems = stems.astype(np.min_scalar_type(len(self.trunk)))
        return (
            stems,
            codes,
            (positions + offset).astype(np.int32),
            heads[positions].astype(np.uint32),
        )

    def _token_gains(
        self, chunk: Columns, context_hashes: np.ndarray, entries: Columns
    ) -> np.ndarray:
        """Return each token's log10 gain over the trunk, given its chunk's contexts and entries."""
        ngrams = self._grams(chunk)
        stem_depths = self.trunk.depths.take(chunk["stem"])
        context_index = SortedHashIndex.of(context_hashes)
        entry_contexts = owners(entries["bounds"])
        entry_index = SortedHashIndex.of(
            extend_hashes(context_hashes[entry_contexts], entries["word"])
        )
        smoothing = _compute_smoothing(entries["bounds"], entries["count"])
        discounted = entries["count"] - smoothing.discounts[entry_contexts]
        discounted /= smoothing.totals[entry_contexts] * entries["whole"]
        # Words not seen after their context have entry ID -1, which selects the appended sentinel.
        discounted = np.append(discounted, 0)
        backoff_weights = smoothing.shared_out
        ratios = np.ones(len(stem_depths))
        active = np.arange(len(ratios))
        hashes = np.full(1, ROOT_HASH, np.uint64)
        for depth, lagged_words in enumerate(ngrams[1:], 1):
            hashes = extend_hashes(hashes, lagged_words := lagged_words[active])
            context_ids = context_index.places_of(hashes)
            matched = np.flatnonzero(context_ids >= 0)
            positions = active[matched]
            entry_ids = entry_index.places_of(
                extend_hashes(hashes[matched], ngrams[0][positions])
            )
            backoff = backoff_weights.take(context_ids[matched]) * ratios[positions]
            ratios[positions] = discounted.take(entry_ids) + backoff
            # A context is retained only if its parent is, so stop at the first miss past the stem.
            can_extend = ((context_ids >= 0) | (stem_depths[active] >= depth)) & (
                lagged_words != END_HASH
            )
            active, hashes = (
                active[remaining := np.flatnonzero(can_extend)],
                hashes[remaining],
            )
        return np.log10(ratios)

    def _grams(self, chunk: Columns) -> list[np.ndarray]:
        return [self._words(chunk, lag) for lag in range(self.trunk.max_depth + 1)]

    def _words(self, chunk: Columns, lag: int) -> np.ndarray:
        """Decode the hash of the word `lag` positions before each token."""
        codes = chunk[f"high{lag}"].astype(np.uint16) << 8 | chunk[f"low{lag}"]
        hashes = self._word_of_code.take(codes)
        hashes[np.flatnonzero(codes == 0)] = chunk[f"rare{lag}"]
        return hashes

    def _levels(
        self,
        ngrams: list[np.ndarray],
        stems: np.ndarray,
        lookups: Columns,
        lookup_ids: np.ndarray,
    ) -> list[_Level]:
        """Build the repeated contexts level by level, scoring each as count times divergence."""
        trunk_order, sorted_keys = stable_sort_keys(
            stems * len(lookups["key"]) + lookup_ids
        )
        trunk_offsets = find_run_offsets(sorted_keys)
        levels = []
        first_indices = trunk_order[trunk_offsets[:-1]]
        stems = stems[first_indices]
        lookup_ids = lookup_ids[first_indices]
        # Parent entries that each level extends. Trunk entries have negative owner indices.
        trunk_entries = {
            "owner": ~stems,
            "answer": lookup_ids,
            "left_out": lookups["left_out"][lookup_ids],
        }
        parent_entries = {name: column[:0] for name, column in trunk_entries.items()}
        # Negative owners index from the end, so store the trunk contexts there in reverse order.
        trunk_stems = np.arange(len(self.trunk))[::-1]
        parent_hashes = self.trunk.hashes[::-1]
        parent_stems = trunk_stems
        active = entry_ids = np.empty(0, np.int64)
        depth_offsets = self.trunk.depths[stems].searchsorted(np.arange(len(ngrams)))
        for lagged_words, (start, end) in zip(ngrams[1:], pairwise(depth_offsets)):
            if start < end:
                new_offsets = trunk_offsets[start : end + 1]
                active = np.append(
                    active, trunk_order[new_offsets[0] : new_offsets[-1]]
                )
                entry_ids = np.append(
                    entry_ids, len(parent_entries["owner"]) + owners(new_offsets)
                )
                parent_entries = {
                    name: np.append(
                        parent_entries[name], trunk_entries[name][start:end]
                    )
                    for name in parent_entries
                }

            # Tokens are grouped by context and entry; a stable sort on one more word preserves this.
            order, words = stable_sort_keys(lagged_words[active])
            run_offsets = find_run_offsets(words, entry_ids := entry_ids[order])
            words = words[run_offsets[:-1]]
            parent_entry_ids = entry_ids[run_offsets[:-1]]
            context_offsets = find_run_offsets(
                words, parents := parent_entries["owner"][parent_entry_ids]
            )
            repeated = np.flatnonzero(
                np.diff(run_offsets[context_offsets]) >= MIN_COUNT
            )
            context_starts = context_offsets[repeated]
            context_sizes = np.diff(context_offsets)[repeated]
            entry_contexts = owners(retained_offsets := sizes_to_offsets(context_sizes))
            retained = (
                np.arange(len(entry_contexts))
                + (context_starts - retained_offsets[:-1])[entry_contexts]
            )
            counts = np.diff(run_offsets)[retained]
            parents = parents[context_starts]
            parent_entry_ids = parent_entry_ids[retained]

            smoothing = _compute_smoothing(retained_offsets, counts)
            parent_probs = parent_entries["left_out"][parent_entry_ids]
            leave_one_out_probs = smoothing.interpolated(
                entry_contexts, counts, parent_probs, leave_out=1
            )
            divergences = np.bincount(
                entry_contexts, counts * np.log(leave_one_out_probs / parent_probs)
            )
            level = _Level(
                hashes=extend_hashes(parent_hashes[parents], words[context_starts]),
                parents=np.maximum(parents, -1),
                stems=parent_stems[parents],
                worths=divergences.astype(np.float64),
                owners=entry_contexts,
                answers=parent_entries["answer"][parent_entry_ids],
                counts=counts,
            )
            levels.append(level)
            parent_entries = {
                "owner": entry_contexts,
                "answer": level.answers,
                "left_out": leave_one_out_probs,
            }
            parent_hashes = np.append(level.hashes, self.trunk.hashes[::-1])
            parent_stems = np.append(level.stems, trunk_stems)
            extendable = np.flatnonzero(words[retained] != END_HASH)
            active = active[
                order[
                    concat_ranges(
                        run_offsets[retained[extendable]], sizes := counts[extendable]
                    )
                ]
            ]
            entry_ids = np.repeat(extendable, sizes)
        return levels


def trunk_lookup_keys(words: np.ndarray, stems: np.ndarray) -> np.ndarray:
    """Return the hash keys used to look up the trunk probabilities of `words` given `stems`."""
    return extend_hashes(words, stems.astype(np.uint64))


def _pieces(shard: Lists) -> Iterator[Columns]:
    """Yield a shard's n-grams chunk by chunk, with the count from each payload in `per_parcel`.

    Every payload has one row per chunk.
    """

    def get_chunk_ranges(name: str, chunk_id: int) -> tuple[np.ndarray, np.ndarray]:
        _, offsets = shard[name]
        return (starts := offsets[chunk_id:-1:_NUM_CHUNKS]), offsets[
            chunk_id + 1 :: _NUM_CHUNKS
        ] - starts

    for chunk_id in range(_NUM_CHUNKS):
        starts, sizes = get_chunk_ranges("stem", chunk_id)
        chunk = {"per_parcel": sizes}
        ngram_indices = concat_ranges(starts, sizes)
        for name, (values, _) in shard.items():
            indices = (
                concat_ranges(*get_chunk_ranges(name, chunk_id))
                if name.startswith("rare")
                else ngram_indices
            )
            chunk[name] = values.take(indices)
        yield chunk


def _prune_levels(
    levels: list[_Level], min_divergence: float, stem_scores: np.ndarray
) -> tuple:
    """Prune `levels` and add each retained head's net score to `stem_scores` in place.

    Return the hash and number of entries of each retained context, followed by the trunk lookup
    IDs and counts of those entries, grouped by context.
    """
    for level, parent_level in pairwise(reversed(levels)):
        contributes = (level.parents >= 0) & (level.worths > min_divergence)
        np.add.at(
            parent_level.worths,
            level.parents[contributes],
            level.worths[contributes] - min_divergence,
        )

    is_retained = np.empty(0, bool)
    pruned_levels = []
    num_retained = 0
    for level in levels:
        # Heads have parent index -1, which selects the appended sentinel.
        is_retained = (level.worths > min_divergence) & np.append(is_retained, True)[
            level.parents
        ]
        head_mask = is_retained & (level.parents < 0)
        entry_ids = np.flatnonzero(is_retained[level.owners])
        np.add.at(
            stem_scores,
            level.stems[head_mask],
            level.worths[head_mask] - min_divergence,
        )
        context_ids = num_retained + np.cumsum(is_retained) - 1
        entries = (
            context_ids[level.owners[entry_ids]],
            level.answers[entry_ids],
            level.counts[entry_ids],
        )
        pruned_levels.append((level.hashes[is_retained], *entries))
        num_retained += np.count_nonzero(is_retained)
    hashes, entry_contexts, lookup_ids, counts = map(
        np.concatenate, zip(*pruned_levels)
    )
    return hashes, np.bincount(entry_contexts), _downcast(lookup_ids), _downcast(counts)


def _compute_smoothing(offsets: np.ndarray, counts: np.ndarray) -> Smoothing:
    """Compute smoothing parameters from entry `counts`, split into contexts by `offsets`."""
    totals = np.diff(sizes_to_offsets(counts)[offsets]).astype(np.float64)
    counts_of_counts = np.diff(
        sizes_to_offsets(_PACKED_COUNT_INDICATORS.take(counts, mode="clip"))[offsets]
    )
    return Smoothing.of(
        totals, np.diff(offsets), counts_of_counts & 0xFFFFFFFF, counts_of_counts >> 32
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _serialize_entries(
    context_sizes: np.ndarray,
    lookup_ids: np.ndarray,
    counts: np.ndarray,
    lookups: Columns,
) -> bytes:
    """Serialize entries grouped by context, delta-encoding their trunk lookup IDs."""
    is_used = np.bincount(lookup_ids, minlength=len(lookups["word"])) > 0
    lookup_ids = (np.cumsum(is_used) - 1)[lookup_ids]
    num_used = np.count_nonzero(is_used)
    deltas = np.diff(lookup_ids, prepend=0)
    deltas += num_used * (deltas < 0)
    int_columns = {
        "followers": context_sizes,
        "high": deltas >> 8,
        "low": deltas & 0xFF,
        "count": counts,
    }
    downcast_columns = {name: _downcast(column) for name, column in int_columns.items()}
    return serialize_columns(
        downcast_columns | {name: lookups[name][is_used] for name in ("word", "whole")}
    )


def _deserialize_entries(payload: pa.ChunkedArray) -> Columns:
    """Deserialize each context's entry count (`followers`) and each entry's `count` and `answer`.

    `answer` is an index into `word` and `whole`, which hold the word and its trunk probability.
    """
    columns = deserialize_columns(payload)
    deltas = columns.pop("high").astype(np.int64) * 256 + columns.pop("low")
    return columns | {"answer": _downcast(np.cumsum(deltas) % len(columns["word"]))}
