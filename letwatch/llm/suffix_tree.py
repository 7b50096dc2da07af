"""A probabilistic suffix tree (Ron, Singer and Tishby, 1996) and its smoothing.

A context is the last few tokens before a position, possibly reaching back to the start of the text.
Its parent is the same context without its oldest token, and the root is the empty context. Words
and contexts are represented by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from letwatch.llm.batches import sizes_to_offsets, find_run_offsets
from letwatch.llm.keys import SortedHashIndex
from letwatch.llm.words import extend_hashes, hash_lowercase_words

ROOT = 0
ROOT_HASH = 1
# The end-of-text token. Within a context it marks the start of the text.
END_HASH = np.uint64(2)
# Leave-one-out estimation has no data left for a context that occurs only once.
MIN_COUNT = 2
# Process texts in small chunks so that intermediate arrays fit in the CPU cache.
_CACHED_BYTES, _CACHED_TOKENS = 1 << 18, 1 << 15


@dataclass(frozen=True)
class Tokens:
    """Hashes of the ASCII-lowercased words in a batch of texts, with an end token after each text."""

    hashes: np.ndarray
    bounds: np.ndarray  # text offsets into `hashes`

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        byte_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
        chunks = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        for start, end in pairwise(find_run_offsets(byte_offsets // _CACHED_BYTES)):
            chunks.append(hash_lowercase_words(texts[start:end], END_HASH))
        hashes, sizes = map(np.concatenate, zip(*chunks))
        return cls(hashes, sizes_to_offsets(sizes))

    def parts(self) -> Iterator[tuple[int, Tokens]]:
        """Yield chunks of whole texts as (offset of the first token, tokens) pairs."""
        for start, end in pairwise(
            find_run_offsets(self.bounds[:-1] // _CACHED_TOKENS)
        ):
            offsets = self.bounds[start : end + 1]
            yield offsets[0], Tokens(
                self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def rows(self) -> np.ndarray:
        """Return the row index of each token's text."""
        num_texts = len(self.bounds) - 1
        return np.repeat(
            np.arange(num_texts, dtype=np.min_scalar_type(num_texts)),
            np.diff(self.bounds),
        )

    def shortest_contexts(self) -> np.ndarray:
        """Return the hash of the depth-1 context at each position."""
        # Every text is preceded by an end token; the first text wraps around to that of the last.
        return extend_hashes(np.full(1, ROOT_HASH, np.uint64), np.roll(self.hashes, 1))

    def deepened(
        self, positions: np.ndarray, parent_hashes: np.ndarray, depth: int
    ) -> tuple:
        """Return a mask of the `positions` whose context extends to `depth` > 1, and the new hashes."""
        can_extend = self.hashes[positions - (depth - 1)] != END_HASH
        oldest_tokens = self.hashes[positions[can_extend] - depth]
        return can_extend, extend_hashes(parent_hashes[can_extend], oldest_tokens)


@dataclass(frozen=True)
class SuffixTree:
    """Contexts indexed in depth order, root first. Only `retained` contexts are model states."""

    hashes: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    retained: np.ndarray
    max_depth: int

    def __len__(self) -> int:
        return len(self.hashes)

    @cached_property
    def _numbers(self) -> SortedHashIndex:
        return SortedHashIndex.of(self.hashes)

    def forks(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's longest context in the tree and the hash of its next longer context.

        Contexts match whether or not they are retained. The hash is `ROOT_HASH` if the token has no
        longer context within `max_depth`.
        """
        longest = np.full(len(tokens.hashes), ROOT, np.int32)
        if not self.max_depth:
            return longest, np.full(len(longest), ROOT_HASH, np.uint64)
        positions = self._numbers.likely(next_hashes := tokens.shortest_contexts())
        context_hashes = next_hashes[positions]
        for depth in range(1, self.depths[-1] + 1):
            context_indices = self._numbers.places_of(context_hashes)
            positions = positions[matched := np.flatnonzero(context_indices >= 0)]
            longest[positions], next_hashes[positions] = (
                context_indices[matched],
                ROOT_HASH,
            )
            if depth < self.max_depth:
                can_extend, context_hashes = tokens.deepened(
                    positions, context_hashes[matched], depth + 1
                )
                next_hashes[positions := positions[can_extend]] = context_hashes
        return longest, next_hashes

    @cached_property
    def state_of(self) -> np.ndarray:
        """The index of each context's longest retained suffix."""
        states = np.arange(len(self))
        for _ in range(self.depths[-1]):
            states = np.where(self.retained[states], states, self.parents[states])
        return states.astype(np.min_scalar_type(len(self)))

    def states(self, tokens: Tokens) -> np.ndarray:
        """Return the longest retained context at each token position."""
        chunk_states = [
            self.state_of.take(self.forks(chunk)[0]) for _, chunk in tokens.parts()
        ]
        return np.concatenate(chunk_states)

    def pruned(self, gains: np.ndarray) -> SuffixTree:
        """Return a tree that retains only contexts whose retained subtree has a positive total gain."""
        gains, retained = gains.copy(), self.depths == 0
        levels = [
            np.flatnonzero(self.depths == d) for d in range(1, self.depths[-1] + 1)
        ]
        for level in reversed(levels):
            np.add.at(gains, self.parents[level], np.maximum(gains[level], 0))
        for level in levels:
            retained[level] = (gains[level] > 0) & retained[self.parents[level]]
        return replace(self, retained=retained)


@dataclass(frozen=True)
class NgramCounts:
    """Sparse counts of how often each of `words` follows each context, sorted by key."""

    tree: SuffixTree
    words: np.ndarray
    keys: np.ndarray  # word index * len(tree) + context index
    counts: np.ndarray

    @cached_property
    def contexts(self) -> np.ndarray:
        return self.keys % len(self.tree)

    def entries(
        self, word_indices: np.ndarray, contexts: np.ndarray | int
    ) -> np.ndarray:
        """Return the entry index of each (word, context) pair, or -1 if it is missing."""
        keys = word_indices.astype(np.int64) * len(self.tree) + contexts
        indices = np.searchsorted(self.keys, keys)
        is_match = indices < len(self.keys)
        is_match[is_match] = self.keys[indices[is_match]] == keys[is_match]
        return np.where(is_match, indices, -1)

    @cached_property
    def parent_entries(self) -> np.ndarray:
        return self.entries(
            self.keys // len(self.tree), self.tree.parents[self.contexts]
        )


@dataclass(frozen=True)
class Smoothing:
    """Interpolated absolute discounting (Ney, Essen and Kneser, 1994) over an add-one root.

    Each context subtracts its discount from the count of each of its `followers` (the distinct words
    seen after it) and redistributes that mass according to its parent's distribution. The root
    reserves one pseudocount for all unseen words, so every context's probabilities are positive and
    sum to one.
    """

    totals: np.ndarray
    followers: np.ndarray
    discounts: np.ndarray

    @classmethod
    def of(
        cls,
        totals: np.ndarray,
        followers: np.ndarray,
        singletons: np.ndarray,
        doubletons: np.ndarray,
    ) -> Smoothing:
        """Estimate each context's discount from how many words follow it exactly once and twice."""
        return cls(
            totals, followers, (singletons + 1) / (singletons + 2 * doubletons + 2)
        )

    @property
    def shared_out(self) -> np.ndarray:
        """The fraction of each context's probability mass freed by discounting."""
        return self.discounts * self.followers / np.maximum(self.totals, 1)

    @property
    def unseen(self) -> float:
        """The probability of an out-of-vocabulary word at the root."""
        return 1 / (self.totals[ROOT] + self.followers[ROOT] + 1)

    @property
    def escapes(self) -> np.ndarray:
        """Each context's backoff weight, which scales the parent's probability of an unseen word."""
        backoff_weights = self.shared_out
        backoff_weights[ROOT] = self.unseen
        return backoff_weights

    def in_root(self, counts: np.ndarray, leave_out: int = 0) -> np.ndarray:
        """Return the add-one smoothed unigram probabilities of words with these `counts`."""
        return (counts - leave_out + 1) / (1 / self.unseen - leave_out)

    def probabilities(self, ngrams: NgramCounts, leave_out: int = 0) -> np.ndarray:
        """Return each entry's probability; `leave_out=1` gives the leave-one-out estimate."""
        contexts = ngrams.contexts
        parent_entries = ngrams.parent_entries
        counts = ngrams.counts
        probs = self.in_root(counts, leave_out)
        depths = ngrams.tree.depths[contexts]
        for depth in range(1, ngrams.tree.depths[-1] + 1):
            level = np.flatnonzero(depths == depth)
            parent_probs = probs[parent_entries[level]]
            probs[level] = self.interpolated(
                contexts[level], counts[level], parent_probs, leave_out
            )
        return probs

    def interpolated(
        self,
        contexts: np.ndarray,
        counts: np.ndarray,
        parent_probs: np.ndarray,
        leave_out: int = 0,
    ) -> np.ndarray:
        """Return the probabilities of words seen after `contexts`, interpolated with `parent_probs`."""
        counts = counts - leave_out
        discounts = self.discounts[contexts]
        backoff_mass = (
            discounts * (self.followers[contexts] - (counts == 0)) * parent_probs
        )
        discounted_counts = np.maximum(counts - discounts, 0)
        return (discounted_counts + backoff_mass) / (self.totals[contexts] - leave_out)
