"""Exact nearest-neighbour search over sparse vectors with a block-max index (Ding and Suel, 2011).

The indexed vectors are partitioned into blocks, which splits each term's posting list into one
*run* per block. Each run stores its maximum weight. These maxima give an upper bound on a query's
score in each block, so blocks are scored in descending order of upper bound and pruned once they
cannot contribute to the top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from letwatch.llm.batches import owners, concat_ranges, find_run_offsets

# Round dot products to this many decimals so that equal scores tie regardless of summation order.
_DECIMALS = 12


@dataclass(frozen=True)
class BlockMaxIndex:
    term_bounds: np.ndarray  # per-term offsets into the runs
    blocks: np.ndarray  # block id per run
    maxima: np.ndarray  # maximum weight per run
    run_bounds: np.ndarray  # per-run offsets into the postings
    vectors: np.ndarray  # vector id per posting
    weights: np.ndarray  # weight per posting

    @classmethod
    def of(
        cls,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        vocabulary: int,
        block_size: int = 128,
    ) -> BlockMaxIndex:
        """Index the vectors delimited by `offsets` in `terms` and their positive `weights`.

        Vectors with the same top-weighted term share blocks, keeping other blocks' bounds low.
        """
        vector_ids = owners(offsets)
        weight_order = np.argsort(weights, kind="stable")
        top_terms = np.zeros(len(offsets) - 1, np.int64)
        top_terms[vector_ids[weight_order]] = terms[weight_order]
        block_ids = (
            np.argsort(np.lexsort((np.diff(offsets), top_terms))) // block_size
        )[vector_ids]

        order = np.lexsort((block_ids, terms))
        run_offsets = find_run_offsets(terms[order], block_ids[order])
        first_postings = order[run_offsets[:-1]]
        return cls(
            np.searchsorted(terms[first_postings], np.arange(vocabulary + 1)),
            block_ids[first_postings],
            np.maximum.reduceat(weights[order], run_offsets[:-1]),
            run_offsets,
            vector_ids[order],
            weights[order],
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the top `k` vector ids and scores by positive dot product; lower ids win ties."""
        sizes = self.term_bounds[terms + 1] - self.term_bounds[terms]
        run_ids = concat_ranges(self.term_bounds[terms], sizes)
        query_weights = np.repeat(weights, sizes)
        upper_bounds = np.bincount(
            self.blocks[run_ids], query_weights * self.maxima[run_ids]
        )
        order = np.argsort(-upper_bounds)
        block_ranks = np.argsort(order)[self.blocks[run_ids]]
        upper_bounds = upper_bounds[order]

        vector_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_start = 0
        num_candidate_blocks = np.count_nonzero(upper_bounds)
        while batch_start < num_candidate_blocks:
            batch_end = min(4 * batch_start + 4, num_candidate_blocks)
            in_batch = (batch_start <= block_ranks) & (block_ranks < batch_end)
            new_ids, new_scores = self._products(
                run_ids[in_batch], query_weights[in_batch]
            )
            vector_ids = np.append(vector_ids, new_ids)
            scores = np.append(scores, new_scores)
            top_k = np.lexsort((vector_ids, -scores))[:k]
            vector_ids = vector_ids[top_k]
            scores = scores[top_k]
            batch_start = batch_end
            if len(vector_ids) == k:
                num_candidate_blocks = np.count_nonzero(
                    upper_bounds + 10.0**-_DECIMALS >= scores[-1]
                )
        return vector_ids, scores

    def _products(
        self, run_ids: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sizes = self.run_bounds[run_ids + 1] - self.run_bounds[run_ids]
        postings = concat_ranges(self.run_bounds[run_ids], sizes)
        vector_ids, inverse_indices = np.unique(
            self.vectors[postings], return_inverse=True
        )
        partial_scores = self.weights[postings] * np.repeat(query_weights, sizes)
        return vector_ids, np.bincount(inverse_indices, partial_scores).round(_DECIMALS)
