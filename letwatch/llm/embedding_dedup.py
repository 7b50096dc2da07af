"""Near-duplicate detection for embeddings using NN-descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest known neighbours, initialised by random-hyperplane LSH.
Each iteration then compares a vector's neighbours with each other, since a neighbour of a neighbour
is likely to be close. List entries at or above the similarity threshold are the links.

- A neighbour list that contains only links is *saturated*, and its capacity doubles.
- A vector whose list is saturated at maximum capacity is flagged `crowded`. Its list is dropped and
  it is compared with every vector in its scope by tiled brute-force search. Each tile emits link
  counts and a spanning forest, so dense clusters lose no links and never emit all their pairs.
- Recall is estimated against brute-force link counts for a sample of vectors. While it is below the
  target, the descent continues with new hyperplanes.

Identical vectors are deduplicated into one weighted node. Candidate groups are bounded-size slices
of a sorted table, so neither a large cluster nor a hub vector can overload a task.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.llm.batches import (
    to_list_array,
    lookup_indices,
    find_run_offsets,
    flatten_list_array,
)
from letwatch.llm.forests import spanning_forest
from letwatch.operators.components import connected_components
from letwatch.operators.lookups import broadcast_if_small, join_lookup
from letwatch.session import materialize
from letwatch.tasks import Batches, prefetch_batches

# The descent has converged when an iteration adds at most this fraction of the links.
_CONVERGENCE_THRESHOLD = 0.002
_BELOW_ALL, _ABOVE_ALL = -2.0, 2.0
_MEMBER_COLUMNS = ("node", "vector", "floor", "fresh")


@dataclass(frozen=True)
class NearDuplicates:
    """`groups` has one row per ID, with `vec_id`, `n_links`, `component_id` and `kept`."""

    groups: DataFrame
    recall: (
        float  # mean link recall per sampled vector; 1 if no sampled vector has links
    )
    passes: int


@dataclass(frozen=True)
class NNDescent:
    """NN-descent search. Only `threshold` defines a link; other settings trade cost for recall."""

    threshold: float = 0.93
    # Initial and maximum capacity of a neighbour list.
    neighbours: int = 8
    most_neighbours: int = 32
    # Number of hyperplane sets. Doubles after each failed recall check, up to 8x.
    projections: int = 8
    meeting_size: int = 256
    audit_size: int = 2_000
    wanted_recall: float = 0.98
    most_passes: int = 20
    tile_size: int = 1_024

    def near_duplicates(
        self, vectors: DataFrame, within: str | None = None
    ) -> NearDuplicates:
        """Link (`vec_id`, `embedding`) rows whose cosine similarity is at least the threshold.

        Rows are only compared if they have the same dimension and the same value in the `within`
        column. A row has no links if that value is null, or if its vector is null, empty or zero,
        or has a null or non-finite component. Null IDs are dropped, and duplicate IDs are reduced
        to one row, preferring a valid one. Similarity ties are broken by lowest ID.
        """
        rows = materialize(_deduplicate_by_id(vectors, within), "vectors")
        valid_rows = rows.filter(F.col("scope").isNotNull())
        nodes = valid_rows.groupBy("scope", "vector").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("weight")
        )
        nodes = materialize(nodes, "nodes")
        sample = materialize(
            nodes.orderBy(F.xxhash64("node")).limit(self.audit_size), "audited"
        )
        ground_truth = materialize(
            _sum_link_counts(self._search(sample, nodes, credited=F.lit(False))),
            "audit",
        )

        graph, iterations = _init_graph(nodes), 0
        for attempt in count():
            projections = self.projections << min(attempt, 3)
            graph = self._after(
                graph, _lsh_candidate_groups(graph, projections, seed=attempt)
            )
            while iterations < self.most_passes:
                iterations += 1
                graph = self._after(
                    graph, _neighbour_candidate_groups(graph, seed=iterations)
                )
                if self._has_settled(graph):
                    break
            linked_nodes = materialize(self._linked_nodes(graph), "linked")
            recall = _estimate_recall(linked_nodes, ground_truth)
            if recall >= self.wanted_recall or iterations == self.most_passes:
                break
        if recall < self.wanted_recall:
            warnings.warn(
                f"only {recall:.1%} of the audited links were found", stacklevel=2
            )
        return NearDuplicates(
            _assign_groups(rows, nodes, linked_nodes), recall, iterations
        )

    def _has_settled(self, graph: DataFrame) -> bool:
        num_new, total = (
            self._listed_links(graph).agg(F.count_if("fresh"), F.count("*")).first()
        )
        return num_new <= _CONVERGENCE_THRESHOLD * total

    def _listed_links(self, graph: DataFrame) -> DataFrame:
        return graph.select("node", F.inline("list")).filter(
            F.col("negated") <= -self.threshold
        )

    def _linked_nodes(self, graph: DataFrame) -> DataFrame:
        """Return each linked `node` with its component and `links`, weighted by row count."""
        edges = self._listed_links(graph).select("node", "other")
        is_sparse = ~F.col("crowded")
        search_results = self._search(
            graph.filter("crowded"), graph, credited=is_sparse
        )
        dense_links = materialize(search_results, "crowds")
        forest_edges = dense_links.select("node", "root")
        components = connected_components(edges.union(forest_edges).toDF("a", "b"))

        weights = (
            graph.filter(is_sparse).select("node", "weight").toDF("other", "links")
        )
        sparse_links = (
            edges.union(edges.select("other", "node"))
            .distinct()
            .join(weights, "other")
            .join(graph.filter(is_sparse), "node", "left_semi")
            .select("node", "links")
        )
        link_counts = _sum_link_counts(sparse_links.union(dense_links.drop("root")))
        component_ids = components.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        return join_lookup(
            components, component_ids, ["component"], spread_by="node"
        ).join(link_counts, "node")

    def _after(self, graph: DataFrame, members: DataFrame) -> DataFrame:
        """Compare the `members` of each candidate group pairwise and return the updated graph."""
        sort_keys = ("scope", "meeting", "turn", F.xxhash64("meeting", "node"))
        candidate_edges = (
            members.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(self._propose, "node bigint, negated double, other bigint")
            .withColumn("fresh", F.lit(True))
        )
        existing_edges = graph.select("node", F.inline("list")).withColumn(
            "fresh", F.lit(False)
        )
        # Similarities are negated so that an ascending sort puts the nearest neighbour first.
        entry = F.struct("negated", "other", "fresh")
        neighbour_lists = (
            candidate_edges.union(existing_edges)
            .repartition("node")
            .groupBy("node", "other")
            .agg(F.min("negated").alias("negated"), F.bool_and("fresh").alias("fresh"))
            .groupBy("node")
            .agg(
                F.sort_array(F.collect_list(entry)).alias("list"),
                F.count_if(F.col("negated") <= -self.threshold)
                .cast("int")
                .alias("linked"),
            )
        )
        capacity = self._list_size(F.col("linked"))
        overflows = F.col("linked") >= self.most_neighbours
        is_dense = F.col("crowded") | overflows.eqNullSafe(True)
        kth_similarity = F.coalesce(
            -F.get("list", capacity - 1)["negated"], F.lit(_BELOW_ALL)
        )
        updates = {
            "list": F.when(~is_dense, F.slice("list", 1, capacity)),
            "floor": F.when(is_dense, _ABOVE_ALL).otherwise(
                F.least(kth_similarity, F.lit(self.threshold))
            ),
            "crowded": is_dense,
        }
        updated = (
            graph.drop("list")
            .join(neighbour_lists, "node", "left")
            .withColumns(updates)
        )
        return materialize(updated.select(*graph.columns), "graph")

    def _list_size(self, num_links: Column) -> Column:
        """Return the list capacity, doubled until it exceeds `num_links` or hits the maximum."""
        doublings = F.greatest(
            F.floor(F.log2(num_links / self.neighbours + 1e-9)) + 1, F.lit(0)
        )
        capacity = self.neighbours * F.pow(2, doublings)
        return F.least(capacity, F.lit(self.most_neighbours)).cast("int")

    def _propose(self, batches: Batches) -> Batches:
        for batch, offsets in _iter_candidate_groups(batches, self.meeting_size):
            values, vector_offsets = flatten_list_array(batch["vector"])
            members = [
                batch[c].to_numpy(zero_copy_only=False)
                for c in ("node", "floor", "fresh")
            ]
            candidate_edges = []
            for start, end in pairwise(offsets):
                unit_vectors = _normalise_vectors(
                    values[vector_offsets[start] : vector_offsets[end]], end - start
                )
                candidate_edges.append(
                    self._meet(unit_vectors, *(column[start:end] for column in members))
                )
            columns = list(map(np.concatenate, zip(*candidate_edges)))
            yield pa.record_batch(columns, names=["node", "negated", "other"])

    def _meet(
        self,
        unit_vectors: np.ndarray,
        nodes: np.ndarray,
        cutoffs: np.ndarray,
        is_new: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Run the local join for one group, returning each member's candidate neighbours."""
        similarities = unit_vectors @ unit_vectors.T
        similarities[~(is_new[:, None] | is_new)] = -np.inf
        np.fill_diagonal(similarities, -np.inf)
        top_idx = np.argsort(-similarities, axis=1, kind="stable")[
            :, : self.most_neighbours
        ]
        top_scores = np.take_along_axis(similarities, top_idx, axis=1)
        is_candidate = top_scores >= cutoffs[:, None]
        is_candidate[:, self.neighbours :] &= (
            top_scores[:, self.neighbours :] >= self.threshold
        )
        src_idx = np.nonzero(is_candidate)[0]
        dst_idx = top_idx[is_candidate]
        return nodes[src_idx], -top_scores[is_candidate], nodes[dst_idx]

    def _search(
        self, queries: DataFrame, candidates: DataFrame, credited: Column
    ) -> DataFrame:
        """Compare each query with all `candidates` in its scope by tiled brute-force search.

        Each tile emits its linked nodes, with their `links` count and spanning forest `root`.
        A link also counts towards the candidate node if `credited` is true for that node.
        """
        sides = {"query_part": queries, "other_part": candidates}
        query_blocks, candidate_blocks = (
            side.groupBy("scope").agg(
                F.ceil(F.count("*") / self.tile_size).alias(f"{name}s")
            )
            for name, side in sides.items()
        )
        block_counts = broadcast_if_small(
            materialize(query_blocks.join(candidate_blocks, "scope"), "tiles")
        )
        tiled_sides = (
            sides[block_col]
            .select("scope", "node", "weight", "vector", credited.alias("credited"))
            .join(block_counts, "scope")
            .withColumn(block_col, F.pmod(F.hash("node"), f"{block_col}s"))
            .withColumn(
                other_col, F.explode(F.sequence(F.lit(0), F.col(f"{other_col}s") - 1))
            )
            .withColumn("is_query", F.lit(block_col == "query_part"))
            for block_col, other_col in (sides, reversed(sides))
        )
        tiles = DataFrame.unionByName(*tiled_sides).groupBy("scope", *sides)
        schema = "node long, links long, root long"
        return tiles.applyInArrow(
            lambda tile: _score_tile(tile, self.threshold), schema
        )


def _deduplicate_by_id(vectors: DataFrame, within: str | None) -> DataFrame:
    """Return one `vector` and `scope` (blocking key) per `vec_id`; both null if no row is valid."""
    vector = F.col("embedding")
    group = F.col(within) if within else F.lit(0)
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        group.isNotNull() & is_finite & F.exists(vector, lambda value: value != 0)
    )
    content = F.struct(
        F.xxhash64(group, F.size(vector)).alias("scope"), vector.alias("vector")
    )
    return (
        vectors.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min(F.when(is_valid, content)).alias("content"))
        .select("vec_id", "content.*")
    )


def _init_graph(nodes: DataFrame) -> DataFrame:
    """Initialise empty neighbour lists. `floor` is the minimum similarity needed to enter one."""
    list_type = "array<struct<negated: double, other: bigint, fresh: boolean>>"
    empty_list = {"list": F.array().cast(list_type)}
    return nodes.withColumns(
        empty_list | {"floor": F.lit(_BELOW_ALL), "crowded": F.lit(False)}
    )


def _lsh_candidate_groups(graph: DataFrame, projections: int, seed: int) -> DataFrame:
    """Build a candidate group per scope and hyperplane set, with the LSH signature as sort key."""
    members = graph.select("scope", "node", "vector", "floor")
    schema = members.withColumn("sides", F.array().cast("array<bigint>")).schema
    return (
        members.mapInArrow(
            partial(_add_lsh_signatures, projections=projections, seed=seed), schema
        )
        .withColumn("fresh", F.lit(True))
        .select(
            "scope", F.posexplode("sides").alias("meeting", "turn"), *_MEMBER_COLUMNS
        )
    )


def _neighbour_candidate_groups(graph: DataFrame, seed: int) -> DataFrame:
    """Build a candidate group per node from its forward and reverse neighbours."""
    edges = graph.select("node", F.inline("list"))
    return (
        edges.select("node", "other", "fresh")
        .union(edges.select("other", "node", "fresh"))
        .toDF("meeting", "node", "fresh")
        .groupBy("meeting", "node")
        .agg(F.bool_or("fresh").alias("fresh"))
        .join(graph, "node")
        .select(
            "scope",
            "meeting",
            F.xxhash64("node", F.lit(seed)).alias("turn"),
            *_MEMBER_COLUMNS,
        )
    )


def _sum_link_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .filter(F.col("links") > 0)
    )


def _estimate_recall(linked_nodes: DataFrame, ground_truth: DataFrame) -> float:
    """Macro-average recall over vectors, so one dense cluster cannot mask missed isolated pairs."""
    matched = linked_nodes.join(
        F.broadcast(ground_truth.toDF("node", "true_links")), "node"
    )
    (recall_sum,) = matched.agg(
        F.zeroifnull(F.sum(F.col("links") / F.col("true_links")))
    ).first()
    return recall_sum / sample_size if (sample_size := ground_truth.count()) else 1.0


def _assign_groups(
    rows: DataFrame, nodes: DataFrame, linked_nodes: DataFrame
) -> DataFrame:
    """Join each node's link count and component back to all the rows it represents."""
    duplicates = nodes.filter(F.col("weight") > 1)
    members = join_lookup(
        rows, duplicates, ["scope", "vector"], spread_by="vec_id"
    ).select("vec_id", F.coalesce("node", "vec_id").alias("node"), "weight")
    component_id = F.coalesce("component_id", "node")
    return join_lookup(members, linked_nodes, ["node"], spread_by="vec_id").select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("weight") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _normalise_vectors(values: np.ndarray, num_vectors: int) -> np.ndarray:
    """Reshape `values` into L2-normalised float64 vectors, scaling first to avoid overflow."""
    vectors = values.astype(np.float64).reshape(num_vectors, -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def _add_lsh_signatures(batches: Batches, projections: int, seed: int) -> Batches:
    """Append a `sides` column with one 64-bit LSH signature per set of 64 random hyperplanes."""
    for batch in prefetch_batches(batches):
        signatures = np.empty((len(batch), projections), np.int64)
        dimensions = np.diff(flatten_list_array(batch["vector"])[1])
        for dimension in np.unique(dimensions):
            rows = np.flatnonzero(dimensions == dimension)
            planes = np.random.default_rng(seed).normal(
                size=(dimension, 64 * projections)
            )
            unit_vectors = _normalise_vectors(
                flatten_list_array(batch["vector"].take(rows))[0], len(rows)
            )
            signatures[rows] = np.packbits(unit_vectors @ planes > 0, axis=1).view(
                np.int64
            )
        offsets = np.arange(len(batch) + 1) * projections
        yield batch.append_column("sides", to_list_array(signatures.ravel(), offsets))


def _iter_candidate_groups(
    batches: Batches, max_size: int
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield sorted batches with offsets that split each group into runs of at most `max_size`."""
    pending: list[pa.RecordBatch] = []
    for batch in prefetch_batches(batches):
        batch = pa.concat_batches([*pending, batch])
        offsets = find_run_offsets(
            batch["scope"].to_numpy(), batch["meeting"].to_numpy()
        )
        starts = [
            start
            for first, end in pairwise(offsets)
            for start in range(first, end, max_size)
        ]
        pending = [batch.slice(starts[-1])]
        if len(starts) > 1:
            yield batch, starts
    for batch in pending:
        yield batch, [0, len(batch)]


def _score_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, weights, credited, is_query = (
        tile[column].to_numpy() for column in ("node", "weight", "credited", "is_query")
    )
    unit_vectors = _normalise_vectors(flatten_list_array(tile["vector"])[0], len(tile))
    is_link = unit_vectors[is_query] @ unit_vectors[~is_query].T >= threshold
    is_link &= nodes[is_query, None] != nodes[~is_query]
    link_counts = np.empty(len(tile), np.int64)
    link_counts[is_query] = is_link @ weights[~is_query]
    link_counts[~is_query] = weights[is_query] @ is_link * credited[~is_query]

    query_idx, candidate_idx = np.nonzero(is_link)
    forest_nodes, forest_roots = spanning_forest(
        nodes[is_query][query_idx], nodes[~is_query][candidate_idx]
    )
    forest_idx = lookup_indices(nodes, forest_nodes)
    roots = nodes.copy()
    roots[forest_idx >= 0] = forest_roots[forest_idx[forest_idx >= 0]]
    result = pa.table({"node": nodes, "links": link_counts, "root": roots})
    return result.filter((link_counts > 0) | (forest_idx >= 0))
