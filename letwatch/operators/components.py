"""Connected components by randomised contraction.

Each iteration uses a new hash seed and maps every node to the lowest-hashed of itself and its
neighbours. This shrinks any graph, including long chains and hubs, by a constant factor, so the
iteration count is logarithmic and the total cost is linear (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.operators.lookups import TableSize, join_lookup
from letwatch.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign a `component` to each `node` of an edge list with bigint columns `a` and `b`.

    A component's id is one of its nodes. Nodes with only self-loops are excluded. The result is
    materialized in scratch space.
    """
    edges = _deduplicate_edges(input_edges)
    leader_maps: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(leader_maps)), "leaders")
        edges = _deduplicate_edges(contract_edges(edges, leaders))
        leader_maps.append(leaders)

    components = leader_maps.pop() if leader_maps else edges.toDF("node", "component")
    for leaders in reversed(leader_maps):
        merged = _relabel_nodes(leaders, components, component="node")
        components = materialize(merged, "components")
    return components


def contract_edges(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Replace `a` and `b` with their component ids and drop edges within a component."""
    return _relabel_nodes(edges, components, a="b", b="a").filter(
        F.col("a") != F.col("b")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_loops = edges.filter(F.col("a") != F.col("b"))
    canonical = without_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical.distinct(), "edges")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def with_rank(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("node")
        )

    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(with_rank("a"), with_rank("b")).alias("lower"),
    )
    return endpoints.groupBy("node").agg(
        F.min_by("lower.node", "lower.rank").alias("component")
    )


def _relabel_nodes(
    rows: DataFrame, components: DataFrame, **salt_columns: str
) -> DataFrame:
    """Replace the node ids in the given columns with their component id, where one exists.

    High-degree nodes are hot keys, so `salt_columns` maps each column to another that salts its join.
    """
    size = TableSize.of(components)
    for column, salt_column in salt_columns.items():
        lookup = components.select(
            F.col("node").alias(column), F.col("component").alias("new_name")
        )
        joined = join_lookup(rows, lookup, [column], spread_by=salt_column, size=size)
        rows = joined.withColumn(column, F.coalesce("new_name", column)).select(
            *rows.columns
        )
    return rows
