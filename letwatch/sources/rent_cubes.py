"""Parse statistical cubes: JSON documents with a period tree, a territory tree and a list of cells.

The portal's format is undocumented and has changed without notice, so every document is validated
before it is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letwatch.sources import json_documents
from letwatch.sources.json_documents import CELL_KEYS, DIMENSIONS

_SHAPE_SCHEMA = (
    "keys array<string>, dim_ids array<string>, cell_keys array<array<string>>"
)
_NODES_SCHEMA = (
    "nodes array<struct<dimension: string, node_id: string, node_type: string, "
    "node_label: string, depth: int>>"
)
_CELLS_SCHEMA = (
    "cells array<struct<period_id: string, territory_id: string, cell_value: string>>"
)


def validate_cubes(cubes: DataFrame) -> DataFrame:
    """Validate each download and add a `verdict` column with 'ok' or the failure reason."""
    return _with_verdict(
        json_documents.parse_documents(
            _select_downloads(cubes), json_documents.cube_shape, _SHAPE_SCHEMA
        )
    )


def parse_valid_trees(cubes: DataFrame) -> DataFrame:
    """Return the valid downloads with their dimension trees parsed into `nodes`."""
    parser = json_documents.cube_shape_and_nodes
    validated_cubes = _with_verdict(
        json_documents.parse_documents(
            _select_downloads(cubes), parser, f"{_SHAPE_SCHEMA}, {_NODES_SCHEMA}"
        )
    )
    return validated_cubes.filter(F.col("verdict") == "ok")


def parse_valid_cubes(cubes: DataFrame) -> DataFrame:
    """Parse `nodes` and `cells` from cubes that passed validation, keeping values as raw text."""
    parser = json_documents.cube_nodes_and_cells
    return json_documents.parse_documents(
        _select_downloads(cubes), parser, f"{_NODES_SCHEMA}, {_CELLS_SCHEMA}"
    )


def latest_valid_downloads(validated_cubes: DataFrame) -> DataFrame:
    """Return the latest valid download per statistic and day, breaking ties by highest id."""
    newest_first = Window.partitionBy("stat_id", "snapshot_date").orderBy(
        F.desc("fetched_at"), F.desc("cube_id")
    )
    return (
        validated_cubes.filter(F.col("verdict") == "ok")
        .withColumn("recency", F.row_number().over(newest_first))
        .filter(F.col("recency") == 1)
        .drop("recency")
    )


def dimension_nodes(valid_cubes: DataFrame) -> DataFrame:
    """Return one row per parsed cube, dimension and node id, with its type, label and depth.

    Nodes are deduplicated by id, keeping the last occurrence in document order.
    """
    node_attributes = F.struct("node.node_type", "node.node_label", "node.depth")
    return (
        valid_cubes.select("cube_id", F.posexplode("nodes").alias("position", "node"))
        .filter(F.col("node.node_id").isNotNull())
        .groupBy("cube_id", "node.dimension", "node.node_id")
        .agg(F.max_by(node_attributes, "position").alias("winner"))
        .select("cube_id", "dimension", "node_id", "winner.*")
    )


def decode_cells(valid_cubes: DataFrame) -> DataFrame:
    """Return one raw rent row per parsed cube cell. Unmatched ids get a null type and label."""
    nodes = dimension_nodes(valid_cubes)

    def build_lookup(dimension: str) -> DataFrame:
        return nodes.filter(F.col("dimension") == dimension).select(
            "cube_id",
            F.col("node_id").alias(f"{dimension}_id"),
            F.col("node_type").alias(f"{dimension}_type"),
            F.col("node_label").alias(f"{dimension}_label"),
        )

    cells = valid_cubes.select("cube_id", "stat_id", "snapshot_date", F.inline("cells"))
    return (
        cells.join(build_lookup("period"), ["cube_id", "period_id"], "left")
        .join(build_lookup("territory"), ["cube_id", "territory_id"], "left")
        .select(
            "stat_id",
            "snapshot_date",
            "period_id",
            "period_type",
            "territory_id",
            "territory_type",
            "territory_label",
            "cell_value",
        )
    )


def _select_downloads(cubes: DataFrame) -> DataFrame:
    snapshot_date = F.col("fetched_at").cast("date").alias("snapshot_date")
    return cubes.select("cube_id", "stat_id", "fetched_at", snapshot_date, "payload")


def _with_verdict(cube_shapes: DataFrame) -> DataFrame:
    def has_missing_keys(keys: Column) -> Column:
        return F.size(F.array_except(F.lit(CELL_KEYS), keys)) > 0

    validation_status = (
        F.when(F.col("keys").isNull(), "not_json")
        .when(
            ~F.array_contains("keys", "dims") | F.col("cell_keys").isNull(),
            "missing_keys",
        )
        .when(F.zeroifnull(F.array_size("dim_ids")) < len(DIMENSIONS), "too_few_dims")
        .when(
            F.slice("dim_ids", 1, len(DIMENSIONS)) != F.lit(list(DIMENSIONS)),
            "wrong_dim_ids",
        )
        .when(F.exists("cell_keys", has_missing_keys), "bad_cell")
        .otherwise("ok")
    )
    return cube_shapes.withColumn("verdict", validation_status).drop(
        "keys", "dim_ids", "cell_keys"
    )
