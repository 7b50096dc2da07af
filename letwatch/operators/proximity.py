"""Exact single-linkage clustering of points, using a spatial grid to avoid comparing all pairs.

Space is divided into cubes small enough that any two points in the same cube are neighbours, so
only the connections between nearby cubes need checking. Two cubes are connected if their sample
points are within the radius, and are not if their bounding boxes are farther apart than that. The
remaining pairs, unless already connected indirectly, are subdivided into finer boxes and checked
again, down to a tenth of a millimetre. Only aggregated boxes are joined, each to a bounded number
of others, so the cost stays linear even when a third of all points share one location.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.functions.geo import chord_length_m, to_earth_centred
from letwatch.operators.components import connected_components, contract_edges
from letwatch.operators.lookups import join_lookup
from letwatch.session import materialize

_AXES = ("x", "y", "z")
# Each level has boxes an eighth as wide as the one above. Level 0 holds the cubes, and
# level -1 holds the blocks of cubes used for the neighbour search.
_BITS_PER_LEVEL = 3
_FINEST_LEVEL = 7


def with_clusters(
    points: DataFrame, point_id: str, group: str, radius_m: float
) -> DataFrame:
    """Return `point_id`, `group` and `cluster`, which is the id of one of the cluster's points.

    Points with a `longitude` and `latitude` are neighbours if they are in the same `group` and at
    most `radius_m` apart along the Earth's surface.
    """
    grid = _Grid(point_id, group, chord_length_m(radius_m))
    xyz_points = points.withColumns(
        to_earth_centred(F.col("longitude"), F.col("latitude"))
    )
    xyz_points = materialize(xyz_points.select(point_id, group, *_AXES), "points")
    cubes = materialize(grid.boxes(xyz_points, level=0), "cubes")

    pairs = _classify_box_pairs(grid, _candidate_cube_pairs(grid, cubes))
    edges = pairs.filter("touching").select("a", "b")
    components = connected_components(edges)
    unresolved_pairs = materialize(contract_edges(pairs, components), "box-pairs")
    if refined_edges := list(_refine_links(grid, xyz_points, unresolved_pairs)):
        components = connected_components(reduce(DataFrame.union, refined_edges, edges))

    clusters = cubes.join(
        components, F.col("sample_id") == F.col("node"), "left"
    ).select("box", F.coalesce("component", "sample_id").alias("cluster"))
    point_boxes = xyz_points.select(
        point_id, group, grid.box_of_point(level=0).alias("box")
    )
    return join_lookup(point_boxes, clusters, ["box"], spread_by=point_id).drop("box")


class _Grid:
    """A hierarchical grid over Earth-centred coordinates, with separate boxes for each group."""

    def __init__(self, point_id: str, group: str, max_distance_m: float):
        self.point_id = point_id
        self.group = group
        self.reach = max_distance_m
        self._finest_side = (
            max_distance_m / math.sqrt(3) / 2 ** (_BITS_PER_LEVEL * _FINEST_LEVEL)
        )

    def index(self, coordinate: Column, level: int) -> Column:
        finest_index = F.floor(coordinate / self._finest_side)
        return F.shiftright(finest_index, _BITS_PER_LEVEL * (_FINEST_LEVEL - level))

    def box_of_point(self, level: int) -> Column:
        return F.struct(
            self.group, *(self.index(F.col(a), level).alias(f"i{a}") for a in _AXES)
        )

    def boxes(self, xyz_points: DataFrame, level: int) -> DataFrame:
        """Return the non-empty boxes at `level`, each with its bounds, sample point and parent."""
        return (
            xyz_points.groupBy(self.group, self.box_of_point(level).alias("box"))
            .agg(
                F.min(self.point_id).alias("sample_id"),
                *(F.min_by(axis, self.point_id).alias(axis) for axis in _AXES),
                *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
                *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
            )
            .withColumn("parent", self.box_of_point(level - 1))
        )


def _refine_links(
    grid: _Grid, xyz_points: DataFrame, unresolved_pairs: DataFrame
) -> Iterator[DataFrame]:
    """Subdivide the unresolved pairs and yield the edges (`a`, `b`) confirmed at each level."""
    for level in range(1, _FINEST_LEVEL + 1):
        if unresolved_pairs.isEmpty():
            return
        boxes = grid.boxes(xyz_points, level)
        for side in ("one", "other"):
            children = boxes.select(
                F.col("parent").alias(f"{side}_box"), F.struct("*").alias(side)
            )
            unresolved_pairs = unresolved_pairs.join(children, f"{side}_box")
        pairs = _classify_box_pairs(grid, unresolved_pairs)
        yield pairs.filter("touching").select("a", "b")
        unresolved_pairs = pairs.join(pairs.filter("touching"), ["a", "b"], "left_anti")


def _candidate_cube_pairs(grid: _Grid, cubes: DataFrame) -> DataFrame:
    """Pair each cube with the cubes in the blocks (at most eight) that overlap its search range."""
    cube_blocks = cubes.withColumn("one", F.struct("*"))
    for axis in _AXES:
        min_index = grid.index(F.col(f"min_{axis}") - grid.reach, level=-1)
        max_index = grid.index(F.col(f"max_{axis}") + grid.reach, level=-1)
        cube_blocks = cube_blocks.withColumn(
            f"i{axis}", F.explode(F.sequence(min_index, max_index))
        )
    block_key = F.struct(grid.group, *(f"i{axis}" for axis in _AXES))
    return (
        cube_blocks.select(
            block_key.alias("parent"), "one", F.col("sample_id").alias("a")
        )
        .join(
            cubes.select(
                "parent", F.struct("*").alias("other"), F.col("sample_id").alias("b")
            ),
            "parent",
        )
        .filter(F.col("a") < F.col("b"))
    )


def _classify_box_pairs(grid: _Grid, pairs: DataFrame) -> DataFrame:
    """Drop box pairs beyond the radius, and set `touching` if their sample points are within it."""
    left, right = F.col("one"), F.col("other")

    def is_within_radius(offsets: list[Column]) -> Column:
        return reduce(add, (offset * offset for offset in offsets)) <= grid.reach**2

    gaps = [
        F.greatest(
            left[f"min_{axis}"] - right[f"max_{axis}"],
            right[f"min_{axis}"] - left[f"max_{axis}"],
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    candidates = pairs.filter(is_within_radius(gaps)).select(
        "a",
        "b",
        left["box"].alias("one_box"),
        right["box"].alias("other_box"),
        is_within_radius([left[axis] - right[axis] for axis in _AXES]).alias(
            "touching"
        ),
    )
    return materialize(candidates, "box-pairs")
