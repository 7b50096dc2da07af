"""Point-in-polygon as an equi-join, using ray casting over a grid index.

A point is inside a ring if a ray cast east from it crosses an odd number of the ring's edges, and
only edges at the point's latitude can be crossed. Boundaries are therefore indexed by grid cell:
for each overlapping ring, a cell stores the few edges that a ray from inside it can cross. Each
point is joined to a single cell and tested there, so points are never duplicated or re-aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.operators.lookups import join_lookup
from letwatch.session import materialize

# Caps the grid resolution, however detailed the boundaries are.
MAX_CELLS_PER_AXIS = 1_000


def with_containing_zone(
    points: DataFrame, boundaries: DataFrame, point_id: str
) -> DataFrame:
    """Add the `zone` whose boundary contains each point, taking the lowest if several match.

    `points` has `longitude` and `latitude`, which are treated as planar coordinates. `boundaries`
    has `zone`, a unique `boundary_id`, and `parts` as returned by `sources.boundaries.read_polygons`.
    """
    edges = materialize(_build_edges(boundaries), "outline-edges")
    width, height = _estimate_cell_size(edges)
    x, y = F.col("longitude"), F.col("latitude")
    joined = join_lookup(
        points.withColumns({"column": F.floor(x / width), "band": F.floor(y / height)}),
        _build_grid_index(edges, width, height),
        ["column", "band"],
        spread_by=point_id,
    )

    def intersects_ray(edge: Column) -> Column:
        x1, y1, x2, y2 = (edge[name] for name in ("x1", "y1", "x2", "y2"))
        return ((y1 > y) != (y2 > y)) & (
            x < x1 + F.try_divide(y - y1, y2 - y1) * (x2 - x1)
        )

    containing_rings = F.filter(
        "rings", lambda ring: F.size(F.filter(ring["edges"], intersects_ray)) % 2 == 1
    )
    containing_polygons = F.array_except(
        F.filter("around", lambda ring: ring["ring_no"] == 0)["polygon"],
        F.filter("around", lambda ring: ring["ring_no"] > 0)["polygon"],
    )
    return joined.withColumn("around", containing_rings).select(
        *points.columns, F.array_min(containing_polygons)["zone"].alias("zone")
    )


def _build_edges(boundaries: DataFrame) -> DataFrame:
    """Explode the boundaries into one row per edge, closing any unclosed rings."""
    ring = F.col("ring")
    longitudes = F.transform(ring, lambda point: point[0])

    def build_edge(start: Column, index: Column) -> Column:
        end = F.get(ring, (index + 1) % F.size(ring))
        coordinates = {"x1": start[0], "y1": start[1], "x2": end[0], "y2": end[1]}
        return F.struct(*(value.alias(name) for name, value in coordinates.items()))

    return (
        boundaries.select(
            "zone", "boundary_id", F.posexplode("parts").alias("part_no", "rings")
        )
        .select(
            F.struct("zone", "boundary_id", "part_no").alias("polygon"),
            F.posexplode("rings").alias("ring_no", "ring"),
        )
        .withColumn("ring_width", F.array_max(longitudes) - F.array_min(longitudes))
        .select(
            "polygon", "ring_no", "ring_width", F.inline(F.transform(ring, build_edge))
        )
    )


def _estimate_cell_size(edges: DataFrame) -> tuple[float, float]:
    """Size cells to hold few edges: a sixth of the mean ring width by the mean edge height."""

    def clamp_to_min_size(size: Column, axis: str) -> Column:
        return F.greatest(size, (F.max(axis) - F.min(axis)) / MAX_CELLS_PER_AXIS)

    width, height = edges.agg(
        clamp_to_min_size(F.avg("ring_width") / 6, "x1"),
        clamp_to_min_size(F.avg(F.abs(F.col("y2") - F.col("y1"))), "y1"),
    ).first()
    return width or 1.0, height or 1.0


def _build_grid_index(edges: DataFrame, width: float, height: float) -> DataFrame:
    """Return one row per cell that overlaps a ring, with its `rings` minus edges west of the cell."""

    def explode_cell_range(low: Column, high: Column, step: float) -> Column:
        return F.explode(F.sequence(F.floor(low / step), F.floor(high / step)))

    def may_intersect_ray(edge: Column) -> Column:
        return F.floor(F.greatest(edge["x1"], edge["x2"]) / width) >= F.col("column")

    return (
        edges.withColumn(
            "band",
            explode_cell_range(F.least("y1", "y2"), F.greatest("y1", "y2"), height),
        )
        .groupBy("polygon", "ring_no", "band")
        .agg(
            F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"),
            F.min(F.least("x1", "x2")).alias("west"),
            F.max(F.greatest("x1", "x2")).alias("east"),
        )
        .withColumn("column", explode_cell_range(F.col("west"), F.col("east"), width))
        .withColumn("edges", F.filter("edges", may_intersect_ray))
        .groupBy("column", "band")
        .agg(F.collect_list(F.struct("polygon", "ring_no", "edges")).alias("rings"))
    )
