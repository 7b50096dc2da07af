"""Parse official area and district boundaries, published as WKT."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.functions import casts


def _bracketed_list(item_pattern: str) -> str:
    return rf"\({item_pattern}(?:,{item_pattern})*+\)"


_RING_PATTERN = _bracketed_list(rf"{casts.DECIMAL_NUMBER}\s++{casts.DECIMAL_NUMBER}")
_POLYGON_PATTERN = _bracketed_list(_RING_PATTERN)
_GEOMETRY_PATTERN = (
    f"POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON{_bracketed_list(_POLYGON_PATTERN)}"
)


def read_polygons(boundaries: DataFrame) -> DataFrame:
    """Parse each boundary into `parts`: nested polygons, rings and points; null for invalid WKT."""
    wkt = F.col("wkt")
    geom_type = F.when(wkt.startswith("MULTI"), "MultiPolygon").otherwise("Polygon")
    return (
        boundaries.withColumn(
            "wkt", F.regexp_replace("geometria_wgs84", r"\s*+([(),])\s*+", "$1")
        )
        .withColumn(
            "geometry_type",
            F.when(casts.is_full_match(wkt, _GEOMETRY_PATTERN), geom_type),
        )
        .select(
            "boundary_id",
            "layer",
            casts.parse_unsigned(F.col("official_code"), "int").alias("code"),
            "geometry_type",
            F.when(F.col("geometry_type").isNotNull(), _parse_wkt_polygons(wkt)).alias(
                "parts"
            ),
        )
    )


def to_geojson(polygons: DataFrame) -> DataFrame:
    """Serialize each boundary to GeoJSON and count its polygons, rings and points."""
    geom_type = F.col("geometry_type")
    parts = F.col("parts")

    def serialize_geometry(coordinates: Column) -> Column:
        return F.to_json(
            F.struct(geom_type.alias("type"), coordinates.alias("coordinates"))
        )

    return polygons.select(
        "boundary_id",
        "layer",
        "code",
        "geometry_type",
        F.when(geom_type == "Polygon", serialize_geometry(parts[0]))
        .when(geom_type == "MultiPolygon", serialize_geometry(parts))
        .alias("geometry_geojson"),
        F.array_size(parts).alias("polygons"),
        F.array_size(F.flatten(parts)).alias("rings"),
        F.array_size(F.flatten(F.flatten(parts))).alias("points"),
    )


def _parse_wkt_polygons(wkt: Column) -> Column:
    """Parse WKT into nested arrays. It must be well-formed, with no spaces around punctuation."""

    def parse_ring(ring: Column) -> Column:
        return F.transform(
            F.split(ring, ","), lambda xy: F.split(xy, r"\s+").cast("array<double>")
        )

    body = F.regexp_replace(wkt, r"\A[A-Z]+\(+|\)+\z", "")
    return F.transform(
        F.split(body, r"\)\),\(\("),
        lambda poly: F.transform(F.split(poly, r"\),\("), parse_ring),
    )
