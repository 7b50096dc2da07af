"""GeoJSON feature serialisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def geojson_feature(geometry: Column, properties: Column) -> Column:
    """Build a GeoJSON Feature from a geometry JSON string and a struct of properties."""
    return F.concat(
        F.lit('{"type":"Feature","geometry":'),
        F.coalesce(geometry, F.lit("null")),
        F.lit(',"properties":'),
        F.to_json(properties, KEEP_NULLS),
        F.lit("}"),
    )
