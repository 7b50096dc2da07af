"""Parse the GeoJSON neighbourhood map that comes with each listing snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.sources import json_documents

_FEATURES_SCHEMA = (
    "features array<struct<neighbourhood: string, neighbourhood_group: string, "
    "geometry_type: string, geometry_geojson: string>>"
)


def parse_maps(maps: DataFrame) -> DataFrame:
    """Parse each map's `features`, setting `error` if it is not an object with a features list."""
    geojson_df = maps.select("snapshot_date", "geojson")
    error = F.when(F.col("features").isNull(), "not a JSON object with a features list")
    df = json_documents.parse_documents(
        geojson_df, json_documents.map_features, _FEATURES_SCHEMA
    )
    return df.withColumn("error", error)


def read_outlines(df: DataFrame) -> DataFrame:
    """Explode parsed maps into one row per feature, numbered from 1, with names and GeoJSON."""
    features_df = df.select(
        "snapshot_date", F.posexplode("features").alias("position", "feature")
    )
    return features_df.select(
        "snapshot_date", (F.col("position") + 1).alias("feature_no"), "feature.*"
    )
