"""Queries for map layers and their underlying tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letwatch.analysis import maps
from letwatch.plans.warehouse import Warehouse
from letwatch.settings import DEFAULTS, Settings
from letwatch.sinks.layers import MapStore
from letwatch.sources import boundaries


def listing_map_detail(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return map and inspection attributes for each listing in the configured last snapshot.

    Listings with a null latitude are excluded but still count towards their host's portfolio.
    """
    warehouse = Warehouse.open(spark, data_dir, settings).on_snapshots(
        settings.dates.last_snapshot
    )
    return maps.listing_map_detail(
        warehouse.categorised_facts(), warehouse["area_mapping"]
    )


def licence_map_export(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write listings as GeoJSON points with display labels, one layer per licence category."""
    features = maps.listing_features(
        listing_map_detail(spark, data_dir, settings=settings)
    )
    return MapStore.at_or_scratch(spark, target).replace_layers(
        "licence_map", features, "category"
    )


def boundary_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the official area and district boundaries from WKT to GeoJSON.

    Interior rings and multipolygon parts are preserved. Rows whose WKT is not a polygon are
    kept with a null geometry.
    """
    boundaries_df = Warehouse.open(spark, data_dir)["area_boundaries"]
    return boundaries.to_geojson(boundaries.read_polygons(boundaries_df))


def rent_by_official_code(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return area and district rents for the configured quarter, keyed by boundary code."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return maps.rent_by_official_code(
        warehouse["rent_by_area_quarter"],
        warehouse["rent_by_district_quarter"],
        warehouse["area_mapping"],
        settings.dates.rent_quarter,
    )


def rent_class_breaks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the breaks for the five rent classes shared by the area and district maps."""
    return maps.rent_class_breaks(
        rent_by_official_code(spark, data_dir, settings=settings)
    )


def rent_choropleth(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write boundaries as GeoJSON with their rent and rent class, one layer per level.

    Boundaries without rent data are kept so that the map has no gaps.
    """
    zone_rents = rent_by_official_code(spark, data_dir, settings=settings)
    features = maps.rent_choropleth(boundary_geojson(spark, data_dir), zone_rents)
    return MapStore.at_or_scratch(spark, target).replace_layers(
        "rent_map", features, "layer"
    )


def listing_boundary_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's declared area with the official area containing its coordinates.

    Published coordinates are obfuscated, so some mismatches near boundaries are expected.
    """
    warehouse = Warehouse.open(spark, data_dir)
    polygons = boundaries.read_polygons(warehouse["area_boundaries"])
    return maps.listing_boundary_check(
        warehouse["listing_facts"], polygons, warehouse["area_mapping"]
    )


def unmapped_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an area for each unmapped neighbourhood name from its listings' coordinates.

    Use this to update the mapping when `check_mapping_coverage` fails.
    """
    warehouse = Warehouse.open(spark, data_dir)
    polygons = boundaries.read_polygons(warehouse["area_boundaries"])
    return maps.unmapped_name_suggestions(
        warehouse["listing_facts"], polygons, warehouse["area_mapping"]
    )
