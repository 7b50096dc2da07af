"""Map datasets: listing point features and rent choropleths."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.functions.json_text import KEEP_NULLS, geojson_feature
from letwatch.functions.text import NULL_PLACEHOLDER, format_display_number, html_escape
from letwatch.operators.containment import with_containing_zone
from letwatch.operators.dimensions import distinct_districts, with_area_attributes
from letwatch.operators.licences import USAGE_COLUMNS, licence_label, with_licence_usage
from letwatch.operators.listings import FACT_KEY, UNMAPPED
from letwatch.operators.lookups import with_group_size
from letwatch.operators.timeline import filter_by_date
from letwatch.session import materialize

TITLE_LENGTH = 60
RENT_CLASSES = 5
# Allow for floating-point interpolation error when a rent equals a class break.
_BREAK_TOLERANCE = 1e-9


def listing_map_detail(snapshot: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return listings that have coordinates, enriched with area, licence and host attributes.

    `snapshot` is a single verified and categorised snapshot of the listing fact table.
    """
    point_cols = ["listing_id", "latitude", "longitude", "listing_name"]
    listing_cols = ["room_type", "accommodates", "minimum_nights", "price", "licence"]
    registry_cols = ["licence_number", "in_registry", "registered_places", "distance_m"]
    group_cols = ["snapshot_date", "area_id", "host_id", "category"]
    listings = materialize(
        snapshot.select(*point_cols, *listing_cols, *registry_cols, *group_cols),
        "map-listings",
    )
    with_host_counts = with_group_size(
        with_licence_usage(listings),
        ["host_id"],
        "host_listings",
        spread_by="listing_id",
        among=listings,
    )
    host_cols = ["host_id", "host_listings"]
    return (
        with_area_attributes(with_host_counts, mapping, "area_id", "area_label")
        .filter(F.col("latitude").isNotNull())
        .fillna({"area_label": ""})
        .select(
            *point_cols,
            "area_label",
            *listing_cols,
            *registry_cols,
            *USAGE_COLUMNS,
            *host_cols,
            "category",
        )
    )


def listing_features(listing_details: DataFrame) -> DataFrame:
    """Format each listing's display fields and embed them in a GeoJSON point `feature`."""
    name = F.col("listing_name")
    title = F.when(name != "", name).otherwise(F.col("listing_id").cast("string"))
    licence_fields = {
        "in_registry_text": F.when(F.col("in_registry"), "sí").otherwise("no"),
        "registered_places_text": format_display_number(F.col("registered_places")),
        "distance_text": format_display_number(F.col("distance_m"), " m"),
        "sharing_listings_text": format_display_number(F.col("sharing_listings")),
        "sharing_hosts_text": format_display_number(F.col("sharing_hosts")),
    }
    has_licence_number = F.col("licence_number").isNotNull()
    properties = F.struct(
        "listing_id",
        "category",
        html_escape(title).substr(1, TITLE_LENGTH).alias("title"),
        "area_label",
        "room_type",
        format_display_number(F.col("price"), " $").alias("price_text"),
        format_display_number(F.col("minimum_nights")).alias("minimum_nights_text"),
        format_display_number(F.col("accommodates")).alias("accommodates_text"),
        licence_label(F.col("licence")).alias("licence_label"),
        format_display_number(F.col("host_listings")).alias("host_listings_text"),
        *(
            F.when(has_licence_number, text).otherwise(NULL_PLACEHOLDER).alias(column)
            for column, text in licence_fields.items()
        ),
    )
    point = F.struct(
        F.lit("Point").alias("type"),
        F.array("longitude", "latitude").alias("coordinates"),
    )
    return listing_details.withColumn("properties", properties).select(
        "properties.*",
        geojson_feature(F.to_json(point, KEEP_NULLS), F.col("properties")).alias(
            "feature"
        ),
    )


def rent_by_official_code(
    area_rents: DataFrame, district_rents: DataFrame, mapping: DataFrame, quarter: date
) -> DataFrame:
    """Return a quarter's rents for mapped areas and districts, keyed by boundary layer and code."""

    def build_layer(level: str, rents: DataFrame, territories: DataFrame) -> DataFrame:
        return (
            filter_by_date(rents, quarter, "quarter_start")
            .join(territories, f"{level}_id")
            .select(
                F.lit(level).alias("layer"),
                F.col(f"{level}_code").alias("code"),
                F.col(f"{level}_label").alias("zone_label"),
                "rent_per_m2",
                "rent_monthly",
            )
        )

    return build_layer("area", area_rents, mapping).union(
        build_layer("district", district_rents, distinct_districts(mapping))
    )


def rent_class_breaks(zone_rents: DataFrame) -> DataFrame:
    """Return exact quantile breaks for equal-frequency bins over areas and districts combined."""
    return _compute_class_breaks(zone_rents).select(
        F.posexplode("breaks").alias("break_no", "break_value")
    )


def rent_choropleth(boundaries: DataFrame, zone_rents: DataFrame) -> DataFrame:
    """Return every boundary with its rent, rent class and a GeoJSON `feature` containing both."""
    rent = F.col("rent_per_m2")
    inner_breaks = F.slice("breaks", 2, RENT_CLASSES - 1)
    breaks_at_or_below = F.filter(
        inner_breaks, lambda edge: rent >= edge - _BREAK_TOLERANCE
    )
    property_cols = [
        "boundary_id",
        "layer",
        "code",
        "zone_label",
        "rent_per_m2",
        "rent_monthly",
    ]
    feature = geojson_feature(
        F.col("geometry_geojson"), F.struct(*property_cols, "rent_class")
    )
    return (
        boundaries.join(zone_rents, ["layer", "code"], "left")
        .fillna({"zone_label": NULL_PLACEHOLDER})
        .withColumn("breaks", _compute_class_breaks(zone_rents).scalar())
        .withColumn("rent_class", F.when(rent != 0, 1 + F.size(breaks_at_or_below)))
        .select(*property_cols, "rent_class", feature.alias("feature"))
    )


def listing_boundary_check(
    facts: DataFrame, polygons: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Compare each listing's declared area to the area containing its coordinates, per snapshot."""
    return _with_containing_zone(facts, polygons, mapping).select(
        *FACT_KEY,
        "area_id",
        F.col("zone").alias("located_area_id"),
        (F.col("zone") == F.col("area_id")).alias("agrees"),
    )


def unmapped_name_suggestions(
    facts: DataFrame, polygons: DataFrame, mapping: DataFrame
) -> DataFrame:
    """For each unmapped neighbourhood name, suggest the most frequent containing area.

    Ties go to the lowest area id. `agreeing_share` is that area's share of spatially matched rows.
    """
    unmapped = facts.filter(
        (F.col("area_id") == UNMAPPED) & (F.col("neighbourhood") != "")
    )
    matched_count = F.when(F.col("zone").isNotNull(), F.col("count"))
    sort_key = F.when(matched_count.isNotNull(), F.struct(-matched_count, "zone"))
    return (
        _with_containing_zone(unmapped, polygons, mapping)
        .groupBy("neighbourhood", "zone")
        .count()
        .groupBy("neighbourhood")
        .agg(
            F.sum("count").alias("fact_rows"),
            F.min_by("zone", sort_key).alias("suggested_area_id"),
            (F.max(matched_count) / F.sum(matched_count)).alias("agreeing_share"),
        )
    )


def _with_containing_zone(
    facts: DataFrame, polygons: DataFrame, mapping: DataFrame
) -> DataFrame:
    """Add a `zone` column with the mapped area that contains each listing."""
    area_polygons = polygons.filter(F.col("layer") == "area").join(
        mapping.select(
            F.col("area_code").alias("code"), F.col("area_id").alias("zone")
        ),
        "code",
    )
    return with_containing_zone(facts, area_polygons, "listing_id")


def _compute_class_breaks(zone_rents: DataFrame) -> DataFrame:
    """Compute the rent class breaks as exact percentiles.

    Exact percentiles hold all values in memory, but the row count is bounded by the area mapping.
    """
    probabilities = [i / RENT_CLASSES for i in range(RENT_CLASSES + 1)]
    return zone_rents.agg(F.percentile("rent_per_m2", probabilities).alias("breaks"))
