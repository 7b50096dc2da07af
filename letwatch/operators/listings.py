"""Build the listing fact table and the supply indicators derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.operators.dimensions import property_type_id, with_area_attributes
from letwatch.operators.timeline import (
    deduplicate_by_latest_load,
    deduplicate_wide_rows,
)

# Room types used in the source listings.
ENTIRE_HOME = "Entire home/apt"
ROOM_TYPES = (ENTIRE_HOME, "Private room", "Shared room", "Hotel room")

# Default area id for listings whose neighbourhood is missing from the mapping.
UNMAPPED = ""

FACT_KEY = ("listing_id", "snapshot_date")
_PASSTHROUGH_COLUMNS = (
    "neighbourhood listing_name room_type host_id host_since latitude longitude accommodates "
    "bedrooms beds price minimum_nights maximum_nights availability_30 availability_60 "
    "availability_90 availability_365 number_of_reviews first_review last_review "
    "review_scores_rating instant_bookable licence"
).split()


def is_entire_home() -> Column:
    return F.col("room_type") == ENTIRE_HOME


def snapshot_quarter() -> Column:
    return F.trunc("snapshot_date", "quarter").alias("quarter_start")


def deduplicate_listings(staged: DataFrame) -> DataFrame:
    """Keep the most recently loaded row for each listing and snapshot."""
    return deduplicate_by_latest_load(staged, *FACT_KEY)


def with_area(listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add `area_id` by exact match on the neighbourhood name."""
    return with_area_attributes(listings, mapping, "neighbourhood", "area_id").fillna(
        {"area_id": UNMAPPED}
    )


def listing_facts(staged: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return one typed row per listing and snapshot, with area and property type foreign keys."""
    return _to_facts(deduplicate_listings(staged), mapping)


def wide_listing_facts(staged: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build `listing_facts` for jobs that read every column, adding a scan to reduce shuffling."""
    return _to_facts(deduplicate_wide_rows(staged, *FACT_KEY), mapping)


def _to_facts(deduplicated: DataFrame, mapping: DataFrame) -> DataFrame:
    return with_area(deduplicated, mapping).select(
        *FACT_KEY,
        "area_id",
        property_type_id().alias("property_type_id"),
        *_PASSTHROUGH_COLUMNS,
    )


def listing_kpis(facts: DataFrame) -> DataFrame:
    """Compute the distinct listing count, entire-home share and mean price per area and quarter."""
    # Summing as decimals is exact, so the mean does not depend on the order of the rows.
    price_total = F.sum("price").cast("double")
    return facts.groupBy("area_id", snapshot_quarter()).agg(
        F.count_distinct("listing_id").alias("active_listings"),
        (F.count_if(is_entire_home()) / F.count("*")).alias("entire_home_share"),
        F.try_divide(price_total, F.count("price")).alias("mean_price"),
    )


def fact_drift(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Count missing and stale incremental fact rows per snapshot, compared with a full rebuild."""
    value_columns = [name for name in full.columns if name not in FACT_KEY]
    stored = incremental.select(*FACT_KEY, F.struct(*value_columns).alias("stored"))
    return (
        full.join(stored, list(FACT_KEY), "left")
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("full_rows"),
            F.count("stored").alias("incremental_rows"),
            F.count_if(F.col("stored").isNull()).alias("missing_rows"),
            # Struct comparison treats null fields as equal.
            F.count_if(F.col("stored") != F.struct(*value_columns)).alias("stale_rows"),
        )
        .withColumn("needs_refresh", F.col("missing_rows") + F.col("stale_rows") > 0)
    )
