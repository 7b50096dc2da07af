"""Approximate aggregations using mergeable sketches.

Tasks shuffle fixed-size summaries instead of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.operators.dimensions import with_area_attributes
from letwatch.operators.listings import UNMAPPED, snapshot_quarter

# 2^14 registers give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
PRICE_PERCENTILES = (20, 40, 60, 80)


def approx_distinct_supply(staged_listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Estimate distinct listings and hosts per quarter at area, district and city level.

    HyperLogLog sketches are built once per area, then merged to roll up to districts and the city.
    """

    def build_territory_struct(level: str, territory_id: Column) -> Column:
        return F.struct(
            F.lit(level).alias("geo_level"), territory_id.alias("territory_id")
        )

    geo_levels = F.array(
        build_territory_struct("area", F.col("area_id")),
        build_territory_struct("district", F.col("district_id")),
        build_territory_struct("city", F.lit("")),
    )
    return (
        with_area_attributes(
            staged_listings, mapping, "neighbourhood", "area_id", "district_id"
        )
        .fillna(UNMAPPED, ["area_id", "district_id"])
        .groupBy(snapshot_quarter(), "area_id", "district_id")
        .agg(
            F.hll_sketch_agg("listing_id", HLL_PRECISION).alias("listings"),
            F.hll_sketch_agg("host_id", HLL_PRECISION).alias("hosts"),
        )
        .select("*", F.inline(geo_levels))
        .groupBy("quarter_start", "geo_level", "territory_id")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("listings")).alias(
                "listings_estimate"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("hosts_estimate"),
        )
    )


def approx_price_quantiles(facts: DataFrame) -> DataFrame:
    """Return the min, max and approximate quintiles of nightly price per snapshot and area."""
    probabilities = [percentile / 100 for percentile in PRICE_PERCENTILES]
    quantiles = F.percentile_approx("price", probabilities, QUANTILE_ACCURACY)
    return (
        facts.filter(F.col("price").isNotNull())
        .groupBy("snapshot_date", "area_id")
        .agg(
            F.count("*").alias("priced_listings"),
            F.min("price").alias("min_price"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(PRICE_PERCENTILES)),
            F.max("price").alias("max_price"),
        )
    )


def approx_frequent_licences(
    declarations: DataFrame, share: float = 0.005
) -> DataFrame:
    """Find licence numbers declared by at least `share` of listings with a number, per snapshot.

    A frequent-items sketch with 50 / `share` counters has an error below 7% of the threshold.
    Filtering at 90% of the threshold therefore keeps every frequent number and none whose true
    count is below 80% of the threshold.
    """
    max_items_tracked = math.ceil(50 / share)
    k = math.ceil(1 / (0.8 * share))
    top_k = F.call_function(
        "approx_top_k", F.col("licence_number"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        declarations.filter(F.col("licence_number").isNotNull())
        .groupBy("snapshot_date")
        .agg(top_k.alias("top"), F.count("*").alias("numbered_listings"))
        .select(
            "snapshot_date",
            F.inline("top").alias("licence_number", "listings_estimate"),
            "numbered_listings",
        )
        .filter(F.col("listings_estimate") >= 0.9 * share * F.col("numbered_listings"))
    )
