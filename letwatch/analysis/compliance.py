"""Distribution of listings across compliance categories, and changes over time.

`categories` has one verified row per listing and snapshot, with `category` and `irregular` columns.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letwatch.analysis.sharing import shared_licence_groups
from letwatch.functions.measures import percent, value_on_date
from letwatch.operators.dimensions import with_area_attributes
from letwatch.operators.licences import (
    CATEGORIES,
    NATIONAL_NON_TOURIST,
    is_impossible_number,
)
from letwatch.operators.listings import UNMAPPED
from letwatch.operators.lookups import with_group_size, join_lookup
from letwatch.operators.timeline import date_sequence
from letwatch.session import materialize
from letwatch.settings import Rules

DELISTED = "gone"


def category_mix(categories: DataFrame) -> DataFrame:
    """Return listing counts and percentages per snapshot and category, including zero counts."""
    counts = [F.count_if(F.col("category") == name).alias(name) for name in CATEGORIES]
    return (
        categories.groupBy("snapshot_date")
        .agg(F.count("*").alias("total"), *counts)
        .unpivot(["snapshot_date", "total"], list(CATEGORIES), "category", "listings")
        .withColumn("share_pct", percent(F.col("listings"), F.col("total")))
        .drop("total")
    )


def category_transitions(
    categories: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count listings present on `start_date` by their category on that date and on `end_date`.

    Category pairs with no listings get a count of 0.
    """
    transitions = (
        categories.filter(F.col("snapshot_date").isin(start_date, end_date))
        .groupBy("listing_id")
        .agg(
            value_on_date("category", "snapshot_date", start_date).alias(
                "from_category"
            ),
            value_on_date("category", "snapshot_date", end_date).alias("to_category"),
        )
        .filter(F.col("from_category").isNotNull())
        .fillna({"to_category": DELISTED})
    )
    category_pairs = (
        categories.sparkSession.range(1, numPartitions=1)
        .select(F.explode(F.lit(list(CATEGORIES))).alias("from_category"))
        .withColumn("to_category", F.explode(F.lit([*CATEGORIES, DELISTED])))
    )
    return (
        transitions.unionByName(category_pairs, allowMissingColumns=True)
        .groupBy("from_category", "to_category")
        .agg(F.count("listing_id").alias("listings"))
    )


def seasonal_let_watch(categories: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Count seasonal lets and their transitions to and from unlicensed, per area and snapshot.

    `snapshots` can be any DataFrame that contains all snapshot dates.
    """
    category = F.col("category")
    prev_category = F.col("was")
    window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    is_seasonal = category == "seasonal"
    is_national = F.col("licence_type") == NATIONAL_NON_TOURIST
    counts_by_last_seen = (
        categories.withColumns(
            {
                "was": F.lag(category).over(window),
                "seen": F.lag("snapshot_date").over(window),
            }
        )
        .groupBy("area_id", "snapshot_date", "seen")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_seasonal).alias("seasonal"),
            F.count_if(is_seasonal & is_national).alias("national"),
            F.count_if(is_seasonal & (prev_category == "unlicensed")).alias("moved_in"),
            F.count_if(
                (category == "unlicensed") & (prev_category == "seasonal")
            ).alias("moved_out"),
        )
    )

    def sum_since_previous_snapshot(count_col: str) -> Column:
        prev_date = F.col("previous_date")
        count = F.when(F.col("seen") == prev_date, F.col(count_col)).when(
            prev_date.isNotNull(), 0
        )
        return F.sum(count).alias(count_col)

    return (
        counts_by_last_seen.join(
            F.broadcast(date_sequence(snapshots)), "snapshot_date", "left"
        )
        .groupBy("area_id", "snapshot_date")
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("seasonal").alias("seasonal"),
            percent(F.sum("seasonal"), F.sum("listings")).alias("seasonal_pct"),
            F.sum("national").alias("seasonal_national"),
            sum_since_previous_snapshot("moved_in"),
            sum_since_previous_snapshot("moved_out"),
        )
    )


def unregistered_licence_reasons(
    categories: DataFrame, registry: DataFrame, rules: Rules
) -> DataFrame:
    """Count unregistered licences per snapshot and reason: impossible, revoked or never registered.

    `registry` can be any DataFrame with `edition` and `licence_number` columns.
    """
    # Impossible numbers need no lookup, and excluding them bounds the lookup table's size.
    first_editions = (
        registry.filter(~is_impossible_number(rules))
        .groupBy("licence_number")
        .agg(F.min("edition").alias("first_edition"))
    )
    unregistered = join_lookup(
        categories.filter(~F.col("in_registry")),
        first_editions,
        ["licence_number"],
        spread_by="listing_id",
    )
    reason = (
        F.when(is_impossible_number(rules), "impossible")
        .when(F.col("first_edition") < F.col("edition"), "revoked")
        .otherwise("not_registered")
    )
    return unregistered.groupBy("snapshot_date", reason.alias("reason")).agg(
        F.count("*").alias("listings"),
        F.count_distinct("licence_number").alias("licence_numbers"),
        F.count_distinct("host_id").alias("hosts"),
    )


def inspection_worklist(
    snapshot: DataFrame, mapping: DataFrame, rules: Rules
) -> DataFrame:
    """Return listings whose licence number is impossible or shared by multiple hosts at one site.

    `snapshot` is a single snapshot of `categories`, with coordinates.
    """
    id_cols = ["listing_id", "licence_number", "host_id", "area_id"]
    declarations = snapshot.filter(F.col("licence_number").isNotNull())
    declarations = materialize(
        declarations.select(*id_cols, "category", "room_type", "longitude", "latitude"),
        "numbered",
    )
    same_site_licences = (
        shared_licence_groups(declarations, rules)
        .filter(F.col("pattern") == "possible_duplicate")
        .select("licence_number", "pattern")
    )
    reason = F.coalesce(
        F.when(F.col("category") == "nonexistent", "nonexistent_number"),
        F.when(F.col("pattern").isNotNull(), "shared_on_site"),
    )
    flagged = (
        join_lookup(
            declarations, same_site_licences, ["licence_number"], spread_by="listing_id"
        )
        .select(*id_cols, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
    with_host_counts = with_group_size(
        flagged, ["host_id"], "host_flagged", spread_by="listing_id"
    )
    return (
        with_area_attributes(with_host_counts, mapping, "area_id", "district_id")
        .fillna({"district_id": UNMAPPED})
        .select(
            "listing_id",
            "reason",
            "licence_number",
            "host_id",
            "host_flagged",
            "area_id",
            "district_id",
        )
    )


def over_capacity_listings(snapshot: DataFrame) -> DataFrame:
    """Return verified listings that accommodate more guests than their licensed capacity.

    No dwelling is licensed for zero guests, so a `registered_places` of 0 is treated as unknown.
    """
    guests = F.col("accommodates")
    capacity = F.col("registered_places")
    id_cols = ["listing_id", "licence_number", "host_id", "area_id"]
    return snapshot.filter((capacity > 0) & (guests > capacity)).select(
        *id_cols, guests, capacity, (guests - capacity).alias("excess_guests")
    )
