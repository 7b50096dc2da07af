"""Short-let supply, host concentration and churn."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.functions.measures import percent
from letwatch.operators.listings import FACT_KEY, UNMAPPED
from letwatch.operators.timeline import (
    key_appearances,
    date_sequence,
    deduplicate_by_latest_load,
    latest_per_snapshot,
    turnover,
    with_exits,
    with_previous_elements,
)
from letwatch.settings import Rules

# Minimum years between filing and entering the registry for a case file to count as an old filing.
OLD_FILING_YEARS = 2


def host_concentration(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return listing and host counts per snapshot, and the percentage of listings from large hosts.

    Listings with a null host are excluded from the percentage.
    """
    portfolio_size = F.col("portfolio")
    known_host_listings = F.when(F.col("host_id").isNotNull(), portfolio_size)
    large_host_listings = F.when(
        known_host_listings >= rules.large_host_listings, portfolio_size
    ).otherwise(0)
    return (
        facts.groupBy("snapshot_date", "host_id")
        .agg(F.count("*").alias("portfolio"))
        .groupBy("snapshot_date")
        .agg(
            F.sum(portfolio_size).alias("listings"),
            F.count("host_id").alias("hosts"),
            percent(F.sum(large_host_listings), F.sum(known_host_listings)).alias(
                "large_host_pct"
            ),
        )
    )


def listing_churn(listings: DataFrame) -> DataFrame:
    """Count listings per snapshot, with entries and exits since the previous snapshot."""
    return turnover(
        key_appearances(listings, "listing_id", "snapshot_date"), "snapshot_date"
    ).select(
        "snapshot_date",
        F.col("present").alias("listings"),
        (F.col("first_entries") + F.col("returned")).alias("entries"),
        "exits",
    )


def exits_by_host_size(
    facts: DataFrame, snapshot_dates: Sequence[date], rules: Rules
) -> DataFrame:
    """Count listings per snapshot and host size, and how many are absent from the next snapshot."""
    portfolio_size = F.col("portfolio")
    host_size = (
        F.when(F.col("host_id").isNull(), "unknown")
        .when(portfolio_size >= rules.large_host_listings, "large")
        .when(portfolio_size > 1, "small")
        .otherwise("single")
    )
    return (
        with_exits(facts, snapshot_dates)
        .groupBy("snapshot_date", "host_id")
        .agg(F.count("*").alias("portfolio"), F.count_if("exited").alias("gone"))
        .groupBy("snapshot_date", host_size.alias("host_size"))
        .agg(
            F.count("host_id").alias("hosts"),
            F.sum(portfolio_size).alias("listings"),
            F.sum("gone").alias("exits"),
            percent(F.sum("gone"), F.sum(portfolio_size)).alias("exit_pct"),
        )
    )


def registry_turnover(staged_registry: DataFrame) -> DataFrame:
    """Count new, returning and removed case files per edition, and old filings among new ones."""
    # Case file ids have the format district-year-serial.
    filing_year = F.regexp_extract("case_file", r"\A[^-]*-([0-9]{4})(?:-|\z)", 1)
    is_old = (filing_year != "") & (
        F.year("edition") - filing_year.try_cast("int") >= OLD_FILING_YEARS
    )
    appearances = key_appearances(staged_registry, "case_file", "edition")
    return turnover(appearances, "edition", old_filings=is_old).withColumnRenamed(
        "present", "case_files"
    )


def registry_trend(registry_by_area: DataFrame) -> DataFrame:
    """Roll up area-level case files and bed places to city totals per edition."""
    return registry_by_area.groupBy("edition").agg(
        F.sum("case_files").alias("case_files"), F.sum("places").alias("places")
    )


def area_month_availability(staged_calendar: DataFrame, facts: DataFrame) -> DataFrame:
    """Count listed and available nights per snapshot, area and upcoming month.

    Daily rows are pre-aggregated by month, which makes the join input about 30 times smaller.
    """
    monthly_availability = (
        deduplicate_by_latest_load(staged_calendar, *FACT_KEY, "calendar_date")
        .groupBy(*FACT_KEY, F.trunc("calendar_date", "month").alias("month_start"))
        .agg(
            F.count("is_available").alias("known"),
            F.count_if("is_available").alias("free"),
        )
    )
    return (
        monthly_availability.join(
            facts.select(*FACT_KEY, "area_id"), list(FACT_KEY), "left"
        )
        .fillna({"area_id": UNMAPPED})
        .groupBy("snapshot_date", "area_id", "month_start")
        .agg(
            F.count("*").alias("listings"),
            F.sum("known").alias("known_nights"),
            F.sum("free").alias("free_nights"),
            F.try_divide(F.sum("free"), F.sum("known")).alias("free_share"),
        )
    )


def calendar_pickup(staged_calendar: DataFrame, categories: DataFrame) -> DataFrame:
    """Count upcoming nights that became unavailable or available since the previous snapshot.

    Results are grouped by snapshot, area and category. The calendar is shuffled once: all loads of
    a listing and night are collected into an array whose size scales with the number of snapshots.
    Nights are pre-aggregated by listing before the join.
    """
    loads = F.collect_set(F.struct("snapshot_date", "loaded_at", "is_available"))
    was_available = F.col("earlier.is_available")
    is_available = F.col("later.is_available")
    night_counts = {
        "compared_nights": F.count("*"),
        "free_before": F.count_if(was_available),
        "taken_nights": F.count_if(was_available & ~is_available),
        "released_nights": F.count_if(is_available & ~was_available),
    }
    by_listing = (
        staged_calendar.filter(F.col("calendar_date") >= F.col("snapshot_date"))
        .groupBy("listing_id", "calendar_date")
        .agg(loads.alias("loads"))
        .withColumn("loads", latest_per_snapshot(F.col("loads")))
        .select(
            "listing_id",
            F.inline(with_previous_elements(F.col("loads"), "later", "earlier")),
        )
        .filter(was_available.isNotNull() & is_available.isNotNull())
        .withColumn("previous_date", F.col("earlier.snapshot_date"))
        .groupBy("listing_id", "later.snapshot_date", "previous_date")
        .agg(*(count.alias(name) for name, count in night_counts.items()))
        .join(
            F.broadcast(date_sequence(staged_calendar)),
            ["snapshot_date", "previous_date"],
        )
    )
    return (
        by_listing.join(
            categories.select(*FACT_KEY, "area_id", "category"), list(FACT_KEY), "left"
        )
        .fillna({"area_id": UNMAPPED, "category": ""})
        .groupBy("snapshot_date", "area_id", "category")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("taken_nights") > 0).alias("listings_taken"),
            *(F.sum(name).alias(name) for name in night_counts),
        )
        .withColumn("pickup_share", F.try_divide("taken_nights", "free_before"))
    )


def registered_licence_activity(
    registry_edition: DataFrame,
    declarations: DataFrame,
    latest_snapshot_date: date | None,
) -> DataFrame:
    """Classify each licence in a registry edition by its current and past use in listings.

    Declarations are aggregated by licence number before the join, so placeholder numbers do not
    cause skew.
    """
    is_current = F.col("snapshot_date") == F.lit(latest_snapshot_date)
    licence_usage = declarations.groupBy("licence_number").agg(
        F.count_if(is_current).alias("listings"),
        F.max("snapshot_date").alias("last_declared"),
        F.collect_set(F.when(is_current, F.col("area_id"))).alias("areas"),
    )
    status = (
        F.when(F.array_contains("areas", F.col("area_id")), "advertised")
        .when(F.col("listings") > 0, "unconfirmed")
        .when(F.col("last_declared").isNotNull(), "withdrawn")
        .otherwise("never_declared")
    )
    return (
        registry_edition.select("licence_number", "edition", "area_id", "places")
        .join(licence_usage, "licence_number", "left")
        .fillna({"listings": 0})
        .withColumn("status", status)
        .drop("areas")
    )
