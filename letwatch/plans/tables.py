"""Warehouse table definitions: inputs, keys and storage layouts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from letwatch.operators import (
    dimensions,
    history,
    licences,
    listings,
    mart,
    registry,
    staging,
    statistics,
)
from letwatch.operators.listings import FACT_KEY
from letwatch.settings import Settings
from letwatch.sinks.store import Layout

FACTS = "listing_facts"
HISTORY = "listing_history_replay"
LICENCE_CHECKS = "listing_licence_checks"


@dataclass(frozen=True)
class Table:
    """A table built by calling `derive` on its `inputs`. Without a `key`, it is only a view."""

    name: str
    derive: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    # Sort columns for the stored table. Defaults to `key`.
    sort_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    # Dimensions that are not inputs, but that consumers join to this table.
    used_with: tuple[str, ...] = ()
    # Tables whose failed checks block this one in a gated build. Defaults to its dependencies.
    gated_by: tuple[str, ...] = ()
    # Takes the same inputs and returns the rows that `derive` cannot parse.
    rejects: Callable[..., DataFrame] | None = None
    # Returns the same rows as `derive`, but is cheaper when all columns are written.
    derive_whole: Callable[..., DataFrame] | None = None
    # The leading sort column, if `derive` only uses windows partitioned by it. Range-partitioning
    # the input on that column lets the windows and the output sort share a single shuffle.
    windowed_by: str | None = None
    # A table with the same rows as this view. Once stored, it is read instead of the view.
    same_as: str | None = None

    @property
    def layout(self) -> Layout:
        return Layout(self.sort_by or self.key, self.partition_by)


def star_schema(spark: SparkSession, settings: Settings) -> list[Table]:
    """Return the tables that a build produces, in dependency order."""
    city, dates = settings.city, settings.dates
    return [
        Table(
            "stage_listings",
            staging.stage_listings,
            inputs=("listings",),
            rejects=staging.rejected_listings,
        ),
        Table(
            "stage_calendar",
            staging.stage_calendar,
            inputs=("listing_calendar",),
            rejects=staging.rejected_calendar_days,
        ),
        Table("stage_rent", partial(staging.stage_rent, city=city), ("rent_stats",)),
        Table(
            "stage_registry",
            partial(staging.stage_registry, city=city),
            ("licence_registry",),
        ),
        Table("stage_dwellings", staging.stage_dwellings, ("tourist_dwellings",)),
        Table(
            "registry_located",
            registry.registry_located,
            ("stage_registry", "area_mapping"),
        ),
        Table(
            "dim_geography",
            partial(dimensions.dim_geography, city=city),
            inputs=("area_mapping",),
            key=("area_id",),
        ),
        Table(
            "dim_date",
            partial(
                dimensions.dim_date, spark, dates.calendar_start, dates.calendar_end
            ),
            key=("calendar_date",),
        ),
        Table(
            "dim_property_type",
            dimensions.dim_property_type,
            inputs=("stage_listings",),
            key=("property_type_id",),
        ),
        Table(
            "listing_facts",
            listings.listing_facts,
            inputs=("stage_listings", "area_mapping"),
            key=FACT_KEY,
            sort_by=("area_id", "listing_id"),
            partition_by=("snapshot_date",),
            derive_whole=listings.wide_listing_facts,
        ),
        Table(
            "rent_by_area_quarter",
            statistics.rent_by_area_quarter,
            inputs=("stage_rent",),
            key=("area_id", "quarter_start"),
        ),
        Table(
            "rent_by_district_quarter",
            statistics.rent_by_district_quarter,
            inputs=("stage_rent",),
            key=("district_id", "quarter_start"),
        ),
        Table(
            "registry_licences",
            registry.registry_licences,
            inputs=("registry_located",),
            key=("edition", "licence_number"),
        ),
        Table(
            "registry_by_area",
            registry.registry_by_area,
            inputs=("registry_located",),
            key=("area_id", "edition"),
        ),
        Table(
            "dwellings_by_district",
            partial(statistics.dwellings_by_district, city=city),
            inputs=("stage_dwellings", "area_mapping"),
            key=("district_id", "period"),
        ),
        Table(
            "listing_licence_checks",
            licences.listing_licence_checks,
            inputs=("declarations", "registry_licences", "numbered_editions"),
            key=("snapshot_date", "listing_id"),
            sort_by=("listing_id",),
            partition_by=("snapshot_date",),
            used_with=("dim_property_type",),
        ),
        Table(
            "listing_history_replay",
            history.replay_history,
            inputs=("listing_facts",),
            key=("listing_id", "valid_from"),
            # Uses only staged columns from the fact table, so unmapped areas need not block it.
            gated_by=("stage_listings",),
            windowed_by="listing_id",
        ),
        Table(
            "price_changes",
            history.price_changes,
            inputs=("listing_history_replay",),
            key=("listing_id", "changed_at"),
            windowed_by="listing_id",
        ),
        Table(
            "area_quarter_mart",
            mart.area_quarter_mart,
            inputs=("listing_facts", "rent_by_area_quarter"),
            key=("area_id", "quarter_start"),
            used_with=("dim_property_type",),
        ),
    ]


def shared_views(settings: Settings) -> list[Table]:
    """Return intermediate views shared by tables and analyses. Builds do not report on them."""
    return [
        Table("numbered_editions", registry.numbered_editions, ("stage_registry",)),
        # The raw listings have every snapshot date that the staged ones have, and need no parsing.
        Table(
            "editions_in_force",
            registry.collect_registry_as_of,
            ("listings", "numbered_editions"),
        ),
        Table(
            "declarations",
            partial(licences.with_parsed_licence, city=settings.city),
            inputs=("listing_facts",),
        ),
        # Not deduplicated, so frequent licence numbers can be identified without a shuffle.
        Table(
            "staged_declarations",
            partial(licences.with_parsed_licence, city=settings.city),
            inputs=("stage_listings",),
        ),
        Table(
            "declarations_with_sharing",
            licences.with_licence_usage,
            inputs=("declarations", "staged_declarations"),
        ),
        # Verification may shuffle listings by licence, so these views avoid a prior shuffle by key.
        Table(
            "facts_in_place",
            listings.wide_listing_facts,
            inputs=("stage_listings", "area_mapping"),
            same_as=FACTS,
        ),
        Table(
            "declarations_in_place",
            partial(licences.with_parsed_licence, city=settings.city),
            inputs=("facts_in_place",),
        ),
        Table(
            "verified_facts",
            licences.with_verification_low_shuffle,
            inputs=(
                "declarations_in_place",
                "registry_licences",
                "editions_in_force",
                "staged_declarations",
            ),
        ),
    ]
