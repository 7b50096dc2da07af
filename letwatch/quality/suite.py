"""Data quality check suites for the warehouse inputs and the tables built from them."""

from __future__ import annotations

from letwatch.operators.licences import LICENCE_TYPES
from letwatch.operators.listings import ROOM_TYPES
from letwatch.operators.staging import MONTHLY_RENT, RENT_PER_M2
from letwatch.quality.checks import (
    AcceptedValues,
    Check,
    Coverage,
    Grain,
    InRange,
    Relationship,
    Required,
    Unique,
)
from letwatch.settings import City
from letwatch.sources.tables import (
    LINEAGE_COLUMNS,
    AREA_MAPPING_TABLE,
    LOAD_METADATA_COLUMNS,
)

MAPPING_COVERAGE = Coverage(
    "stage_listings", "neighbourhood", AREA_MAPPING_TABLE, tolerated_share=0.01
)
# All staged listing columns that `data_checks` reads, directly or through the listing fact table.
CHECKED_LISTING_COLUMNS = {
    *("listing_id", "neighbourhood", "room_type"),
    *LOAD_METADATA_COLUMNS,
    *LINEAGE_COLUMNS,
}


def data_checks(city: City) -> list[Check]:
    """Return the checks that catch bad source files and bad edits to the area mapping."""
    return [
        Unique(AREA_MAPPING_TABLE, "area_id"),
        Unique(AREA_MAPPING_TABLE, "neighbourhood"),
        Unique(AREA_MAPPING_TABLE, "area_label"),
        Required("stage_listings", "listing_id"),
        Required("stage_listings", "neighbourhood"),
        Unique("stage_listings", "listing_id", newest_snapshot_only=True),
        Grain("stage_listings", ("listing_id", "snapshot_date")),
        AcceptedValues("stage_listings", "room_type", ROOM_TYPES),
        Relationship("stage_listings", "neighbourhood", AREA_MAPPING_TABLE),
        MAPPING_COVERAGE,
        Required("stage_calendar", "listing_id"),
        Required("stage_calendar", "calendar_date"),
        Grain("stage_calendar", ("listing_id", "calendar_date", "snapshot_date")),
        Required("stage_rent", "metric_name"),
        Required("stage_rent", "period_id"),
        Required("stage_rent", "territory_id"),
        Grain("stage_rent", ("stat_id", "period_id", "territory_id")),
        AcceptedValues("stage_rent", "metric_name", (MONTHLY_RENT, RENT_PER_M2)),
        Required("stage_registry", "case_file"),
        InRange("stage_registry", "longitude", *city.longitudes, per=("edition",)),
        InRange("stage_registry", "latitude", *city.latitudes, per=("edition",)),
        Required("stage_dwellings", "census_district"),
        Grain("stage_dwellings", ("census_district", "period")),
        # Some case files are published without an area code or area name.
        Required("registry_located", "area_id", severity="warn"),
        Required("registry_licences", "area_id", severity="warn"),
        InRange("registry_licences", "licence_number", low=1, per=("edition",)),
        Relationship("registry_licences", "area_id", AREA_MAPPING_TABLE),
        Relationship("registry_by_area", "area_id", AREA_MAPPING_TABLE),
        Relationship("listing_facts", "area_id", AREA_MAPPING_TABLE),
        Relationship("rent_by_area_quarter", "area_id", AREA_MAPPING_TABLE),
        Relationship("rent_by_district_quarter", "district_id", AREA_MAPPING_TABLE),
    ]


def build_checks() -> list[Check]:
    """Return the checks a build runs on top of `data_checks` and each stored table's key check."""
    required_columns = (
        "area_id",
        "neighbourhood",
        "area_label",
        "district_id",
        "district_label",
    )
    return [
        *(Required(AREA_MAPPING_TABLE, column) for column in required_columns),
        Unique(AREA_MAPPING_TABLE, "area_code"),
        Required("registry_located", "case_file"),
        Relationship("listing_facts", "property_type_id", "dim_property_type"),
        AcceptedValues("listing_licence_checks", "licence_type", LICENCE_TYPES),
    ]
