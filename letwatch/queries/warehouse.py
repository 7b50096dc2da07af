"""Queries that build individual star schema tables or the full warehouse."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.analysis.totals import snapshot_totals
from letwatch.operators import listings, registry
from letwatch.operators.timeline import get_latest_date
from letwatch.plans.build import build
from letwatch.plans.incremental import ListingHistory, extend_listing_facts
from letwatch.plans.ingest import read_landed_tables
from letwatch.plans.refresh import refresh
from letwatch.plans.tables import FACTS, HISTORY, LICENCE_CHECKS
from letwatch.plans.warehouse import Warehouse
from letwatch.quality.results import require_key
from letwatch.session import summary_frame
from letwatch.settings import DEFAULTS, Settings
from letwatch.sinks.store import TableStore
from letwatch.sources.tables import AREA_MAPPING_TABLE, read_input

# Timestamp of the fact table's first incremental load.
FIRST_INCREMENTAL_RUN = datetime(2026, 4, 1)


def quarterly_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the scheduled pipeline from landed files to area KPIs and return the refreshed mart.

    Loads every landed source, rebuilds and validates every table, and checks freshness. Failed
    steps are retried, interrupted runs resume, and concurrent runs on one `target` are rejected.
    """
    inputs = TableStore(spark, data_dir)
    store = TableStore.at_or_scratch(spark, target)
    lookups = (
        {}
        if inputs.is_same_as(store)
        else {AREA_MAPPING_TABLE: read_input(inputs, AREA_MAPPING_TABLE)}
    )
    refresh(store, read_landed_tables(inputs), lookups, settings, start_from=inputs)
    return store.read("area_quarter_mart")


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    only: str | None = None,
) -> DataFrame:
    """Build and validate all tables, or the one named by `only`, and return their row counts.

    Failed checks are written to the quality report and do not block the build.
    """
    store = TableStore.at_or_scratch(spark, target)
    warehouse = Warehouse(
        TableStore(spark, data_dir), settings, built=store if only else None
    )
    counts = [
        (outcome.table, outcome.row_count)
        for outcome in build(warehouse, store, only=only)
    ]
    return summary_frame(spark, counts, "table_name string, row_count bigint")


def gated_build(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build with quality gates and return each table's status: ok, warned, failed or skipped.

    Tables downstream of a failed table are skipped and keep their previous version, so bad data
    does not reach the mart. Warnings are non-blocking.
    """
    warehouse = Warehouse.from_raw(spark, data_dir, settings)
    outcomes = build(warehouse, TableStore.at_or_scratch(spark, target), gated=True)
    return summary_frame(
        spark,
        [
            (outcome.table, outcome.status, outcome.failed_checks)
            for outcome in outcomes
        ],
        "table_name string, status string, failed_checks bigint",
    )


def advance_warehouse(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    first_run: datetime = FIRST_INCREMENTAL_RUN,
    full_refresh: bool = False,
) -> DataFrame:
    """Incrementally update a stored warehouse and return its table totals per snapshot.

    New snapshots are appended to the listing fact table and merged into the history. Licence
    checks, price changes and the mart derive from those, so late-arriving rows require a
    `full_refresh`. A `target` with no warehouse is bootstrapped from rows loaded before
    `first_run`.
    """
    warehouse = Warehouse.from_raw(spark, data_dir, settings)
    store = TableStore.at_or_scratch(spark, target)
    if not full_refresh and not store.is_complete(FACTS):
        build(warehouse.loaded_before(first_run), store)
    build(warehouse, store, incremental=not full_refresh)
    tables = (FACTS, LICENCE_CHECKS, HISTORY, "price_changes", "area_quarter_mart")
    return snapshot_totals(*map(store.read, tables))


def stage_listings(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Cast the raw listings to typed columns, quarantining and logging rows with an invalid ID.

    Other unparseable values become null. Duplicates are kept for the quality checks to detect.
    """
    return _stage_with_rejects("stage_listings", spark, data_dir, target)


def stage_calendar(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Cast the raw daily calendar, quarantining and logging rows with an invalid ID or date."""
    return _stage_with_rejects("stage_calendar", spark, data_dir, target)


def stage_rent(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest rent statistics extraction with typed columns and named metrics."""
    return Warehouse.from_raw(spark, data_dir, settings)["stage_rent"]


def stage_registry(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cast the raw licence registry to typed columns and drop placeholder rows.

    A licence number is extracted only if the entire licence field matches the licence pattern.
    """
    return Warehouse.from_raw(spark, data_dir, settings)["stage_registry"]


def stage_dwellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw tourist-dwelling statistics to typed columns."""
    return Warehouse.from_raw(spark, data_dir)["stage_dwellings"]


def area_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each spelling of an area name in the registry to an official area.

    Matching ignores case, accents and punctuation, and treats '?' or '.' as a wildcard for a
    corrupted letter. If `candidates` exceeds one, the match is ambiguous and the lowest area ID
    is used.
    """
    warehouse = Warehouse.from_raw(spark, data_dir)
    return registry.area_name_matches(
        warehouse["stage_registry"], warehouse["area_mapping"]
    )


def registry_located(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each registry row's area by official code, falling back to name."""
    return Warehouse.from_raw(spark, data_dir, settings)["registry_located"]


def registry_as_of(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the registry edition in force as of each listing snapshot date.

    This is the latest edition with licence numbers on or before that date, or null if none exists.
    """
    warehouse = Warehouse.from_raw(spark, data_dir, settings)
    as_of = registry.registry_as_of(
        warehouse["stage_listings"], warehouse["numbered_editions"]
    )
    return as_of.drop("numbered_rows")


def dim_geography(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the geography dimension, covering areas, districts and the city."""
    return _stored("dim_geography", spark, data_dir, target, settings)


def dim_property_type(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the property and room type dimension and validate that its surrogate keys are unique.

    Each key is a hash of the two types only, so fact references stay valid across rebuilds.
    """
    dimension = _stored("dim_property_type", spark, data_dir, target)
    require_key(dimension, "dim_property_type", "property_type_id")
    return dimension


def listing_facts(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the full listing fact table, with one row per listing and snapshot.

    Listings are deduplicated by keeping the entire row from the latest load. Listings with an
    unmapped neighbourhood are kept, with the area set to ''.
    """
    return _stored("listing_facts", spark, data_dir, target)


def listing_facts_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    first_run: datetime = FIRST_INCREMENTAL_RUN,
) -> DataFrame:
    """Load the listing fact table incrementally: once as of `first_run`, then twice on all data.

    Each run appends only snapshots newer than those stored, so late-arriving rows for stored
    snapshots are missing until a full refresh.
    """
    warehouse = Warehouse.from_raw(spark, data_dir)
    store = TableStore.at_or_scratch(spark, target)
    extend_listing_facts(warehouse.loaded_before(first_run), store)
    extend_listing_facts(warehouse, store)
    return extend_listing_facts(warehouse, store)


def incremental_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incremental fact table drift per snapshot, to show when a full refresh is needed.

    Compares a full rebuild with the fact table stored in `data_dir`, falling back to the result
    of `listing_facts_incremental` if none exists.
    """
    rebuilt = Warehouse.from_raw(spark, data_dir)
    existing = Warehouse.open(spark, data_dir)
    stored = (
        existing[FACTS]
        if existing.is_built(FACTS)
        else listing_facts_incremental(spark, data_dir)
    )
    return listings.fact_drift(rebuilt[FACTS], stored)


def latest_snapshot(
    spark: SparkSession, data_dir: str, *, snapshot: date | None = None
) -> DataFrame:
    """Return the listing facts for `snapshot`, defaulting to the latest snapshot."""
    warehouse = Warehouse.open(spark, data_dir)
    return warehouse.on_snapshots(snapshot or get_latest_date(warehouse.snapshots()))[
        "listing_facts"
    ]


def listing_history_replay(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 listing history, rebuilt from all snapshots.

    A change in price, room type or annual availability opens a new version. A listing's absence
    from a snapshot does not close its current version.
    """
    return _stored("listing_history_replay", spark, data_dir, target)


def listing_history_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    snapshot: date | None = None,
) -> DataFrame:
    """Merge one snapshot (the latest by default) into the stored listing history.

    A target with no history is first backfilled from the earlier snapshots.
    """
    staged = Warehouse.from_raw(spark, data_dir)["stage_listings"]
    snapshot = snapshot or get_latest_date(staged)
    history = ListingHistory(TableStore.at_or_scratch(spark, target))
    if history.merged_through is None:
        history.replay(staged.filter(F.col("snapshot_date") < F.lit(snapshot)))
    history.merge(staged, snapshot)
    return history.read()


def price_changes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Write every change in a listing's nightly price.

    Each price is compared with the last non-null price, so changes are still detected across
    snapshots with missing prices.
    """
    return _stored("price_changes", spark, data_dir, target)


def rent_by_area_quarter(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the monthly rent and rent per square metre for each area and quarter."""
    return _stored("rent_by_area_quarter", spark, data_dir, target, settings)


def rent_by_district_quarter(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the published rents for each district and quarter."""
    return _stored("rent_by_district_quarter", spark, data_dir, target, settings)


def registry_licences(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write one row per registry edition and licence number.

    This is the lookup table for declared licence numbers. Several case files can share a number.
    """
    return _stored("registry_licences", spark, data_dir, target, settings)


def registry_by_area(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write case file, licence and bed place counts per area and edition.

    Case file counts are available for every edition, but licence and bed place counts only for
    editions that publish those fields.
    """
    return _stored("registry_by_area", spark, data_dir, target, settings)


def dwellings_by_district(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the advertised tourist dwellings for each of the city's districts."""
    return _stored("dwellings_by_district", spark, data_dir, target, settings)


def listing_licence_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write every declared licence, validated against the edition in force on its snapshot date.

    One row per listing and snapshot records whether the number is registered, whether the area
    matches, the distance to the registered location, and how many listings and hosts share it.
    """
    return _stored("listing_licence_checks", spark, data_dir, target, settings)


def area_quarter_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write short-let supply and residential rent per area and quarter, with their deltas.

    An area has a row for each quarter with listings or rent data. Deltas are relative to the
    area's previous row, even if the quarters are not consecutive.
    """
    return _stored("area_quarter_mart", spark, data_dir, target, settings)


def _stored(
    name: str,
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    warehouse = Warehouse.from_raw(spark, data_dir, settings)
    return warehouse.store(name, TableStore.at_or_scratch(spark, target))


def _stage_with_rejects(
    table: str, spark: SparkSession, data_dir: str, target: str | None
) -> DataFrame:
    warehouse = Warehouse.from_raw(spark, data_dir)
    warehouse.report_rejects(table, TableStore.at_or_scratch(spark, target))
    return warehouse[table]
