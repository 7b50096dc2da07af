"""Queries that validate declared licences and detect licence sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.analysis import compliance, estimates, sharing
from letwatch.operators import licences
from letwatch.operators.listings import FACT_KEY
from letwatch.plans.warehouse import Warehouse
from letwatch.settings import DEFAULTS, Settings


def declared_licences(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each listing's declared licence number and type, with usage counts for the number."""
    declarations = Warehouse.open(spark, data_dir, settings)[
        "declarations_with_sharing"
    ]
    return declarations.select(
        *FACT_KEY, "licence_number", "licence_type", *licences.USAGE_COLUMNS
    )


def licence_usage(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the listings and hosts that use each declared licence number, per snapshot."""
    return licences.licence_usage(
        Warehouse.open(spark, data_dir, settings)["declarations"]
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's licence text as a short label that is safe to display."""
    label = licences.licence_label(F.col("licence")).alias("licence_label")
    return Warehouse.open(spark, data_dir)["listing_facts"].select(*FACT_KEY, label)


def licence_categories(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify listings per snapshot as valid, nonexistent, seasonal, unregistered or unlicensed.

    All categories except valid and seasonal are `irregular`. See `docs/tables.md` for the rules.
    """
    categories = Warehouse.open(spark, data_dir, settings).categories()
    return categories.select(*FACT_KEY, "area_id", "category", "irregular")


def category_mix(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distribution of listings across compliance categories for each snapshot."""
    return compliance.category_mix(
        Warehouse.open(spark, data_dir, settings).categories()
    )


def category_transitions(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the category transition matrix from the study's first snapshot to its last.

    Every pair of categories has a row. Listings missing from the last snapshot are labelled 'gone'.
    """
    snapshot_dates = (settings.dates.first_snapshot, settings.dates.last_snapshot)
    warehouse = Warehouse.open(spark, data_dir, settings).on_snapshots(*snapshot_dates)
    return compliance.category_transitions(warehouse.categories(), *snapshot_dates)


def seasonal_let_watch(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track the shift in supply towards seasonal lets by area and snapshot.

    Seasonal lets need no tourist licence, so `moved_in` and `moved_out` count the listings that
    switched between unlicensed and seasonal since the previous snapshot.
    """
    warehouse = Warehouse.open(spark, data_dir, settings)
    return compliance.seasonal_let_watch(warehouse.categories(), warehouse.snapshots())


def unregistered_licence_reasons(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reasons declared licence numbers are missing from the registry, per snapshot.

    A number is 'impossible' if it was never issued, 'revoked' if it appears in an earlier edition,
    and 'not_registered' otherwise.
    """
    warehouse = Warehouse.open(spark, data_dir, settings)
    return compliance.unregistered_licence_reasons(
        warehouse.categories(), warehouse["stage_registry"], settings.rules
    )


def inspection_worklist(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the listings in the latest snapshot to prioritise for inspection, with the reason.

    A listing is flagged if its licence number was never issued or is used by multiple hosts at one
    site. `host_flagged` is the number of flagged listings run by the same host.
    """
    warehouse = Warehouse.open(spark, data_dir, settings).on_newest_snapshot()
    return compliance.inspection_worklist(
        warehouse.categorised_facts(), warehouse["area_mapping"], settings.rules
    )


def over_capacity_listings(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return listings in the latest snapshot that accept more guests than their licensed capacity.

    These can still be categorised as 'valid', since that only requires a registered licence number.
    """
    warehouse = Warehouse.open(spark, data_dir, settings).on_newest_snapshot()
    return compliance.over_capacity_listings(warehouse.categories())


def shared_licence_groups(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the licence numbers shared by listings in the latest snapshot, with their pattern.

    Sharing patterns distinguish a copied number from a flat let by the room; see `docs/tables.md`.
    """
    warehouse = Warehouse.open(spark, data_dir, settings).on_newest_snapshot()
    return sharing.shared_licence_groups(warehouse["declarations"], settings.rules)


def shared_licence_patterns(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count shared licences and their listings by sharing pattern."""
    groups = shared_licence_groups(spark, data_dir, settings=settings)
    return sharing.shared_licence_patterns(groups)


def shared_licence_sites(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster each registered licence's listings in the latest snapshot into distinct sites.

    Returns one row per listing. A site is a connected component of listings close enough to be in
    the same building. A licence covers one dwelling, so `licence_sites` above 1 is suspicious.
    """
    warehouse = Warehouse.open(spark, data_dir, settings).on_newest_snapshot()
    return sharing.shared_licence_sites(warehouse["verified_facts"], settings.rules)


def host_licence_networks(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find networks of host accounts that declare the same registered licences.

    Returns one row per host with a registered number. Linking hosts transitively by shared numbers,
    across all snapshots, can reveal a single operator behind many accounts.
    """
    return sharing.host_licence_networks(
        Warehouse.open(spark, data_dir, settings).categories()
    )


def approx_frequent_licences(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find frequent licence numbers, which indicate placeholders or widespread copying.

    A number is frequent if it appears on at least 0.5% of a snapshot's listings that declare a
    number. Counts are approximate, to within 0.1% of those listings.
    """
    declarations = Warehouse.open(spark, data_dir, settings)["declarations"]
    return estimates.approx_frequent_licences(declarations)
