"""Queries for short-let supply, rents and the relationship between them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.analysis import estimates, rents, scorecards, series, supply
from letwatch.operators import listings
from letwatch.operators.timeline import distinct_dates, get_latest_date
from letwatch.plans import report
from letwatch.plans.warehouse import Warehouse
from letwatch.settings import DEFAULTS, Settings
from letwatch.sinks.store import TableStore


def market_report(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all sections of the market and licence analysis and return their row counts.

    All sections use a consistent view of the data, as of the dates in `settings`.
    """
    warehouse = Warehouse.open(spark, data_dir, settings)
    sections = report.market_report(warehouse, TableStore.at_or_scratch(spark, target))
    counts = (
        section_df.agg(F.lit(name).alias("section"), F.count("*").alias("row_count"))
        for name, section_df in sections.items()
    )
    return reduce(DataFrame.union, counts)


def listing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count, entire-home share and mean price per area and quarter."""
    return listings.listing_kpis(Warehouse.open(spark, data_dir)["listing_facts"])


def host_concentration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of supply operated by large hosts per snapshot.

    Listings with a null host count towards supply but are never grouped as a host.
    """
    facts = Warehouse.open(spark, data_dir, settings)["listing_facts"]
    return supply.host_concentration(facts, settings.rules)


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing entries and exits between consecutive snapshots.

    A returning listing counts as a new entry. The first snapshot has no entries or exits.
    """
    return supply.listing_churn(Warehouse.open(spark, data_dir).snapshots())


def exits_by_host_size(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exit rates per snapshot and host size (one, a few or many listings).

    This shows whether supply concentration is driven by private hosts leaving the market.
    """
    warehouse = Warehouse.open(spark, data_dir, settings)
    snapshots = distinct_dates(warehouse.snapshots())
    return supply.exits_by_host_size(
        warehouse["listing_facts"], snapshots, settings.rules
    )


def area_month_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily calendars into available nights per snapshot, area and upcoming month."""
    warehouse = Warehouse.open(spark, data_dir)
    return supply.area_month_availability(
        warehouse["stage_calendar"], warehouse["listing_facts"]
    )


def calendar_pickup(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count nights that became unavailable between snapshots, per area and licence category.

    This distinguishes supply that is let from supply that is only advertised. Calendars do not
    record whether an unavailable night was booked or blocked.
    """
    warehouse = Warehouse.open(spark, data_dir, settings)
    return supply.calendar_pickup(warehouse["stage_calendar"], warehouse.categories())


def registered_licence_activity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each licence in force as of the latest snapshot by its use in listings.

    The status is 'advertised' if a listing declares it in its registered area, 'unconfirmed' if
    it is declared only elsewhere, 'withdrawn' if it was declared only in earlier snapshots, and
    'never_declared' otherwise.
    """
    warehouse = Warehouse.open(spark, data_dir, settings)
    latest_date = get_latest_date(warehouse.snapshots())
    published = warehouse["numbered_editions"].filter(
        F.col("edition") <= F.lit(latest_date)
    )
    edition = F.lit(get_latest_date(published, "edition"))
    licences = warehouse["registry_licences"].filter(F.col("edition") == edition)
    return supply.registered_licence_activity(
        licences, warehouse["declarations"], latest_date
    )


def rent_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rent values that the publisher added, revised or withdrew between extractions.

    Values are compared numerically. Duplicates within an extraction resolve to the maximum value.
    """
    return rents.rent_revisions(Warehouse.from_raw(spark, data_dir)["rent_stats"])


def approx_distinct_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and host counts per quarter at area, district and city level.

    The standard error is under 1%. A host in several areas of a district counts once there.
    """
    warehouse = Warehouse.open(spark, data_dir)
    return estimates.approx_distinct_supply(
        warehouse["stage_listings"], warehouse["area_mapping"]
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly price quintiles, which are robust to outliers, per snapshot and area."""
    return estimates.approx_price_quantiles(
        Warehouse.open(spark, data_dir)["listing_facts"]
    )


def registry_trend(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return city-wide totals of registered case files and bed places per edition."""
    return supply.registry_trend(
        Warehouse.open(spark, data_dir, settings)["registry_by_area"]
    )


def registry_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case file entries, re-entries and exits per registry edition.

    `old_filings` separates late registrations of old applications from new applications.
    """
    return supply.registry_turnover(Warehouse.open(spark, data_dir)["stage_registry"])


def macro_series_index(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebase city rent, case files and advertised dwellings to 100 in the base quarter."""
    city_series = _macro_series(Warehouse.open(spark, data_dir, settings))
    return series.rebase_series(city_series, settings.dates.index_base_quarter)


def series_endpoints(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first and last observation of each city-wide series."""
    return series.series_endpoints(
        _macro_series(Warehouse.open(spark, data_dir, settings))
    )


def rent_growth(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute annual rent growth before and after the rent cap, per area and city-wide."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return rents.rent_growth(
        warehouse["rent_by_area_quarter"], warehouse["area_mapping"], settings.dates
    )


def top_rent_areas(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten areas by rent per square metre, with their growth rates."""
    return rents.top_rent_areas(rent_growth(spark, data_dir, settings=settings))


def area_scorecard(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rent, supply, compliance and registered licence metrics per area.

    Areas below the minimum listing count are excluded, as their shares are too noisy to compare.
    """
    snapshot = settings.dates.scorecard_snapshot
    warehouse = Warehouse.open(spark, data_dir, settings).on_snapshots(snapshot)
    return scorecards.area_scorecard(
        warehouse.categories(),
        warehouse["rent_by_area_quarter"],
        warehouse["registry_licences"],
        warehouse["area_mapping"],
        settings,
    )


def top_seasonal_areas(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten scorecard areas by share of seasonal lets."""
    return scorecards.top_seasonal_areas(
        area_scorecard(spark, data_dir, settings=settings)
    )


def rent_rank_correlation(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the rank correlation between area rents and each short-let supply metric.

    `rho` is Spearman's coefficient over the scorecard areas where both values are non-null.
    """
    return scorecards.rent_rank_correlation(
        area_scorecard(spark, data_dir, settings=settings)
    )


def district_scorecard(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return metrics from all four sources for every district, ranked by descending rent."""
    snapshot = settings.dates.scorecard_snapshot
    warehouse = Warehouse.open(spark, data_dir, settings).on_snapshots(snapshot)
    return scorecards.district_scorecard(
        warehouse.categories(),
        warehouse["rent_by_district_quarter"],
        warehouse["registry_by_area"],
        warehouse["dwellings_by_district"],
        warehouse["area_mapping"],
        settings.dates,
    )


def tourist_pressure_ranking(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank areas per quarter to show where entire-home short lets and rising rents coincide."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    return rents.tourist_pressure_ranking(
        warehouse["listing_facts"], warehouse["rent_by_area_quarter"]
    )


def rent_pressure_regression(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Regress area rents on the number of entire-home short lets for each quarter."""
    ranking = tourist_pressure_ranking(spark, data_dir, settings=settings)
    return rents.rent_pressure_regression(ranking)


def _macro_series(warehouse: Warehouse) -> DataFrame:
    return series.macro_series(
        warehouse["rent_by_area_quarter"],
        warehouse["registry_by_area"],
        warehouse["dwellings_by_district"],
    )
