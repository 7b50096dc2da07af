"""Queries for the data quality report and the violations of each check type."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.plans.warehouse import Warehouse
from letwatch.quality import checks, freshness, results
from letwatch.quality.suite import (
    CHECKED_LISTING_COLUMNS,
    MAPPING_COVERAGE,
    data_checks,
)
from letwatch.settings import DEFAULTS, Settings
from letwatch.sinks.store import TableStore

# Reference time for the study's freshness checks. The scheduled run uses the current time.
STUDY_CLOSED_AT = datetime(2026, 11, 1)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Run all data quality checks and write each result as pass, warn or error.

    Errors are logged as an overall failure and, if `strict`, raised after the report is written.
    Warnings are neither logged as a failure nor raised.
    """
    warehouse = Warehouse.open(spark, data_dir, settings)
    warehouse.compute_once("stage_listings", CHECKED_LISTING_COLUMNS)
    warehouse.compute_once("stage_registry")
    outcomes = results.run_checks(spark, warehouse, data_checks(settings.city))
    store = TableStore.at_or_scratch(spark, target)
    report = store.replace(
        results.QUALITY_REPORT, results.build_quality_report(spark, outcomes)
    )
    results.report_errors(outcomes, strict=strict)
    return report


def check_required_values(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return row and null counts for every required column, including those that pass."""
    warehouse = Warehouse.open(spark, data_dir, settings)
    counts = (
        checks.null_counts(
            warehouse[table], [check.column for check in table_checks]
        ).select(F.lit(table).alias("table_name"), "*")
        for table, table_checks in results.group_by_table(
            _get_checks_of_kind(checks.Required, settings)
        ).items()
    )
    return reduce(DataFrame.union, counts)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the area mapping and duplicate listings in the latest snapshot."""
    return _find_violations(checks.Unique, spark, data_dir)


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate composite keys in the staging tables, e.g. from overlapping loads."""
    return _find_violations(checks.Grain, spark, data_dir)


def check_accepted_values(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find room types and rent metrics that are not among the accepted values."""
    return _find_violations(checks.AcceptedValues, spark, data_dir, settings)


def check_ranges(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find registry coordinates outside the city and licence numbers below 1, per edition."""
    return _find_violations(checks.InRange, spark, data_dir, settings)


def check_relationships(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find area and district names and IDs that are missing from the area mapping."""
    return _find_violations(checks.Relationship, spark, data_dir, settings)


def check_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that 99% of listings in the latest snapshot have a mapped neighbourhood."""
    return MAPPING_COVERAGE.measure(Warehouse.open(spark, data_dir))


def source_freshness(
    spark: SparkSession, data_dir: str, *, now: datetime = STUDY_CLOSED_AT
) -> DataFrame:
    """Return the age of each raw table's last load at `now`, with a pass, warn or error status."""
    return freshness.source_freshness(Warehouse.from_raw(spark, data_dir), now)


def _get_checks_of_kind(
    kind: type[checks.Check], settings: Settings
) -> list[checks.Check]:
    return [check for check in data_checks(settings.city) if type(check) is kind]


def _find_violations(
    kind: type[checks.Check],
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    warehouse = Warehouse.open(spark, data_dir, settings)
    return results.list_violations(warehouse, _get_checks_of_kind(kind, settings))
