"""Queries that backfill each streaming job from a stored table in several micro-batches.

Rerunning a job with the same `target` resumes it from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letwatch.plans.warehouse import Warehouse
from letwatch.settings import DEFAULTS, Settings
from letwatch.sinks.store import TableStore
from letwatch.streaming.jobs import JOBS

BATCHES = 3


def stream_listing_upsert(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Upsert each listing's latest state as raw rows arrive."""
    return _run_backfill("latest_listings", spark, data_dir, target)


def stream_price_changes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Detect price changes as rows arrive, updating them for late snapshots and corrections."""
    return _run_backfill("live_price_changes", spark, data_dir, target)


def stream_area_kpis(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Update the listing KPIs per area and quarter after every micro-batch."""
    return _run_backfill("live_area_kpis", spark, data_dir, target)


def stream_licence_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Alert on each incoming listing that is non-compliant under the registry then in force.

    Each load of a listing is re-evaluated. Exact duplicates produce a single alert.
    """
    return _run_backfill("licence_alerts", spark, data_dir, target, settings)


def stream_registry_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Repair and ingest registry files as they land, and return the totals per edition."""
    return _run_backfill("licence_registry", spark, data_dir, target, settings)


def _run_backfill(
    name: str,
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    warehouse = Warehouse.open(spark, data_dir, settings)
    job = JOBS[name](TableStore.at_or_scratch(spark, target), warehouse)
    job.backfill(TableStore(spark, data_dir), BATCHES)
    return job.read()
