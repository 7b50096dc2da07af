"""Streaming jobs, keyed by output table name."""

from __future__ import annotations

from letwatch.streaming.area_kpis import AreaKpis
from letwatch.streaming.feeds import StreamingJob
from letwatch.streaming.licence_alerts import LicenceAlerts
from letwatch.streaming.listings import LatestListings, PriceChanges
from letwatch.streaming.registry_ingest import RegistryIngest

JOBS: dict[str, type[StreamingJob]] = {
    job.NAME: job
    for job in (LatestListings, PriceChanges, AreaKpis, LicenceAlerts, RegistryIngest)
}
