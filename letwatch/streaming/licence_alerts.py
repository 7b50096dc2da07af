"""Write alerts for irregular listings as their rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from letwatch.operators.licences import (
    with_category,
    with_parsed_licence,
    with_verification,
)
from letwatch.operators.listings import with_area
from letwatch.operators.registry import collect_registry_as_of, numbered_editions
from letwatch.operators.staging import stage_listings
from letwatch.session import cached, materialize
from letwatch.sinks.store import Layout
from letwatch.streaming.feeds import LISTING_LOAD_KEY, StreamingJob

_KEY_COLUMNS = ["listing_id", "snapshot_date", "loaded_at"]
_CHECK_INPUT_COLUMNS = [
    "area_id",
    "licence",
    "licence_number",
    "minimum_nights",
    "longitude",
    "latitude",
]
_ALERT_COLUMNS = ["area_id", "licence_number", "edition", "category"]


class LicenceAlerts(StreamingJob):
    """Emit one alert per listing load that is irregular under the registry edition in effect.

    Deduplication uses keyed state with no watermark, so late rows are never dropped and no batch
    reads the alert log. Each batch reads only the editions in effect on its snapshot dates.
    """

    NAME = "licence_alerts"
    READS = (*LISTING_LOAD_KEY, "neighbourhood_cleansed", "license", "minimum_nights")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        settings = self.warehouse.settings
        area_mapping = self.warehouse["area_mapping"]
        registry = self.warehouse["registry_licences"]
        if not self.warehouse.is_built("registry_licences"):
            registry = materialize(registry, "registry")
        editions = materialize(numbered_editions(registry), "editions")
        layout = Layout(sort_by=("snapshot_date", "listing_id"), within_files=True)

        def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                as_of = collect_registry_as_of(batch_df, editions)
                classified = with_category(
                    with_verification(batch_df, registry, as_of), settings.rules
                )
                alerts = classified.filter("irregular").select(
                    *_KEY_COLUMNS, *_ALERT_COLUMNS
                )
                self.store.replace_partition(
                    self.NAME, alerts, "batch_id", batch_id, layout
                )

        listings = with_parsed_licence(
            with_area(stage_listings(stream_df), area_mapping), settings.city
        )
        new_loads = listings.select(
            *_KEY_COLUMNS, *_CHECK_INPUT_COLUMNS
        ).dropDuplicates(_KEY_COLUMNS)
        return self._for_each_batch(new_loads, write_alerts)

    def read(self) -> DataFrame:
        return self.store.read(self.NAME).drop("batch_id")
