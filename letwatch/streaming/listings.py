"""Streaming jobs that maintain each listing's latest state and price changes from raw listings.

Corrections and whole snapshots can arrive months late and must still be processed, so there is no
watermark. The state is one small row per listing, which grows at most with the number of load runs:
duplicate rows are removed by partial aggregation within each task, before the shuffle. The
aggregates do not depend on arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from letwatch.operators.staging import stage_listings
from letwatch.operators.timeline import latest_per_snapshot, with_previous_elements
from letwatch.streaming.feeds import LISTING_LOAD_KEY, StreamingJob
from letwatch.streaming.upserts import UpsertTable


class LatestListings(StreamingJob):
    """Maintains one row per listing ever seen, from the latest load of its latest snapshot."""

    NAME = "latest_listings"
    _OFFER = ("room_type", "price", "minimum_nights", "availability_365")
    _SHOWN = ("host_id", "neighbourhood", *_OFFER, "licence")
    READS = (*LISTING_LOAD_KEY, "host_id", "neighbourhood_cleansed", *_OFFER, "license")

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.store, self.NAME, "listing_id")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        latest_record = F.max(F.struct("snapshot_date", "loaded_at", *self._SHOWN))
        latest_df = (
            stage_listings(stream_df)
            .groupBy("listing_id")
            .agg(
                F.min("snapshot_date").alias("first_seen"),
                latest_record["snapshot_date"].alias("last_seen"),
                *(latest_record[name].alias(name) for name in self._SHOWN),
            )
        )
        return self._for_each_batch(latest_df, self._table.upsert)

    def read(self) -> DataFrame:
        return self._table.read()


class PriceChanges(StreamingJob):
    """Maintains the price change history of each listing.

    A late snapshot can add, modify or remove price changes, so a listing's entire history is
    replaced whenever a record arrives for it.
    """

    NAME = "live_price_changes"
    READS = (*LISTING_LOAD_KEY, "price")

    @property
    def _table(self) -> UpsertTable:
        return UpsertTable(self.store, self.NAME, "listing_id")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        prices = F.filter(
            latest_per_snapshot(F.col("loads")), lambda s: s["price"].isNotNull()
        )
        price_pairs = F.transform(
            with_previous_elements(F.col("priced"), "now", "before"),
            lambda pair: F.struct(
                pair["now"]["snapshot_date"].alias("changed_at"),
                pair["before"]["price"].alias("previous_price"),
                pair["now"]["price"].alias("new_price"),
            ),
        )
        changes = F.filter(
            price_pairs, lambda pair: pair["new_price"] != pair["previous_price"]
        )
        changes_df = (
            stage_listings(stream_df)
            .groupBy("listing_id")
            .agg(
                F.collect_set(F.struct("snapshot_date", "loaded_at", "price")).alias(
                    "loads"
                )
            )
            .withColumn("priced", prices)
            .select("listing_id", changes.alias("changes"))
        )
        return self._for_each_batch(changes_df, self._table.upsert)

    def read(self) -> DataFrame:
        return self._table.read().select("listing_id", F.inline("changes"))
