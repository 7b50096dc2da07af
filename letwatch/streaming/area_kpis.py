"""Incrementally update the mart's listing KPIs from a stream of raw listings."""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from letwatch.operators.listings import is_entire_home, snapshot_quarter, with_area
from letwatch.operators.staging import stage_listings
from letwatch.operators.timeline import latest_per_snapshot
from letwatch.sinks.store import Layout
from letwatch.streaming.feeds import LISTING_LOAD_KEY, StreamingJob

_KEY_COLUMNS = ("area_id", "quarter_start")
_LOAD_KEY_COLUMNS = ["listing_id", "snapshot_date", "loaded_at"]


class AreaKpis(StreamingJob):
    """Maintain the listing count, entire-home share and mean price per area and quarter.

    The state holds the distinct loads of each listing in each quarter; redelivered duplicates are
    dropped before aggregation. For each listing updated by a batch, its previous contribution is
    subtracted from the stored totals and its new contribution is added. A correction can therefore
    move a listing to another area, and no batch has to reread earlier rows.
    """

    NAME = "live_area_kpis"
    READS = (*LISTING_LOAD_KEY, "neighbourhood_cleansed", "room_type", "price")

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        load = F.struct(
            "snapshot_date",
            "loaded_at",
            "area_id",
            is_entire_home().alias("entire_home"),
            "price",
            "batch",
        )
        updated_listings = (
            with_area(stage_listings(stream_df), self.warehouse["area_mapping"])
            .select(*_LOAD_KEY_COLUMNS, "area_id", "room_type", "price")
            .dropDuplicates(_LOAD_KEY_COLUMNS)
            .withColumn("batch", _current_batch_id())
            .groupBy("listing_id", snapshot_quarter())
            .agg(F.collect_set(load).alias("loads"))
        )
        return self._for_each_batch(updated_listings, self._add_batch)

    def read(self) -> DataFrame:
        return self.store.read(self.NAME).select(
            *_KEY_COLUMNS,
            "active_listings",
            (F.col("entire_homes") / F.col("fact_rows")).alias("entire_home_share"),
            F.try_divide(F.col("price_total").cast("double"), "prices").alias(
                "mean_price"
            ),
        )

    def _add_batch(self, updated_listings: DataFrame, batch_id: int) -> None:
        if self.store.progress(self.NAME).get("batch_id") == batch_id:
            # Consume the replayed batch: Spark commits its state only after all rows are read.
            updated_listings.write.format("noop").mode("append").save()
            return
        earlier_loads = F.filter("loads", lambda load: load["batch"] < batch_id)
        totals = _compute_kpi_deltas(
            updated_listings.withColumn("earlier_loads", earlier_loads)
        )
        if self.store.is_complete(self.NAME):
            totals = totals.unionByName(self.store.read(self.NAME))
        sums = [
            F.sum(name).alias(name)
            for name in totals.columns
            if name not in _KEY_COLUMNS
        ]
        totals = totals.groupBy(*_KEY_COLUMNS).agg(*sums).filter(F.col("fact_rows") > 0)
        layout = Layout(sort_by=_KEY_COLUMNS, within_files=True)
        self.store.swap(self.NAME, totals, {"batch_id": batch_id}, layout)


def _current_batch_id() -> Column:
    """Return the micro-batch id from the task context, since no SQL function exposes it."""

    def get_batch_ids(listing_ids: pa.Array) -> pa.Array:
        batch_id = TaskContext.get().getLocalProperty("streaming.sql.batchId")
        return pa.repeat(int(batch_id), len(listing_ids))

    return F.arrow_udf(get_batch_ids, "bigint")("listing_id")


def _compute_kpi_deltas(updated_listings: DataFrame) -> DataFrame:
    """Return deltas that retract each listing's previous contribution and add its current one."""

    def build_signed_facts(loads_col: str, sign: int) -> Column:
        return F.struct(
            latest_per_snapshot(F.col(loads_col)).alias("facts"),
            F.lit(sign).alias("sign"),
        )

    def signed_count_if(condition: Column) -> Column:
        return F.when(condition, F.col("sign")).otherwise(0)

    area_id = F.col("fact.area_id")
    price = F.col("fact.price")
    is_first_in_area = F.array_position("facts.area_id", area_id) == F.col("place") + 1
    signed_facts = F.array(
        build_signed_facts("earlier_loads", -1), build_signed_facts("loads", 1)
    )
    return (
        updated_listings.select("quarter_start", F.inline(signed_facts))
        .select("*", F.posexplode("facts").alias("place", "fact"))
        .select(
            area_id,
            "quarter_start",
            signed_count_if(is_first_in_area).alias("active_listings"),
            F.col("sign").alias("fact_rows"),
            signed_count_if(F.col("fact.entire_home")).alias("entire_homes"),
            signed_count_if(price.isNotNull()).alias("prices"),
            (price * F.col("sign")).alias("price_total"),
        )
    )
