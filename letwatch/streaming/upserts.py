"""Parquet upserts whose cost scales with batch size rather than table size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letwatch.sinks.store import Layout, TableStore


class UpsertTable:
    """A merge-on-read table with one row per `key`, updated by upserting batches.

    Parquet rows cannot be updated in place, so each batch is written to a delta partition that
    takes precedence over the base table on read. Every `settle_every` batches, the deltas are
    compacted into the base table and their partitions are reused.
    """

    def __init__(self, store: TableStore, name: str, key: str, settle_every: int = 16):
        self.store = store
        self.key = key
        self.settle_every = settle_every
        self._settled = name
        self._recent = f"{name}_recent"

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch that has one row per key."""
        batches_since_compaction = batch_id - self._settled_through()
        layout = Layout(sort_by=(self.key,), within_files=True)
        batch_df = rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        self.store.replace_partition(
            self._recent, batch_df, "slot", batches_since_compaction, layout
        )
        if batches_since_compaction >= self.settle_every:
            self.store.swap(
                self._settled, self._merged(), {"batch_id": batch_id}, layout
            )

    def read(self) -> DataFrame:
        return self._merged().drop("batch_id")

    def _settled_through(self) -> int:
        return self.store.progress(self._settled).get("batch_id", -1)

    def _merged(self) -> DataFrame:
        delta_df = self.store.read(self._recent).drop("slot")
        versions_df = delta_df.filter(F.col("batch_id") > self._settled_through())
        if self.store.is_complete(self._settled):
            versions_df = versions_df.unionByName(self.store.read(self._settled))
        recency_window = Window.partitionBy(self.key).orderBy(F.desc("batch_id"))
        ranked_df = versions_df.withColumn(
            "recency", F.row_number().over(recency_window)
        )
        return ranked_df.filter(F.col("recency") == 1).drop("recency")
