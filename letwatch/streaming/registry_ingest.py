"""Streaming ingestion that repairs and loads registry files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from letwatch.plans.ingest import Loader
from letwatch.session import cached
from letwatch.sinks.store import Layout
from letwatch.sources import registry_files
from letwatch.streaming.feeds import StreamingJob


class RegistryIngest(StreamingJob):
    """Appends each file's rows to a raw registry table exactly once.

    Files for the same snapshot accumulate. Each micro-batch has its own partition within a
    snapshot, which is overwritten on replay. The batch loader overwrites whole snapshots instead,
    so the two do not share a store.
    """

    NAME = "licence_registry"
    SOURCE = "registry_files"
    AUDIT = "licence_registry_audit"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return self._for_each_batch(stream_df, self._load_batch)

    def read(self) -> DataFrame:
        """Return the file count and the loaded, repaired and dropped row counts per snapshot."""
        loaded_df = self.store.read(self.NAME).select("snapshot_date", "line_no")
        audit_df = self.store.read(self.AUDIT)
        return (
            audit_df.unionByName(loaded_df, allowMissingColumns=True)
            .groupBy("snapshot_date")
            .agg(
                F.count("file_id").alias("files"),
                F.count("line_no").alias("loaded_rows"),
                F.sum("repaired_rows").alias("repaired_rows"),
                F.sum("dropped_rows").alias("dropped_rows"),
            )
        )

    def _load_batch(self, files_df: DataFrame, batch_id: int) -> None:
        city = self.warehouse.settings.city
        loader = Loader(self.store, city)
        with cached(
            registry_files.with_headers(registry_files.line_blocks(files_df))
        ) as blocks_df:
            audit_df, rows_df = registry_files.read_files(
                blocks_df, loader.known_columns(self.NAME), city
            )
            self.store.replace_partitions(
                self.NAME,
                loader.stamped(rows_df).withColumn("batch_id", F.lit(batch_id)),
                Layout(partition_by=("snapshot_date", "batch_id")),
            )
            self.store.replace_partition(self.AUDIT, audit_df, "batch_id", batch_id)
