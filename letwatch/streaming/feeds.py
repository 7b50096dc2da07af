"""Parquet file stream sources and the base class for streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from letwatch.plans.warehouse import Warehouse
from letwatch.sinks.store import Layout, TableStore
from letwatch.sources.tables import SCHEMAS, LOAD_METADATA_COLUMNS, read_input

# The raw columns that uniquely identify one load of a listing.
LISTING_LOAD_KEY = ("id", *LOAD_METADATA_COLUMNS)
# A file with one row group is read by a single task, so a large batch needs many files.
_ROWS_PER_CHUNK = 100_000


class StreamingJob(ABC):
    """Base class for jobs that stream the input table `SOURCE` into the table `NAME` in `store`.

    `warehouse` provides the settings and the tables that remain static while the job runs.
    """

    NAME: ClassVar[str]
    SOURCE: ClassVar[str] = "listings"
    # The source columns that the output depends on.
    READS: ClassVar[tuple[str, ...]] = ("*",)

    def __init__(self, store: TableStore, warehouse: Warehouse):
        self.store = store
        self.warehouse = warehouse
        self.checkpoint_folder = f"{store.root}/_checkpoints/{self.NAME}"

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer for `stream_df`. The caller sets the trigger and starts the query."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output as of the last completed batch."""

    def catch_up(self, folder: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived in `folder` since the last run, then stop."""
        stream_df = read_feed(self.store.spark, folder, self.SOURCE, files_per_batch)
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()

    def backfill(self, input_store: TableStore, num_batches: int) -> None:
        """Process the source table in `input_store` in roughly `num_batches` micro-batches.

        A batch cannot read part of a file, so a table with too few files is first rewritten as
        smaller ones. They are staged in the job's store and reused if the backfill is resumed.
        """
        rows = read_input(input_store, self.SOURCE)
        staging_table = f"{self.NAME}_backfill"
        folder = input_store.path(self.SOURCE)
        if (
            not self.store.is_complete(staging_table)
            and len(rows.inputFiles()) < num_batches
        ):
            layout = Layout(
                rows_per_file=min(
                    math.ceil(rows.count() / num_batches), _ROWS_PER_CHUNK
                )
            )
            self.store.replace(staging_table, rows.select(*self.READS), layout)
        if self.store.is_complete(staging_table):
            rows = self.store.read(staging_table)
            folder = self.store.path(staging_table)
        self.catch_up(folder, math.ceil(len(rows.inputFiles()) / num_batches))

    def _for_each_batch(
        self, rows: DataFrame, on_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Pass each micro-batch of new or updated rows to `on_batch`, checkpointing in the store.

        After a restart Spark replays the last batch with the same id, so `on_batch` must be
        idempotent.
        """
        return (
            rows.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint_folder)
            .foreachBatch(on_batch)
        )


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that appear in `folder`, with the fixed schema of the input `table`."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)
