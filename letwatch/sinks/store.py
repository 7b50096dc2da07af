"""A Parquet table store that supports full and partition-level overwrites.

Writes are idempotent, so retrying after a failure never duplicates rows. Each table has a small
descriptor file holding its schema, so readers avoid merging Parquet footers and an empty table
still has columns. Files without a descriptor are treated as external: they can be read but are
never overwritten. Only one job may write to a table at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from typing import Any, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letwatch.session import PARQUET_OPTIONS, scratch_folder
from letwatch.sinks.files import ControlFile


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table: partitioned by `partition_by` and sorted by `sort_by`.

    Files cover non-overlapping ranges of the sort key, so Parquet statistics let lookups skip most
    of them. Range partitioning requires a shuffle and computes the input twice to sample the range
    bounds. Small streaming micro-batches therefore use `within_files` to sort each file only.
    """

    sort_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    rows_per_file: int | None = None
    within_files: bool = False

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        sort_columns = [*self.partition_by, *self.sort_by]
        if self.sort_by and not self.within_files:
            rows = rows.repartitionByRange(*sort_columns)
        # Spark's writer already sorts by the partition columns when it needs to.
        sorted_df = rows.sortWithinPartitions(*sort_columns) if self.sort_by else rows
        writer = sorted_df.write.mode("overwrite").partitionBy(*self.partition_by)
        if self.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        return writer.options(partitionOverwriteMode="static", **PARQUET_OPTIONS)


UNSORTED = Layout()


class IncompleteTableError(RuntimeError):
    """The table's last write did not finish."""


class TableStore:
    """Stores tables under `root`, each as a file or folder named `<table>.parquet`."""

    FORMAT = "parquet"
    SUFFIX = ".parquet"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def at_or_scratch(cls, spark: SparkSession, root: str | None = None) -> Self:
        """Return the store at `root`, defaulting to a new, empty one in shared scratch space."""
        return cls(spark, root or scratch_folder(spark, "tables"))

    def is_same_as(self, other: TableStore) -> bool:
        """Return whether both roots resolve to the same fully qualified URI."""
        return (
            ControlFile(self.spark, self.root).uri()
            == ControlFile(self.spark, other.root).uri()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.SUFFIX}"

    def has(self, name: str) -> bool:
        """Return whether the table's path exists, even if it was written externally."""
        return ControlFile(self.spark, self.path(name)).exists()

    def is_complete(self, name: str) -> bool:
        """Return whether a job finished writing this table."""
        descriptor = self._descriptor(name)
        data_path = self.path(name) + descriptor.get("folder", "")
        return "schema" in descriptor and ControlFile(self.spark, data_path).exists()

    def version(self, name: str) -> int:
        """Return the table version, which increases with every write."""
        return self._descriptor(name).get("generation", 0)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the table. Pass `schema` to skip schema inference for an external table."""
        descriptor = self._descriptor(name)
        reader = self.spark.read.format(self.FORMAT)
        if not descriptor:
            return reader.load(self.path(name), schema=schema, mergeSchema=True)
        if "schema" not in descriptor:
            raise IncompleteTableError(
                f"the last write to {self.path(name)} did not finish"
            )
        stored_schema = StructType.fromJson(descriptor["schema"])
        df = reader.load(self.path(name) + descriptor["folder"], schema=stored_schema)
        # Restore the column order, since Spark moves partition columns to the end.
        return df if df.columns == stored_schema.names else df.to(stored_schema)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = UNSORTED,
        *,
        in_ranges: bool = False,
    ) -> DataFrame:
        """Overwrite the whole table and read it back. `rows` may be derived from the table itself.

        If the table already exists, the new rows are first written to a staging folder, which
        serves reads while the main folder is rewritten. A failure always leaves one copy readable.

        Set `in_ranges` if `rows` is already range-partitioned in layout order, to avoid a shuffle.
        """
        schema, staging_path = rows.schema, None
        self._claim(name)
        if self.is_complete(name):
            suffix = f".{uuid.uuid4().hex}"
            staging_path = self.path(name) + suffix
            Layout(partition_by=layout.partition_by).writer(rows).save(
                staging_path, self.FORMAT
            )
            self._describe(name, schema, suffix)
            rows = self.read(name)
        elif in_ranges:
            layout = replace(layout, within_files=True)
        layout.writer(rows).save(self.path(name), self.FORMAT)
        self._describe(name, schema)
        if staging_path:
            ControlFile(self.spark, staging_path).delete()
        return self.read(name)

    def replace_partitions(self, name: str, rows: DataFrame, layout: Layout) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

        New columns are added to the table schema and read as null in existing rows.
        """
        descriptor = self._claim(name)
        folder = descriptor.get("folder", "")
        writer = layout.writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.save(self.path(name) + folder, self.FORMAT)
        self._describe(name, _merge_schema(descriptor, rows.schema), folder)

    def replace_partition(
        self,
        name: str,
        rows: DataFrame,
        column: str,
        value: date | int,
        layout: Layout = UNSORTED,
    ) -> None:
        """Overwrite the `column=value` partition with `rows`. Empty input clears the partition."""
        descriptor = self._claim(name)
        folder = descriptor.get("folder", "")
        partition_path = f"{self.path(name)}{folder}/{column}={value}"
        layout.writer(rows.drop(column)).save(partition_path, self.FORMAT)
        schema = _merge_schema(descriptor, rows.withColumn(column, F.lit(value)).schema)
        self._describe(name, schema, folder)

    def swap(
        self,
        name: str,
        rows: DataFrame,
        progress: Mapping[str, Any],
        layout: Layout = UNSORTED,
    ) -> None:
        """Overwrite a job's state table in one write, committing `progress` atomically with it.

        This is a blue-green swap: new rows go to the inactive folder, so a failure at any point
        leaves the previous rows and their progress readable.
        """
        target_folder = (
            "/green" if self._claim(name).get("folder") == "/blue" else "/blue"
        )
        layout.writer(rows).save(self.path(name) + target_folder, self.FORMAT)
        self._describe(name, rows.schema, target_folder, progress)

    def progress(self, name: str) -> dict[str, Any]:
        """Return the progress metadata recorded with or after the table's last write."""
        return self._descriptor(name).get("progress", {})

    def note_progress(self, name: str, progress: Mapping[str, Any]) -> None:
        """Set a stored table's progress metadata, which is kept until its next write completes."""
        self._record(name, **self._descriptor(name) | {"progress": dict(progress)})

    def _claim(self, name: str) -> dict[str, Any]:
        """Register a new table or reject an external one; return the existing descriptor if any."""
        descriptor = self._descriptor(name)
        if not descriptor:
            if self.has(name):
                raise FileExistsError(f"{self.path(name)} was not written by letwatch")
            self._record(name)
        return descriptor

    def _describe(
        self,
        name: str,
        schema: StructType,
        folder: str = "",
        progress: Mapping | None = None,
    ) -> None:
        nullable_schema = schema.toNullable().jsonValue()
        self._record(
            name, schema=nullable_schema, folder=folder, progress=dict(progress or {})
        )

    def _record(self, name: str, **descriptor: Any) -> None:
        generation = self.version(name) + 1
        self._descriptor_file(name, generation).write(
            descriptor | {"generation": generation}
        )

    def _descriptor(self, name: str) -> dict[str, Any]:
        descriptors = filter(
            None, (self._descriptor_file(name, slot).read() for slot in (0, 1))
        )
        return max(
            descriptors, key=lambda descriptor: descriptor["generation"], default={}
        )

    def _descriptor_file(self, name: str, generation: int) -> ControlFile:
        """Return one of two alternating files, so the current descriptor is never overwritten."""
        file_name = f"{name}{self.SUFFIX}.{generation % 2}.json"
        return ControlFile(self.spark, f"{self.root}/_tables/{file_name}")


def _merge_schema(descriptor: Mapping[str, Any], schema: StructType) -> StructType:
    """Return the descriptor's schema with any new columns from `schema` appended."""
    existing = (
        StructType.fromJson(descriptor["schema"])
        if "schema" in descriptor
        else StructType()
    )
    return StructType(
        existing.fields + [f for f in schema if f.name not in existing.names]
    )
