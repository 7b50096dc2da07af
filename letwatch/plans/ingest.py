"""Load landed files into the raw store.

The readable files for a date together overwrite that date's partition, even if they contain no
records. Other partitions are untouched, so loads are idempotent and safe to rerun after an
interruption. Each raw table has a `<table>_load_report` with one row per file in the last load.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial
from itertools import filterfalse

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.functions.clock import utc_literal, utc_now
from letwatch.operators.timeline import distinct_dates
from letwatch.session import (
    cached,
    run_concurrently,
    materialize,
    clone_session,
    summary_frame,
)
from letwatch.settings import DEFAULTS, City
from letwatch.sinks.store import Layout, TableStore
from letwatch.sources import (
    dwelling_sheets,
    neighbourhood_maps,
    registry_files,
    rent_cubes,
    snapshot_files,
)
from letwatch.sources.tables import (
    RAW_TABLES,
    SCHEMAS,
    SOURCE_COLUMNS,
    LOAD_METADATA_COLUMNS,
    read_landed_files,
    get_source_columns,
)

log = logging.getLogger(__name__)

# Maps each raw table to the table of landed files it is loaded from.
LANDED_TABLE_BY_RAW_TABLE = {
    "listings": "snapshot_files",
    "listing_calendar": "snapshot_files",
    "neighbourhoods": "neighbourhood_maps",
    "licence_registry": "registry_files",
    "rent_stats": "rent_cubes",
    "tourist_dwellings": "dwelling_sheets",
}

BY_DATE = Layout(partition_by=("snapshot_date",))
# Most statistics have about a hundred cells, too few to justify a partition each.
BY_DATE_AND_STATISTIC = Layout(sort_by=("stat_id",), partition_by=("snapshot_date",))
_PENDING_RENTS = "rent_stats_pending"
# With a single output writer, each task must sort its entire input split by date, and raw text is
# about 20x larger in memory than in Parquet. Only rows beyond the writer limit need sorting.
_COPY_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def read_landed_tables(store: TableStore) -> dict[str, DataFrame]:
    """Return the tables of landed files that exist in `store`, keyed by name."""
    return {
        name: read_landed_files(store, name)
        for name in set(LANDED_TABLE_BY_RAW_TABLE.values())
        if store.has(name)
    }


def create_raw_tables(store: TableStore, copied_from: TableStore | None = None) -> None:
    """Create each missing raw table as a copy from `copied_from` if available, otherwise empty."""

    def create_table(name: str) -> None:
        layout = BY_DATE_AND_STATISTIC if name == "rent_stats" else BY_DATE
        if copied_from and copied_from.has(name) and not copied_from.is_same_as(store):
            source_store = TableStore(
                clone_session(store.spark, _COPY_SETTINGS), copied_from.root
            )
            store.replace(name, source_store.read(name), layout)
        else:
            store.replace(name, summary_frame(store.spark, [], SCHEMAS[name]), layout)

    run_concurrently(
        store.spark, create_table, filterfalse(store.is_complete, RAW_TABLES)
    )


class Loader:
    """Loads one batch into `store`. All rows in the batch share the same `loaded_at` timestamp."""

    def __init__(
        self,
        store: TableStore,
        city: City = DEFAULTS.city,
        loaded_at: datetime | None = None,
    ):
        self.store = store
        self.city = city
        self.loaded_at = loaded_at or utc_now()

    def load(
        self, landed_tables: Mapping[str, DataFrame], only: str | None = None
    ) -> None:
        """Load every raw table that has landed files, or just the one named by `only`."""
        loaders = {
            "listings": partial(self.load_snapshots, kind="listings"),
            "listing_calendar": partial(self.load_snapshots, kind="calendar"),
            "neighbourhoods": self.load_maps,
            "licence_registry": self.load_registry,
            "rent_stats": self.load_rents,
            "tourist_dwellings": self.load_dwellings,
        }
        tables = [
            table
            for table in ([only] if only else loaders)
            if LANDED_TABLE_BY_RAW_TABLE[table] in landed_tables
        ]
        run_concurrently(
            self.store.spark,
            lambda t: loaders[t](landed_tables[LANDED_TABLE_BY_RAW_TABLE[t]]),
            tables,
        )

    def load_and_count(
        self, landed_tables: Mapping[str, DataFrame], only: str | None = None
    ) -> DataFrame:
        """Run the load and return the before, loaded and after row counts per table and date."""
        group_keys = ["table_name", "snapshot_date"]
        counts_before = (
            self._stamps().groupBy(*group_keys).agg(F.count("*").alias("rows_before"))
        )
        counts_before = materialize(counts_before, "rows-before")
        self.load(landed_tables, only)
        is_current_load = F.col("loaded_at") == utc_literal(self.loaded_at)
        return (
            self._stamps()
            .groupBy(*group_keys)
            .agg(
                F.count_if(is_current_load).alias("rows_loaded"),
                F.count("*").alias("rows_after"),
            )
            .join(counts_before, group_keys, "left")
            .fillna({"rows_before": 0})
            .select(*group_keys, "rows_before", "rows_loaded", "rows_after")
        )

    def load_snapshots(self, files: DataFrame, kind: str) -> None:
        """Load the gzip CSV files of one `kind`, 'listings' or 'calendar'."""
        table = snapshot_files.TABLE_BY_KIND[kind]
        matching_files = files.filter(F.col("file_kind") == kind)
        self._load(
            table, *snapshot_files.read_files(matching_files, self.known_columns(table))
        )

    def load_maps(self, maps: DataFrame) -> None:
        """Load neighbourhood boundaries from the snapshots' GeoJSON maps."""
        with cached(neighbourhood_maps.parse_maps(maps)) as parsed_maps:
            boundaries = neighbourhood_maps.read_outlines(parsed_maps)
            self._load("neighbourhoods", parsed_maps.drop("features"), boundaries)

    def load_registry(self, files: DataFrame) -> None:
        """Load the registry files, unpacking them once for both the load report and the records."""
        table, city = "licence_registry", self.city
        with cached(
            registry_files.with_headers(registry_files.line_blocks(files))
        ) as blocks:
            self._load(
                table,
                *registry_files.read_files(blocks, self.known_columns(table), city),
            )

    def load_dwellings(self, sheets: DataFrame) -> None:
        """Load the dwelling sheets whose file names contain a period."""
        table = "tourist_dwellings"
        self._load(
            table, *dwelling_sheets.read_files(sheets, self.known_columns(table))
        )

    def load_rents(self, cubes: DataFrame) -> None:
        """Upsert rent statistics by `stat_id` and date, retaining each date's other statistics.

        Retained rows have no other copy, so the merged partitions are written to a pending table
        before any are overwritten. If a load is interrupted, the next one applies that table first.
        """
        table = "rent_stats"
        self._apply_pending_rents()
        validated_cubes = rent_cubes.validate_cubes(cubes)
        error = F.when(F.col("verdict") != "ok", F.col("verdict"))
        report, dates = self._report(table, validated_cubes.withColumn("error", error))
        latest_downloads = rent_cubes.latest_valid_downloads(report)

        with cached(
            rent_cubes.parse_valid_cubes(
                cubes.join(latest_downloads, "cube_id", "semi")
            )
        ) as valid_cubes:
            new_rows = self.stamped(rent_cubes.decode_cells(valid_cubes))
            if not self.store.is_complete(table):
                self.store.replace(table, new_rows, BY_DATE_AND_STATISTIC)
                return
            stored_rows = self.store.read(table).filter(
                F.col("snapshot_date").isin(dates)
            )
            retained_rows = stored_rows.join(
                latest_downloads, ["stat_id", "snapshot_date"], "left_anti"
            )
            merged_rows = retained_rows.unionByName(new_rows, allowMissingColumns=True)
            self.store.swap(
                _PENDING_RENTS,
                merged_rows,
                {"dates": [day.isoformat() for day in dates]},
            )
        self._apply_pending_rents()

    def stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("loaded_at", utc_literal(self.loaded_at))

    def known_columns(self, table: str) -> list[str]:
        """Return the expected source columns plus any added by earlier loads."""
        stored_columns = (
            get_source_columns(self.store.read(table))
            if self.store.is_complete(table)
            else []
        )
        return list(dict.fromkeys([*SOURCE_COLUMNS[table], *stored_columns]))

    def _stamps(self) -> DataFrame:
        """Return the table name, snapshot date and load timestamp of every stored raw row."""
        schema = "table_name string, snapshot_date date, loaded_at timestamp_ntz"
        load_metadata = summary_frame(self.store.spark, [], schema)
        for table in filter(self.store.is_complete, LANDED_TABLE_BY_RAW_TABLE):
            load_metadata = load_metadata.union(
                self.store.read(table).select(F.lit(table), *LOAD_METADATA_COLUMNS)
            )
        return load_metadata

    def _report(self, table: str, files: DataFrame) -> tuple[DataFrame, list[date]]:
        """Write and log the per-file load report; return it and the dates with valid files."""
        report_name = f"{table}_load_report"
        report = self.store.replace(report_name, files)
        metric_columns = [
            metric
            for metric in ("repaired_rows", "dropped_rows")
            if metric in report.columns
        ]
        summary = report.agg(
            F.count("error").alias("rejected"),
            F.collect_set(
                F.when(F.col("error").isNull(), F.col("snapshot_date"))
            ).alias("dates"),
            *(F.sum(metric).alias(metric) for metric in metric_columns),
        ).first()
        report_path = self.store.path(report_name)
        log.info("%s: replacing %d dates", table, len(summary.dates))
        if summary.rejected:
            log.error(
                "%s: %d files were not loaded; see %s",
                table,
                summary.rejected,
                report_path,
            )
        for metric in metric_columns:
            if summary[metric]:
                log.warning(
                    "%s: %s is %d; see %s", table, metric, summary[metric], report_path
                )
        return report, summary.dates

    def _load(self, table: str, files: DataFrame, rows: DataFrame) -> None:
        """Write the load report for `files` and overwrite the valid files' dates with `rows`."""
        _, dates = self._report(table, files)
        if not self.store.is_complete(table):
            self.store.replace(table, self.stamped(rows), BY_DATE)
            return
        self.store.replace_partitions(table, self.stamped(rows), BY_DATE)
        # A date whose files had no records is not overwritten above, so clear its stale rows.
        is_previous_load = F.col("loaded_at") != utc_literal(self.loaded_at)
        stale_rows = self.store.read(table).filter(
            F.col("snapshot_date").isin(dates) & is_previous_load
        )
        self._store_no_rows(table, distinct_dates(stale_rows))

    def _apply_pending_rents(self) -> None:
        dates = set(
            map(
                date.fromisoformat, self.store.progress(_PENDING_RENTS).get("dates", ())
            )
        )
        if dates:
            pending_rows = self.store.read(_PENDING_RENTS)
            self.store.replace_partitions(
                "rent_stats", pending_rows, BY_DATE_AND_STATISTIC
            )
            self._store_no_rows(
                "rent_stats", dates.difference(distinct_dates(pending_rows))
            )
            self.store.note_progress(_PENDING_RENTS, {})

    def _store_no_rows(self, table: str, dates: Iterable[date]) -> None:
        for day in dates:
            empty_df = self.store.spark.createDataFrame(
                [], self.store.read(table).schema
            )
            self.store.replace_partition(table, empty_df, "snapshot_date", day)
