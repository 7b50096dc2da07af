"""The warehouse as a set of named DataFrames, read from storage or derived on demand."""

from __future__ import annotations

import logging
import threading
from collections import defaultdict
from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.functions.clock import utc_literal
from letwatch.operators.licences import with_category
from letwatch.operators.timeline import get_latest_date
from letwatch.plans.tables import (
    FACTS,
    LICENCE_CHECKS,
    Table,
    shared_views,
    star_schema,
)
from letwatch.session import run_concurrently, materialize
from letwatch.settings import DEFAULTS, Settings
from letwatch.sinks.store import TableStore
from letwatch.sources.tables import RAW_TABLES, read_input

log = logging.getLogger(__name__)

# Stored tables whose `snapshot_date` refers to a listing snapshot.
_SNAPSHOT_TABLES = ("listings", "listing_calendar", FACTS, LICENCE_CHECKS)


class Warehouse:
    """Provides input tables and star schema tables and views through `warehouse[name]`.

    A table is read from `built` if it is stored there. Otherwise it is derived lazily from the raw
    tables, so Spark can prune whatever a query does not use. `filters` maps table names to
    predicates that are applied on read.
    """

    def __init__(
        self,
        inputs: TableStore,
        settings: Settings = DEFAULTS,
        built: TableStore | None = None,
        filters: Mapping[str, Column] | None = None,
    ):
        self.spark = inputs.spark
        self.settings = settings
        self.tables = {table.name: table for table in star_schema(self.spark, settings)}
        self._derivable = self.tables | {
            view.name: view for view in shared_views(settings)
        }
        self._inputs = inputs
        self._built = built
        self._filters = filters or {}
        self._frames: dict[str, DataFrame] = {}
        self._stored: set[str] = set()
        self._computed_once: dict[str, Collection[str] | None] = {}
        # Deriving a table may trigger a Spark job, so lock per table to avoid running it twice.
        self._locks: dict[str, threading.Lock] = defaultdict(threading.Lock)

    @classmethod
    def from_raw(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Warehouse:
        """Create a warehouse that derives every table from the raw tables in `data_dir`."""
        return cls(TableStore(spark, data_dir), settings)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Warehouse:
        """Open `data_dir`, reading its built tables and deriving the rest from its raw tables."""
        store = TableStore(spark, data_dir)
        return cls(store, settings, built=store)

    def loaded_before(self, cutoff: datetime) -> Warehouse:
        """Return a point-in-time warehouse derived from the raw rows loaded before `cutoff`."""
        filters = dict.fromkeys(RAW_TABLES, F.col("loaded_at") < utc_literal(cutoff))
        return Warehouse(self._inputs, self.settings, filters=filters)

    def on_snapshots(self, *snapshot_dates: date | None) -> Warehouse:
        """Return a warehouse that reads only the given listing snapshots."""
        filters = dict.fromkeys(
            _SNAPSHOT_TABLES, F.col("snapshot_date").isin(*snapshot_dates)
        )
        return Warehouse(self._inputs, self.settings, self._built, filters)

    def on_newest_snapshot(self) -> Warehouse:
        return self.on_snapshots(get_latest_date(self.snapshots()))

    def compute_once(self, view: str, columns: Collection[str] | None = None) -> None:
        """Mark a view to be materialized on first use, for jobs that read it repeatedly.

        If `columns` is given, only those columns are computed and the rest are null.
        """
        self._computed_once[view] = columns

    def __getitem__(self, name: str) -> DataFrame:
        equivalent = self._derivable[name].same_as if name in self._derivable else None
        if equivalent and (equivalent in self._stored or self.is_built(equivalent)):
            return self[equivalent]
        with self._locks[name]:
            if name not in self._frames:
                should_derive = name in self._derivable and not self.is_built(name)
                df = self.derive(name) if should_derive else self._read(name)
                if name in self._computed_once:
                    df = _materialize(df, name, self._computed_once[name])
                self._frames[name] = df
            return self._frames[name]

    def derive(self, name: str) -> DataFrame:
        """Derive the table from its current inputs, ignoring any stored copy of it."""
        table = self._derivable[name]
        return table.derive(*self._inputs_of(table))

    def needs(self, name: str) -> set[str]:
        """Return the star schema tables that `name` depends on, directly or via a shared view."""
        table = self._derivable[name]
        direct_deps = set(table.inputs + table.used_with) & set(self._derivable)
        views = direct_deps - set(self.tables)
        return (direct_deps - views).union(*map(self.needs, views))

    def store(self, name: str, target: TableStore) -> DataFrame:
        """Overwrite the table in `target`. Tables derived from it later read the stored copy."""
        with self._locks[name]:
            table = self.tables[name]
            inputs, range_partitioned = (
                self._inputs_of(table),
                table.windowed_by is not None,
            )
            if range_partitioned:
                inputs = [
                    input_df.repartitionByRange(table.windowed_by)
                    for input_df in inputs
                ]
            df = (table.derive_whole or table.derive)(*inputs)
            self._frames[name] = target.replace(
                name, df, table.layout, in_ranges=range_partitioned
            )
            self._stored.add(name)
            if name == LICENCE_CHECKS:
                mark_licence_checks_current(target)
            return self._frames[name]

    def use_stored(self, name: str, target: TableStore) -> None:
        """Use the copy stored in `target` for subsequent reads of the table."""
        with self._locks[name]:
            self._frames[name] = target.read(name)
            self._stored.add(name)

    def report_rejects(self, name: str, target: TableStore) -> int:
        """Write and count the raw rows rejected by staging table `name`; log an error if any."""
        table = self.tables[name]
        rejects = table.rejects(*(self[input_name] for input_name in table.inputs))
        count = target.replace(f"{name}_rejects", rejects).count()
        if count:
            log.error(
                "%s rejected %d rows; see %s",
                name,
                count,
                target.path(f"{name}_rejects"),
            )
        return count

    def snapshots(self) -> DataFrame:
        """Return each listing's snapshot dates from the cheapest source, without deduplicating."""
        source = FACTS if self.is_built(FACTS) else "stage_listings"
        return self[source].select("listing_id", "snapshot_date")

    def categories(self) -> DataFrame:
        """Return each listing's verified licence and category, using stored checks if current."""
        verified = self[
            LICENCE_CHECKS if self.is_built(LICENCE_CHECKS) else "verified_facts"
        ]
        return with_category(verified, self.settings.rules)

    def categorised_facts(self) -> DataFrame:
        """Like `categories`, but with all columns of the listing fact table."""
        return with_category(self["verified_facts"], self.settings.rules)

    def is_built(self, name: str) -> bool:
        """Return whether the table can be read from the output of an earlier run.

        Analyses use the licence checks together with the fact table, so checks computed before the
        fact table last changed are stale and do not count as built.
        """
        built = self._built
        if (
            built is None
            or not self._derivable[name].key
            or not built.is_complete(name)
        ):
            return False
        return name != LICENCE_CHECKS or built.progress(name) == _get_facts_state(built)

    def _inputs_of(self, table: Table) -> list[DataFrame]:
        pending = (
            set(table.inputs).intersection(self._derivable).difference(self._frames)
        )
        run_concurrently(self.spark, self.__getitem__, pending)
        return [self[input_name] for input_name in table.inputs]

    def _read(self, name: str) -> DataFrame:
        df = (
            self._built.read(name)
            if name in self.tables
            else read_input(self._inputs, name)
        )
        return df.filter(self._filters[name]) if name in self._filters else df


def mark_licence_checks_current(store: TableStore) -> None:
    """Record that the stored licence checks match the current version of the fact table."""
    store.note_progress(LICENCE_CHECKS, _get_facts_state(store))


def _get_facts_state(store: TableStore) -> dict[str, int]:
    return {"facts_version": store.version(FACTS)}


def _materialize(
    rows: DataFrame, label: str, columns: Collection[str] | None
) -> DataFrame:
    if columns is None:
        return materialize(rows, label)
    pruned_df = materialize(
        rows.select(*(name for name in rows.columns if name in columns)), label
    )
    return pruned_df.to(rows.schema.toNullable())
