"""Load new snapshots into stored tables incrementally, without a full rebuild."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.operators.history import HISTORY_COLUMNS, merge_snapshot, replay_history
from letwatch.operators.listings import deduplicate_listings, wide_listing_facts
from letwatch.operators.timeline import distinct_dates, get_latest_date, filter_by_date
from letwatch.plans.tables import FACTS, HISTORY, LICENCE_CHECKS
from letwatch.plans.warehouse import Warehouse, mark_licence_checks_current
from letwatch.quality.results import require_key
from letwatch.session import cached, materialize
from letwatch.sinks.store import Layout, TableStore
from letwatch.sources.tables import AREA_MAPPING_TABLE


def extend_listing_facts(
    warehouse: Warehouse, target: TableStore, *, full_refresh: bool = False
) -> DataFrame:
    """Append snapshots newer than the latest stored one and return the stored fact table.

    Stored snapshots are never modified, so late-arriving rows and snapshots need a `full_refresh`.
    """
    if full_refresh or not target.is_complete(FACTS):
        return warehouse.store(FACTS, target)

    # Snapshot partitions are committed one at a time, in no guaranteed order. Each run records its
    # starting watermark so that, if it is interrupted, the next run restarts from the same point.
    pending_watermark = target.progress(FACTS).get("adding_after")
    watermark = (
        date.fromisoformat(pending_watermark)
        if pending_watermark
        else get_latest_date(target.read(FACTS))
    )
    if watermark is None:
        return warehouse.store(FACTS, target)

    new_listings = warehouse["stage_listings"].filter(
        F.col("snapshot_date") > watermark
    )
    if not new_listings.isEmpty():
        target.note_progress(FACTS, {"adding_after": watermark.isoformat()})
        new_facts = wide_listing_facts(new_listings, warehouse[AREA_MAPPING_TABLE])
        target.replace_partitions(FACTS, new_facts, warehouse.tables[FACTS].layout)
    return target.read(FACTS)


def extend_history(warehouse: Warehouse, target: TableStore) -> DataFrame:
    """Merge new fact table snapshots, oldest first, into the stored SCD Type 2 history.

    A snapshot is new if it is dated after the latest `valid_from`. Any such snapshot that was
    already merged was a no-op and will be again, so reruns are idempotent without tracking state.
    """
    last_change_date = target.is_complete(HISTORY) and get_latest_date(
        target.read(HISTORY), "valid_from"
    )
    if not last_change_date:
        return warehouse.store(HISTORY, target)
    stored_history = target.read(HISTORY)
    facts = warehouse[FACTS]
    snapshot_dates = distinct_dates(
        facts.filter(F.col("snapshot_date") > last_change_date)
    )
    if not snapshot_dates:
        return stored_history

    is_open = F.col("valid_to").isNull()
    closed_versions = stored_history.filter(~is_open)
    merged_versions = stored_history
    for snapshot_date in snapshot_dates:
        merged_versions = merge_snapshot(
            merged_versions.filter(is_open), filter_by_date(facts, snapshot_date)
        )
        merged_versions = materialize(
            merged_versions.select(*HISTORY_COLUMNS), "versions"
        )
        closed_versions = closed_versions.union(merged_versions.filter(~is_open))
    history = closed_versions.union(merged_versions.filter(is_open))
    return target.replace(HISTORY, history, warehouse.tables[HISTORY].layout)


def extend_licence_checks(warehouse: Warehouse, target: TableStore) -> DataFrame:
    """Recompute licence checks for all snapshots and write the new or changed partitions.

    Checks for old snapshots change only when the registry does, so most writes are new partitions.
    """
    if not target.is_complete(LICENCE_CHECKS):
        return warehouse.store(LICENCE_CHECKS, target)
    checks = warehouse.derive(LICENCE_CHECKS)
    layout = warehouse.tables[LICENCE_CHECKS].layout
    new_checksums = _snapshot_checksums(checks)
    stored_checksums = _snapshot_checksums(target.read(LICENCE_CHECKS))
    if stored_checksums.keys() - new_checksums.keys():
        target.replace(LICENCE_CHECKS, checks, layout)
    elif changed_dates := [
        day for day in new_checksums if new_checksums[day] != stored_checksums.get(day)
    ]:
        # Mark the stored checks as out of sync with the fact table until all writes complete.
        target.note_progress(LICENCE_CHECKS, {})
        changed_checks = checks.filter(F.col("snapshot_date").isin(changed_dates))
        target.replace_partitions(LICENCE_CHECKS, changed_checks, layout)
    mark_licence_checks_current(target)
    return target.read(LICENCE_CHECKS)


def _snapshot_checksums(rows: DataFrame) -> dict[date, Decimal]:
    """Return an order-independent checksum of the rows for each snapshot date."""
    # xxhash64 skips nulls, so hash the null flags too to capture which columns are null.
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(38,0)"
    )
    return dict(rows.groupBy("snapshot_date").agg(F.sum(row_hash)).collect())


# Loaders for the tables that an incremental build updates instead of rebuilding.
INCREMENTAL_LOADERS = {
    FACTS: extend_listing_facts,
    HISTORY: extend_history,
    LICENCE_CHECKS: extend_licence_checks,
}


class ListingHistory:
    """An SCD Type 2 listing history, independent of any warehouse, that records merge actions.

    Closed versions are immutable, so a merge reads and rewrites only the open versions and adds a
    partition for those it closed. That partition becomes visible only once the open versions are
    swapped in, so a merge interrupted before the swap leaves the history unchanged.
    """

    OPEN = "listing_history_open"
    CLOSED = "listing_history_closed"
    _LAYOUT = Layout(sort_by=("listing_id", "valid_from"))

    def __init__(self, store: TableStore):
        self.store = store

    @property
    def merged_through(self) -> date | None:
        watermark = self.store.progress(self.OPEN).get("through")
        return date.fromisoformat(watermark) if watermark else None

    def read(self) -> DataFrame:
        """Return all versions, each with the `action` applied to it by the last merge."""
        merge_no = F.col("merge_no")
        last_merge_no = self.store.progress(self.OPEN)["merge_no"]
        first_merge_no = self.store.progress(self.OPEN)["replayed_at"]
        closed_versions = (
            self.store.read(self.CLOSED)
            .filter(merge_no.between(first_merge_no, last_merge_no))
            .withColumn(
                "action",
                F.when(merge_no == last_merge_no, F.col("action")).otherwise("kept"),
            )
            .drop("merge_no")
        )
        return self.store.read(self.OPEN).unionByName(closed_versions)

    def replay(self, staged_listings: DataFrame) -> None:
        """Rebuild the history from all snapshots in `staged_listings`."""
        versions = replay_history(deduplicate_listings(staged_listings))
        versions = versions.withColumn("action", F.lit("kept"))
        self._commit(versions, get_latest_date(staged_listings), starts_anew=True)

    def merge(
        self, staged_listings: DataFrame, snapshot_date: date | None = None
    ) -> None:
        """Merge one snapshot, the latest by default. Repeating the merge is a no-op."""
        if not self.store.is_complete(self.OPEN):
            self.replay(staged_listings.limit(0))
        snapshot_date = snapshot_date or get_latest_date(staged_listings)
        watermark = self.merged_through
        if snapshot_date is None or snapshot_date == watermark:
            return
        if watermark and snapshot_date < watermark:
            raise ValueError(
                f"the history has reached {watermark}; replay it to take in {snapshot_date}"
            )
        listings = deduplicate_listings(filter_by_date(staged_listings, snapshot_date))
        versions = merge_snapshot(self.store.read(self.OPEN), listings)
        self._commit(versions, snapshot_date, starts_anew=False)

    def _commit(
        self, versions: DataFrame, watermark: date | None, starts_anew: bool
    ) -> None:
        previous_progress = self.store.progress(self.OPEN)
        merge_no = previous_progress.get("merge_no", -1) + 1
        progress = {
            "merge_no": merge_no,
            "replayed_at": (
                merge_no if starts_anew else previous_progress["replayed_at"]
            ),
            "through": watermark and watermark.isoformat(),
        }
        with cached(versions):
            require_key(versions, "listing_history", "version_id")
            is_open = F.col("valid_to").isNull()
            closed_versions = versions.filter(~is_open)
            self.store.replace_partition(
                self.CLOSED, closed_versions, "merge_no", merge_no, self._LAYOUT
            )
            self.store.swap(self.OPEN, versions.filter(is_open), progress, self._LAYOUT)
