"""Listing version history (a type 2 slowly changing dimension) and price changes.

Versions use snapshot dates, never processing time, so the history can be rebuilt. A listing that is
missing from a snapshot keeps its open version. Like the listing fact table, the input has one row
per listing and snapshot, which bounds the size of every window partition here.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A change in any of these opens a new version. The neighbourhood is stored but not tracked.
TRACKED_COLUMNS = ("price", "room_type", "availability_365")
HISTORY_COLUMNS = (
    "listing_id",
    "valid_from",
    "valid_to",
    "version_id",
    "neighbourhood",
    *TRACKED_COLUMNS,
)


def replay_history(listings: DataFrame) -> DataFrame:
    """Rebuild the history in one pass, equivalent to merging every snapshot in date order."""
    window = Window.partitionBy("listing_id").orderBy("valid_from")
    has_previous = F.lag("valid_from").over(window).isNotNull()
    matches_previous = (
        F.col(name).eqNullSafe(F.lag(name).over(window)) for name in TRACKED_COLUMNS
    )
    return (
        _candidate_versions(listings)
        .withColumn("unchanged", reduce(and_, matches_previous, has_previous))
        .filter(~F.col("unchanged"))
        .withColumns(
            {"valid_to": F.lead("valid_from").over(window), "version_id": _version_id()}
        )
        .select(*HISTORY_COLUMNS)
    )


def merge_snapshot(open_versions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge one snapshot into the open versions.

    Returns the existing and new versions, each with an `action`: 'kept', 'closed', 'changed'
    (the successor of a closed version), or 'inserted' (a listing's first version).
    """
    version = F.struct("valid_from", "neighbourhood", *TRACKED_COLUMNS)
    old, new = F.col("old"), F.col("new")
    joined = open_versions.select("listing_id", version.alias("old")).join(
        _candidate_versions(snapshot).select("listing_id", version.alias("new")),
        "listing_id",
        "full",
    )

    def build_row(
        action: str, record: Column, valid_to: Column | None = None
    ) -> Column:
        end_date = F.lit(valid_to).cast("date")
        return F.struct(
            record.alias("version"),
            end_date.alias("valid_to"),
            F.lit(action).alias("action"),
        )

    def tracked_values(record: Column) -> Column:
        return F.struct(*(record[name].alias(name) for name in TRACKED_COLUMNS))

    output_rows = (
        F.when(old.isNull(), F.array(build_row("inserted", new)))
        .when(
            new.isNull() | (tracked_values(old) == tracked_values(new)),
            F.array(build_row("kept", old)),
        )
        .otherwise(
            F.array(
                build_row("closed", old, new["valid_from"]), build_row("changed", new)
            )
        )
    )
    return (
        joined.select("listing_id", F.inline(output_rows))
        .select("listing_id", "version.*", "valid_to", "action")
        .withColumn("version_id", _version_id())
        .select(*HISTORY_COLUMNS, "action")
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Return every change from a listing's last known price, skipping versions with a null price."""
    window = Window.partitionBy("listing_id").orderBy("valid_from")
    return (
        history.filter(F.col("price").isNotNull())
        .select(
            "listing_id",
            F.col("valid_from").alias("changed_at"),
            F.lag("price").over(window).alias("previous_price"),
            F.col("price").alias("new_price"),
        )
        .filter(F.col("new_price") != F.col("previous_price"))
    )


def _candidate_versions(listings: DataFrame) -> DataFrame:
    return listings.select(
        "listing_id",
        F.col("snapshot_date").alias("valid_from"),
        "neighbourhood",
        *TRACKED_COLUMNS,
    )


def _version_id() -> Column:
    return F.concat_ws("@", "listing_id", "valid_from")
