"""Date filtering, deduplication and change tracking for snapshot tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letwatch.session import materialize, summary_frame
from letwatch.sources.tables import LINEAGE_COLUMNS

# The duplicate-key bitmap has at most this many 64-bit rows, so it can always be broadcast.
_BITMAP_WORDS = 1 << 19


def filter_by_date(
    rows: DataFrame, day: date | None = None, column: str = "snapshot_date"
) -> DataFrame:
    """Filter to `day`, or the latest date by default. Both filters are pushed down to the scan."""
    return rows.filter(F.col(column) == day if day else is_latest_date(rows, column))


def is_latest_date(rows: DataFrame, column: str = "snapshot_date") -> Column:
    """Return whether `column` equals the latest date in `rows`."""
    return F.col(column) == rows.select(F.max(column)).scalar()


def get_latest_date(rows: DataFrame, column: str = "snapshot_date") -> date | None:
    """Return the latest date, or None if the table is empty. Triggers a job that scans `column`."""
    return rows.select(F.max(column)).first()[0]


def distinct_dates(rows: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Return the sorted distinct dates. Their low cardinality makes them safe to collect."""
    return sorted(day for (day,) in rows.select(column).distinct().collect())


def deduplicate_by_latest_load(rows: DataFrame, *key: str) -> DataFrame:
    """Keep the most recently loaded row for each `key`, with all its columns.

    Ties within a load go to the last record of the last file, so task retries are deterministic.
    Spark keeps the top row per key both before and after the shuffle, so each task shuffles one row
    per key regardless of the number of duplicates.
    """
    order_columns = [
        "loaded_at",
        *(name for name in LINEAGE_COLUMNS if name in rows.columns),
    ]
    recency_window = Window.partitionBy(*key).orderBy(*map(F.desc, order_columns))
    return (
        rows.withColumn("_recency", F.row_number().over(recency_window))
        .filter(F.col("_recency") == 1)
        .drop("_recency")
    )


def deduplicate_wide_rows(rows: DataFrame, *key: str) -> DataFrame:
    """Apply `deduplicate_by_latest_load` to wide rows, shuffling only potential duplicates.

    Keys are counted eagerly, and each duplicate key sets a bit in a bitmap. A row whose bit is
    unset has a unique key. A hash collision only sends a unique row through the shuffle as well.
    """
    key_hash = F.xxhash64(*key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int")
    )
    duplicate_keys = (
        rows.groupBy(*key).agg(F.count("*").alias("_loads")).filter(F.col("_loads") > 1)
    )
    bitmap = duplicate_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(
        F.broadcast(materialize(bitmap, "repeats")),
        word_index == F.col("_word"),
        "left",
    )
    is_unique = F.zeroifnull("_bits").bitwiseAND(bit_mask) == 0
    unique_rows, candidates = (
        joined.filter(cond).drop(*bitmap.columns) for cond in (is_unique, ~is_unique)
    )
    return unique_rows.union(deduplicate_by_latest_load(candidates, *key))


def latest_per_snapshot(loads: Column) -> Column:
    """Return an array with the latest load of each snapshot, sorted by snapshot date.

    The first two fields of each struct in `loads` must be `snapshot_date` and `loaded_at`.
    """
    return F.aggregate(
        F.sort_array(loads),
        F.slice(loads, 1, 0),
        lambda acc, load: F.concat(
            F.filter(acc, lambda x: x["snapshot_date"] != load["snapshot_date"]),
            F.array(load),
        ),
    )


def with_previous_elements(
    sorted_array: Column, name: str, previous_name: str
) -> Column:
    """Pair each array element with the previous element, or null for the first."""
    return F.transform(
        sorted_array,
        lambda x, i: F.struct(
            x.alias(name), F.get(sorted_array, i - 1).alias(previous_name)
        ),
    )


def key_appearances(rows: DataFrame, key: str, column: str) -> DataFrame:
    """Return one row per `key` and date it appears on, with its previous date as `last_seen`.

    This needs only one shuffle, as each key's set of dates is bounded by the number of snapshots.
    """
    return (
        rows.groupBy(key)
        .agg(F.sort_array(F.collect_set(column)).alias("dates"))
        .select(
            key, F.inline(with_previous_elements(F.col("dates"), column, "last_seen"))
        )
    )


def date_sequence(rows: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Return each distinct date and its `previous_date`. The result is small enough to broadcast."""
    return rows.agg(F.sort_array(F.collect_set(column)).alias("dates")).select(
        F.inline(with_previous_elements(F.col("dates"), column, "previous_date"))
    )


def with_exits(listings: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Add `next_snapshot` and an `exited` flag for listings that are absent from that snapshot.

    `listings` must have one row per listing and snapshot. Rows from the latest snapshot are dropped
    because their exits are not known yet.
    """
    snapshot_pairs = summary_frame(
        listings.sparkSession,
        pairwise(snapshot_dates),
        "snapshot_date date, next_snapshot date",
    )
    listing_window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    return (
        listings.withColumn("next_seen", F.lead("snapshot_date").over(listing_window))
        .join(F.broadcast(snapshot_pairs), "snapshot_date")
        .withColumn("exited", ~F.col("next_seen").eqNullSafe(F.col("next_snapshot")))
        .drop("next_seen")
    )


def turnover(appearances: DataFrame, column: str, **flags: Column) -> DataFrame:
    """Count `present`, `first_entries`, `returned` and `exits` per date from `key_appearances`.

    Each condition in `flags` adds a count of the first entries that satisfy it. All counts except
    `present` are null on the first date, which has no previous date to compare with.
    """
    last_seen = F.col("last_seen")
    key_count = F.col("keys")
    counts_by_last_seen = appearances.groupBy(column, "last_seen").agg(
        F.count("*").alias("keys"),
        *(
            F.count_if(last_seen.isNull() & flag).alias(name)
            for name, flag in flags.items()
        ),
    )
    counts_by_date = counts_by_last_seen.groupBy(column).agg(
        F.sum(key_count).alias("present"),
        F.sum(F.when(last_seen.isNull(), key_count).otherwise(0)).alias(
            "first_entries"
        ),
        F.max(F.struct("last_seen", "keys")).alias("latest"),
        *(F.sum(name).alias(name) for name in flags),
    )
    # From here on there is one row per date.
    date_pairs = counts_by_date.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("dates")
    ).select(F.inline(with_previous_elements(F.col("dates"), "now", "before")))
    current, previous = F.col("now"), F.col("before")
    # Retained keys were last seen on the previous date, which is the maximum possible `last_seen`.
    latest = current["latest"]
    retained = F.when(
        latest["last_seen"] == previous[column], latest["keys"]
    ).otherwise(0)
    changes = {
        "first_entries": current["first_entries"],
        "returned": current["present"] - current["first_entries"] - retained,
        "exits": previous["present"] - retained,
        **{name: current[name] for name in flags},
    }
    return date_pairs.select(
        current[column].alias(column),
        current["present"].alias("present"),
        *(
            F.when(previous.isNotNull(), count).alias(name)
            for name, count in changes.items()
        ),
    )
