"""Compute global row positions with a two-pass prefix sum, avoiding a window over all rows.

The first pass materializes each row with its partition id and offset within the partition. The
second adds the total of all preceding partitions. Only the per-partition totals are shuffled to a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letwatch.operators.lookups import join_lookup
from letwatch.session import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def with_global_position(materialized_df: DataFrame, size: Column) -> DataFrame:
    """Replace `part` (partition id) and `place` (offset within it) with a global `position`.

    Each row occupies `size` positions.
    """
    totals = materialized_df.groupBy("part").agg(F.sum(size).alias("total"))
    running_total = F.sum("total").over(Window.partitionBy(F.lit(0)).orderBy("part"))
    base_offsets = totals.select("part", (running_total - F.col("total")).alias("base"))
    joined = join_lookup(materialized_df, base_offsets, ["part"], spread_by="place")
    return joined.withColumn("position", F.col("base") + F.col("place")).drop(
        "part", "place", "base"
    )


def with_row_index(rows: DataFrame, *sort_keys: Column | str) -> DataFrame:
    """Add a zero-based `position` column ordered by `sort_keys`. Scans the input twice."""
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = sorted_df.withColumns(
        {
            "part": F.spark_partition_id(),
            "place": F.monotonically_increasing_id() % 2**_ROW_BITS,
        }
    )
    return with_global_position(materialize(indexed, "numbered"), F.lit(1))
