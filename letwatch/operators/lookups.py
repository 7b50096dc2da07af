"""Lookup joins for skewed keys, where a single value may account for a third of the table.

One host runs a tenth of all listings, a few placeholder licences are on many more, and over half
of the listings have no licence number at all. A window or a plain shuffle join on these keys would
send all rows of a hot key to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from letwatch.session import materialize, shuffle_partitions, summary_frame

# Session config keys and defaults for the broadcast thresholds: in-memory bytes and row count.
BROADCAST_BYTES_SETTING = "spark.letwatch.broadcastBytes"
BROADCAST_BYTES = 64 << 20
BROADCAST_ROWS_SETTING = "spark.letwatch.broadcastRows"
BROADCAST_ROWS = 2_000_000
# Maximum number of rows to inline in a query plan as literals.
SMALL_LOOKUP_ROWS = 10_000

# Spark's row format gives every value a slot of this size, followed by any variable-length data.
_SLOT_BYTES = 8
# Using several slices per partition limits the imbalance when slices hash to the same partition.
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 50_000
# This many counters per slice keeps the sketch's error to a fraction of a slice.
_COUNTERS_PER_SLICE = 16


class TableSize(NamedTuple):
    """A table's row count and in-memory size in bytes, which can be 100 times its Parquet size."""

    rows: int
    bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> TableSize:
        """Measure `df`. This triggers a full scan, so it should already be materialized."""
        row_bytes = _estimate_bytes(F.struct("*"), df.schema)
        return cls(*df.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())

    def fits_broadcast(self, spark: SparkSession) -> bool:
        max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS)))
        max_bytes = int(spark.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)))
        return self.rows <= max_rows and self.bytes <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast a materialized table if it fits. Use for joins on unskewed keys, such as ids."""
    return F.broadcast(df) if TableSize.of(df).fits_broadcast(df.sparkSession) else df


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    *,
    spread_by: str,
    size: TableSize | None = None,
    usually_few: bool = False,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join `lookup`, which must be unique on `join_keys`, with skew handling.

    A small lookup is broadcast. Otherwise, hot keys are salted with a hash of `spread_by`, their
    lookup rows are replicated for each salt, and rows with a null key bypass the join. In both
    cases `rows` is computed once.

    `size` is an upper bound on the lookup's size. If omitted, the lookup is eagerly materialized
    and measured. With `usually_few`, it is only materialized if it exceeds `SMALL_LOOKUP_ROWS`.

    Hot key detection materializes all columns of `rows`. To avoid this, pass `keyed_like`, a table
    that is cheap to read and has a similar key distribution. Spark can then prune unused columns,
    and null is salted like any other hot key.
    """
    spark = rows.sparkSession
    if (
        usually_few
        and len(lookup_rows := lookup.take(SMALL_LOOKUP_ROWS + 1)) <= SMALL_LOOKUP_ROWS
    ):
        return rows.join(
            F.broadcast(summary_frame(spark, lookup_rows, lookup.schema)),
            list(join_keys),
            "left",
        )
    if size is None:
        lookup = materialize(lookup, "lookup")
        size = TableSize.of(lookup)
    if size.fits_broadcast(spark):
        return rows.join(F.broadcast(lookup), list(join_keys), "left")
    if keyed_like is not None:
        return _salted_join(rows, lookup, join_keys, spread_by, keyed_like)

    rows = materialize(rows, "probes")
    has_key = reduce(and_, (F.col(key).isNotNull() for key in join_keys))
    keyed_rows = rows.filter(has_key)
    joined = _salted_join(keyed_rows, lookup, join_keys, spread_by, keyed_rows)
    return joined.unionByName(rows.filter(~has_key), allowMissingColumns=True)


def with_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    output_column: str,
    *,
    spread_by: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add `output_column` with the number of rows sharing the row's `keys`, or 0 if any is null.

    `among` is a table with the same groups that is cheaper to count. Most groups have one row, and
    excluding those keeps the lookup small.
    """
    keyed_rows = (rows if among is None else among).dropna(subset=list(keys))
    sizes = (
        keyed_rows.groupBy(*keys)
        .agg(F.count("*").alias(output_column))
        .filter(F.col(output_column) > 1)
    )
    null_key_defaults = (F.when(F.col(key).isNull(), 0) for key in keys)
    return join_lookup(rows, sizes, keys, spread_by=spread_by).withColumn(
        output_column, F.coalesce(output_column, *null_key_defaults, F.lit(1))
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    match kind:
        case StringType() | BinaryType():
            return slot_bytes + F.zeroifnull(F.octet_length(value))
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                slot_bytes,
            )
        case ArrayType(elementType=element_type):
            total = F.aggregate(
                value, slot_bytes, lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
            return F.coalesce(total, slot_bytes)
    return slot_bytes


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    keyed_like: DataFrame,
) -> DataFrame:
    key_hash = F.xxhash64(*join_keys)
    rows, lookup, keyed_like = (
        df.withColumn("_key", key_hash) for df in (rows, lookup, keyed_like)
    )
    hot_keys = F.broadcast(materialize(_find_hot_keys(keyed_like), "hot-keys"))
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, "_key", "left").withColumn(
        "_salt", F.pmod(F.hash(spread_by), num_salts)
    )
    replicated_lookup = lookup.join(hot_keys, "_key", "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = salted.join(
        replicated_lookup.drop("_key", "_salts"), [*join_keys, "_salt"], "left"
    )
    return joined.drop("_key", "_salts", "_salt")


def _find_hot_keys(rows: DataFrame) -> DataFrame:
    """Return each `_key` with more rows than fit in one slice, and the number of `_salts` it needs.

    A frequent-items sketch finds the hot keys in one pass without shuffling the input rows. There
    are at most as many hot keys as slices.
    """
    num_slices = min(
        _SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession), _MAX_SLICES
    )
    top_keys = F.call_function(
        "approx_top_k",
        F.col("_key"),
        F.lit(num_slices),
        F.lit(_COUNTERS_PER_SLICE * num_slices),
    )
    num_salts = F.ceil(F.col("count") / F.col("total") * num_slices).cast("int")
    return (
        rows.agg(top_keys.alias("top"), F.count("*").alias("total"))
        .select(F.inline("top"), "total")
        .select(F.col("item").alias("_key"), num_salts.alias("_salts"))
        .filter(F.col("_salts") > 1)
    )
