"""Exact deduplication by deterministic block labeling (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and the blocks are sorted so that equal blocks get the same
integer label. Adjacent labels are then paired and relabeled in the same way until each text has a
single label. Two texts get the same final label if and only if they are equal: block hashes are
used only for partitioning, never to test equality.

Each text is shuffled once, as blocks, so a long text is distributed across many tasks. The sort
breaks ties by document, so heavily duplicated blocks do not cause skew either.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letwatch.llm import corpus
from letwatch.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
    owners,
    concat_ranges,
    slice_text_batches,
)
from letwatch.operators.lookups import join_lookup
from letwatch.session import materialize
from letwatch.tasks import Batches, prefetch_batches

# A label packs its level, partition ID and per-partition sequence number, so it is globally unique.
_LEVEL_SHIFT, _PARTITION_SHIFT = 57, 33
# Rows with the same doc_id are distinguished by a hash of their text.
_ROW_KEY = ("doc_id", "version")
_LABELLED_SCHEMA = (
    "doc_id bigint, version bigint, place int, places int, name bigint, edge_key binary"
)


def assign_content_ids(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Assign a content ID (`identity`) to each distinct `doc_id` and `version`.

    The IDs are only comparable within a single result.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be at least 1")
    blocks_df = corpus.select_texts(docs, _version_hash()).mapInArrow(
        partial(_split_into_blocks, block_bytes=block_bytes),
        "doc_id bigint, version bigint, place int, places int, key binary",
    )
    completed_dfs = []
    for level in count():
        labeled_df = _label_keys(blocks_df, level)
        completed_dfs.append(
            labeled_df.filter(F.col("places") == 1).select(*_ROW_KEY, "name")
        )
        pending_df = labeled_df.filter(F.col("places") > 1)
        if pending_df.isEmpty():
            return (
                reduce(DataFrame.union, completed_dfs)
                .distinct()
                .toDF(*_ROW_KEY, "identity")
            )
        blocks_df = _pair_adjacent_labels(pending_df)


def find_exact_duplicates(
    docs: DataFrame, *extra_cols: Column, block_bytes: int = 4096
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and any `extra_cols` for each input row.

    Texts are compared byte for byte, with null treated as the empty string. The largest ID in each
    duplicate group is kept. Repeated rows each count toward `group_size` and share the same `kept`
    value. Different texts with the same ID are evaluated separately.
    """
    content_ids_df = assign_content_ids(docs, block_bytes)
    rows_df = corpus.select_texts(docs, _version_hash(), *extra_cols).drop("text")
    labeled_df = materialize(rows_df.join(content_ids_df, list(_ROW_KEY)), "identities")
    duplicate_groups_df = (
        labeled_df.groupBy("identity")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return join_lookup(
        labeled_df, duplicate_groups_df, ["identity"], spread_by="doc_id"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"),
        *rows_df.drop(*_ROW_KEY).columns,
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ID and all of its columns."""
    grouped = assign_content_ids(docs, block_bytes).groupBy("identity", "version")
    retained_df = grouped.agg(F.max("doc_id").alias("doc_id"), F.lit(1).alias("copies"))
    return corpus.replicate_documents(docs, _version_hash(), retained_df)


def _version_hash() -> Column:
    return F.xxhash64(corpus.text()).alias("version")


def _label_keys(blocks_df: DataFrame, level: int) -> DataFrame:
    """Replace each `key` with an integer label (`name`) that uniquely identifies its value.

    Each sorted partition labels its distinct keys independently. A key that spans partitions gets
    a label in each, so keys at partition boundaries are compared again and take their minimum label.
    """
    sorted_df = (
        blocks_df.withColumn("route", F.xxhash64("key"))
        .repartitionByRange("route", "doc_id", "place")
        .sortWithinPartitions("route", "key")
    )
    local_labels_df = materialize(
        sorted_df.mapInArrow(
            partial(_label_partition_keys, level=level), _LABELLED_SCHEMA
        ),
        "names",
    )
    boundary_labels_df = local_labels_df.filter(F.col("edge_key").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("edge_key")).alias("lowest_name")
    )
    labeled_df = local_labels_df.filter(F.col("edge_key").isNull()).drop("edge_key")
    return join_lookup(
        labeled_df, boundary_labels_df, ["name"], spread_by="doc_id"
    ).select(
        *_ROW_KEY, "place", "places", F.coalesce("lowest_name", "name").alias("name")
    )


def _pair_adjacent_labels(labeled_df: DataFrame) -> DataFrame:
    """Concatenate adjacent labels into the next level's keys. An odd last label stays unpaired."""
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))) for parity in (0, 1)
    )
    return labeled_df.groupBy(
        *_ROW_KEY,
        F.shiftright("place", 1).alias("place"),
        F.shiftright(F.col("places") + 1, 1).alias("places"),
    ).agg(F.concat_ws(" ", F.hex(left), F.hex(right)).cast("binary").alias("key"))


def _split_into_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Emit one row per block: row key, index (`place`), block count (`places`) and bytes (`key`)."""
    for batch in slice_text_batches(batches):
        data, offsets = get_string_buffers(batch["text"])
        block_counts = np.maximum(-(-np.diff(offsets) // block_bytes), 1)
        row_indices, block_indices = owners(
            sizes_to_offsets(block_counts)
        ), concat_ranges(0, block_counts)
        block_offsets = np.append(
            offsets[row_indices] + block_indices * block_bytes, len(data)
        )
        yield pa.record_batch(
            {
                **{column: batch[column].take(row_indices) for column in _ROW_KEY},
                "place": block_indices.astype(np.int32),
                "places": block_counts[row_indices].astype(np.int32),
                "key": to_binary_array(data, block_offsets),
            }
        )


def _label_partition_keys(batches: Batches, level: int) -> Batches:
    """Label a sorted partition's keys, then emit the boundary keys (first and last `route` hash)."""
    last_label = (
        level << _LEVEL_SHIFT | TaskContext.get().partitionId() << _PARTITION_SHIFT
    )
    last_key, first_hash, boundary_records, labeled_batch = None, None, [], None
    for batch in prefetch_batches(batches):
        keys, hashes = batch["key"], batch["route"].to_numpy()
        key_changed = pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)
        is_new = np.append(keys[0].as_py() != last_key, key_changed)
        labels = last_label + np.cumsum(is_new)
        last_key = keys[-1].as_py()
        last_label = labels[-1]

        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundary_records = [
            record for record in boundary_records if record["route"] in boundary_hashes
        ] + [
            {"route": hashes[row], "name": labels[row], "edge_key": keys[row].as_py()}
            for row in np.flatnonzero(is_new & np.isin(hashes, boundary_hashes))
        ]
        columns = {column: batch[column] for column in (*_ROW_KEY, "place", "places")}
        labeled_batch = pa.record_batch(
            columns | {"name": labels, "edge_key": pa.nulls(len(keys), keys.type)}
        )
        yield labeled_batch
    if boundary_records:
        yield pa.RecordBatch.from_pylist(boundary_records, labeled_batch.schema)
