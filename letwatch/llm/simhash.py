"""Near-duplicate detection with SimHash (Charikar, 2002) and a byte-position inverted index.

Fingerprints within Hamming distance `d` differ in at most `d` of their eight bytes, so they match
in at least `8 - d` byte positions. The index maps each (position, byte) to a posting list of
fingerprints. Pairs in the same posting list become candidates if they have enough matching bytes,
and are then verified by exact Hamming distance.

Three optimisations avoid quadratic growth with corpus size, without any loss of recall:

- Fingerprints are deduplicated before indexing.
- An oversized posting list is intersected with the lists of later positions, as long as a pair in
  it could still have enough matching bytes. If it is still oversized, it is tiled across tasks.
- Each task emits a spanning forest of its edges instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from letwatch.llm import corpus
from letwatch.llm.batches import (
    sizes_to_offsets,
    owners,
    concat_ranges,
    slice_text_batches,
    flatten_list_array,
)
from letwatch.llm.forests import spanning_forest
from letwatch.llm.words import TokenizedTexts
from letwatch.operators.components import connected_components
from letwatch.operators.lookups import TableSize, broadcast_if_small, join_lookup
from letwatch.session import materialize, shuffle_partitions
from letwatch.tasks import Batches, prefetch_batches

HASH_SEED = 42
_FINGERPRINT_BYTES = 8
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SHINGLES_PER_CHUNK = 1 << 18
_PROBES_PER_CHUNK = 64
# A posting list is keyed by a bit mask of byte positions and the byte values at those positions.
_POSTING_LIST_KEY = ("mask", "content")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` of each row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. ASCII letters are lowercased first. A text shorter than `shingle_words` is
    treated as a single shingle, and a text with no words has fingerprint zero.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return corpus.select_texts(docs).mapInArrow(
        fingerprint_fn, "doc_id bigint, fingerprint bigint"
    )


def near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    list_size: int = 2048,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each input row.

    `component_id` is the minimum id in the row's connected component. Rows are connected if their
    fingerprints differ in at most `max_distance` bits, so all texts with no words share a
    component. Rows with the same id are matched independently, each on its own text. `list_size`
    limits the work per task and does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES or shingle_words < 1:
        raise ValueError(
            "max_distance must be from 0 to 7, and shingle_words at least 1"
        )
    fingerprints_df = materialize(fingerprints(docs, shingle_words), "fingerprints")
    min_ids = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("lowest_id")
    )
    distinct_df = materialize(min_ids, "distinct-fingerprints")

    edges = _find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, list_size
    )
    components = broadcast_if_small(
        connected_components(edges).toDF("fingerprint", "component")
    )
    members = distinct_df.join(components, "fingerprint", "left")
    component_ids = (
        members.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("lowest_id").alias("component_id"))
    )
    assignments = join_lookup(
        members, component_ids, ["component"], spread_by="fingerprint"
    ).select(
        "fingerprint", F.coalesce("component_id", "lowest_id").alias("component_id")
    )
    joined = join_lookup(
        fingerprints_df, assignments, ["fingerprint"], spread_by="doc_id"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows with the same id are all kept if any of them has the minimum id in its group.
    """
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    keep_flags = near_duplicates(docs, **options).groupBy("doc_id").agg(is_canonical)
    return corpus.exclude_ids(docs, keep_flags.filter(~F.col("leads")))


def _find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, list_size: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all pairs within `max_distance`."""
    postings = reduce(
        DataFrame.unionByName,
        _build_posting_lists(fingerprints_df, max_distance, list_size),
    )
    part, other_part = F.col("part"), F.col("other")
    tiles = (
        postings.withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"row": F.least(part, other_part), "column": F.greatest(part, other_part)}
        )
        # Tiles are small but CPU-intensive, so prevent AQE from coalescing their partitions.
        .repartition(
            shuffle_partitions(fingerprints_df.sparkSession),
            *_POSTING_LIST_KEY,
            "row",
            "column",
        )
        .groupBy(*_POSTING_LIST_KEY, "row", "column")
        .agg(
            F.collect_list(F.when(part == F.col("row"), F.col("fingerprint"))).alias(
                "probes"
            ),
            F.collect_list(F.when(part == F.col("column"), F.col("fingerprint"))).alias(
                "listed"
            ),
        )
    )
    verify_fn = partial(_verify_candidates, max_distance=max_distance)
    return tiles.select("probes", "listed").mapInArrow(verify_fn, "a bigint, b bigint")


def _build_posting_lists(
    fingerprints_df: DataFrame, max_distance: int, list_size: int
) -> Iterator[DataFrame]:
    """Yield the postings at each index depth, with the number of `parts` to split each list into.

    For a pair within `max_distance`, the n-th matching byte (zero-based) is at position
    `max_distance + n` or earlier, so the pair shares a posting list at every depth.
    """
    num_depths = _FINGERPRINT_BYTES - max_distance
    pending = fingerprints_df.withColumns(
        {"mask": F.lit(0).cast("bigint"), "position": F.lit(-1)}
    )
    for depth in range(num_depths):
        next_positions = F.sequence(F.col("position") + 1, F.lit(max_distance + depth))
        postings = (
            pending.select(
                "fingerprint", "mask", F.explode(next_positions).alias("position")
            )
            .withColumn("mask", F.col("mask").bitwiseOR(_byte_mask(F.col("position"))))
            .withColumn("content", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        part_counts = postings.groupBy(*_POSTING_LIST_KEY).agg(
            F.ceil(F.count("*") / list_size).alias("parts")
        )
        oversized_lists = materialize(
            part_counts.filter(F.col("parts") > 1), "long-lists"
        )
        lookup_size = TableSize.of(oversized_lists)
        sized_postings = join_lookup(
            postings,
            oversized_lists,
            _POSTING_LIST_KEY,
            spread_by="fingerprint",
            size=lookup_size,
        )
        sized_postings = sized_postings.fillna({"parts": 1})
        if depth + 1 == num_depths or not lookup_size.rows:
            yield sized_postings
            return
        sized_postings = materialize(sized_postings, "postings")
        yield sized_postings.filter(F.col("parts") == 1)
        pending = sized_postings.filter(F.col("parts") > 1)


def _byte_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(0xFF).cast("bigint"), position * 8)


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in slice_text_batches(batches):
        words = TokenizedTexts.of(batch["text"], lower=True)
        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        first_words, text_ids = concat_ranges(
            words.bounds[:-1], shingle_counts
        ), owners(sizes_to_offsets(shingle_counts))
        starts = words.offsets[first_words]
        ends = (
            words.offsets[
                np.minimum(first_words + shingle_words, words.bounds[1:][text_ids])
            ]
            - 1
        )
        hashes = _hash_shingles(words.joined.tobytes(), starts, ends)

        bit_counts = [
            np.bincount(text_ids * 256 + byte, minlength=256 * len(batch)).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
        ]
        bits = np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": bits.view("<i8").ravel()}
        )


def _hash_shingles(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), "<u8")
    for chunk_start in range(0, len(starts), _SHINGLES_PER_CHUNK):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_CHUNK)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes[chunk] = [
            xxh64_intdigest(data[start:end], HASH_SEED) for start, end in spans
        ]
    return hashes


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    for batch in prefetch_batches(batches):
        (probes, probe_offsets), (postings, posting_offsets) = map(
            flatten_list_array, batch.columns
        )
        forests = [
            spanning_forest(
                *_find_near_pairs(
                    probes[slice(*probe_span)],
                    postings[slice(*posting_span)],
                    max_distance,
                )
            )
            for probe_span, posting_span in zip(
                pairwise(probe_offsets), pairwise(posting_offsets)
            )
        ]
        yield pa.record_batch(dict(zip("ab", map(np.concatenate, zip(*forests)))))


def _find_near_pairs(
    probes: np.ndarray, postings: np.ndarray, max_distance: int
) -> np.ndarray:
    """Select candidate pairs by matching byte count, then verify their Hamming distance."""
    pairs = [np.empty((2, 0), np.int64)]
    for chunk_start in range(0, len(probes), _PROBES_PER_CHUNK):
        chunk = probes[chunk_start : chunk_start + _PROBES_PER_CHUNK]
        diff_bits = (chunk[:, None] ^ postings).ravel().view(np.uint64)
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= _FINGERPRINT_BYTES - max_distance)
        distance = np.bitwise_count(diff_bits[candidates])
        verified = candidates[(0 < distance) & (distance <= max_distance)]
        rows, columns = np.divmod(verified, len(postings))
        pairs.append(np.stack([chunk[rows], postings[columns]]))
    return np.hstack(pairs)
