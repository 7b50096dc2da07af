"""Substring deduplication by relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

Each document is factorized against all preceding text. A factor of at least *window* words is a
duplicate span, so the first occurrence of a passage is kept and later ones are removed.

The reference text is as large as the corpus, so it is stored as *blocks* indexed by *anchor*. A
window's anchor is its minimum word n-gram hash (a minimizer), and a block is a run of windows with
the same anchor. Equal windows have equal anchors, so a block is only factorized against earlier
blocks with that anchor. Hashes only select candidates; matches are verified on the actual words.

1. Shuffle only the anchors to find those that repeat. Text with unique anchors is never shuffled.
2. Treat an exact copy of an earlier block as a single factor. Copies are combined map-side.
3. Parse each anchor's remaining blocks greedily, in corpus order. After each factor, step back
   `window - 1` words to check the windows that straddle the factor's end.
4. Index skewed anchors, which have too many distinct blocks for one task, per window instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letwatch.llm import corpus
from letwatch.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    get_string_buffers,
    owners,
    concat_ranges,
    find_run_offsets,
    slice_text_batches,
    flatten_list_array,
)
from letwatch.llm.words import TokenizedTexts, extend_hashes
from letwatch.operators.lookups import broadcast_if_small, join_lookup
from letwatch.session import materialize
from letwatch.tasks import Batches, prefetch_batches

# Shorter anchors produce longer blocks, but more false-positive candidates.
_ANCHOR_WORDS = 8
# A periodic text can have a single anchor throughout, so also split blocks at multiples of this.
_MAX_BLOCK_LENGTH = 4096
# A hash of the text distinguishes and orders rows that share an id.
_ROW_KEY = ("doc_id", "version")
_POSITION_KEY = (*_ROW_KEY, "start")
_SPAN_ARROW_SCHEMA = pa.schema(
    {"doc_id": "int64", "version": "int64", "start": "int32", "end": "int32"}
)
_SPAN_SCHEMA = "doc_id bigint, version bigint, start int, end int"


def find_duplicate_spans(
    docs: DataFrame, window: int = 20, task_words: int = 100_000
) -> DataFrame:
    """Return the zero-based word ranges [`start`, `end`) that duplicate earlier text.

    A word is in a span if it is part of `window` consecutive words that also occur in a document
    with a lower id, or earlier in the same document. A row's spans never overlap or touch. Rows with
    the same id and text count as one document; `version` distinguishes texts that share an id.
    `task_words` limits the reference size of a single parse and does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = materialize(
        _find_candidate_blocks(_select_versioned_texts(docs), window), "blocks"
    )
    unique_blocks, duplicate_spans = _deduplicate_blocks(blocks)

    anchor_loads = unique_blocks.groupBy("anchor").agg(
        F.sum(F.col("end") - F.col("start")).alias("load")
    )
    skewed_anchors = anchor_loads.filter(F.col("load") > task_words)
    unique_blocks = join_lookup(
        unique_blocks, skewed_anchors, ["anchor"], spread_by="doc_id"
    )
    factors = (
        unique_blocks.filter(F.col("load").isNull())
        .select("anchor", *_POSITION_KEY, "words")
        .repartition("anchor")
        .sortWithinPartitions("anchor", *_POSITION_KEY)
        .mapInArrow(partial(_factorize_partition, window=window), _SPAN_SCHEMA)
    )
    windows = _explode_windows(unique_blocks.filter(F.col("load").isNotNull()), window)
    return _merged(
        duplicate_spans.union(factors).union(_deduplicate_blocks(windows)[1])
    )


def drop_repeated_passages(docs: DataFrame, **options: int) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans`, returning one row per input row.

    Rows hold `doc_id`, `text`, and the input and removed word counts `n_words` and `n_removed`.
    Words are removed with their trailing whitespace; all other bytes are preserved. A text shorter
    than a window is unchanged.
    """
    spans = (
        find_duplicate_spans(docs, **options)
        .groupBy(*_ROW_KEY)
        .agg(F.collect_list(F.array("start", "end")).alias("spans"))
        .withColumn("spans", F.flatten("spans"))
    )
    docs_with_spans = _select_versioned_texts(docs).join(
        broadcast_if_small(materialize(spans, "spans")), list(_ROW_KEY), "left"
    )
    docs_with_spans = docs_with_spans.select(
        "doc_id", "text", F.coalesce("spans", F.array()).alias("spans")
    )
    return docs_with_spans.mapInArrow(
        _remove_spans, "doc_id bigint, text string, n_words bigint, n_removed bigint"
    )


def _select_versioned_texts(docs: DataFrame) -> DataFrame:
    return corpus.select_texts(docs).withColumn("version", F.xxhash64("text"))


def _find_candidate_blocks(rows: DataFrame, window: int) -> DataFrame:
    """Return the blocks whose anchor occurs more than once in the corpus, with their `words`."""
    anchors = rows.select("doc_id", "text").mapInArrow(
        partial(_extract_anchors, window=window),
        "key bigint, doc_id bigint, start int, known boolean",
    )
    candidate_starts = (
        anchors.withColumn("alike", F.count("*").over(Window.partitionBy("key")))
        .filter(F.col("known") | (F.col("alike") > 1))
        .groupBy("doc_id")
        .agg(F.collect_set("start").alias("starts"))
    )
    return rows.join(
        broadcast_if_small(materialize(candidate_starts, "shared")), "doc_id"
    ).mapInArrow(
        partial(_extract_block_words, window=window),
        f"{_SPAN_SCHEMA}, anchor bigint, words binary",
    )


def _deduplicate_blocks(blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest block per word sequence (materialized) and the spans of its duplicates."""
    earliest = F.min(F.struct(*_SPAN_ARROW_SCHEMA.names)).alias("first")
    first_blocks = (
        blocks.groupBy("anchor", "words")
        .agg(earliest)
        .select("anchor", "words", "first.*")
    )
    first_blocks = materialize(first_blocks, "first-blocks")
    return first_blocks, blocks.select(*_SPAN_ARROW_SCHEMA.names).join(
        first_blocks, list(_POSITION_KEY), "left_anti"
    )


def _explode_windows(blocks: DataFrame, window: int) -> DataFrame:
    """Explode blocks into one block per window, using the hash of all its words as the anchor."""
    offsets = F.sequence(F.lit(0), F.col("end") - F.col("start") - window)
    start = F.col("start") + F.col("offset")
    words = F.array_join(F.slice("words", F.col("offset") + 1, window), " ")
    return (
        blocks.withColumn("words", F.split(F.col("words").cast("string"), " "))
        .withColumn("offset", F.explode(offsets))
        .select(
            *_ROW_KEY,
            start.alias("start"),
            (start + window).alias("end"),
            words.alias("words"),
        )
        .withColumn("anchor", F.xxhash64("words"))
    )


def _merged(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(*_ROW_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy(*_POSITION_KEY)
        .agg(F.max("end").alias("end"))
    )


class _Blocks(NamedTuple):
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray  # whether the anchor repeats within the block itself


def _split_into_blocks(words: TokenizedTexts, window: int) -> _Blocks:
    ngram_size = min(_ANCHOR_WORDS, window)
    word_hashes = words.hashes()
    ngram_hashes = word_hashes
    for shift in range(1, ngram_size):
        ngram_hashes = extend_hashes(ngram_hashes[:-1], word_hashes[shift:])
    min_hashes = ngram_hashes
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while step := min(covered, ngrams_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step

    window_counts = np.maximum(words.counts - window + 1, 0)
    rows = owners(sizes_to_offsets(window_counts))
    starts = concat_ranges(0, window_counts)
    anchors = min_hashes[words.bounds[rows] + starts]
    block_offsets = find_run_offsets(anchors, rows, starts // _MAX_BLOCK_LENGTH)
    sizes = np.diff(block_offsets)
    rows = rows[block_offsets[:-1]]
    starts = starts[block_offsets[:-1]]
    anchors = anchors[block_offsets[:-1]]

    ngram_counts = sizes + ngrams_per_window - 1
    block_indices = owners(sizes_to_offsets(ngram_counts))
    is_anchor = (
        ngram_hashes[concat_ranges(words.bounds[rows] + starts, ngram_counts)]
        == anchors[block_indices]
    )
    periodic = np.bincount(block_indices[is_anchor], minlength=len(sizes)) > 1
    return _Blocks(rows, starts, starts + sizes + window - 1, anchors, periodic)


def _extract_anchors(batches: Batches, window: int) -> Batches:
    """Yield each block's shuffle key, position, and whether its anchor is `known` to repeat.

    When blocks in a batch share an anchor, only the first uses it as its key. The rest are keyed
    by position, so that a very common passage does not become a hot key.
    """
    for batch in slice_text_batches(batches):
        blocks = _split_into_blocks(TokenizedTexts.of(batch["text"]), window)
        _, first_indices, inverse_indices, counts = np.unique_all(blocks.anchors)
        doc_ids = batch["doc_id"].to_numpy()[blocks.rows]
        keys = extend_hashes(doc_ids.view(np.uint64), blocks.starts.astype(np.uint64))
        keys[first_indices] = blocks.anchors[first_indices]
        yield pa.record_batch(
            {
                "key": keys.view(np.int64),
                "doc_id": doc_ids,
                "start": blocks.starts.astype(np.int32),
                "known": blocks.periodic | (counts[inverse_indices] > 1),
            }
        )


def _extract_block_words(batches: Batches, window: int) -> Batches:
    """Yield the blocks that begin at each row's `starts`, with their words."""
    for batch in slice_text_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        blocks, (starts, list_offsets) = _split_into_blocks(
            words, window
        ), flatten_list_array(batch["starts"])
        is_candidate = np.isin(
            blocks.rows << 32 | blocks.starts, owners(list_offsets) << 32 | starts
        )
        blocks = _Blocks(*(field[is_candidate] for field in blocks))
        row_offsets, joined = words.bounds[blocks.rows], words.joined.tobytes()
        byte_offsets = (
            words.offsets[row_offsets + pos].tolist()
            for pos in (blocks.starts, blocks.ends)
        )
        yield pa.record_batch(
            {
                **{column: batch[column].take(blocks.rows) for column in _ROW_KEY},
                "start": blocks.starts.astype(np.int32),
                "end": blocks.ends.astype(np.int32),
                "anchor": blocks.anchors.view(np.int64),
                "words": pa.array(
                    [joined[start : end - 1] for start, end in zip(*byte_offsets)],
                    pa.binary(),
                ),
            }
        )


def _factorize_partition(batches: Batches, window: int) -> Batches:
    blocks = (
        block
        for batch in prefetch_batches(batches)
        for block in zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
        )
    )
    factors = (
        factor
        for _, group in groupby(blocks, itemgetter(0))
        for factor in _factorize_blocks(group, window)
    )
    for spans in batched(factors, 50_000):
        yield pa.record_batch(list(zip(*spans)), schema=_SPAN_ARROW_SCHEMA)


def _factorize_blocks(blocks: Iterable[tuple], window: int) -> Iterator[tuple]:
    """Greedily factorize each block of one anchor against the earlier blocks and itself."""
    window_index: dict[tuple, tuple[tuple, int]] = {}
    for _, doc_id, version, start, block_bytes in blocks:
        words, pos = tuple(block_bytes.split(b" ")), 0
        while pos + window <= len(words):
            source, offset = window_index.setdefault(
                words[pos : pos + window], (words, pos)
            )
            length = window
            if source is not words or offset != pos:
                max_length = min(len(words) - pos, len(source) - offset)
                while (
                    length < max_length
                    and words[pos + length] == source[offset + length]
                ):
                    length += 1
                yield doc_id, version, start + pos, start + pos + length
            pos += length - window + 1


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words, (data, text_offsets) = TokenizedTexts.of(
            batch["text"]
        ), get_string_buffers(batch["text"])
        spans, span_offsets = flatten_list_array(batch["spans"])
        keep_mask = np.ones(len(data), bool)
        sizes = np.diff(text_offsets)
        removed_counts = np.zeros(len(batch), np.int64)
        for row, (start, end) in zip(owners(span_offsets // 2), spans.reshape(-1, 2)):
            word_offsets = words.origins[words.bounds[row] : words.bounds[row + 1]]
            start_byte = text_offsets[row] + word_offsets[start]
            end_byte = (
                text_offsets[row] + word_offsets[end]
                if end < len(word_offsets)
                else text_offsets[row + 1]
            )
            keep_mask[start_byte:end_byte] = False
            sizes[row] -= end_byte - start_byte
            removed_counts[row] += end - start
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": to_binary_array(data[keep_mask], sizes_to_offsets(sizes)).view(
                    pa.string()
                ),
                "n_words": words.counts,
                "n_removed": removed_counts,
            }
        )
