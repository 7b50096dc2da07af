"""Pack documents into training sequences by concatenating token ids and splitting at fixed offsets.

The first pass tokenizes each partition locally and materializes every document's token ids with
their offset in the partition. A prefix sum over the partition totals converts these to global
offsets. The second pass splits each document at sequence boundaries. Neither text nor token ids are
shuffled, and only the final sequence needs padding.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.llm import corpus
from letwatch.llm.batches import to_list_array
from letwatch.llm.prefix_sums import with_global_position
from letwatch.llm.tokenizing import Encoder
from letwatch.session import materialize
from letwatch.tasks import Batches

_ENCODED_SCHEMA = (
    "doc_id bigint, part int, place bigint, doc_tokens bigint, token_ids array<int>"
)


def pack(docs: DataFrame, encoder: Encoder, sequence_length: int = 1024) -> DataFrame:
    """Return one row per document segment, with its boundaries and `token_ids`.

    A segment holds `length` of the document's `doc_tokens` tokens, beginning at `start`, and is
    located at `offset` in sequence `sequence_id`. Documents are packed in input order; sort or
    shuffle the input first to change it. Empty or null text encodes to just the end token.
    Duplicate rows are packed too, and `doc_position`, the global offset of a row's first token,
    distinguishes rows with the same `doc_id`.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    encode = partial(_encode, encoder=encoder.on_workers(docs.sparkSession))
    encoded = corpus.select_texts(docs).mapInArrow(encode, _ENCODED_SCHEMA)
    positioned = with_global_position(
        materialize(encoded, "token-ids"), F.col("doc_tokens")
    )

    doc_start = F.col("position")
    doc_end = F.col("position") + F.col("doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", pos, F.lit(sequence_length))
            for pos in (doc_start, doc_end - 1)
        )
    )
    seq_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, seq_start)
    start = segment_start - doc_start
    length = F.least(doc_end, seq_start + sequence_length) - segment_start
    return positioned.withColumn("sequence_id", F.explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - seq_start).alias("offset"),
        doc_start.alias("doc_position"),
        F.slice("token_ids", (start + 1).cast("int"), length.cast("int")).alias(
            "token_ids"
        ),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the segments from `pack` into one row per sequence.

    Returns `sequence_id`, `n_tokens`, `input_ids` and `boundaries`. A short sequence is padded to
    `sequence_length`, unless its own length is a power of two.
    """
    boundary_cols = ("offset", "doc_id", "start", "length")
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*boundary_cols, "token_ids"))).alias(
            "pieces"
        ),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.array_repeat(F.lit(pad_id), pad_length.cast("int"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.concat(F.flatten("pieces.token_ids"), padding).alias("input_ids"),
        F.transform("pieces", lambda segment: segment.dropFields("token_ids")).alias(
            "boundaries"
        ),
    )


def _encode(batches: Batches, encoder: Encoder) -> Batches:
    partition_id = TaskContext.get().partitionId()
    partition_offset = 0
    for batch, token_ids, offsets in encoder.encode(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "part": np.full(len(batch), partition_id, np.int32),
                "place": partition_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "token_ids": to_list_array(token_ids.astype(np.int32), offsets),
            }
        )
        partition_offset += len(token_ids)
