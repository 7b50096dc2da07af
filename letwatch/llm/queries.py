"""Jobs that run each corpus operator on a data directory with its production parameters.

The directory contains the tables `documents` (`doc_id`, `text`, `source`), `labels` (`doc_id`,
`quality`, `toxic`) and `embeddings` (`vec_id`, `embedding`, `label`). Jobs return results for every
row, with digests in place of text and token ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.llm import (
    corpus,
    exact_dedup,
    mixing,
    packing,
    simhash,
    substring_dedup,
    token_files,
)
from letwatch.llm.batches import flatten_list_array
from letwatch.llm.embedding_dedup import NNDescent
from letwatch.llm.language_model import LanguageModel
from letwatch.llm.quality import QualityModel
from letwatch.llm.tokenizing import Encoder
from letwatch.llm.toxicity import ToxicityModel
from letwatch.session import scratch_folder
from letwatch.tasks import Batches

SOURCE_WEIGHTS = mixing.round_robin_weights((1, 2, 3))
# (fold index, number of folds) that each model holds out from training for evaluation.
QUALITY_HOLD_OUT = (1, 3)
TOXICITY_HOLD_OUT = (0, 5)
LANGUAGE_MODEL_HOLD_OUT = (2, 7)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under round-robin source weights of 1, 2, 3."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "rate"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_digests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write token files to `target`, then read back each document's location and checksum."""
    output_dir = target or scratch_folder(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, output_dir, Encoder.from_file())
    written = token_files.read_documents(spark, output_dir)
    return _with_checksum(
        written.withColumn("n_tokens", F.size("token_ids").cast("bigint"))
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of each document's exact-duplicate group."""
    digest = F.sha2(corpus.text(), 256).alias("text_sha256")
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), digest
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and checksum of each document segment in 1,024-token sequences."""
    segments = packing.pack(
        read_table(spark, data_dir, "documents"), Encoder.from_file()
    )
    return _with_checksum(segments).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    return QualityModel.fit(docs, _training_labels(labels, "quality", QUALITY_HOLD_OUT))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    scores = fit_quality_model(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scores.select("doc_id", _is_held_out(QUALITY_HOLD_OUT), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and its nearest labelled examples."""
    docs = read_table(spark, data_dir, "documents")
    labels = _training_labels(
        read_table(spark, data_dir, "labels"), "toxic", TOXICITY_HOLD_OUT
    )
    scores = ToxicityModel.fit(docs, labels).score(docs)
    evidence = F.to_json("evidence").alias("evidence")
    return scores.select(
        "doc_id", _is_held_out(TOXICITY_HOLD_OUT), "score", "predicted", evidence
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label."""
    result = NNDescent().near_duplicates(
        read_table(spark, data_dir, "embeddings"), within="label"
    )
    return result.groups.withColumn("audited_recall", F.lit(result.recall))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages, returning each document's removed word count and a digest of the rest."""
    deduplicated = substring_dedup.drop_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    digest = F.sha2(corpus.normalise_whitespace(F.col("text")), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus model and its unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~corpus.in_fold(*LANGUAGE_MODEL_HOLD_OUT)))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(LANGUAGE_MODEL_HOLD_OUT),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def _is_held_out(hold_out: tuple[int, int]) -> Column:
    return corpus.in_fold(*hold_out).alias("held_out")


def _training_labels(
    labels: DataFrame, label_col: str, hold_out: tuple[int, int]
) -> DataFrame:
    return labels.filter(~corpus.in_fold(*hold_out)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _with_checksum(rows: DataFrame) -> DataFrame:
    """Replace `token_ids` with `ids_crc32`, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(batches: Batches) -> Batches:
        for batch in batches:
            ids, offsets = flatten_list_array(batch["token_ids"])
            ids = ids.astype("<i4", copy=False)
            checksums = pa.array(
                [zlib.crc32(ids[a:b]) for a, b in pairwise(offsets)], pa.int64()
            )
            yield batch.drop_columns("token_ids").append_column("ids_crc32", checksums)

    output_template = rows.drop("token_ids").withColumn(
        "ids_crc32", F.lit(0).cast("bigint")
    )
    return rows.mapInArrow(compute_checksums, output_template.schema)
