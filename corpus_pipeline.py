"""From raw documents to packed training sequences.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage consumes the output of the previous one, and all but the last preserve the schema.
Intermediate results are materialized as Parquet, so losing an executor only recomputes part of
one stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from letwatch.llm import exact_dedup, mixing, packing, simhash
from letwatch.llm.queries import SOURCE_WEIGHTS, fit_quality_model, read_table
from letwatch.llm.tokenizing import Encoder
from letwatch.session import build_session, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a null id or rejected by a classifier trained on the `labels` table.

    Null text is scored as empty text. If no documents are labelled, the classifier rejects nothing.
    """
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).drop_rejected(
        docs
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the highest id. Null and empty text are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each document appears up to three times and keeps its id. Null is treated as its own source.
    """
    return mixing.mix(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, and pack the tokens into sequences of length 1,024.

    Returns the segments with their ids; `letwatch.llm.packing.assemble_sequences` combines them.
    """
    return packing.pack(docs, Encoder.from_file())


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_near),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the padded sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
