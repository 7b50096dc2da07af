"""Document column expressions shared by all operators, and helpers for filtering and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letwatch.operators.lookups import broadcast_if_small
from letwatch.session import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and `extra_cols`. Null IDs are dropped; null text becomes empty."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        doc_id(), text(), *extra_cols
    )


def word_count(text_col: Column) -> Column:
    return F.regexp_count(text_col, F.lit(WORD_PATTERN)).cast("bigint")


def normalise_whitespace(text_col: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text_col, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row belongs to `fold`. Fold assignment depends only on `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def replicate_documents(
    docs: DataFrame, version: Column, copy_counts: DataFrame
) -> DataFrame:
    """Replicate documents per `copy_counts`, keeping all columns and dropping unlisted documents.

    `copy_counts` has `doc_id`, `version` and `copies`. Documents are deduplicated by ID and
    `version`. The deduplication and the join share one shuffle.
    """
    *join_keys, copies_col, copy_col = (
        _unique_column_name(docs, name) for name in ("id", "version", "copies", "copy")
    )
    copy_counts = copy_counts.filter(F.col("copies") > 0).select(
        "doc_id", "version", "copies"
    )
    return (
        docs.withColumns(dict(zip(join_keys, (doc_id(), version))))
        .dropDuplicates(join_keys)
        .join(copy_counts.toDF(*join_keys, copies_col), join_keys)
        .withColumn(copy_col, F.explode(F.sequence(F.lit(1), copies_col)))
        .drop(*join_keys, copies_col, copy_col)
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is non-null and not in `ids`, keeping all columns."""
    excluded_ids = broadcast_if_small(materialize(ids.select("doc_id"), "unwanted"))
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.join(
        excluded_ids, valid_docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_docs` labelled IDs, sampled by ID hash.

    `labels` has `doc_id` and `label`. Labels other than 0 or 1 are ignored, as are IDs with
    conflicting labels. The sampled labels are broadcast to avoid shuffling the text.
    """
    consistent_labels = (
        labels.select(doc_id(), F.col("label").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
    )
    sampled_labels = (
        consistent_labels.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_docs)
    )
    return select_texts(docs).join(
        F.broadcast(materialize(sampled_labels, "labels")), "doc_id"
    )


def limit_to_budget(sample: DataFrame, cost: Column, budget: int) -> DataFrame:
    """Select rows in ID hash order while their cumulative `cost` stays within `budget`.

    `sample` must be materialized and bounded in size. Only IDs and costs are shuffled to a single
    partition. A document whose own cost exceeds the budget is skipped.
    """
    costs = (
        sample.groupBy("doc_id")
        .agg(F.sum(cost).alias("cost"))
        .filter(F.col("cost") <= budget)
    )
    running_cost = F.sum("cost").over(
        Window.partitionBy(F.lit(0)).orderBy(F.xxhash64("doc_id"))
    )
    within_budget = costs.withColumn("spent", running_cost).filter(
        F.col("spent") <= budget
    )
    return sample.join(
        F.broadcast(within_budget.select("doc_id")), "doc_id", "left_semi"
    )


def _unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name
