"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, the ones that minimise relative
entropy to a uniform rate of 1 are

    rate = min(max_copies, exp(multiplier * size))

with one Lagrange multiplier per source. The multipliers are solved with Newton's method on the
convex dual. The gradient is a source's expected word count minus its target, and the Hessian is
diagonal, so each iteration is a single aggregation. Rates are then rounded to integer copy counts.

Documents with the same source and size share a rate, so the solver runs on a (source, size)
histogram. This limits skew: even a source with a third of the corpus has only one row per distinct
size. Everything is a DataFrame expression, and only scalar aggregates are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letwatch.llm import corpus
from letwatch.llm.prefix_sums import with_row_index
from letwatch.operators.lookups import broadcast_if_small, join_lookup
from letwatch.session import materialize

# Maps a source's name and index to its weight. Sources are sorted by code point, nulls last.
type Weights = Callable[[Column, Column], Column]

_RELATIVE_TOLERANCE = 1e-6
_MAX_ITERATIONS = 100


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Look up weights by source name, using `default` for unlisted and null sources."""
    return lambda source, _: F.coalesce(
        *(F.when(source == name, float(weight)) for name, weight in weights.items()),
        F.lit(default),
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign `weights` to the sorted sources in round-robin order."""
    return lambda _, index: F.get(
        F.lit([*map(float, weights)]), (index % len(weights)).cast("int")
    )


def plan_mix(
    docs: DataFrame, weights: Weights, *, share: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Compute each document's copy count. Deterministic regardless of input partitioning.

    A budget of `share` times the corpus word count is split across sources by weight. Each source
    is capped at `max_copies` times its own word count, and any excess is redistributed by weight.

    Returns one row per input row, including duplicates: `doc_id`, `source`, `size` in words,
    `source_size`, the source's `target`, the document's sampling `rate`, its `copies`, the words
    `taken`, and a `version` hash that distinguishes different rows with the same id. Null is
    treated as its own source. A document with no words uses no budget and is sampled once, unless
    its source has zero weight. Among documents with the same source and size, a hash of the id
    determines which are rounded up.
    """
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    doc_sizes = corpus.select_texts(docs, _source_join_key(), _version_hash()).select(
        "doc_id", "stratum", "version", corpus.word_count(F.col("text")).alias("size")
    )
    sort_keys = ("stratum", "size", F.xxhash64("doc_id"), "version")
    indexed = with_row_index(materialize(doc_sizes, "sizes"), *sort_keys)
    histogram = indexed.groupBy("stratum", "size").agg(
        F.count("*").alias("documents"), F.min("position").alias("first_position")
    )
    bins = materialize(histogram, "cells")

    sources = _solve_multipliers(
        bins, _compute_targets(bins, weights, share, max_copies), max_copies
    )
    rates = bins.join(broadcast_if_small(sources), "stratum").withColumn(
        "rate", _sampling_rate(max_copies)
    )
    is_rounded_up = F.col("position") - F.col("first_position") < F.col("rounded_up")
    copies = F.floor("rate") + is_rounded_up.cast("int")
    return join_lookup(
        indexed, _round_sampling_rates(rates), ["stratum", "size"], spread_by="position"
    ).select(
        "doc_id",
        "stratum.source",
        "size",
        "source_size",
        "target",
        "rate",
        copies.cast("int").alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "version",
    )


def mix(docs: DataFrame, weights: Weights, **options: float) -> DataFrame:
    """Resample documents to the copy counts from `plan_mix`, preserving all columns.

    Rows with the same id, source and text are replicated from a single representative row.
    """
    plan = plan_mix(docs, weights, **options)
    copy_counts = plan.groupBy("doc_id", "version").agg(F.sum("copies").alias("copies"))
    return corpus.replicate_documents(docs, _version_hash(), copy_counts)


def _source_join_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("stratum")


def _version_hash() -> Column:
    return F.xxhash64(corpus.text(), F.col("source").cast("string")).alias("version")


def _compute_targets(
    bins: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Return each source's `source_size`, `weight` and `target`, allocated by water-filling."""
    word_count = F.col("documents") * F.col("size")
    source = F.col("stratum.source")
    source_sizes = bins.groupBy("stratum").agg(F.sum(word_count).alias("source_size"))
    weighted = with_row_index(source_sizes, source.asc_nulls_last()).withColumn(
        "weight",
        F.greatest(weights(source, F.col("position")).cast("double"), F.lit(0.0)),
    )
    sources = materialize(weighted.drop("position"), "sources")

    # `level` is words per unit of weight. It increases until no more sources reach their cap.
    level = 0.0
    cap = F.col("source_size").cast("double") * max_copies
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * level >= cap)
        remaining = F.sum("source_size") * share - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        (new_level,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if new_level is None or new_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = new_level


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.col("multiplier") * F.col("size")
    return (
        F.when(F.col("weight") == 0, 0.0)
        .when(exponent >= math.log(max_copies), float(max_copies))
        .otherwise(F.exp(exponent))
    )


def _solve_multipliers(
    bins: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's `multiplier` using Newton's method with a bisection fallback.

    The initial bracket spans the solutions for one-word documents and infinitely long documents.
    Sources that are sampled at the cap, or not at all, are initialised at their solution.
    """
    target, multiplier, low, high = map(F.col, ("target", "multiplier", "low", "high"))
    ratio = F.coalesce(F.try_divide(target, "source_size"), F.lit(1.0))
    log_ratio = F.log(F.greatest(ratio, F.lit(1e-300)))
    initial_guess = (
        F.when(ratio >= max_copies * (1 - 1e-12), math.log(max_copies))
        .when(ratio == 0, log_ratio)
        .otherwise(0.0)
    )
    zero = F.lit(0.0)
    state = targets.withColumns(
        {
            "multiplier": initial_guess,
            "low": F.least(log_ratio, zero),
            "high": F.greatest(log_ratio, zero),
        }
    )
    columns = state.columns

    expected_words = F.col("documents") * F.col("size") * _sampling_rate(max_copies)
    is_uncapped = multiplier * F.col("size") <= math.log(max_copies)
    gradient = F.col("expected") - target
    converged = F.abs(gradient) <= _RELATIVE_TOLERANCE * (target + 1)
    new_low = F.when(gradient < 0, multiplier).otherwise(low)
    new_high = F.when(gradient > 0, multiplier).otherwise(high)
    newton_estimate = multiplier - F.try_divide(gradient, "curvature")
    updates = {
        "settled": converged,
        "low": new_low,
        "high": new_high,
        "multiplier": F.when(converged, multiplier)
        .when(
            (newton_estimate > new_low) & (newton_estimate < new_high), newton_estimate
        )
        .otherwise((new_low + new_high) / 2),
    }
    for _ in range(_MAX_ITERATIONS):
        moments = (
            bins.join(broadcast_if_small(state), "stratum")
            .groupBy(*columns)
            .agg(
                F.sum(expected_words).alias("expected"),
                F.sum(F.when(is_uncapped, expected_words * F.col("size"))).alias(
                    "curvature"
                ),
            )
        )
        state = materialize(
            moments.withColumns(updates).select(*columns, "settled"), "multipliers"
        )
        if state.filter(~F.col("settled")).isEmpty():
            # Sums of doubles vary in their low bits between runs; casting to float drops that noise.
            stable_multiplier = F.when(
                multiplier >= math.log(max_copies), multiplier
            ).otherwise(multiplier.cast("float").cast("double"))
            return state.withColumn("multiplier", stable_multiplier).drop(
                "low", "high", "settled"
            )
    raise ArithmeticError(f"the rates did not settle in {_MAX_ITERATIONS} iterations")


def _round_sampling_rates(bins: DataFrame) -> DataFrame:
    """Add `rounded_up`, the number of documents per bin whose rate rounds up rather than down.

    Systematic sampling in size order preserves the exponential tilt, but can miss the target by the
    length of a long document. Correction passes then flip the rounding, shortest documents first:
    the first pass closes the gap, and later passes correct any overshoot from the last document.
    """
    source_window = Window.partitionBy("stratum")
    size_window = source_window.orderBy("size")
    doc_count, size, rounded_up = map(F.col, ("documents", "size", "rounded_up"))
    fraction = F.col("rate") - F.floor("rate")
    bins = bins.withColumn(
        "so_far", F.round(F.sum(doc_count * fraction).over(size_window))
    )
    sample_count = F.col("so_far") - F.lag("so_far", 1, 0.0).over(size_window)
    bins = bins.withColumn(
        "rounded_up", F.least(sample_count.cast("bigint"), doc_count)
    )

    gap = F.col("gap")
    sampled_words = F.sum((doc_count * F.floor("rate") + rounded_up) * size).over(
        source_window
    )
    max_flips = (
        F.when(fraction == 0, 0)
        .when(gap > 0, doc_count - rounded_up)
        .otherwise(rounded_up)
    )
    preceding_capacity = F.sum(max_flips * size).over(size_window) - max_flips * size
    flips_needed = F.greatest(
        F.try_divide(F.abs(gap) - preceding_capacity, size), F.lit(0.0)
    )
    for round_fn in (F.ceil, F.round, F.round):
        adjustment = (F.signum(gap) * F.least(round_fn(flips_needed), max_flips)).cast(
            "bigint"
        )
        bins = bins.withColumn("gap", F.col("target") - sampled_words)
        bins = bins.withColumn("rounded_up", rounded_up + adjustment)
    return bins.select(
        "stratum",
        "size",
        "first_position",
        "source_size",
        "target",
        "rate",
        "rounded_up",
    )
