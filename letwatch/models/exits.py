"""Predict which listings exit the market by the next snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.models.traits import bucketize, fit_encoder, with_feature_tokens
from letwatch.operators.listings import FACT_KEY
from letwatch.operators.lookups import with_group_size
from letwatch.operators.timeline import distinct_dates, with_exits
from letwatch.session import materialize
from letwatch.settings import Rules

FEATURE_COLUMNS = ("category", "room_type", "free_days", "reviews", "host_size")
# The prediction horizon is one quarter, the usual interval between snapshots.
HORIZON_DAYS = 91
RIDGE_PENALTY = 0.01


def predict_exits(categorised_facts: DataFrame, rules: Rules) -> DataFrame:
    """Score the second-latest snapshot (the last with known exits), training on earlier ones.

    The model is a logistic regression on point-in-time features. Longer gaps between snapshots
    show more exits, so the gap is controlled for in training and held constant when scoring.
    """
    features = categorised_facts.select(
        *FACT_KEY,
        "host_id",
        "category",
        "room_type",
        bucketize("availability_365", 0, 1, 180).alias("free_days"),
        bucketize("number_of_reviews", 0, 1, 10).alias("reviews"),
    )
    features = materialize(features, "traits")
    snapshots = distinct_dates(features)
    examples = _build_labelled_examples(features, snapshots, rules)
    examples = materialize(
        examples.select(*FACT_KEY, *FEATURE_COLUMNS, "exited", "log_gap"), "exits"
    )
    output_columns = [*FACT_KEY, "category", "exited"]
    if len(snapshots) < 3:
        return examples.filter(F.lit(False)).select(
            *output_columns, F.lit(0.0).alias("exit_probability")
        )

    is_holdout = F.col("snapshot_date") == snapshots[-2]
    label = F.col("exited").cast("double").alias("label")
    profiles = (
        examples.filter(~is_holdout).groupBy(*FEATURE_COLUMNS, "log_gap", label).count()
    )
    training = with_feature_tokens(materialize(profiles, "profiles"), FEATURE_COLUMNS)
    encoder = fit_encoder(training)
    assembler = VectorAssembler(inputCols=["features", "log_gap"], outputCol="inputs")
    model = LogisticRegression(
        featuresCol="inputs",
        weightCol="count",
        regParam=RIDGE_PENALTY,
        maxIter=30,
        tol=1e-5,
    ).fit(assembler.transform(encoder.transform(training)))

    holdout = with_feature_tokens(
        examples.filter(is_holdout), FEATURE_COLUMNS
    ).withColumn("log_gap", F.lit(0.0))
    return model.transform(assembler.transform(encoder.transform(holdout))).select(
        *output_columns, vector_to_array("probability")[1].alias("exit_probability")
    )


def _build_labelled_examples(
    features: DataFrame, snapshots: Sequence[date], rules: Rules
) -> DataFrame:
    """Return the rows of every snapshot but the latest, with their features and `exited` label."""
    with_host_counts = with_group_size(
        features, ["snapshot_date", "host_id"], "hosted", spread_by="listing_id"
    )
    return with_exits(with_host_counts, snapshots).withColumns(
        {
            "host_size": bucketize("hosted", 1, 2, rules.large_host_listings),
            "log_gap": F.log(
                F.date_diff("next_snapshot", "snapshot_date") / HORIZON_DAYS
            ),
        }
    )
