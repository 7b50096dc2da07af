"""Predict nightly prices from listing features, to impute missing prices."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.models.traits import bucketize, fit_encoder, with_feature_tokens
from letwatch.operators.listings import FACT_KEY
from letwatch.operators.lookups import join_lookup
from letwatch.operators.timeline import get_latest_date
from letwatch.session import cached, materialize
from letwatch.settings import Rules

# Log prices whose first-fit residual exceeds this are downweighted in the refit (Huber weights).
OUTLIER_LOG_ERROR = 0.3
RIDGE_PENALTY = 0.001
# A profile's approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 200


def predict_prices(facts: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per fact with its `predicted_price`, null only if there is no training data.

    Feature effects are multiplicative, so the model is linear in log price. It is fitted on the
    median price of each feature profile. The latest snapshot is `held_out` for evaluation.
    """
    features = {
        "area": F.col("area_id"),
        "room": F.coalesce("room_type", F.lit("")),
        "property": F.col("property_type_id"),
        "guests": bucketize("accommodates", *range(1, 11)),
        "rooms": bucketize("bedrooms", *range(6)),
        "stay": bucketize("minimum_nights", 1, 2, 4, rules.seasonal_nights),
    }
    listings = materialize(
        facts.withColumns(features).select(*FACT_KEY, "price", *features), "traits"
    )
    listings = listings.withColumn(
        "held_out", F.col("snapshot_date") == F.lit(get_latest_date(listings))
    )

    training_price = F.when(
        ~F.col("held_out") & (F.col("price") > 0), F.col("price").cast("double")
    )
    profiles = listings.groupBy(*features).agg(
        F.count(training_price).alias("prices"),
        F.log(F.percentile_approx(training_price, 0.5, MEDIAN_ACCURACY)).alias("label"),
    )
    profiles = with_feature_tokens(materialize(profiles, "profiles"), features)
    predictions = _with_prediction(profiles).select(*features, "predicted_price")
    scored = join_lookup(listings, predictions, list(features), spread_by="listing_id")
    return scored.select(*FACT_KEY, "price", "held_out", "predicted_price")


def _with_prediction(profiles: DataFrame) -> DataFrame:
    training = profiles.filter(F.col("prices") > 0)
    if training.isEmpty():
        return profiles.withColumn("predicted_price", F.lit(None).cast("double"))

    encoder = fit_encoder(training)
    abs_error = F.abs(F.col("label") - F.col("prediction"))
    huber_weight = OUTLIER_LOG_ERROR / F.greatest(abs_error, F.lit(OUTLIER_LOG_ERROR))
    with cached(
        encoder.transform(training).select("features", "label", "prices")
    ) as examples:
        regression = LinearRegression(weightCol="weight", regParam=RIDGE_PENALTY)
        initial_model = regression.fit(examples.withColumn("weight", F.col("prices")))
        weighted = initial_model.transform(examples).withColumn(
            "weight", F.col("prices") * huber_weight
        )
        model = regression.fit(weighted.drop("prediction"))
    predictions = model.transform(encoder.transform(profiles))
    return predictions.withColumn("predicted_price", F.exp("prediction"))
