"""Feature encoding for the listing models.

All features are categorical, and a model learns one weight per value. Numeric features are
bucketed, which makes them robust to outliers. The models are fitted on profiles (distinct feature
combinations), whose number is bounded regardless of how many listings there are.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The maximum size of a Spark vector. The default would silently drop the rarest values.
_MAX_VOCAB_SIZE = 2**31 - 1


def bucketize(column: str, *lower_bounds: int) -> Column:
    """Return the largest of `lower_bounds` at or below the value; -1 if none, or if it is null."""
    return F.greatest(
        F.lit(-1), *(F.when(F.col(column) >= bound, bound) for bound in lower_bounds)
    )


def with_feature_tokens(rows: DataFrame, feature_columns: Iterable[str]) -> DataFrame:
    """Add a `tokens` array with one string, such as `guests=4`, for each of `feature_columns`."""
    tokens = (F.concat_ws("=", F.lit(name), name) for name in feature_columns)
    return rows.withColumn("tokens", F.array(*tokens))


def fit_encoder(training: DataFrame) -> CountVectorizerModel:
    """Fit an encoder from `tokens` to a `features` vector. Unseen tokens are ignored."""
    encoder = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    return encoder.fit(training)
