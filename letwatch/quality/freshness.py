"""Source freshness checks based on the time since each raw table was last loaded."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.functions.clock import utc_literal
from letwatch.quality.checks import TableProvider

# (warn_after, error_after) thresholds in days, based on how often each source is published.
AGE_LIMITS = {
    "listings": (100, 130),
    "listing_calendar": (100, 130),
    "licence_registry": (100, 130),
    "rent_stats": (7, 30),
    "tourist_dwellings": (200, 400),
}
_SECONDS_PER_DAY = 86_400


def source_freshness(
    tables: TableProvider,
    now: datetime,
    limits: Mapping[str, tuple[float, float]] = AGE_LIMITS,
) -> DataFrame:
    """Return each raw table's latest load time, age and status. Empty tables get 'error'."""
    age = F.col("age_days")
    age_secs = (
        (utc_literal(now) - F.col("newest_loaded_at"))
        .cast("decimal(20,6)")
        .cast("double")
    )

    def check_freshness(name: str) -> DataFrame:
        warn_after, error_after = limits[name]
        status = F.when(age <= warn_after, "pass").when(age <= error_after, "warn")
        return (
            tables[name]
            .agg(
                F.lit(name).alias("table_name"),
                F.max("loaded_at").alias("newest_loaded_at"),
            )
            .withColumn("age_days", age_secs / _SECONDS_PER_DAY)
            .withColumn("status", status.otherwise("error"))
        )

    return reduce(DataFrame.union, map(check_freshness, limits))
