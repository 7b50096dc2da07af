"""Build the data mart that compares short-let supply with residential rent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from letwatch.operators.listings import listing_kpis

# Default value of each indicator when there is no data: no listings means zero supply,
# whereas a missing price or rent is unknown.
INDICATORS = {
    "active_listings": 0,
    "entire_home_share": 0.0,
    "mean_price": None,
    "rent_monthly": None,
    "rent_per_m2": None,
}


def area_quarter_mart(facts: DataFrame, rents: DataFrame) -> DataFrame:
    """Return the indicators and their changes for each area and quarter with listings or rent data.

    Changes are relative to the area's previous row, even if quarters are missing in between.
    Listings are aggregated first, so the join and window stay small regardless of listing volume.
    """
    joined = (
        listing_kpis(facts)
        .join(rents, ["area_id", "quarter_start"], "full")
        .fillna(
            {
                name: default
                for name, default in INDICATORS.items()
                if default is not None
            }
        )
    )
    area_window = Window.partitionBy("area_id").orderBy("quarter_start")
    changes = [
        (F.col(name) - F.lag(name, default=default).over(area_window)).alias(
            f"{name}_change"
        )
        for name, default in INDICATORS.items()
    ]
    return joined.select("area_id", "quarter_start", *INDICATORS, *changes)
