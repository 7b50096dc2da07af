"""Fact tables from official statistics on residential rents and advertised tourist dwellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.functions import casts
from letwatch.operators.dimensions import distinct_districts
from letwatch.operators.staging import MONTHLY_RENT, RENT_PER_M2
from letwatch.settings import City

# Values of `territory_type` and `period_type` in the rent statistics.
AREA_LEVEL = "Barri"
DISTRICT_LEVEL = "Districte"
QUARTERLY = "Trimestre"


def rent_by_area_quarter(staged_rent: DataFrame) -> DataFrame:
    """Pivot both rent metrics into one row per area and quarter, without filling gaps."""
    return _pivot_quarterly_rents(staged_rent, AREA_LEVEL, "area_id")


def rent_by_district_quarter(staged_rent: DataFrame) -> DataFrame:
    """Return the published district rents, which are weighted rather than a simple mean of areas."""
    return _pivot_quarterly_rents(staged_rent, DISTRICT_LEVEL, "district_id")


def dwellings_by_district(
    staged: DataFrame, mapping: DataFrame, city: City
) -> DataFrame:
    """Return the city's dwelling statistics per district and period.

    A census district code is the municipality code followed by two digits.
    """
    district_digits = F.col("census_district").substr(6, 2)
    return (
        staged.filter(
            (F.col("municipality") == city.municipality)
            & (F.length(district_digits) == 2)
        )
        .groupBy(
            casts.parse_unsigned(district_digits, "int").alias("district_code"),
            "period",
        )
        .agg(
            *(F.max(name).alias(name) for name in ("dwellings", "places", "stock_pct"))
        )
        .join(distinct_districts(mapping), "district_code")
        .select("district_id", "period", "dwellings", "places", "stock_pct")
    )


def _pivot_quarterly_rents(
    staged_rent: DataFrame, level: str, id_column: str
) -> DataFrame:
    def aggregate_metric(name: str) -> Column:
        return F.max(F.when(F.col("metric_name") == name, F.col("rent_value")))

    return (
        staged_rent.filter(
            (F.col("territory_type") == level) & (F.col("period_type") == QUARTERLY)
        )
        .dropna(subset=["territory_id", "period_start"])
        .groupBy(
            F.col("territory_id").alias(id_column),
            F.col("period_start").alias("quarter_start"),
        )
        .agg(
            aggregate_metric(MONTHLY_RENT).alias("rent_monthly"),
            aggregate_metric(RENT_PER_M2).alias("rent_per_m2"),
        )
    )
