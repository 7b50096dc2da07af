"""Residential rent growth and the relationship between rents and entire-home short lets.

The rent fact table has one row per area and quarter, regardless of the number of listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letwatch.analysis.ranking import rank_by_measure
from letwatch.functions import casts
from letwatch.functions.measures import annual_growth_pct, percent_change
from letwatch.operators.listings import is_entire_home, snapshot_quarter
from letwatch.operators.timeline import date_sequence
from letwatch.settings import Dates


def growth_across_cap(rents: DataFrame, dates: Dates, *group_cols: str) -> DataFrame:
    """Compute annual rent growth before and after the rent cap, grouped by `group_cols`.

    The result includes the mean rents for the study's start, cap and end quarters.
    """
    quarters = {
        "rent_at_start": dates.rent_start_quarter,
        "rent_at_cap": dates.rent_cap_quarter,
        "rent_per_m2": dates.rent_quarter,
    }

    def compute_growth(start_col: str, end_col: str) -> Column:
        return annual_growth_pct(
            F.col(start_col), F.col(end_col), quarters[start_col], quarters[end_col]
        )

    mean_rents = [
        F.avg(F.when(F.col("quarter_start") == quarter, F.col("rent_per_m2"))).alias(
            name
        )
        for name, quarter in quarters.items()
    ]
    return (
        rents.filter(F.col("quarter_start").isin(*quarters.values()))
        .groupBy(*group_cols)
        .agg(*mean_rents)
        .withColumn("growth_before_pct", compute_growth("rent_at_start", "rent_at_cap"))
        .withColumn("growth_after_pct", compute_growth("rent_at_cap", "rent_per_m2"))
    )


def rent_growth(area_rents: DataFrame, mapping: DataFrame, dates: Dates) -> DataFrame:
    """Compute annual rent growth before and after the cap, per area and for the mean of all areas.

    The source reports 0 when there are too few contracts, so no growth is returned for a rent of 0.
    """
    has_start_rent, has_cap_rent, has_end_rent = (
        F.col(name) > 0 for name in ("rent_at_start", "rent_at_cap", "rent_per_m2")
    )
    area_growth = (
        growth_across_cap(area_rents, dates, "area_id")
        .filter(has_start_rent & has_cap_rent & has_end_rent)
        .join(mapping, "area_id")
        .select(
            F.lit("area").alias("scope"),
            "area_id",
            "area_label",
            "rent_per_m2",
            "growth_before_pct",
            "growth_after_pct",
        )
    )
    city_growth = growth_across_cap(area_rents, dates).select(
        F.lit("city").alias("scope"),
        F.lit("").alias("area_id"),
        F.lit("").alias("area_label"),
        "rent_per_m2",
        F.when(has_cap_rent, F.col("growth_before_pct")).alias("growth_before_pct"),
        F.when(has_end_rent, F.col("growth_after_pct")).alias("growth_after_pct"),
    )
    return area_growth.unionByName(city_growth)


def top_rent_areas(growth: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` areas by rent from the output of `rent_growth`."""
    areas = growth.filter(F.col("scope") == "area").drop("scope")
    return rank_by_measure(areas, "rent_per_m2", "area_id", top_n)


def tourist_pressure_ranking(facts: DataFrame, area_rents: DataFrame) -> DataFrame:
    """Rank areas per quarter by entire-home supply and by rent, with year-over-year rent change."""
    join_keys = ["area_id", "quarter_start"]
    supply = facts.groupBy("area_id", snapshot_quarter()).agg(
        F.count_distinct(F.when(is_entire_home(), F.col("listing_id"))).alias(
            "entire_homes"
        )
    )
    rents = area_rents.filter(F.col("rent_per_m2").isNotNull())
    prev_year_rents = rents.select(
        "area_id",
        F.add_months("quarter_start", 12).alias("quarter_start"),
        F.col("rent_per_m2").alias("rent_year_before"),
    )

    def rank_by(measure: str) -> Column:
        return F.rank().over(
            Window.partitionBy("quarter_start").orderBy(F.desc(measure))
        )

    return (
        supply.join(rents, join_keys)
        .join(prev_year_rents, join_keys, "left")
        .select(
            *join_keys,
            "entire_homes",
            "rent_per_m2",
            percent_change(F.col("rent_year_before"), F.col("rent_per_m2")).alias(
                "rent_yoy_pct"
            ),
            rank_by("entire_homes").alias("supply_rank"),
            rank_by("rent_per_m2").alias("rent_rank"),
        )
    )


def rent_pressure_regression(ranking: DataFrame) -> DataFrame:
    """Fit a least-squares regression of area rent on entire-home listing count for each quarter."""
    rent = F.col("rent_per_m2")
    homes = F.col("entire_homes")
    homes_vary = F.min(homes) < F.max(homes)
    rent_varies = F.min(rent) < F.max(rent)
    return ranking.groupBy("quarter_start").agg(
        F.count("*").alias("areas"),
        F.when(homes_vary, F.regr_slope(rent, homes)).alias("slope"),
        F.when(homes_vary, F.regr_intercept(rent, homes)).alias("intercept"),
        F.when(
            homes_vary & rent_varies, F.least(F.regr_r2(rent, homes), F.lit(1.0))
        ).alias("r_squared"),
    )


def rent_revisions(raw_rents: DataFrame) -> DataFrame:
    """Return values that were added, withdrawn or revised between consecutive snapshots."""
    key_cols = ["stat_id", "period_id", "territory_id"]
    values = (
        raw_rents.dropna(subset=key_cols)
        .groupBy("snapshot_date", *key_cols)
        .agg(F.max(casts.parse_finite_double(F.col("cell_value"))).alias("new_value"))
    )
    date_pairs = F.broadcast(date_sequence(raw_rents).dropna())
    prev_values = values.toDF("previous_date", *key_cols, "previous_value").join(
        date_pairs, "previous_date"
    )
    old_value = F.col("previous_value")
    new_value = F.col("new_value")
    revision = F.when(old_value.isNull(), "added").when(new_value.isNull(), "withdrawn")
    return (
        prev_values.join(
            values.join(date_pairs, "snapshot_date"),
            ["snapshot_date", *key_cols, "previous_date"],
            "full",
        )
        .filter(~old_value.eqNullSafe(new_value))
        .withColumn("revision", revision.otherwise("revised"))
    )
