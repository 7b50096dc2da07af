"""Area and district scorecards across data sources. Each source is aggregated before joining."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from letwatch.analysis.ranking import rank_by_measure
from letwatch.analysis.rents import growth_across_cap
from letwatch.functions.measures import percent, percent_change, value_on_date
from letwatch.operators.dimensions import distinct_districts
from letwatch.operators.timeline import filter_by_date
from letwatch.settings import Dates, Settings

SUPPLY_MEASURES = (
    "listings",
    "seasonal_pct",
    "irregular_pct",
    "registered_licences",
    "listings_per_licence",
)


def area_scorecard(
    categories: DataFrame,
    area_rents: DataFrame,
    registry_licences: DataFrame,
    mapping: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return rent and `SUPPLY_MEASURES` for each area that meets the minimum listing count."""
    dates = settings.dates
    licence_counts = (
        filter_by_date(registry_licences, dates.scorecard_edition, "edition")
        .groupBy("area_id")
        .agg(F.count("*").alias("registered_licences"))
    )
    return (
        _aggregate_supply_by_area(categories, dates)
        .filter(F.col("listings") >= settings.rules.sizeable_area_listings)
        .join(mapping, "area_id", "left")
        .join(
            filter_by_date(area_rents, dates.rent_quarter, "quarter_start"),
            "area_id",
            "left",
        )
        .join(licence_counts, "area_id", "left")
        .fillna({"area_label": "", "registered_licences": 0})
        .withColumns(_share_columns())
        .withColumn(
            "listings_per_licence", F.try_divide("listings", "registered_licences")
        )
        .select("area_id", "area_label", "rent_per_m2", *SUPPLY_MEASURES)
    )


def top_seasonal_areas(scorecard: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` scorecard areas by percentage of seasonal listings."""
    return rank_by_measure(scorecard, "seasonal_pct", "area_id", top_n)


def rent_rank_correlation(scorecard: DataFrame) -> DataFrame:
    """Compute Spearman's correlation of rent with each supply measure, dropping nulls pairwise."""

    def average_rank(column: str) -> Column:
        window = Window.partitionBy("measure").orderBy(column)
        # Tied rows span the positions from their rank to the running count, which includes ties.
        return (F.rank().over(window) + F.count("*").over(window)) / 2

    ranks = (
        scorecard.unpivot("rent_per_m2", list(SUPPLY_MEASURES), "measure", "value")
        .dropna()
        .select(
            "measure",
            average_rank("rent_per_m2").alias("x"),
            average_rank("value").alias("y"),
        )
    )
    all_measures = scorecard.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(SUPPLY_MEASURES))).alias("measure")
    )
    # `corr` raises on a constant column.
    rho = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    return (
        ranks.unionByName(all_measures, allowMissingColumns=True)
        .groupBy("measure")
        .agg(F.count("x").alias("areas"), F.round(rho, 2).alias("rho"))
    )


def district_scorecard(
    categories: DataFrame,
    district_rents: DataFrame,
    registry_by_area: DataFrame,
    dwellings: DataFrame,
    mapping: DataFrame,
    dates: Dates,
) -> DataFrame:
    """Combine metrics from all four sources for every district, ranked by rent descending."""
    count_cols = ("listings", "seasonal", "irregular", "case_files")
    registry_edition = filter_by_date(
        registry_by_area, dates.scorecard_edition, "edition"
    )
    district_totals = (
        _aggregate_supply_by_area(categories, dates)
        .unionByName(
            registry_edition.select("area_id", "case_files"), allowMissingColumns=True
        )
        .join(mapping, "area_id")
        .groupBy("district_id")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    current_dwellings = value_on_date("dwellings", "period", dates.dwellings_period)
    base_dwellings = value_on_date("dwellings", "period", dates.dwellings_base_period)
    dwelling_stats = dwellings.groupBy("district_id").agg(
        current_dwellings.alias("dwellings"),
        value_on_date("stock_pct", "period", dates.dwellings_period).alias("stock_pct"),
        percent_change(base_dwellings, current_dwellings).alias("dwellings_change_pct"),
    )
    scorecard = (
        distinct_districts(mapping)
        .join(
            growth_across_cap(district_rents, dates, "district_id"),
            "district_id",
            "left",
        )
        .join(district_totals, "district_id", "left")
        .join(dwelling_stats, "district_id", "left")
        .withColumns(_share_columns())
        .fillna(0, ["listings", "seasonal_pct", "irregular_pct", "case_files"])
        .select(
            "district_id",
            "district_label",
            "rent_per_m2",
            "growth_before_pct",
            "growth_after_pct",
            "listings",
            "seasonal_pct",
            "irregular_pct",
            "case_files",
            "dwellings",
            "stock_pct",
            "dwellings_change_pct",
        )
    )
    return rank_by_measure(scorecard, "rent_per_m2", "district_id")


def _aggregate_supply_by_area(categories: DataFrame, dates: Dates) -> DataFrame:
    return (
        filter_by_date(categories, dates.scorecard_snapshot)
        .groupBy("area_id")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("category") == "seasonal").alias("seasonal"),
            F.count_if("irregular").alias("irregular"),
        )
    )


def _share_columns() -> dict[str, Column]:
    return {
        f"{n}_pct": percent(F.col(n), F.col("listings"))
        for n in ("seasonal", "irregular")
    }
