"""City-wide time series of rent, registered case files and advertised dwellings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def macro_series(
    area_rents: DataFrame, registry_by_area: DataFrame, dwellings: DataFrame
) -> DataFrame:
    """Return one row per series and date, excluding null values."""

    def build_series(
        df: DataFrame, name: str, date_col: str, agg_expr: Column
    ) -> DataFrame:
        return df.groupBy(
            F.lit(name).alias("series"), F.col(date_col).alias("series_date")
        ).agg(agg_expr.cast("double").alias("series_value"))

    return (
        build_series(area_rents, "rent_per_m2", "quarter_start", F.avg("rent_per_m2"))
        .union(
            build_series(registry_by_area, "case_files", "edition", F.sum("case_files"))
        )
        .union(build_series(dwellings, "dwellings", "period", F.sum("dwellings")))
        .filter(F.col("series_value").isNotNull())
    )


def rebase_series(series: DataFrame, base_quarter: date) -> DataFrame:
    """Add `index_value`, rebasing each series to 100 at its first value in the base quarter."""
    series_date = F.col("series_date")
    value = F.col("series_value")
    in_base_quarter = (series_date >= base_quarter) & (
        series_date < F.add_months(F.lit(base_quarter), 3)
    )
    base_value = F.min_by(value, F.when(in_base_quarter, series_date)).over(
        Window.partitionBy("series")
    )
    return series.withColumn("index_value", F.try_divide(value, base_value) * 100)


def series_endpoints(series: DataFrame) -> DataFrame:
    """Return the first and last observation of each series, rounded to one decimal place."""
    series_date = F.col("series_date")
    value = F.col("series_value")
    return series.groupBy("series").agg(
        F.min(series_date).alias("first_date"),
        F.round(F.min_by(value, series_date), 1).alias("first_value"),
        F.max(series_date).alias("last_date"),
        F.round(F.max_by(value, series_date), 1).alias("last_value"),
    )
