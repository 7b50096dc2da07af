"""Dimension tables of the star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.settings import City


def dim_geography(mapping: DataFrame, city: City) -> DataFrame:
    """Return one row per area with its district and city."""
    return mapping.select(
        "area_id",
        "area_label",
        "neighbourhood",
        "district_id",
        "district_label",
        F.lit(city.name).alias("city"),
    )


def with_area_attributes(
    rows: DataFrame, mapping: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    """Left join `columns` from the area mapping on `join_key`; unmatched rows get nulls.

    The data is skewed, with half of all rows in a few areas, so `rows` should not be shuffled. The
    mapping has one row per area of a single city, and Spark broadcasts it once its size is known.
    """
    return rows.join(mapping.select(join_key, *columns), join_key, "left")


def distinct_districts(mapping: DataFrame) -> DataFrame:
    """Deduplicate the area-level mapping to one row per district."""
    return mapping.select("district_id", "district_label", "district_code").distinct()


def dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one row per day from `start` to `end`, inclusive. Monday is weekday 1."""
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    return spark.range((end - start).days + 1, numPartitions=1).select(
        day.alias("calendar_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.trunc(day, "quarter").alias("quarter_start"),
        F.month(day).alias("month"),
        (F.weekday(day) + 1).alias("weekday"),
    )


def property_type_id() -> Column:
    """Hash the property and room type into a surrogate key, so facts need no dimension lookup.

    The key is 60 bits of an MD5 digest, which any SQL engine can reproduce. The length prefix
    prevents collisions between pairs that concatenate to the same string.
    """
    property_type, room_type = (
        F.coalesce(name, F.lit("")) for name in ("property_type", "room_type")
    )
    digest = F.md5(
        F.concat(F.length(property_type), F.lit(":"), property_type, room_type)
    )
    return F.conv(digest.substr(1, 15), 16, 10).cast("bigint")


def dim_property_type(staged_listings: DataFrame) -> DataFrame:
    """Return one row per distinct property type and room type pair, treating null as ''."""
    pairs = staged_listings.select("property_type", "room_type").fillna("").distinct()
    return pairs.select(
        property_type_id().alias("property_type_id"), "property_type", "room_type"
    )
