"""Typed views of the raw tables. Staging does not deduplicate rows or trim values."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.functions import casts
from letwatch.operators.timeline import filter_by_date
from letwatch.settings import City
from letwatch.sources.tables import LINEAGE_COLUMNS, LOAD_METADATA_COLUMNS

MONTHLY_RENT = "rent_price_monthly"
RENT_PER_M2 = "rent_price_per_m2"


def stage_listings(raw: DataFrame) -> DataFrame:
    """Cast and rename listing columns. Reject rows with an invalid id; null out other bad values."""
    return raw.filter(_has_listing_key()).select(
        *_listing_columns(), *_load_metadata_columns(raw)
    )


def rejected_listings(raw: DataFrame) -> DataFrame:
    """Return the id and load metadata of the raw rows that `stage_listings` rejects."""
    return raw.filter(~_has_listing_key()).select("id", *_load_metadata_columns(raw))


def stage_calendar(raw: DataFrame) -> DataFrame:
    """Cast the daily calendar columns, rejecting rows with an invalid listing id or date."""
    return raw.filter(_has_calendar_key()).select(
        F.col("listing_id").try_cast("bigint"),
        F.col("calendar_date").try_cast("date"),
        casts.parse_flag(F.col("available")).alias("is_available"),
        casts.parse_signed_int(F.col("minimum_nights")).alias("minimum_nights"),
        casts.parse_signed_int(F.col("maximum_nights")).alias("maximum_nights"),
        *_load_metadata_columns(raw),
    )


def rejected_calendar_days(raw: DataFrame) -> DataFrame:
    """Return the keys and load metadata of the raw rows that `stage_calendar` rejects."""
    rejected = raw.filter(~_has_calendar_key())
    return rejected.select("listing_id", "calendar_date", *_load_metadata_columns(raw))


def stage_rent(raw: DataFrame, city: City) -> DataFrame:
    """Stage the latest rent extract. Each extract is a full copy that supersedes earlier ones."""
    stat_id = F.col("stat_id")
    # The id ends in a UTC timestamp. Parse only the date part to avoid time zone conversion.
    period_date = F.split_part("period_id", F.lit("_"), F.lit(3)).substr(1, 10)
    return filter_by_date(raw).select(
        "stat_id",
        F.when(stat_id == city.monthly_rent_stat, MONTHLY_RENT)
        .when(stat_id == city.rent_per_m2_stat, RENT_PER_M2)
        .otherwise(stat_id)
        .alias("metric_name"),
        "period_id",
        "period_type",
        casts.parse_iso_date(period_date).alias("period_start"),
        "territory_id",
        "territory_type",
        "territory_label",
        casts.parse_finite_double(F.col("cell_value")).alias("rent_value"),
        *LOAD_METADATA_COLUMNS,
    )


def stage_registry(raw: DataFrame, city: City) -> DataFrame:
    """Cast the licence registry columns and drop filler rows, which have no case file.

    A licence number is extracted only if the entire value matches the pattern. Coordinates outside
    the city are kept so that the range check can report them.
    """
    licence = F.col("numero_registre_generalitat")
    area_name = F.col("nom_barri")
    number = casts.extract_number(licence, rf"\A{city.licence_pattern}\z")
    return raw.filter(F.col("n_expedient") != "").select(
        F.col("n_expedient").alias("case_file"),
        F.col("snapshot_date").alias("edition"),
        licence.alias("licence_text"),
        number.alias("licence_number"),
        casts.parse_unsigned(F.col("codi_barri"), "int", casts.UINT8_MAX).alias(
            "area_code"
        ),
        F.when(area_name != "", area_name).alias("area_name"),
        casts.parse_unsigned(F.col("numero_places"), "int", casts.UINT16_MAX).alias(
            "places"
        ),
        casts.parse_comma_double(F.col("longitud_x")).alias("longitude"),
        casts.parse_comma_double(F.col("latitud_y")).alias("latitude"),
        "loaded_at",
    )


def stage_dwellings(raw: DataFrame) -> DataFrame:
    """Stage the dwelling statistics using the file date, as the sheets' own period can be wrong."""
    return raw.select(
        F.col("codigo").alias("census_district"),
        F.col("mun").alias("municipality"),
        F.col("snapshot_date").alias("period"),
        casts.parse_unsigned(
            F.col("vivienda_turistica"), at_most=casts.UINT32_MAX
        ).alias("dwellings"),
        casts.parse_unsigned(F.col("plazas"), at_most=casts.UINT32_MAX).alias("places"),
        casts.parse_finite_double(F.col("porcentaje_vivienda_turistica")).alias(
            "stock_pct"
        ),
        "loaded_at",
    )


def _has_listing_key() -> Column:
    return casts.is_valid_id(F.col("id"))


def _has_calendar_key() -> Column:
    return (
        casts.is_valid_id(F.col("listing_id"))
        & casts.parse_iso_date(F.col("calendar_date")).isNotNull()
    )


@cache
def _listing_columns() -> tuple[Column, ...]:
    """Return the listing column expressions, cached as they are slow to build and widely used."""

    def parse_columns(parser: Callable[[Column], Column], *names: str) -> list[Column]:
        return [parser(F.col(name)).alias(name) for name in names]

    return (
        F.col("id").try_cast("bigint").alias("listing_id"),
        *parse_columns(casts.parse_unsigned, "host_id"),
        F.col("listing_name"),
        *parse_columns(casts.parse_iso_date, "host_since"),
        F.col("neighbourhood_cleansed").alias("neighbourhood"),
        F.col("neighbourhood_group_cleansed").alias("neighbourhood_group"),
        *parse_columns(casts.parse_finite_double, "latitude", "longitude"),
        F.col("property_type"),
        F.col("room_type"),
        *parse_columns(casts.parse_signed_int, "accommodates", "bedrooms", "beds"),
        *parse_columns(casts.parse_price, "price"),
        *parse_columns(casts.parse_signed_int, "minimum_nights", "maximum_nights"),
        *parse_columns(
            casts.parse_signed_int,
            *(f"availability_{days}" for days in (30, 60, 90, 365)),
        ),
        *parse_columns(casts.parse_signed_int, "number_of_reviews"),
        *parse_columns(casts.parse_iso_date, "first_review", "last_review"),
        *parse_columns(casts.parse_finite_double, "review_scores_rating"),
        *parse_columns(casts.parse_flag, "instant_bookable"),
        F.col("license").alias("licence"),
    )


def _load_metadata_columns(raw: DataFrame) -> list[str]:
    return [
        *LOAD_METADATA_COLUMNS,
        *(name for name in LINEAGE_COLUMNS if name in raw.columns),
    ]
