"""Queries for model predictions and effect estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from letwatch.models import rent_cap
from letwatch.models.exits import predict_exits
from letwatch.models.prices import predict_prices
from letwatch.plans.warehouse import Warehouse
from letwatch.settings import DEFAULTS, Settings

_RENTS_AND_SUPPLY = (
    "rent_by_area_quarter",
    "registry_by_area",
    "dwellings_by_district",
    "area_mapping",
)


def missing_price_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict a nightly price for every listing, including those with no published price.

    Only listing attributes are used as features. The latest snapshot is `held_out` for evaluation.
    """
    facts = Warehouse.open(spark, data_dir, settings)["listing_facts"]
    return predict_prices(facts, settings.rules)


def listing_exit_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each listing's exit probability and actual outcome after the second-latest snapshot.

    The model is trained on earlier snapshots only, so at least three snapshots are required.
    """
    warehouse = Warehouse.open(spark, data_dir, settings)
    return predict_exits(warehouse.categorised_facts(), settings.rules)


def rent_cap_effect_model(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each area's rent growth slowdown into tourist supply and rent cap effects.

    The cap applied to every area, so its effect is confounded with concurrent city-wide changes.
    """
    warehouse = Warehouse.open(spark, data_dir, settings)
    tables = (warehouse[name] for name in _RENTS_AND_SUPPLY)
    return rent_cap.rent_cap_effect(*tables, settings.dates)


def rent_cap_against_controls(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each area's rent growth slowdown relative to uncapped towns, in points per year.

    Uses difference-in-differences against the `control_areas` table, controlling for each area's
    change in tourist supply. Assumes parallel trends between the city and the controls.
    """
    warehouse = Warehouse.open(spark, data_dir, settings)
    tables = (warehouse[name] for name in (*_RENTS_AND_SUPPLY, "control_areas"))
    return rent_cap.rent_cap_against_controls(*tables, settings.dates)
