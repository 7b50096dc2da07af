"""Build all analysis tables of the market report from one consistent view of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from letwatch.analysis import compliance, rents, scorecards, series, sharing, supply
from letwatch.operators import licences, registry
from letwatch.operators.listings import FACT_KEY
from letwatch.operators.timeline import filter_by_date
from letwatch.plans.warehouse import Warehouse
from letwatch.session import run_concurrently, materialize
from letwatch.sinks.store import TableStore

_FACT_COLUMNS = (
    "area_id host_id room_type minimum_nights licence longitude latitude".split()
)


def market_report(warehouse: Warehouse, target: TableStore) -> dict[str, DataFrame]:
    """Overwrite the report sections in `target` and return the stored tables.

    Dates and thresholds come from the warehouse settings. Each input table is materialized once,
    so all sections read the same rows and nothing is recomputed.
    """
    spark = warehouse.spark
    settings = warehouse.settings
    city = settings.city
    rules = settings.rules
    dates = settings.dates

    def write_sections(sections: dict[str, DataFrame]) -> dict[str, DataFrame]:
        tables = run_concurrently(
            spark, lambda name: target.replace(name, sections[name]), sections
        )
        return dict(zip(sections, tables))

    (
        facts,
        registry_licences,
        registry_by_area,
        area_rents,
        district_rents,
        dwellings,
        area_mapping,
    ) = run_concurrently(
        spark,
        lambda df: materialize(df, "report"),
        [
            warehouse["listing_facts"].select(*FACT_KEY, *_FACT_COLUMNS),
            warehouse["registry_licences"],
            warehouse["registry_by_area"],
            warehouse["rent_by_area_quarter"],
            warehouse["rent_by_district_quarter"],
            warehouse["dwellings_by_district"],
            warehouse["area_mapping"],
        ],
    )
    declarations = licences.with_parsed_licence(facts, city)
    registry_as_of = registry.collect_registry_as_of(
        facts, registry.numbered_editions(registry_licences)
    )
    classified_listings = licences.with_category(
        licences.with_verification(declarations, registry_licences, registry_as_of),
        rules,
    )
    categories = materialize(
        classified_listings.select(*FACT_KEY, "area_id", "category", "irregular"),
        "report",
    )
    shared_licences = sharing.shared_licence_groups(filter_by_date(declarations), rules)
    city_series = series.macro_series(area_rents, registry_by_area, dwellings)

    report = write_sections(
        {
            "host_concentration": supply.host_concentration(facts, rules),
            "listing_churn": supply.listing_churn(facts),
            "category_mix": compliance.category_mix(categories),
            "category_transitions": compliance.category_transitions(
                categories, dates.first_snapshot, dates.last_snapshot
            ),
            "shared_licence_patterns": sharing.shared_licence_patterns(shared_licences),
            "registry_trend": supply.registry_trend(registry_by_area),
            "macro_series_index": series.rebase_series(
                city_series, dates.index_base_quarter
            ),
            "rent_growth": rents.rent_growth(area_rents, area_mapping, dates),
            "area_scorecard": scorecards.area_scorecard(
                categories, area_rents, registry_licences, area_mapping, settings
            ),
            "district_scorecard": scorecards.district_scorecard(
                categories,
                district_rents,
                registry_by_area,
                dwellings,
                area_mapping,
                dates,
            ),
        }
    )
    return report | write_sections(
        {
            "series_endpoints": series.series_endpoints(report["macro_series_index"]),
            "top_rent_areas": rents.top_rent_areas(report["rent_growth"]),
            "rent_rank_correlation": scorecards.rent_rank_correlation(
                report["area_scorecard"]
            ),
            "top_seasonal_areas": scorecards.top_seasonal_areas(
                report["area_scorecard"]
            ),
        }
    )
