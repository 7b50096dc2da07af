"""Check each query against hand-calculated results for a small synthetic dataset.

In the March snapshot, areas A1, A2, A3 and the unmapped '' have 4, 2, 2 and 2 listings, and A4 has one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from inspect import signature

import pytest

from letwatch.queries.catalog import all_queries
from letwatch.settings import Rules, Settings
from tests.made_up import (
    JUNE,
    MARCH,
    SEPTEMBER,
    make_timestamp,
    make_calendar_day,
    case_file,
    make_dwellings_row,
    make_listing,
    make_rent_cell,
)
from tests.support import assert_same_rows, collect_sorted_rows, write_tables

SETTINGS = Settings(rules=Rules(sizeable_area_listings=2, large_host_listings=3))
Q20, Q22, Q24, Q25, Q26 = date(2020, 7, 1), *(
    date(year, 1, 1) for year in (2022, 2024, 2025, 2026)
)
OLD = date(2020, 9, 30)
MIDDLE = date(2025, 6, 30)
NEW = date(2025, 12, 31)
AUGUST = date(2020, 8, 1)
NOVEMBER = date(2025, 11, 1)
ROOM = {"room_type": "Private room"}
SEASON = {"minimum_nights": "31"}


def make_example_listing(
    listing_id: int,
    snapshot_date: date,
    place: str,
    host_id: int | None,
    licence=None,
    **overrides: str,
) -> dict:
    base_fields = {
        "neighbourhood_cleansed": place,
        "host_id": host_id and str(host_id),
        "license": licence,
    }
    return make_listing(listing_id, snapshot_date, **base_fields, **overrides)


def make_rent_cells(territory: str, rent_by_quarter: dict[date, int]) -> list[dict]:
    return [
        make_rent_cell(territory, quarter, str(value))
        for quarter, value in rent_by_quarter.items()
    ]


EXAMPLE_TABLES = {
    "listings": [
        make_example_listing(1, SEPTEMBER, "Old Town", 1, "HUTB-1"),
        make_example_listing(2, SEPTEMBER, "Old Town", 1),
        make_example_listing(3, SEPTEMBER, "Old Town", 2, **SEASON),
        make_example_listing(
            20, SEPTEMBER, "Old Town", None, "hutb-22", property_type=None
        ),
        make_example_listing(1, MARCH, "Old Town", 1, "HUTB-1"),
        make_example_listing(2, MARCH, "Old Town", 1, "ESFCNT1", **SEASON),
        make_example_listing(3, MARCH, "Old Town", 1),
        make_example_listing(4, MARCH, "Old Town", 1, "HUTB-0", **ROOM),
        make_example_listing(5, MARCH, "Harbour", 2, **SEASON),
        make_example_listing(6, MARCH, "Harbour", 2, "HUTB-3", **ROOM),
        make_example_listing(7, MARCH, "Hill", 1, **SEASON),
        make_example_listing(8, MARCH, "Hill", 1, **SEASON),
        make_example_listing(9, MARCH, "Nowhere", 1, **SEASON),
        make_example_listing(10, MARCH, "Nowhere", 1),
        make_example_listing(11, MARCH, "Fields", 3),
        make_example_listing(1, JUNE, "Old Town", 1, "HUTB-1", accommodates="6"),
        make_example_listing(2, JUNE, "Harbour", 2, "see HUTB0001", accommodates="4"),
        make_example_listing(3, JUNE, "Old Town", 1, "EXEMPT", latitude=None),
        make_example_listing(4, JUNE, "Nowhere", 1, "HUTB-0"),
        make_example_listing(5, JUNE, "Hill", None, "HUTB-000"),
        make_example_listing(6, JUNE, "Harbour", 3, "HUTB-3", accommodates="2"),
    ],
    "licence_registry": [
        case_file("01-2010-a", OLD, None, numero_places=""),
        case_file("01-2010-b", OLD, None, numero_places=""),
        case_file("01-2010-a", MIDDLE, "HUTB-1"),
        *[case_file("01-2010-a", NEW, "HUTB-1")] * 2,
        case_file("01-2010-b", NEW, "HUTB-2"),
        case_file("01-2023-c", NEW, "HUTB-3", codi_barri="02", numero_places="0"),
        case_file("01-2024-d", NEW, "HUTB-4", codi_barri=None),
    ],
    "rent_stats": [
        *make_rent_cells("A1", {Q20: 8, Q22: 5, Q24: 20, Q25: 16, Q26: 20}),
        *make_rent_cells("A2", {Q20: 12, Q22: 20, Q24: 5, Q25: 0, Q26: 20}),
        *make_rent_cells("A3", {Q22: 0, Q24: 5, Q26: 12}),
        *make_rent_cells("D1", {Q22: 4, Q24: 16, Q26: 25}),
        *make_rent_cells("D2", {Q22: 0, Q24: 25, Q26: 25}),
    ],
    "tourist_dwellings": [
        make_dwellings_row("0801901", AUGUST, "20"),
        make_dwellings_row("0801901", NOVEMBER, "25"),
        make_dwellings_row("0801902", AUGUST, "0"),
        make_dwellings_row("0801902", NOVEMBER, "5"),
        make_dwellings_row("2807901", NOVEMBER, "999"),
    ],
    "listing_calendar": [
        *(
            make_calendar_day(1, night, MARCH)
            for night in ("2026-06-23", "2026-07-01", "2026-07-02")
        ),
        make_calendar_day(1, "2026-06-23", JUNE, available="f"),
        make_calendar_day(1, "2026-07-01", JUNE),
        make_calendar_day(
            1, "2026-07-01", JUNE, available="T", loaded_at=make_timestamp(JUNE, 9)
        ),
        make_calendar_day(
            1, "2026-07-02", JUNE, minimum_nights="+2", maximum_nights="2.0"
        ),
        make_calendar_day(99, "2026-07-01", MARCH, available=""),
        make_calendar_day(99, "2026-07-01", JUNE),
        make_calendar_day(99, "2026-08-01", JUNE, available=None),
        make_calendar_day(1, "2026-02-30", JUNE),
    ],
}

UNMAPPED_SCORECARD = ("", "", None, 2, 50.0, 50.0, 0, None)
A1_SCORECARD = ("A1", "Area 1", 20.0, 4, 25.0, 50.0, 2, 2.0)
A2_SCORECARD = ("A2", "Area 2", 20.0, 2, 50.0, 0.0, 1, 2.0)
A3_SCORECARD = ("A3", "Area 3", 12.0, 2, 100.0, 0.0, 0, None)
JUNE_1 = date(2026, 6, 1)
JULY_1 = date(2026, 7, 1)

# Query name -> (select expressions, filter condition, expected rows).
EXPECTED_RESULTS = {
    "area_scorecard": (
        "*",
        "true",
        [UNMAPPED_SCORECARD, A1_SCORECARD, A2_SCORECARD, A3_SCORECARD],
    ),
    "top_seasonal_areas": (
        "*",
        "true",
        [
            (1, *A3_SCORECARD),
            (2, *UNMAPPED_SCORECARD),
            (3, *A2_SCORECARD),
            (4, *A1_SCORECARD),
        ],
    ),
    # The rents of A1, A2 and A3 rank 2.5, 2.5 and 1; the two areas with licences have equal rents.
    "rent_rank_correlation": (
        "*",
        "true",
        [
            ("listings", 3, 0.5),
            ("seasonal_pct", 3, -0.87),
            ("irregular_pct", 3, 0.5),
            ("registered_licences", 3, 0.87),
            ("listings_per_licence", 2, None),
        ],
    ),
    "district_scorecard": (
        "*",
        "true",
        [
            (
                1,
                "D1",
                "District 1",
                25.0,
                100.0,
                25.0,
                6,
                100 / 3,
                100 / 3,
                3,
                25,
                1.5,
                25.0,
            ),
            (2, "D2", "District 2", 25.0, None, 0.0, 2, 100.0, 0.0, 0, 5, 1.5, None),
            (
                3,
                "D3",
                "District 3",
                None,
                None,
                None,
                1,
                0.0,
                100.0,
                0,
                None,
                None,
                None,
            ),
        ],
    ),
    "top_rent_areas": (
        "*",
        "true",
        [
            (1, "A1", "Area 1", 20.0, 100.0, 0.0),
            (2, "A2", "Area 2", 20.0, -50.0, 100.0),
        ],
    ),
    "tourist_pressure_ranking": (
        "*",
        "true",
        [
            ("A1", Q26, 3, 20.0, 25.0, 1, 1),
            ("A2", Q26, 1, 20.0, None, 3, 1),
            ("A3", Q26, 2, 12.0, None, 2, 3),
        ],
    ),
    "rent_pressure_regression": ("*", "true", [(Q26, 3, 0.0, 52 / 3, 0.0)]),
    "registry_by_area": (
        "*",
        "true",
        [
            ("A1", OLD, 2, 0, None),
            ("A1", MIDDLE, 1, 1, 4),
            ("A1", NEW, 2, 2, 12),
            ("A2", NEW, 1, 1, 0),
        ],
    ),
    "registry_trend": ("*", "true", [(OLD, 2, None), (MIDDLE, 1, 4), (NEW, 3, 12)]),
    "registry_turnover": (
        "*",
        "true",
        [
            (OLD, 2, None, None, None, None),
            (MIDDLE, 1, 0, 0, 1, 0),
            (NEW, 4, 2, 1, 0, 1),
        ],
    ),
    "macro_series_index": (
        "*",
        "true",
        [
            ("rent_per_m2", Q20, 10.0, 100.0),
            ("rent_per_m2", Q22, 25 / 3, 250 / 3),
            ("rent_per_m2", Q24, 10.0, 100.0),
            ("rent_per_m2", Q25, 8.0, 80.0),
            ("rent_per_m2", Q26, 52 / 3, 520 / 3),
            ("case_files", OLD, 2.0, 100.0),
            ("case_files", MIDDLE, 1.0, 50.0),
            ("case_files", NEW, 3.0, 150.0),
            ("dwellings", AUGUST, 20.0, 100.0),
            ("dwellings", NOVEMBER, 30.0, 150.0),
        ],
    ),
    "series_endpoints": (
        "*",
        "true",
        [
            ("rent_per_m2", Q20, 10.0, Q26, 17.3),
            ("case_files", OLD, 2.0, NEW, 3.0),
            ("dwellings", AUGUST, 20.0, NOVEMBER, 30.0),
        ],
    ),
    "dim_property_type": (
        "property_type room_type",
        "true",
        [
            ("", "Entire home/apt"),
            ("Flat", "Entire home/apt"),
            ("Flat", "Private room"),
        ],
    ),
    "declared_licences": (
        "listing_id licence_number licence_type sharing_listings sharing_hosts",
        f"snapshot_date = '{JUNE}' OR listing_id = 20",
        [
            (1, 1, "hutb", 2, 2),
            (2, 1, "hutb", 2, 2),
            (3, None, "exempt", 0, 0),
            (4, 0, "hutb", 2, 1),
            (5, 0, "hutb", 2, 1),
            (6, 3, "hutb", 1, 1),
            (20, None, "otra", 0, 0),
        ],
    ),
    "licence_usage": (
        "*",
        f"snapshot_date != '{MARCH}'",
        [(SEPTEMBER, 1, 1, 1), (JUNE, 0, 2, 1), (JUNE, 1, 2, 2), (JUNE, 3, 1, 1)],
    ),
    "shared_licence_patterns": (
        "*",
        "true",
        [(1, "nonexistent", 1, 2), (4, "possible_duplicate", 1, 2)],
    ),
    "category_mix": (
        "category listings share_pct",
        f"snapshot_date = '{SEPTEMBER}'",
        [
            ("valid", 1, 25.0),
            ("nonexistent", 0, 0.0),
            ("seasonal", 1, 25.0),
            ("unregistered", 0, 0.0),
            ("unlicensed", 2, 50.0),
        ],
    ),
    "category_transitions": (
        "*",
        "listings > 0",
        [
            ("valid", "valid", 1),
            ("unlicensed", "unregistered", 1),
            ("unlicensed", "gone", 1),
            ("seasonal", "unlicensed", 1),
        ],
    ),
    "seasonal_let_watch": (
        "*",
        "area_id = 'A1'",
        [
            ("A1", SEPTEMBER, 4, 1, 25.0, 0, None, None),
            ("A1", MARCH, 4, 1, 25.0, 1, 1, 1),
            ("A1", JUNE, 2, 0, 0.0, 0, 0, 0),
        ],
    ),
    "inspection_worklist": (
        "*",
        "true",
        [
            (1, "shared_on_site", 1, 1, 2, "A1", "D1"),
            (2, "shared_on_site", 1, 2, 1, "A2", "D1"),
            (4, "nonexistent_number", 0, 1, 2, "", ""),
            (5, "nonexistent_number", 0, None, 0, "A3", "D2"),
        ],
    ),
    "over_capacity_listings": ("*", "true", [(1, 1, 1, "A1", 6, 4, 2)]),
    "listing_map_detail": (
        "listing_id area_label in_registry registered_places distance_m host_listings category",
        "true",
        [
            (1, "Area 1", True, 4, 0.0, 3, "valid"),
            (2, "Area 2", True, 4, 0.0, 1, "unregistered"),
            (4, "", False, None, None, 3, "nonexistent"),
            (5, "Area 3", False, None, None, 0, "nonexistent"),
            (6, "Area 2", True, 0, 0.0, 1, "valid"),
        ],
    ),
    "exits_by_host_size": (
        "*",
        "true",
        [
            (SEPTEMBER, "single", 1, 1, 0, 0.0),
            (SEPTEMBER, "small", 1, 2, 0, 0.0),
            (SEPTEMBER, "unknown", 0, 1, 1, 100.0),
            (MARCH, "single", 1, 1, 1, 100.0),
            (MARCH, "small", 1, 2, 0, 0.0),
            (MARCH, "large", 1, 8, 4, 50.0),
        ],
    ),
    "stage_calendar": (
        "listing_id day(calendar_date) is_available minimum_nights maximum_nights",
        f"snapshot_date = '{JUNE}'",
        [
            (1, 23, False, None, None),
            (1, 1, True, None, None),
            (1, 1, False, None, None),
            (1, 2, True, 2, None),
            (99, 1, True, None, None),
            (99, 1, None, None, None),
        ],
    ),
    "area_month_availability": (
        "*",
        f"snapshot_date = '{JUNE}'",
        [
            (JUNE, "A1", JUNE_1, 1, 1, 0, 0.0),
            (JUNE, "A1", JULY_1, 1, 2, 1, 0.5),
            (JUNE, "", JULY_1, 1, 1, 1, 1.0),
            (JUNE, "", date(2026, 8, 1), 1, 0, 0, None),
        ],
    ),
    "calendar_pickup": (
        "*",
        "true",
        [
            (JUNE, "A1", "valid", 1, 1, 2, 2, 1, 0, 0.5),
            (JUNE, "", "", 1, 0, 1, 0, 0, 1, None),
        ],
    ),
    "registered_licence_activity": (
        "*",
        "true",
        [
            (1, NEW, "A1", 4, 2, JUNE, "advertised"),
            (2, NEW, "A1", 4, 0, None, "never_declared"),
            (3, NEW, "A2", 0, 1, JUNE, "advertised"),
            (4, NEW, None, 4, 0, None, "never_declared"),
        ],
    ),
}


@pytest.fixture(scope="module")
def answers(spark, tmp_path_factory):
    """Yield result futures by query name. Small queries leave cores idle, so they run concurrently."""
    data_dir = write_tables(tmp_path_factory.mktemp("town"), **EXAMPLE_TABLES)

    def run_example_query(name: str) -> list[tuple]:
        query, (columns, condition, _) = all_queries()[name], EXPECTED_RESULTS[name]
        options = (
            {"settings": SETTINGS} if "settings" in signature(query).parameters else {}
        )
        return collect_sorted_rows(
            query(spark, data_dir, **options)
            .filter(condition)
            .selectExpr(*columns.split())
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_example_query, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(answers, name):
    assert_same_rows(answers[name].result(), EXPECTED_RESULTS[name][-1])
