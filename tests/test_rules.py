"""Tests for the warehouse business rules, using small inputs and explicit expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from hashlib import md5

import pytest

from letwatch.queries import licences, maps, market, warehouse
from letwatch.settings import Rules, Settings
from tests.made_up import (
    DECEMBER,
    EARLY_MARCH,
    JUNE,
    MARCH,
    SEPTEMBER,
    SNAPSHOT_DATES,
    make_timestamp,
    case_file,
    make_listing,
    make_rent_cell,
)
from tests.support import assert_same_rows, collect_sorted_rows, write_tables


def test_listing_deduplication_keeps_entire_row_from_latest_load(spark, tmp_path):
    corrected = make_listing(
        1, loaded_at=make_timestamp(JUNE), price=None, neighbourhood_cleansed="old town"
    )
    data_dir = write_tables(
        tmp_path, listings=[make_listing(1), corrected, corrected, make_listing("one")]
    )
    facts_df = warehouse.listing_facts(spark, data_dir)
    assert collect_sorted_rows(facts_df, "listing_id", "area_id", "price") == [
        (1, "", None)
    ]


def test_mart_changes_span_missing_quarters_and_start_from_zero_supply(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listings=[
            make_listing(1, EARLY_MARCH, price="$50.00"),
            make_listing(1, MARCH),
            make_listing(2, MARCH, room_type="Private room", price=""),
            make_listing(3, MARCH, room_type=None, price=""),
            make_listing(4, JUNE, neighbourhood_cleansed="Hill"),
        ],
        rent_stats=[
            make_rent_cell("A1", date(2025, 1, 1), "15"),
            make_rent_cell("A1", date(2026, 1, 1), "16.5"),
            make_rent_cell("A1", date(2026, 1, 1), "99", snapshot_date=MARCH),
        ],
    )
    mart_df = warehouse.area_quarter_mart(spark, data_dir).drop(
        "rent_monthly", "rent_monthly_change"
    )
    assert collect_sorted_rows(mart_df) == [
        ("A1", date(2025, 1, 1), 0, 0.0, None, 15.0, 0, 0.0, None, None),
        ("A1", date(2026, 1, 1), 3, 0.5, 75.0, 16.5, 3, 0.5, None, 1.5),
        ("A3", date(2026, 4, 1), 1, 1.0, 100.0, None, 1, 1.0, None, None),
    ]


def test_registry_area_is_resolved_by_code_with_name_fallback(spark, tmp_path):
    expected_areas = {
        ("03", "Plaça Vella"): "A3",
        ("77", "PLAÇA-VELLA 2"): "A1",
        (None, "Pla?a Vella"): "A1",
        ("", "el Tur."): "A3",
        (None, "Pla??a Vella"): None,
        (None, "Plaça"): None,
        (None, None): None,
    }
    rows = [
        case_file(str(i), JUNE, None, codi_barri=code, nom_barri=name)
        for i, (code, name) in enumerate(expected_areas)
    ]
    result_df = warehouse.registry_located(
        spark, write_tables(tmp_path, licence_registry=rows)
    )
    assert [
        area for _, area in collect_sorted_rows(result_df, "case_file", "area_id")
    ] == list(expected_areas.values())


def test_licence_attributes_use_first_non_null_value_by_case_file(spark, tmp_path):
    rows = [
        case_file("c", JUNE, "HUTB-5", numero_places="1"),
        case_file("b", JUNE, "HUTB-05", numero_places="9"),
        case_file("b", JUNE, "HUTB-05", numero_places="6"),
        case_file("a", JUNE, "HUTB5", numero_places="", codi_barri="02"),
        case_file("a", JUNE, "HUTB- 5"),
    ]
    result_df = warehouse.registry_licences(
        spark, write_tables(tmp_path, licence_registry=rows)
    )
    assert collect_sorted_rows(result_df) == [
        (JUNE, 5, "HUTB5", "A2", 6, 2.15, 41.4, 4)
    ]


def test_licence_lookup_uses_only_registry_edition_as_of_snapshot_date(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        listings=[
            make_listing(1, day, license="HUTB-000001") for day in SNAPSHOT_DATES
        ],
        licence_registry=[
            case_file("a", DECEMBER, "HUTB-1"),
            case_file("a", date(2025, 12, 31), None),
            case_file("b", date(2026, 3, 3), "HUTB-2"),
            case_file("a", date(2026, 6, 25), "HUTB-1"),
        ],
    )
    checks_df = warehouse.listing_licence_checks(spark, data_dir)
    assert collect_sorted_rows(
        checks_df, "snapshot_date", "edition", "in_registry", "distance_m"
    ) == [
        (SEPTEMBER, None, False, None),
        (DECEMBER, DECEMBER, True, 0.0),
        (EARLY_MARCH, DECEMBER, True, 0.0),
        (MARCH, date(2026, 3, 3), False, None),
        (JUNE, date(2026, 3, 3), False, None),
    ]
    reasons_df = licences.unregistered_licence_reasons(spark, data_dir)
    assert collect_sorted_rows(reasons_df, "snapshot_date", "reason") == [
        (SEPTEMBER, "not_registered"),
        (MARCH, "revoked"),
        (JUNE, "revoked"),
    ]


@pytest.mark.parametrize(
    ("rules", "high_number", "month_long_stay"),
    [
        (Rules(), "nonexistent", "seasonal"),
        (
            Rules(highest_licence=80_000, seasonal_nights=32),
            "unregistered",
            "unlicensed",
        ),
    ],
)
def test_compliance_categories(spark, tmp_path, rules, high_number, month_long_stay):
    cases = [
        ({"license": "HUTB-1"}, "valid"),
        ({"license": "HUTB-1", "neighbourhood_cleansed": "Hill"}, "unregistered"),
        ({"license": "HUTB-2"}, "unregistered"),
        ({"license": "HUTB-3", "minimum_nights": "90"}, "unregistered"),
        ({"license": "HUTB-000000"}, "nonexistent"),
        ({"license": "HUTB-080000"}, high_number),
        ({"license": "Regional registration number<br />HB-4"}, "valid"),
        ({"license": "ESFCTU0001"}, "unlicensed"),
        ({"license": None, "minimum_nights": "31"}, month_long_stay),
        ({"license": "", "minimum_nights": "?"}, "unlicensed"),
    ]
    data_dir = write_tables(
        tmp_path,
        listings=[
            make_listing(i, **overrides) for i, (overrides, _) in enumerate(cases)
        ],
        licence_registry=[
            case_file("a", SEPTEMBER, "HUTB-1"),
            case_file("b", SEPTEMBER, "HUTB-2", codi_barri=None),
        ],
    )
    result_df = licences.licence_categories(
        spark, data_dir, settings=Settings(rules=rules)
    )
    assert collect_sorted_rows(result_df, "listing_id", "category") == list(
        enumerate(c for _, c in cases)
    )


def test_classifies_licence_sharing_patterns(spark, tmp_path):
    near_lat = "41.401"
    mid_lat = "41.406"
    far_lat = "41.42"
    second_listing_cases = {
        0: ({}, "nonexistent"),
        1: ({"host_id": "8", "latitude": far_lat}, "copied"),
        2: ({"latitude": near_lat}, "several_flats"),
        3: ({"host_id": "8", "latitude": near_lat}, "possible_duplicate"),
        4: ({"room_type": "Private room"}, "rooms_of_one_flat"),
        5: ({"host_id": "8", "latitude": mid_lat}, "other"),
    }
    rows = [make_listing(99, license="HUTB-99")]
    for number, (overrides, _) in second_listing_cases.items():
        rows.append(make_listing(number, license=f"HUTB-{number}"))
        rows.append(make_listing(number + 10, license=f"HUTB-0{number}", **overrides))
    groups_df = licences.shared_licence_groups(
        spark, write_tables(tmp_path, listings=rows)
    )
    expected = [
        (number, pattern) for number, (_, pattern) in second_listing_cases.items()
    ]
    assert collect_sorted_rows(groups_df, "licence_number", "pattern") == expected


def test_price_changes_skip_snapshots_with_missing_price(spark, tmp_path):
    prices = ["$100.00", "", "$100.00", "$120.00", "$0.00"]
    rows = [
        make_listing(1, day, price=price) for day, price in zip(SNAPSHOT_DATES, prices)
    ]
    assert collect_sorted_rows(
        warehouse.price_changes(spark, write_tables(tmp_path, listings=rows))
    ) == [
        (1, MARCH, Decimal(100), Decimal(120)),
        (1, JUNE, Decimal(120), Decimal(0)),
    ]


def test_churn_counts_reappearing_listing_as_new_entry(spark, tmp_path):
    ids_by_snapshot = {SEPTEMBER: [1, 2, 2], DECEMBER: [2], MARCH: [1, 2, 3], JUNE: [4]}
    late_load_time = datetime(2026, 9, 1)
    rows = [
        make_listing(n, day, loaded_at=late_load_time)
        for day, ids in ids_by_snapshot.items()
        for n in ids
    ]
    assert collect_sorted_rows(
        market.listing_churn(spark, write_tables(tmp_path, listings=rows))
    ) == [
        (SEPTEMBER, 2, None, None),
        (DECEMBER, 1, 0, 1),
        (MARCH, 3, 2, 0),
        (JUNE, 1, 1, 3),
    ]


def test_rent_growth_is_compounded_and_requires_positive_rents(spark, tmp_path):
    rents = {"A1": ["10", "12.1", "12.1"], "A2": ["0", "12.1", "24.2"]}
    rent_cells = [
        make_rent_cell(area, date(year, 1, 1), value)
        for area, values in rents.items()
        for year, value in zip((2022, 2024, 2026), values)
    ]
    assert_same_rows(
        market.rent_growth(spark, write_tables(tmp_path, rent_stats=rent_cells)),
        [
            ("area", "A1", "Area 1", 12.1, 10.0, 0.0),
            ("city", "", "", 18.15, (2.42**0.5 - 1) * 100, (1.5**0.5 - 1) * 100),
        ],
    )


def test_rent_class_breaks_pool_areas_and_count_each_district_once(spark, tmp_path):
    rents = {"A1": "1", "A2": "2", "D1": "4", "A3": "9", "A99": "50"}
    rent_cells = [
        make_rent_cell(territory, date(2026, 1, 1), value)
        for territory, value in rents.items()
    ]
    breaks_df = maps.rent_class_breaks(
        spark, write_tables(tmp_path, rent_stats=rent_cells)
    )
    assert_same_rows(breaks_df, enumerate([1.0, 1.6, 2.4, 3.6, 6.0, 9.0]))


def test_rent_revisions_compare_numeric_values_between_consecutive_snapshots(
    spark, tmp_path
):
    rents_by_snapshot = {
        SEPTEMBER: [("A1", "12"), ("A2", "5"), ("A3", "7")],
        MARCH: [("A1", "12.0"), ("A2", "4"), ("A2", "6"), ("A3", ".."), (None, "1")],
        JUNE: [("A3", "7")],
    }
    rent_cells = [
        make_rent_cell(territory, date(2025, 1, 1), value, snapshot_date=day)
        for day, raw_rents in rents_by_snapshot.items()
        for territory, value in raw_rents
    ]
    revisions_df = market.rent_revisions(
        spark, write_tables(tmp_path, rent_stats=rent_cells)
    )
    assert collect_sorted_rows(revisions_df.drop("stat_id", "period_id")) == [
        (MARCH, "A2", SEPTEMBER, 5.0, 6.0, "revised"),
        (MARCH, "A3", SEPTEMBER, 7.0, None, "withdrawn"),
        (JUNE, "A1", MARCH, 12.0, None, "withdrawn"),
        (JUNE, "A2", MARCH, 6.0, None, "withdrawn"),
        (JUNE, "A3", MARCH, None, 7.0, "added"),
    ]


def test_rent_regression_requires_two_areas_with_different_supply(spark, tmp_path):
    area_names = ["Old Town", *["Harbour"] * 2, *["Hill"] * 3]
    listings = [
        make_listing(n, MARCH, neighbourhood_cleansed=name)
        for n, name in enumerate(area_names)
    ]
    quarters = (date(2026, 1, 1), date(2026, 4, 1))
    rents = {"A1": "10", "A2": "14", "A3": "12"}
    rent_cells = [
        make_rent_cell(area, quarter, value)
        for quarter in quarters
        for area, value in rents.items()
    ]
    data_dir = write_tables(
        tmp_path, listings=[*listings, make_listing(1, JUNE)], rent_stats=rent_cells
    )
    assert_same_rows(
        market.rent_pressure_regression(spark, data_dir),
        [(quarters[0], 3, 1.0, 10.0, 0.25), (quarters[1], 1, None, None, None)],
    )


def test_property_type_id_depends_only_on_property_and_room_type(spark, tmp_path):
    pairs = [("ab", "c"), ("a", "bc"), (None, "abc"), ("", "abc")]
    rows = [
        make_listing(n, property_type=prop, room_type=room)
        for n, (prop, room) in enumerate(pairs)
    ]
    dimension_df = warehouse.dim_property_type(
        spark, write_tables(tmp_path, listings=rows)
    )
    hash_inputs = {b"2:abc": ("ab", "c"), b"1:abc": ("a", "bc"), b"0:abc": ("", "abc")}
    expected = [
        (int(md5(key).hexdigest()[:15], 16), *pair) for key, pair in hash_inputs.items()
    ]
    assert_same_rows(dimension_df, expected)
