"""Tests for warehouse builds, data quality gates, build reports and the scheduled refresh."""

from __future__ import annotations

from datetime import date, timedelta
from unittest import mock

import pytest

from letwatch.operators.dimensions import dim_date
from letwatch.plans import refresh
from letwatch.plans.run_lock import RunActiveError, exclusive_run
from letwatch.plans.warehouse import Warehouse
from letwatch.queries import licences, warehouse
from tests.made_up import (
    JUNE,
    AREA_MAPPING_ROWS,
    MARCH,
    SEPTEMBER,
    make_area,
    case_file,
    make_listing,
    make_rent_cell,
    make_snapshot_file,
)
from tests.support import (
    SimulatedCrash,
    make_input_df,
    collect_sorted_rows,
    inject_crash,
    write_tables,
)

VALID_TABLES = {
    "listings": [make_listing(1, license="HUTB-1"), make_listing("unreadable")],
    "licence_registry": [
        case_file("a", SEPTEMBER, "HUTB-1"),
        case_file("b", SEPTEMBER, None, codi_barri=None),
    ],
    "rent_stats": [make_rent_cell("A1", date(2025, 7, 1), "15")],
}


def test_failed_check_preserves_previous_version_of_downstream_tables(
    spark, store, tmp_path, caplog
):
    def build_and_collect_issues(folder: str, **tables: list) -> list[tuple]:
        data_dir = write_tables(tmp_path / folder, **VALID_TABLES | tables)
        outcomes_df = warehouse.gated_build(spark, data_dir, target=store.root)
        return collect_sorted_rows(outcomes_df.filter("status != 'ok'"))

    assert build_and_collect_issues("sound") == [("registry_located", "warned", 0)]
    assert collect_sorted_rows(store.read("stage_listings_rejects"), "id") == [
        ("unreadable",)
    ]
    mart_rows = collect_sorted_rows(store.read("area_quarter_mart"))

    assert build_and_collect_issues(
        "orphan", rent_stats=[make_rent_cell("A99", date(2025, 7, 1), "20")]
    ) == [
        ("area_quarter_mart", "skipped", None),
        ("registry_located", "warned", 0),
        ("rent_by_area_quarter", "failed", 1),
    ]
    assert collect_sorted_rows(store.read("area_quarter_mart")) == mart_rows
    assert collect_sorted_rows(store.read("rent_by_area_quarter"), "area_id") == [
        ("A99",)
    ]
    assert "relationship check on rent_by_area_quarter.area_id" in caplog.text


def test_single_table_build_is_idempotent_and_read_by_analyses(spark, tmp_path):
    data_dir = write_tables(tmp_path, **VALID_TABLES)
    table = "listing_licence_checks"
    for _ in range(2):
        counts_df = warehouse.build_warehouse(
            spark, data_dir, target=data_dir, only=table
        )
        assert collect_sorted_rows(counts_df) == [(table, 1)]
    categories_df = licences.licence_categories(spark, data_dir)
    assert collect_sorted_rows(categories_df, "category") == [("valid",)]
    assert all(table in file for file in categories_df.inputFiles())


def test_tables_are_listed_in_dependency_order(spark, empty_dir):
    unbuilt_warehouse = Warehouse.from_raw(spark, empty_dir)
    names = list(unbuilt_warehouse.tables)
    assert all(
        unbuilt_warehouse.needs(name) <= set(names[:index])
        for index, name in enumerate(names)
    )


def test_date_dimension_covers_every_day_with_iso_weekdays(spark):
    days = [date(2023, 12, 30) + timedelta(n) for n in range(400)]
    quarters = [(day.month + 2) // 3 for day in days]
    assert collect_sorted_rows(dim_date(spark, days[0], days[-1])) == [
        (
            day,
            day.year,
            quarter,
            date(day.year, 3 * quarter - 2, 1),
            day.month,
            day.isoweekday(),
        )
        for day, quarter in zip(days, quarters)
    ]


def test_refresh_retries_and_resumes_from_failed_step_when_input_is_unchanged(
    spark, store, caplog
):
    lookups = {"area_mapping": make_input_df(spark, "area_mapping", AREA_MAPPING_ROWS)}

    def run_refresh() -> None:
        refresh.refresh(store, {}, lookups, first_retry_seconds=0)

    with (
        mock.patch.object(refresh, "Loader") as mock_loader,
        mock.patch.object(
            refresh, "build", side_effect=[SimulatedCrash] * 5 + [[], []]
        ) as mock_build,
    ):
        with pytest.raises(SimulatedCrash):
            run_refresh()
        assert (mock_loader.call_count, mock_build.call_count) == (1, 4)
        assert "step 'build' failed on attempt 4 of 4" in caplog.text
        run_refresh()
        assert (mock_loader.call_count, mock_build.call_count) == (1, 6)
        run_refresh()
        assert (mock_loader.call_count, mock_build.call_count) == (2, 7)
    assert set(collect_sorted_rows(store.read("source_freshness"), "status")) == {
        ("error",)
    }


def test_resumed_refresh_loads_new_files_and_updated_lookups(spark, store):
    def run_refresh(days: list[date], mapping: list[dict]) -> None:
        text = "id,neighbourhood_cleansed\n1,Docks"
        files = [
            make_snapshot_file(file_id, day, text) for file_id, day in enumerate(days)
        ]
        landed = {"snapshot_files": make_input_df(spark, "snapshot_files", files)}
        lookups = {"area_mapping": make_input_df(spark, "area_mapping", mapping)}
        refresh.refresh(store, landed, lookups, first_retry_seconds=0)

    with inject_crash(refresh, "build"):
        run_refresh([MARCH], AREA_MAPPING_ROWS)
    run_refresh(
        [MARCH, JUNE], [*AREA_MAPPING_ROWS, make_area(5, 3, "Docks", "els Molls")]
    )
    assert collect_sorted_rows(
        store.read("area_quarter_mart"), "area_id", "quarter_start"
    ) == [
        ("A5", date(2026, 1, 1)),
        ("A5", date(2026, 4, 1)),
    ]


def test_refresh_fails_when_store_is_locked(store):
    with exclusive_run(store), pytest.raises(RunActiveError):
        refresh.refresh(store, {}, {})
