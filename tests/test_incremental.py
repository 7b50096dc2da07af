"""Tests that incremental fact and history loads match a full rebuild, including after crashes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from letwatch.operators.history import HISTORY_COLUMNS
from letwatch.operators.timeline import distinct_dates
from letwatch.plans.incremental import ListingHistory, extend_listing_facts
from letwatch.plans.tables import FACTS, HISTORY
from letwatch.plans.warehouse import Warehouse
from letwatch.queries import licences
from letwatch.queries.warehouse import (
    advance_warehouse,
    build_warehouse,
    incremental_drift_audit,
    listing_facts,
)
from letwatch.sinks.store import TableStore
from tests.made_up import (
    DECEMBER,
    EARLY_MARCH,
    JUNE,
    MARCH,
    SEPTEMBER,
    make_timestamp,
    case_file,
    make_listing,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql_query,
    inject_crash,
    write_tables,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    rows = [
        make_listing(1, EARLY_MARCH),
        make_listing(2, EARLY_MARCH, loaded_at=make_timestamp(JUNE)),
        make_listing(3, DECEMBER, loaded_at=make_timestamp(JUNE)),
        make_listing(1, MARCH, price="$5.00"),
        make_listing(1, JUNE),
    ]
    return Warehouse.from_raw(spark, write_tables(tmp_path / "raw", listings=rows))


def keys(facts_df) -> list[tuple]:
    return collect_sorted_rows(facts_df, "listing_id", "snapshot_date")


def test_incremental_load_keeps_existing_files_and_defers_late_rows_to_full_refresh(
    warehouse, store
):
    initial_files = extend_listing_facts(
        warehouse.loaded_before(make_timestamp(MARCH)), store
    ).inputFiles()
    extended_df = extend_listing_facts(warehouse, store)
    assert keys(extended_df) == [(1, EARLY_MARCH), (1, MARCH), (1, JUNE)]
    assert set(initial_files) < set(extended_df.inputFiles())
    assert set(extend_listing_facts(warehouse, store).inputFiles()) == set(
        extended_df.inputFiles()
    )
    assert len(keys(extend_listing_facts(warehouse, store, full_refresh=True))) == 5


def test_drift_audit_detects_rows_loaded_after_fact_build(spark, tmp_path):
    initial_rows = [make_listing(1), make_listing(2), make_listing(3, price=None)]
    warehouse_dir = write_tables(tmp_path, listings=initial_rows)
    listing_facts(spark, warehouse_dir, target=warehouse_dir)
    write_tables(
        tmp_path,
        listings=[
            *initial_rows,
            make_listing(2, loaded_at=make_timestamp(JUNE), price=""),
            make_listing(4),
        ],
    )
    assert collect_sorted_rows(incremental_drift_audit(spark, warehouse_dir)) == [
        (SEPTEMBER, 4, 3, 1, 1, True)
    ]


def test_rerun_completes_load_that_committed_only_latest_snapshot(warehouse, store):
    extend_listing_facts(warehouse.loaded_before(make_timestamp(MARCH)), store)
    with inject_crash(TableStore, "replace_partitions"):
        extend_listing_facts(warehouse, store)
    june_df = warehouse.on_snapshots(JUNE)[FACTS].drop("snapshot_date")
    june_df.write.parquet(f"{store.path(FACTS)}/snapshot_date={JUNE}")
    assert keys(extend_listing_facts(warehouse, store)) == [
        (1, EARLY_MARCH),
        (1, MARCH),
        (1, JUNE),
    ]


def test_incremental_history_merge_matches_full_replay(spark, odd_dir, store):
    raw = Warehouse.from_raw(spark, odd_dir)
    history = ListingHistory(store)
    for snapshot in distinct_dates(raw["stage_listings"]):
        history.merge(raw["stage_listings"], snapshot)
    assert_same_rows(
        history.read().select(*HISTORY_COLUMNS), collect_sorted_rows(raw[HISTORY])
    )


def test_history_merge_is_atomic_and_idempotent(warehouse, store):
    staged_df = warehouse["stage_listings"].filter("listing_id = 1")
    history = ListingHistory(store)

    def read_versions() -> list[tuple]:
        return collect_sorted_rows(history.read(), "valid_from", "valid_to", "action")

    history.replay(staged_df.filter(F.col("snapshot_date") < MARCH))
    with inject_crash(TableStore, "swap"):
        history.merge(staged_df, MARCH)
    assert read_versions() == [(EARLY_MARCH, None, "kept")]
    for _ in range(2):
        history.merge(staged_df, MARCH)
        assert read_versions() == [
            (EARLY_MARCH, MARCH, "closed"),
            (MARCH, None, "changed"),
        ]
    with pytest.raises(ValueError, match="replay"):
        history.merge(staged_df, DECEMBER)


def test_incremental_warehouse_matches_raw_queries_after_interrupted_run(
    spark, tmp_path
):
    def make_over_capacity_listing(day, price: str) -> dict:
        return make_listing(1, day, license="HUTB-1", accommodates="9", price=price)

    registry = [case_file("a", SEPTEMBER, "HUTB-1")]
    initial_rows = [make_over_capacity_listing(SEPTEMBER, "$80"), make_listing(2)]
    warehouse_dir = write_tables(
        tmp_path, listings=initial_rows, licence_registry=registry
    )
    build_warehouse(spark, warehouse_dir, target=warehouse_dir)
    new_rows = [
        make_over_capacity_listing(MARCH, "$95"),
        make_over_capacity_listing(JUNE, "$90"),
        make_listing(2, JUNE),
        make_listing(3, JUNE),
    ]
    write_tables(tmp_path, listings=initial_rows + new_rows, licence_registry=registry)

    def assert_matches_raw_queries() -> None:
        for name in ("over_capacity_listings", "category_mix", "category_transitions"):
            assert_same_rows(
                getattr(licences, name)(spark, warehouse_dir),
                run_sql_query(name, warehouse_dir)[1],
            )

    store = TableStore(spark, warehouse_dir)
    extend_listing_facts(Warehouse.from_raw(spark, warehouse_dir), store)
    assert_matches_raw_queries()
    fact_files = set(store.read(FACTS).inputFiles())
    for _ in range(2):
        assert collect_sorted_rows(
            advance_warehouse(spark, warehouse_dir, target=warehouse_dir)
        ) == [
            (SEPTEMBER, 2, 2, 1, 2, 0, 0, 0, 2),
            (MARCH, 1, 1, 1, 1, 1, 1, 15, 1),
            (JUNE, 3, 3, 1, 2, 1, 1, -5, 3),
        ]
    assert_matches_raw_queries()
    assert_same_rows(
        store.read("price_changes"), run_sql_query("price_changes", warehouse_dir)[1]
    )
    assert licences.over_capacity_listings(spark, warehouse_dir).count() == 1
    assert set(store.read(FACTS).inputFiles()) == fact_files
