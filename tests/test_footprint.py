"""Tests for the shuffle, spill and memory footprint of the jobs."""

from __future__ import annotations

import re
from pathlib import Path
from random import Random

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from letwatch.operators import timeline
from letwatch.operators.lookups import BROADCAST_ROWS_SETTING
from letwatch.plans.incremental import extend_licence_checks
from letwatch.plans.ingest import create_raw_tables
from letwatch.queries import warehouse
from letwatch.queries.catalog import all_queries
from letwatch.sinks.store import TableStore
from letwatch.sources import tables
from tests.made_up import SEPTEMBER, case_file, make_cube, make_listing
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    session_settings,
    run_sql_query,
    write_tables,
)


@pytest.fixture
def plans_of(spark):
    """Return a helper that runs an action and captures each execution's final physical plan."""

    def capture_plans(action) -> list[str]:
        listener_bus = spark.sparkContext._jsc.sc().listenerBus()
        status_store = spark._jsparkSession.sharedState().statusStore()
        listener_bus.waitUntilEmpty()
        previous_id = status_store.executionsList().last().executionId()
        action()
        listener_bus.waitUntilEmpty()
        execution_ids = range(
            previous_id + 1, status_store.executionsList().last().executionId() + 1
        )
        plans = (
            status_store.execution(n).get().physicalPlanDescription()
            for n in execution_ids
        )
        return [re.sub(r"(?s)== Initial Plan ==.*?\n\n", "", plan) for plan in plans]

    spark.range(1).collect()
    return capture_plans


@pytest.mark.parametrize("bitmap_words", [1, 1 << 19])
def test_deduplication_keeps_latest_load_regardless_of_bitmap_size(
    spark, monkeypatch, bitmap_words
):
    monkeypatch.setattr(timeline, "_BITMAP_WORDS", bitmap_words)
    df = spark.range(1_030).selectExpr("nullif(id % 1000, 0) AS key", "id AS loaded_at")
    expected = [(n % 1_000 or None, n) for n in range(30, 1_030)]
    assert_same_rows(timeline.deduplicate_wide_rows(df, "key"), expected)


def test_history_window_and_sort_share_one_shuffle(spark, built_dir, store, plans_of):
    built = warehouse.Warehouse.open(spark, built_dir)
    name = "listing_history_replay"
    (plan,) = plans_of(lambda: built.store(name, store))
    assert len(re.findall(r"Exchange \(", plan)) == 1
    assert collect_sorted_rows(store.read(name)) == collect_sorted_rows(
        built.derive(name)
    )
    file = next(Path(store.path(name)).glob("*.parquet"))
    assert parquet.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_only_changed_licence_check_partitions_are_rewritten(spark, built_dir, store):
    built = warehouse.Warehouse.open(spark, built_dir)
    name = "listing_licence_checks"
    unchanged_date, stale_date, *_, missing_date = timeline.distinct_dates(built[name])
    date_col = built[name]["snapshot_date"]
    sharing_col = built[name]["sharing_listings"]
    stale_df = built[name].withColumn(
        "sharing_listings", sharing_col + (date_col == stale_date).cast("int")
    )
    store.replace(
        name, stale_df.filter(date_col != missing_date), built.tables[name].layout
    )
    files = sorted(Path(store.path(name), f"snapshot_date={unchanged_date}").iterdir())

    assert_same_rows(
        extend_licence_checks(built, store), collect_sorted_rows(built[name])
    )
    assert sorted(files[0].parent.iterdir()) == files


def test_incremental_fact_load_uses_bitmap_deduplication(
    spark, odd_dir, store, plans_of
):
    raw = warehouse.Warehouse.from_raw(spark, odd_dir)
    first_date, *later_dates = timeline.distinct_dates(raw["stage_listings"])
    raw.on_snapshots(first_date).store("listing_facts", store)
    *_, write_plan = plans_of(lambda: warehouse.extend_listing_facts(raw, store))
    assert later_dates and re.search(r"Location: .*/repeats-", write_plan)
    assert collect_sorted_rows(store.read("listing_facts")) == collect_sorted_rows(
        raw.derive("listing_facts")
    )


def test_partition_size_stays_bounded_with_many_cubes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "DOCUMENT_BYTES_PER_TASK", 100 * len("{}"))
    cube_count = 500 * spark.sparkContext.defaultParallelism
    input_dir = write_tables(
        tmp_path, rent_cubes=[make_cube(n, "{}") for n in range(cube_count)]
    )
    cubes_df = tables.read_landed_files(TableStore(spark, input_dir), "rent_cubes")
    partition_sizes = [
        size for _, size in cubes_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == cube_count
    assert max(partition_sizes) < 200


def test_raw_tables_are_copied_without_sort_or_shuffle(spark, odd_dir, store, plans_of):
    source = TableStore(spark, odd_dir)
    original_conf = spark.conf.getAll
    plans = plans_of(lambda: create_raw_tables(store, source))
    (plan,) = (plan for plan in plans if store.path("listings") in plan)
    assert not re.search("Sort|Exchange", plan)
    assert collect_sorted_rows(store.read("listings")) == collect_sorted_rows(
        source.read("listings")
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("name", ["calendar_pickup", "category_mix"])
def test_columns_are_pruned_when_registry_is_too_large_to_broadcast(
    spark, odd_dir, plans_of, name
):
    def run_query() -> None:
        assert_same_rows(
            all_queries()[name](spark, odd_dir), run_sql_query(name, odd_dir)[1]
        )

    with session_settings(spark, {BROADCAST_ROWS_SETTING: "0"}):
        read_schemas = re.findall(
            r"ReadSchema: struct<(id:.*)>", "".join(plans_of(run_query))
        )
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == set(
        "id neighbourhood_cleansed minimum_nights license snapshot_date loaded_at".split()
    )


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_unique_listings_without_licence_number_are_not_shuffled(
    spark, tmp_path, broadcast_rows
):
    def get_shuffle_write_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    # The licence texts are synthetic, and random so that shuffle compression cannot shrink them.
    rng, name = Random(1), "category_mix"
    texts = [rng.randbytes(500).hex() for _ in range(2_000)] + [
        "HUTB-000001",
        "HUTB-000002",
    ]
    rows = [make_listing(n, license=text) for n, text in enumerate(texts)]
    registry = [case_file("01-2020-1", SEPTEMBER, "HUTB-000001")]
    input_dir = write_tables(
        tmp_path, listings=rows + rows[-3:], licence_registry=registry
    )

    bytes_before = get_shuffle_write_bytes()
    with session_settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        assert_same_rows(
            all_queries()[name](spark, input_dir), run_sql_query(name, input_dir)[1]
        )
    assert 0 < get_shuffle_write_bytes() - bytes_before < sum(map(len, texts)) / 10


def test_licence_verification_uses_stored_fact_table(spark, odd_dir, store):
    raw = warehouse.Warehouse.from_raw(spark, odd_dir)
    first_date, *later_dates = timeline.distinct_dates(raw["stage_listings"])
    raw.on_snapshots(first_date).store("listing_facts", store)
    raw.use_stored("listing_facts", store)
    assert later_dates and timeline.distinct_dates(raw.categories()) == [first_date]
