"""Tests for optimizations on large and skewed tables: scan pruning and hot key salting."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.operators.lookups import (
    BROADCAST_BYTES_SETTING,
    BROADCAST_ROWS_SETTING,
    SMALL_LOOKUP_ROWS,
    join_lookup,
)
from letwatch.plans.warehouse import Warehouse
from letwatch.queries import licences, market, quality, warehouse
from letwatch.queries.catalog import all_queries
from tests.support import assert_same_rows, session_settings, run_sql_query


@pytest.fixture
def plan_of(capsys):
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def too_large_to_broadcast(spark) -> Iterator[None]:
    settings = {
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def reads_of(spark):
    """Return a function that runs a query and counts the Spark executions that scan each table."""

    def count_table_scans(query, data_dir: str) -> Counter:
        listener_bus = spark.sparkContext._jsc.sc().listenerBus()
        status_store = spark._jsparkSession.sharedState().statusStore()
        listener_bus.waitUntilEmpty()
        previous_id = status_store.executionsList().last().executionId()
        query(spark, data_dir).collect()
        listener_bus.waitUntilEmpty()
        execution_ids = range(
            previous_id + 1, status_store.executionsList().last().executionId() + 1
        )
        plans = (
            status_store.execution(n).get().physicalPlanDescription()
            for n in execution_ids
        )
        scan_pattern = rf"Location: .*{re.escape(data_dir)}/(\w+)\.parquet"
        return Counter(
            table for plan in plans for table in set(re.findall(scan_pattern, plan))
        )

    spark.range(1).collect()
    return count_table_scans


def test_mart_prunes_listing_columns_and_deduplicates_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(Warehouse.from_raw(spark, odd_dir)["area_quarter_mart"])
    (read_schema,) = re.findall(r"ReadSchema: struct<(id:.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == (
        "id neighbourhood_cleansed room_type price snapshot_date loaded_at".split()
    )
    assert "row_number(), 1, Partial" in plan


def test_scorecard_pushes_down_snapshot_and_edition_filters(spark, odd_dir, plan_of):
    plan = plan_of(market.area_scorecard(spark, odd_dir))
    scans = re.findall(
        r"(listings|licence_registry)\.parquet\]\nPushedFilters: (.*)", plan
    )
    assert {
        (table, *re.findall(r"snapshot_date,([\d-]+)", filters))
        for table, filters in scans
    } == {
        ("listings", "2026-03-21"),
        ("licence_registry", "2025-12-31"),
    }


@pytest.mark.parametrize(
    "query",
    [
        licences.category_transitions,
        licences.seasonal_let_watch,
        market.district_scorecard,
        quality.check_mapping_coverage,
    ],
)
def test_analyses_avoid_nested_loop_joins_and_python_udfs(
    spark, odd_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow", plan_of(query(spark, odd_dir))
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_skewed_join_key_is_split_across_partitions(
    spark, too_large_to_broadcast, hot_key
):
    row_count = 6 * SMALL_LOOKUP_ROWS
    join_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    lookup_df = spark.range(row_count).selectExpr("id AS key", "-id AS value")
    skewed_df = spark.range(row_count).withColumn("key", join_key)
    joined_df = join_lookup(
        skewed_df, lookup_df, ["key"], spread_by="id", usually_few=True
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count_if(F.expr("value <=> -key")).alias("right")
    )
    summary = partition_counts_df.agg(
        F.sum("rows"), F.sum("right"), F.max("rows")
    ).first()
    assert summary[:2] == (row_count, row_count)
    assert summary[2] < row_count / 4


@pytest.mark.parametrize("name", ["listing_map_detail", "inspection_worklist"])
def test_salted_joins_match_sql_results(spark, odd_dir, too_large_to_broadcast, name):
    assert_same_rows(
        all_queries()[name](spark, odd_dir), run_sql_query(name, odd_dir)[1]
    )


def test_lookup_over_byte_threshold_is_not_broadcast(spark, plan_of):
    keys_df = spark.range(10)
    small_df, large_df = (
        keys_df.withColumn("edges", F.array_repeat(F.lit("x"), n)) for n in (1, 50_000)
    )
    settings = {
        BROADCAST_BYTES_SETTING: "1000000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        plans = [
            plan_of(join_lookup(keys_df, df, ["id"], spread_by="id"))
            for df in (small_df, large_df)
        ]
    assert ["SortMergeJoin" in plan for plan in plans] == [False, True]


def test_builds_and_checks_stage_each_large_table_once(odd_dir, reads_of):
    large_tables = ("listings", "licence_registry", "listing_calendar")
    assert list(
        map(reads_of(warehouse.build_warehouse, odd_dir).get, large_tables)
    ) == [2, 1, 2]
    assert list(map(reads_of(quality.quality_report, odd_dir).get, large_tables)) == [
        1,
        1,
        1,
    ]


def test_salted_licence_checks_scan_listings_once(
    spark, odd_dir, too_large_to_broadcast, reads_of
):
    def run_and_verify(*args) -> DataFrame:
        checks_df = warehouse.listing_licence_checks(*args)
        assert_same_rows(checks_df, run_sql_query("listing_licence_checks", odd_dir)[1])
        return checks_df

    assert reads_of(run_and_verify, odd_dir)["listings"] == 1
