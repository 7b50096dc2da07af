"""Sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

from pyspark.sql import functions as F

from letwatch.analysis import estimates
from letwatch.queries import licences, market
from tests.made_up import JUNE, AREA_MAPPING_ROWS
from tests.support import make_input_df, read_table, fetch_sql_records


def assert_frequent_numbers(estimated_rows: list, exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {number for number, n in exact_counts.items() if n >= 0.005 * total} <= {
        r[1] for r in estimated_rows
    }
    for _, number, estimate, reported_total in estimated_rows:
        assert reported_total == total
        assert exact_counts[number] >= 0.004 * total
        assert abs(estimate - exact_counts[number]) <= 0.001 * total


def test_distinct_listings_and_hosts(spark, data_dir):
    area_by_neighbourhood = {
        row["neighbourhood"]: row for row in read_table(data_dir, "area_mapping")
    }
    listings_by_group = defaultdict(list)
    for row in fetch_sql_records("stage_listings", data_dir):
        day = row["snapshot_date"]
        area = area_by_neighbourhood.get(row["neighbourhood"], {})
        quarter = date(day.year, day.month - (day.month - 1) % 3, 1)
        for level in ("area", "district", "city"):
            listings_by_group[quarter, level, area.get(f"{level}_id", "")].append(row)
    estimated_rows = market.approx_distinct_supply(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimated_rows) == sorted(listings_by_group)
    for row in estimated_rows:
        for key, estimate in zip(("listing_id", "host_id"), row[3:]):
            exact = len(
                {listing[key] for listing in listings_by_group[row[:3]]} - {None}
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_counts_stay_within_error_bounds_at_high_cardinality(spark):
    listings_df = spark.range(600_000).select(
        F.col("id").alias("listing_id"),
        (F.col("id") % 100_000).alias("host_id"),
        F.when(F.col("id") < 300_000, "Old Town")
        .otherwise("Harbour")
        .alias("neighbourhood"),
        F.lit(JUNE).alias("snapshot_date"),
    )
    supply_df = estimates.approx_distinct_supply(
        listings_df, make_input_df(spark, "area_mapping", AREA_MAPPING_ROWS)
    )
    district = supply_df.filter("territory_id = 'D1'").first()
    assert abs(district.listings_estimate / 600_000 - 1) < 0.05
    assert abs(district.hosts_estimate / 100_000 - 1) < 0.05


def test_price_quantiles(spark, data_dir):
    prices = defaultdict(list)
    for fact in fetch_sql_records("listing_facts", data_dir):
        if fact["price"] is not None:
            prices[fact["snapshot_date"], fact["area_id"]].append(fact["price"])
    estimated_rows = market.approx_price_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimated_rows) == sorted(prices)
    for day, area, count, min_price, *quintiles, max_price in estimated_rows:
        sorted_prices = sorted(prices[day, area])
        assert (count, min_price, max_price) == (
            len(sorted_prices),
            sorted_prices[0],
            sorted_prices[-1],
        )
        assert quintiles == sorted(quintiles)
        for quintile, price in enumerate(quintiles, 1):
            ranks = range(
                bisect_left(sorted_prices, price) + 1,
                bisect_right(sorted_prices, price) + 1,
            )
            assert any(
                abs(rank - quintile / 5 * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_frequent_licences(spark, data_dir):
    exact_counts = defaultdict(Counter)
    for usage in fetch_sql_records("licence_usage", data_dir):
        exact_counts[usage["snapshot_date"]][usage["licence_number"]] = usage[
            "sharing_listings"
        ]
    estimated_rows = licences.approx_frequent_licences(spark, data_dir).collect()
    assert estimated_rows
    for day in exact_counts:
        assert_frequent_numbers(
            [row for row in estimated_rows if row.snapshot_date == day],
            exact_counts[day],
        )


def test_frequent_licences_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    licence_number = F.when(bucket < 333, 0).when(bucket < 338, 1).when(bucket < 341, 2)
    declarations_df = spark.range(600_000).select(
        F.lit(JUNE).alias("snapshot_date"),
        licence_number.otherwise(F.col("id")).alias("licence_number"),
    )
    exact_counts = Counter(declarations_df.toArrow()["licence_number"].to_pylist())
    assert_frequent_numbers(
        estimates.approx_frequent_licences(declarations_df).collect(), exact_counts
    )
