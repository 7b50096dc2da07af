"""Tests that the models beat simple baselines on held-out rows without data leakage."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from statistics import fmean, median

import pytest

from letwatch.queries import models
from tests.made_up import (
    DECEMBER,
    JUNE,
    MARCH,
    SEPTEMBER,
    make_area,
    case_file,
    make_listing,
    make_rent_cell,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    fetch_sql_records,
    write_tables,
)


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    negatives = sorted(score for score, exited in scores_and_labels if not exited)
    positives = (score for score, exited in scores_and_labels if exited)
    return (
        fmean(bisect_left(negatives, s) + bisect_right(negatives, s) for s in positives)
        / 2
        / len(negatives)
    )


def test_price_model_beats_area_and_room_type_median_baseline(spark, sample_dir):
    facts = fetch_sql_records("listing_facts", sample_dir)
    result = models.missing_price_model(spark, sample_dir).collect()
    expected = [
        (fact["listing_id"], fact["snapshot_date"], fact["price"]) for fact in facts
    ]
    assert_same_rows([row[:3] for row in result], expected)
    assert all(row.held_out == (row.snapshot_date == JUNE) for row in result)
    assert all(0 < row.predicted_price < math.inf for row in result)

    training_prices, held_out = defaultdict(list), []
    for fact in filter(lambda fact: fact["price"], facts):
        group, price = (fact["area_id"], fact["room_type"]), float(fact["price"])
        if fact["snapshot_date"] == JUNE:
            held_out.append((fact["listing_id"], group, price))
        else:
            training_prices[group].append(price)
    global_median = median(
        price for prices in training_prices.values() for price in prices
    )
    medians = {group: median(prices) for group, prices in training_prices.items()}
    predictions = {
        row.listing_id: row.predicted_price for row in result if row.held_out
    }
    model_error = fmean(
        abs(math.log(predictions[key] / price)) for key, _, price in held_out
    )
    baseline_error = fmean(
        abs(math.log(medians.get(g, global_median) / price)) for _, g, price in held_out
    )
    assert model_error < baseline_error


def test_price_model_ignores_held_out_prices_and_unseen_feature_values(spark, tmp_path):
    unseen_features = {
        "neighbourhood_cleansed": None,
        "room_type": None,
        "property_type": "Boat",
    }
    rows = [
        make_listing(1),
        make_listing(2, price="$0.00"),
        make_listing(1, JUNE, price="$9,000.00", **unseen_features),
    ]
    result = models.missing_price_model(spark, write_tables(tmp_path, listings=rows))
    assert_same_rows(result.select("predicted_price"), [(100.0,)] * 3)


def test_price_model_fits_every_value_of_high_cardinality_feature(spark, tmp_path):
    rows = [
        make_listing(
            n, day, property_type=f"Type {n}", price="$400" if n % 2 else "$25"
        )
        for n in range(2_200)
        for day in (MARCH, JUNE)
    ]
    result = models.missing_price_model(
        spark, write_tables(tmp_path, listings=rows)
    ).collect()
    assert all(
        row.predicted_price == pytest.approx(float(row.price), rel=0.05)
        for row in result
    )


def test_price_model_predicts_null_without_training_prices(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, listings=[make_listing(1, price=""), make_listing(1, JUNE)]
    )
    assert (
        collect_sorted_rows(
            models.missing_price_model(spark, input_dir), "predicted_price"
        )
        == [(None,)] * 2
    )


def test_exit_model_auc_beats_category_exit_rate_baseline(spark, sample_dir):
    rows = fetch_sql_records("licence_categories", sample_dir)
    listing_keys = {(row["listing_id"], row["snapshot_date"]) for row in rows}
    days = sorted({day for _, day in listing_keys})
    training_labels, held_out = defaultdict(list), []
    for row in filter(lambda row: row["snapshot_date"] < days[-1], rows):
        exited = (
            row["listing_id"],
            days[days.index(row["snapshot_date"]) + 1],
        ) not in listing_keys
        if row["snapshot_date"] == days[-2]:
            held_out.append((row["listing_id"], days[-2], row["category"], exited))
        else:
            training_labels[row["category"]].append(exited)

    result = models.listing_exit_model(spark, sample_dir).collect()
    assert_same_rows([row[:4] for row in result], held_out)
    assert all(0 <= row.exit_probability <= 1 for row in result)
    exit_rates = {
        category: fmean(labels) for category, labels in training_labels.items()
    }
    model_auc = area_under_roc([(row.exit_probability, row.exited) for row in result])
    assert model_auc > area_under_roc(
        [(exit_rates[row.category], row.exited) for row in result]
    )


def test_latest_snapshot_does_not_leak_into_exit_model(spark, tmp_path):
    ids_by_date = {SEPTEMBER: range(8), DECEMBER: range(3, 9), MARCH: range(9)}
    historical_rows = [
        make_listing(n, day, minimum_nights=str(8 * n))
        for day in ids_by_date
        for n in ids_by_date[day]
    ]
    scores = []
    for retained_id in (0, 8):
        input_dir = write_tables(
            tmp_path / str(retained_id),
            listings=[*historical_rows, make_listing(retained_id, JUNE)],
        )
        result = models.listing_exit_model(spark, input_dir)
        scores.append(collect_sorted_rows(result, "listing_id", "exit_probability"))
    assert len(scores[0]) == 9
    assert_same_rows(*scores)


@pytest.mark.parametrize(
    ("snapshots", "expected"),
    [
        ((MARCH, JUNE), []),
        ((DECEMBER, MARCH, JUNE), [(1, MARCH, "unlicensed", False, 0.0)]),
    ],
)
def test_exit_model_with_too_few_snapshots_or_no_exits(
    spark, tmp_path, snapshots, expected
):
    input_dir = write_tables(
        tmp_path, listings=[make_listing(1, day) for day in snapshots]
    )
    assert_same_rows(models.listing_exit_model(spark, input_dir), expected)


def test_rent_cap_model_separates_simulated_cap_and_supply_effects(spark, tmp_path):
    cap_date = date(2024, 1, 1)
    cap_effect = -0.03
    supply_elasticity = 0.1
    days = (date(2022, 1, 1), cap_date, date(2026, 1, 1))
    years = [(day - cap_date).days / 365.25 for day in days]
    rents, registry = [], []
    for code in range(1, 7):
        case_files = (10, 10, 7 + 2 * code)
        supply_trend = math.log(case_files[2] / case_files[1]) / years[2]
        pre_cap_trend = 0.01 * code
        trends = (
            pre_cap_trend,
            0,
            pre_cap_trend + cap_effect + supply_elasticity * supply_trend,
        )
        for day, years_since_cap, trend, count in zip(days, years, trends, case_files):
            rents.append(
                make_rent_cell(
                    f"A{code}", day, repr(15 * math.exp(trend * years_since_cap))
                )
            )
            registry += [
                case_file(str(n), day, None, codi_barri=str(code)) for n in range(count)
            ]
    mapping = [make_area(code, 1, str(code), str(code)) for code in range(1, 8)]
    input_dir = write_tables(
        tmp_path, rent_stats=rents, licence_registry=registry, area_mapping=mapping
    )

    effects = models.rent_cap_effect_model(spark, input_dir).collect()
    assert len(effects) == 6
    for row in effects:
        assert row.cap_effect_pts == pytest.approx(100 * cap_effect, abs=1e-4)
        assert row.city_cap_effect_pts == pytest.approx(100 * cap_effect, abs=1e-4)
        assert row.supply_effect_pts + row.cap_effect_pts == pytest.approx(
            row.rent_change_pts
        )


def test_slowdown_shared_by_control_areas_is_not_attributed_to_cap(spark, tmp_path):
    cap_date = date(2024, 1, 1)
    quarters = [date(year, 1, 1) for year in range(2022, 2027)]

    def growth_factor(quarter: date, pre_cap_pct: float, change_pts: float) -> float:
        years = (quarter - cap_date).days / 365.25
        return math.exp((pre_cap_pct * years + change_pts * max(years, 0)) / 100)

    # Rent growth drops 2 points everywhere, rises by half of any supply change, and drops 3 more under the cap.
    controls = [
        {
            "control_id": n,
            "quarter_start": quarter,
            "rent_per_m2": 10 * growth_factor(quarter, n, n / 2 - 2),
            "case_files": round(10**9 * growth_factor(quarter, 1, n)),
        }
        for n in range(8)
        for quarter in quarters
    ]
    controls += [
        controls[0],
        controls[1] | {"rent_per_m2": 0.0},
        controls[2] | {"control_id": 99},
    ]
    rents = [
        make_rent_cell("A1", quarter, str(15 * growth_factor(quarter, 6, -5)))
        for quarter in quarters
    ]
    input_dir = write_tables(tmp_path, rent_stats=rents, control_areas=controls)
    ((area_id, _, *metrics),) = collect_sorted_rows(
        models.rent_cap_against_controls(spark, input_dir)
    )
    assert (area_id, metrics) == ("A1", pytest.approx([-5, -2, -3, 8], abs=1e-4))
