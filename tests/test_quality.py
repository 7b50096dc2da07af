"""Tests that each data quality check passes on valid rows and fails on invalid rows."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, timedelta, timezone

import pytest

from letwatch.quality import checks
from letwatch.quality.freshness import source_freshness
from letwatch.quality.results import (
    CheckResult,
    DataQualityError,
    run_checks,
    report_errors,
)
from letwatch.session import summary_frame
from tests.made_up import JUNE, MARCH, make_timestamp
from tests.support import collect_sorted_rows


def failures(spark, check: checks.Check, values: list[int | None]) -> int:
    """Count check failures with `values` as the latest snapshot, plus one older row with n=1."""
    rows = [(1, MARCH), *((value, JUNE) for value in values)]
    tables = {
        "t": summary_frame(spark, rows, "n int, snapshot_date date"),
        "parent": summary_frame(spark, [(1,), (2,), (2,)], "n int"),
    }
    (result,) = run_checks(spark, tables, [check])
    assert check.violations(tables).isEmpty() == (result.failures == 0)
    return result.failures


@pytest.mark.parametrize(
    ("check", "sound", "faulty", "expected"),
    [
        (checks.Required("t", "n"), [0], [None, None, 1], 2),
        (checks.InRange("t", "n", 1, 3), [1, 3, None], [0, 4, 4], 3),
        (checks.Unique("t", "n"), [2, None, None], [1, 2, 2, 2], 2),
        (checks.Unique("t", "n", newest_snapshot_only=True), [1], [1, 2, 2], 1),
        (
            checks.Grain("t", ("n", "snapshot_date")),
            [1, None],
            [None, None, 1, 1, 1],
            2,
        ),
        (checks.Key("t", ("n", "snapshot_date")), [1, 2], [None, 2, 2], 2),
        (checks.AcceptedValues("t", "n", (1, 2)), [2, None], [3, 3, 4], 2),
        (checks.Relationship("t", "n", "parent"), [2, None], [3, 3, 4], 3),
        (checks.Coverage("t", "n", "parent", 0.25), [3, 2, 2, None], [3, 2, None], 1),
    ],
    ids=lambda value: getattr(value, "kind", ""),
)
def test_check_passes_valid_rows_and_fails_invalid_rows(
    spark, check, sound, faulty, expected
):
    assert failures(spark, check, sound) == 0
    assert failures(spark, check, faulty) == expected


def test_range_checks_on_same_column_are_evaluated_independently(spark):
    tables = {"t": spark.range(10)}
    narrow = checks.InRange("t", "id", 2, severity="warn")
    wide = checks.InRange("t", "id", 1)
    results = run_checks(spark, tables, [narrow, wide])
    assert results == [
        CheckResult(narrow, 10, failures=2),
        CheckResult(wide, 10, failures=1),
    ]
    assert [
        r.failures for r in run_checks(spark, tables, [wide, replace(wide, low=5)])
    ] == [1, 5]


def test_report_errors_raises_on_errors_but_not_warnings():
    passed = CheckResult(checks.Required("t", "a"), 9, failures=0)
    warned = CheckResult(checks.Required("t", "b", severity="warn"), 9, failures=5)
    failed = CheckResult(checks.Required("t", "c"), 9, failures=1)
    report_errors([passed, warned])
    with pytest.raises(DataQualityError, match=r"^required check on t\.c: 1 failing$"):
        report_errors([passed, warned, failed])


def test_table_is_stale_only_past_threshold_regardless_of_timezone(spark):
    loads_df = summary_frame(
        spark,
        [(make_timestamp(MARCH),), (make_timestamp(JUNE),)],
        "loaded_at timestamp_ntz",
    )
    now = (
        (make_timestamp(JUNE) + timedelta(7))
        .replace(tzinfo=UTC)
        .astimezone(timezone(timedelta(hours=9)))
    )
    thresholds = {"a": (7, 30), "b": (6.99, 7), "c": (1, 6.99)}
    freshness_df = source_freshness(
        dict.fromkeys(thresholds, loads_df), now, thresholds
    )
    assert collect_sorted_rows(freshness_df, "table_name", "age_days", "status") == [
        ("a", 7.0, "pass"),
        ("b", 7.0, "warn"),
        ("c", 7.0, "error"),
    ]
