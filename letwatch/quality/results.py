"""Run data quality checks and report their results."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.quality.checks import (
    Check,
    Key,
    DuplicateCheck,
    RowCheck,
    TableProvider,
    count_rows,
)
from letwatch.session import run_concurrently, summary_frame

log = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report"


@dataclass(frozen=True)
class CheckResult:
    check: Check
    checked_rows: int
    failures: int

    @property
    def status(self) -> str:
        return self.check.severity if self.failures else "pass"

    def __str__(self) -> str:
        qualified_name = ".".join(
            filter(None, (self.check.table, self.check.column_name))
        )
        return f"{self.check.kind} check on {qualified_name}: {self.failures} failing"


class DataQualityError(Exception):
    """Raised when one or more checks with severity 'error' fail."""


def run_checks(
    spark: SparkSession, tables: TableProvider, checks: Iterable[Check]
) -> list[CheckResult]:
    """Run the checks in as few passes over each table as possible, and log any failures."""
    passes = [
        batch
        for table_checks in group_by_table(checks).values()
        for batch in _group_into_passes(tables, table_checks)
    ]
    results_by_pass = run_concurrently(spark, partial(_run_in_one_pass, tables), passes)
    results = [result for pass_results in results_by_pass for result in pass_results]
    for result in results:
        if result.failures:
            log.log(
                logging.ERROR if result.status == "error" else logging.WARNING,
                "%s",
                result,
            )
    return results


def report_errors(results: Iterable[CheckResult], *, strict: bool = True) -> None:
    """If any check has status 'error', log a summary and, if `strict`, raise `DataQualityError`."""
    errors = [str(result) for result in results if result.status == "error"]
    if errors:
        log.error("the data failed %d checks", len(errors))
        if strict:
            raise DataQualityError("; ".join(errors))


def require_key(rows: DataFrame, table: str, *key_columns: str) -> None:
    """Raise `DataQualityError` if any key column is null or any key is duplicated."""
    report_errors(
        run_checks(rows.sparkSession, {table: rows}, [Key(table, key_columns)])
    )


def build_quality_report(
    spark: SparkSession, results: Iterable[CheckResult]
) -> DataFrame:
    return summary_frame(
        spark,
        [
            (r.check.kind, r.check.table, r.check.column_name, r.failures, r.status)
            for r in results
        ],
        "check_kind string, table_name string, column_name string, failures bigint, status string",
    )


def list_violations(tables: TableProvider, checks: Iterable[Check]) -> DataFrame:
    """Union the violations from checks of the same kind, labelled with table and column name."""

    def label_violations(check: Check) -> DataFrame:
        labels = {"table_name": check.table, "column_name": check.column_name}
        label_columns = [
            F.lit(value).alias(name) for name, value in labels.items() if value
        ]
        return check.violations(tables).select(*label_columns, "*")

    return reduce(DataFrame.unionByName, map(label_violations, checks))


def group_by_table(checks: Iterable[Check]) -> dict[str, list[Check]]:
    groups = defaultdict(list)
    for check in checks:
        groups[check.table].append(check)
    return dict(groups)


def _group_into_passes(
    tables: TableProvider, checks: Sequence[Check]
) -> list[list[Check]]:
    """Group a table's checks into one pass per unique key, plus one for the remaining checks.

    A row-level check on a key column can reuse the same grouped counts, so it shares that pass.
    """
    keys = {
        c: frozenset(c.counted_by(tables))
        for c in checks
        if isinstance(c, DuplicateCheck)
    }
    passes = defaultdict(list)
    for check in checks:
        column = check.column if isinstance(check, RowCheck) else None
        matching_keys = (key for key in keys.values() if column in key)
        passes[keys.get(check) or next(matching_keys, None)].append(check)
    return list(passes.values())


def _run_in_one_pass(
    tables: TableProvider, checks: Sequence[Check]
) -> list[CheckResult]:
    group_by = {
        name: expr
        for check in checks
        for name, expr in check.counted_by(tables).items()
    }
    failure_exprs = (check.failures(tables) for check in checks)
    counts = count_rows(tables[checks[0].table], group_by)
    checked_rows, *failures = counts.agg(F.sum("row_count"), *failure_exprs).first()
    return [
        CheckResult(check, checked_rows or 0, n or 0)
        for check, n in zip(checks, failures)
    ]
