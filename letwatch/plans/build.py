"""Build the star schema and run its data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target

from letwatch.plans.incremental import INCREMENTAL_LOADERS
from letwatch.plans.tables import Table
from letwatch.plans.warehouse import Warehouse
from letwatch.quality.checks import Key
from letwatch.quality.results import (
    QUALITY_REPORT,
    CheckResult,
    build_quality_report,
    group_by_table,
    run_checks,
)
from letwatch.quality.suite import build_checks, data_checks
from letwatch.sinks.store import TableStore
from letwatch.sources.tables import AREA_MAPPING_TABLE

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableBuildResult:
    """The build outcome for one table. `results` is None if the table was skipped."""

    table: str
    results: Sequence[CheckResult] | None

    @property
    def row_count(self) -> int | None:
        """The row count reported by the checks after reading the table back."""
        return self.results[0].checked_rows if self.results else None

    @property
    def failed_checks(self) -> int | None:
        return (
            None
            if self.results is None
            else sum(r.status == "error" for r in self.results)
        )

    @property
    def status(self) -> str:
        if self.results is None:
            return "skipped"
        if self.failed_checks:
            return "failed"
        return "warned" if any(result.failures for result in self.results) else "ok"


def build(
    warehouse: Warehouse,
    target: TableStore,
    *,
    only: str | None = None,
    gated: bool = False,
    incremental: bool = False,
) -> list[TableBuildResult]:
    """Build and check all tables, or just the one named by `only`, and write the quality report.

    Each table starts as soon as its dependencies finish. Failed checks are reported but do not
    block the build unless `gated` is set, in which case tables downstream of a failure are skipped
    and keep their previous version. An `incremental` build adds only new snapshots to the stored
    listing fact and history tables, then derives their downstream tables from the stored result.
    """
    if only and only not in warehouse.tables:
        raise ValueError(f"{only} is none of the tables {', '.join(warehouse.tables)}")
    spark = warehouse.spark
    tables = [warehouse.tables[only]] if only else list(warehouse.tables.values())
    checks_by_table = group_by_table(
        data_checks(warehouse.settings.city) + build_checks()
    )
    if only is None:
        warehouse.compute_once("stage_registry")
        # An incremental build only needs to cast every column for the new listings.
        if not incremental:
            warehouse.compute_once("stage_listings")
    # Keyed by table name: whether the table was built, and its check results.
    build_futures: dict[str, Future[bool]] = {}
    check_futures: dict[str, Future[TableBuildResult]] = {}

    def build_table(table: Table) -> bool:
        dependencies = sorted(warehouse.needs(table.name) if only is None else ())
        gating_tables = (
            (table.gated_by or dependencies) if gated and dependencies else ()
        )
        blocking_tables = [
            name for name in dependencies if not build_futures[name].result()
        ]
        blocking_tables += [
            name
            for name in gating_tables
            if check_futures[name].result().status == "failed"
        ]
        if blocking_tables:
            log.warning("skipped %s, which needs %s", table.name, blocking_tables[0])
            return False
        if incremental and table.name in INCREMENTAL_LOADERS:
            INCREMENTAL_LOADERS[table.name](warehouse, target)
            warehouse.use_stored(table.name, target)
        elif table.key:
            warehouse.store(table.name, target)
            log.info("stored %s", target.path(table.name))
        return True

    def check_table(table: Table) -> TableBuildResult:
        if not build_futures[table.name].result():
            return TableBuildResult(table.name, None)
        if table.rejects:
            warehouse.report_rejects(table.name, target)
        checks = checks_by_table.get(table.name, []) + (
            [Key(table.name, table.key)] if table.key else []
        )
        return TableBuildResult(table.name, run_checks(spark, warehouse, checks))

    with ThreadPoolExecutor(2 * len(tables)) as pool:
        for table in tables:
            build_futures[table.name] = pool.submit(
                inheritable_thread_target(spark)(build_table), table
            )
            check_futures[table.name] = pool.submit(
                inheritable_thread_target(spark)(check_table), table
            )
        check_results = run_checks(
            spark, warehouse, checks_by_table[AREA_MAPPING_TABLE]
        )

    build_results = [future.result() for future in check_futures.values()]
    check_results += [
        result
        for build_result in build_results
        for result in build_result.results or ()
    ]
    target.replace(QUALITY_REPORT, build_quality_report(spark, check_results))
    return build_results
