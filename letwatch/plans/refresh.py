"""Scheduled pipeline: load landed files, rebuild and validate the warehouse, check freshness."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.functions.clock import utc_now
from letwatch.plans.build import build
from letwatch.plans.ingest import Loader, create_raw_tables
from letwatch.plans.run_lock import exclusive_run
from letwatch.plans.warehouse import Warehouse
from letwatch.quality.freshness import source_freshness
from letwatch.session import run_concurrently
from letwatch.settings import DEFAULTS, Settings
from letwatch.sinks.files import ControlFile
from letwatch.sinks.store import TableStore

log = logging.getLogger(__name__)

FRESHNESS_REPORT = "source_freshness"
MAX_RETRIES = 3


def refresh(
    store: TableStore,
    landed_tables: Mapping[str, DataFrame],
    lookups: Mapping[str, DataFrame],
    settings: Settings = DEFAULTS,
    *,
    start_from: TableStore | None = None,
    first_retry_seconds: float = 5.0,
) -> None:
    """Refresh the raw tables and the warehouse in `store`.

    `landed_tables` holds the files to load and `lookups` the manually maintained lookup tables,
    both keyed by table name. Missing raw tables are first copied from `start_from`.

    Failed checks and stale sources are reported but do not fail the run. Every step is idempotent.
    An interrupted run resumes after its last completed step, or restarts from the beginning if the
    landed files or lookup tables have changed.
    """

    def load_raw_tables() -> None:
        run_concurrently(
            store.spark, lambda name: store.replace(name, lookups[name]), lookups
        )
        create_raw_tables(store, start_from)
        Loader(store, settings.city).load(landed_tables)

    def rebuild_warehouse() -> None:
        build(Warehouse(store, settings), store)

    def check_freshness() -> None:
        freshness = source_freshness(Warehouse(store, settings), utc_now())
        for stale_source in (
            store.replace(FRESHNESS_REPORT, freshness)
            .filter("status != 'pass'")
            .collect()
        ):
            log.warning(
                "%s was last loaded at %s",
                stale_source.table_name,
                stale_source.newest_loaded_at,
            )

    steps = {
        "load": load_raw_tables,
        "build": rebuild_warehouse,
        "freshness": check_freshness,
    }
    state_file = ControlFile(store.spark, f"{store.root}/_refresh.json")
    with exclusive_run(store):
        input_checksums = _table_checksums(store.spark, {**landed_tables, **lookups})
        previous_state = state_file.read() or {}
        completed_steps = previous_state.get("finished", [])
        if (
            completed_steps == list(steps)
            or previous_state.get("inputs") != input_checksums
        ):
            completed_steps = []
        for name, step in steps.items():
            if name not in completed_steps:
                _run_with_retries(name, step, first_retry_seconds)
                completed_steps.append(name)
                state_file.write(
                    {"finished": completed_steps, "inputs": input_checksums}
                )
                log.info("finished step '%s'", name)


def _table_checksums(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, str]:
    """Return an order-independent checksum of the rows in each table."""

    def compute_checksum(df: DataFrame) -> str:
        return str(df.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0])

    return dict(zip(tables, run_concurrently(spark, compute_checksum, tables.values())))


def _run_with_retries(
    name: str, step: Callable[[], None], first_retry_seconds: float
) -> None:
    for attempt in range(MAX_RETRIES + 1):
        try:
            return step()
        except Exception:
            log.exception(
                "step '%s' failed on attempt %d of %d",
                name,
                attempt + 1,
                MAX_RETRIES + 1,
            )
            if attempt == MAX_RETRIES:
                raise
            time.sleep(first_retry_seconds * 2**attempt)
