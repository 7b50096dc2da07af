"""Tests for overwriting stored tables and for the store's exclusive run lock."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.sql import DataFrameWriter

from letwatch.plans.run_lock import RunActiveError, exclusive_run
from letwatch.session import materialize, summary_frame
from letwatch.sinks.files import ControlFile
from letwatch.sinks.store import IncompleteTableError, Layout
from tests.made_up import JUNE, MARCH
from tests.support import collect_sorted_rows, session_settings, inject_crash

DAILY_LAYOUT = Layout(sort_by=("n",), partition_by=("day",))


@pytest.fixture
def rows(spark):
    return lambda *values: summary_frame(spark, values, "day date, n int").coalesce(1)


def test_table_is_written_partitioned_and_sorted(store, rows):
    stored_df = store.replace("t", rows((JUNE, 3), (MARCH, 2), (JUNE, 1)), DAILY_LAYOUT)
    assert stored_df.columns == ["day", "n"]
    assert parquet.read_table(f"{store.path('t')}/day={JUNE}")["n"].to_pylist() == [
        1,
        3,
    ]


def test_replace_with_no_rows_empties_table_and_preserves_columns(store, rows):
    store.replace("t", rows((JUNE, 1)), DAILY_LAYOUT)
    empty_df = store.replace("t", rows(), DAILY_LAYOUT)
    assert (empty_df.columns, empty_df.count()) == (["day", "n"], 0)


def test_replace_partitions_preserves_other_partitions_and_merges_schema(store, rows):
    store.replace("t", rows((MARCH, 1), (JUNE, 2)), DAILY_LAYOUT)
    store.replace_partitions(
        "t", rows((JUNE, 3)).selectExpr("*", "'x' AS added"), DAILY_LAYOUT
    )
    assert collect_sorted_rows(store.read("t")) == [(MARCH, 1, None), (JUNE, 3, "x")]


def test_external_files_are_readable_but_never_overwritten(store, rows):
    rows((JUNE, 1)).write.parquet(store.path("t"))
    with pytest.raises(FileExistsError):
        store.replace("t", rows())
    assert collect_sorted_rows(store.read("t")) == [(JUNE, 1)]


def test_sorted_table_files_have_non_overlapping_ranges(spark, store):
    unsorted_df = spark.range(4_000).selectExpr("id % 5 AS area", "hash(id) AS n")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.replace("t", unsorted_df, Layout(sort_by=("area", "n")))
    files = sorted(Path(store.path("t")).glob("*.parquet"))
    stored_rows = [
        tuple(row.values()) for f in files for row in parquet.read_table(f).to_pylist()
    ]
    assert len(files) > 4
    assert stored_rows == collect_sorted_rows(unsorted_df)


def test_interrupted_first_write_is_detected_as_incomplete(store, rows):
    with inject_crash(DataFrameWriter, "save"):
        store.replace("t", rows((JUNE, 2)))
    with pytest.raises(IncompleteTableError):
        store.read("t")
    assert collect_sorted_rows(store.replace("t", rows((JUNE, 2)))) == [(JUNE, 2)]


def test_replace_is_atomic_when_interrupted(store, rows):
    store.replace("t", rows((JUNE, 1)), DAILY_LAYOUT)
    with pytest.raises(Exception, match="halfway"):
        store.replace(
            "t", rows((JUNE, 2)).filter("raise_error('halfway') IS NULL"), DAILY_LAYOUT
        )
    assert collect_sorted_rows(store.read("t")) == [(JUNE, 1)]

    with inject_crash(DataFrameWriter, "save", after_calls=1):
        store.replace("t", rows((JUNE, 2)), DAILY_LAYOUT)
    store.replace_partitions("t", rows((MARCH, 3)), DAILY_LAYOUT)
    assert collect_sorted_rows(store.read("t")) == [(MARCH, 3), (JUNE, 2)]

    store.replace("t", store.read("t").selectExpr("day", "n * 10 AS n"), DAILY_LAYOUT)
    assert sorted(parquet.read_table(store.path("t"))["n"].to_pylist()) == [20, 30]


def test_interrupted_swap_preserves_previous_rows_and_progress(store, rows):
    def increment(step: int) -> None:
        store.swap("t", store.read("t").selectExpr("day", "n + 1 AS n"), {"step": step})

    store.swap("t", rows((JUNE, 0)), {"step": 0})
    increment(1)
    with inject_crash(ControlFile, "write"):
        increment(2)
    assert (collect_sorted_rows(store.read("t")), store.progress("t")) == (
        [(JUNE, 1)],
        {"step": 1},
    )
    increment(2)
    assert collect_sorted_rows(store.read("t")) == [(JUNE, 2)]


def test_materialize_writes_to_configured_checkpoint_dir(spark, rows):
    (file,) = materialize(rows((JUNE, 1)), "label").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_run_lock_rejects_second_run_while_first_is_active(store):
    with exclusive_run(store, lease_seconds=1.5):
        time.sleep(2)
        with pytest.raises(RunActiveError), exclusive_run(store, lease_seconds=1.5):
            pass
    with exclusive_run(store):
        pass


def test_lease_of_killed_run_expires(store):
    orphaned_lock = Path(store.root) / "_runs" / "1"
    orphaned_lock.parent.mkdir(parents=True)
    orphaned_lock.write_text("{}")
    with pytest.raises(RunActiveError), exclusive_run(store):
        pass
    os.utime(orphaned_lock, (0, 0))
    with exclusive_run(store):
        pass
