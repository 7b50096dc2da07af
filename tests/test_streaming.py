"""Tests that streaming jobs converge to the batch result regardless of arrival order or crashes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyarrow import parquet

from letwatch.plans.warehouse import Warehouse
from letwatch.session import summary_frame
from letwatch.sinks.files import ControlFile
from letwatch.streaming.feeds import StreamingJob
from letwatch.streaming.jobs import JOBS
from letwatch.streaming.registry_ingest import RegistryIngest
from letwatch.streaming.upserts import UpsertTable
from tests.made_up import make_listing, make_registry_file
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_table,
    collect_sorted_rows,
    run_sql_query,
    inject_crash,
)

QUERY_BY_JOB = {
    "latest_listings": "stream_listing_upsert",
    "live_price_changes": "stream_price_changes",
    "live_area_kpis": "stream_area_kpis",
    "licence_alerts": "stream_licence_alerts",
}


def run_with_crashes(
    job: StreamingJob, feed_dir: Path, first_batch: list[dict], second_batch: list[dict]
) -> None:
    """Process two batches, simulating crashes in the second mid-write and just before commit."""
    feed_dir.mkdir()
    parquet.write_table(
        make_arrow_table(job.SOURCE, first_batch), feed_dir / "first.parquet"
    )
    job.catch_up(str(feed_dir))
    assert not job.read().isEmpty()

    parquet.write_table(
        make_arrow_table(job.SOURCE, second_batch), feed_dir / "second.parquet"
    )
    with inject_crash(ControlFile, "write"):
        job.catch_up(str(feed_dir))
    job.catch_up(str(feed_dir))
    # Delete the commit log entry so Spark replays a batch that was already written.
    for entry in ("1", ".1.crc"):
        (Path(job.checkpoint_folder) / "commits" / entry).unlink()
    job.catch_up(str(feed_dir))


@pytest.mark.parametrize("name", QUERY_BY_JOB)
def test_stream_matches_batch_with_out_of_order_and_duplicate_listings(
    spark, store, odd_dir, tmp_path, name
):
    rows = read_table(odd_dir, "listings")
    job = JOBS[name](store, Warehouse.from_raw(spark, odd_dir))
    run_with_crashes(job, tmp_path / "feed", rows[:700], rows[500:])
    assert_same_rows(job.read(), run_sql_query(QUERY_BY_JOB[name], odd_dir)[1])


@pytest.mark.parametrize("name", ["live_area_kpis", "licence_alerts"])
def test_duplicate_delivery_does_not_grow_state(
    spark, store, empty_dir, tmp_path, name
):
    job = JOBS[name](store, Warehouse.from_raw(spark, empty_dir))
    feed_dir = tmp_path / "feed"
    results = []
    feed_dir.mkdir()
    for batch_id in range(2):
        parquet.write_table(
            make_arrow_table("listings", [make_listing(1)]),
            feed_dir / f"{batch_id}.parquet",
        )
        job.catch_up(str(feed_dir))
        operator_ids = [
            int(path.name) for path in Path(job.checkpoint_folder).glob("state/*")
        ]
        state_dfs = (
            spark.read.load(job.checkpoint_folder, "statestore", operatorId=n)
            for n in operator_ids
        )
        results.append(
            [collect_sorted_rows(job.read()), *(df.collect() for df in state_dfs)]
        )
    assert results[0] == results[1]
    assert {len(rows) for rows in results[0]} == {1}


def test_registry_ingest_appends_files_of_same_edition_with_schema_evolution(
    store, tmp_path
):
    first_file = make_registry_file(1, "N_EXPEDIENT\na")
    second_file = make_registry_file(2, "N_EXPEDIENT,NEW\nb;x\nc")
    job = RegistryIngest(store, Warehouse(store))
    run_with_crashes(job, tmp_path / "feed", [first_file], [second_file])
    assert collect_sorted_rows(store.read(job.NAME), "n_expedient", "new") == [
        ("a", None),
        ("b", "x"),
    ]
    assert collect_sorted_rows(job.read().drop("snapshot_date")) == [(2, 2, 1, 1)]


def test_upserts_are_correct_across_compaction_and_replays(spark, store):
    table = UpsertTable(store, "t", "key", settle_every=2)
    expected = {}
    for batch_id, keys in enumerate([(1, 2), (2, 3), (), (1,), (3, 4)]):
        batch_df = summary_frame(
            spark, [(key, batch_id) for key in keys], "key int, value int"
        )
        table.upsert(batch_df, batch_id)
        table.upsert(batch_df, batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        assert dict(collect_sorted_rows(table.read())) == expected
