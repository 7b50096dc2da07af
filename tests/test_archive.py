"""The landing archive stores downloads unchanged and restores the same tables from any location."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.errors import PythonException

from letwatch.plans.archive import (
    REJECTED_CUBES,
    UNDATED_FILES,
    archive_downloads,
    restore_archive,
)
from letwatch.plans.ingest import LANDED_TABLE_BY_RAW_TABLE
from letwatch.queries.loading import landing_archive
from letwatch.sinks.store import TableStore
from letwatch.sources import folders
from letwatch.sources.landing import landed_tables
from tests import by_hand
from tests.made_up import (
    JUNE,
    make_cube,
    make_cube_payload,
    make_registry_file,
    make_sheet,
    make_snapshot_file,
)
from tests.support import (
    assert_same_rows,
    make_input_df,
    read_table,
    collect_sorted_rows,
    write_tables,
)

CUBE_PAYLOAD = make_cube_payload([], [], [{"dim0": "p", "dim1": "t", "value": 1}])
MAP_GEOJSON = '{"features": [{}, {}]}'
DOWNLOADS = {
    "snapshot_files": [
        make_snapshot_file(1, JUNE, "id\n1\n2"),
        make_snapshot_file(2, JUNE, b""),
        make_snapshot_file(3, JUNE, "listing_id\n1", "calendar")
        | {"file_name": "../día 1*.gz"},
    ],
    "neighbourhood_maps": [{"snapshot_date": JUNE, "geojson": MAP_GEOJSON}],
    "registry_files": [
        make_registry_file(1, "N_EXPEDIENT\na"),
        make_registry_file(2, "N_EXPEDIENT\nb", "current.csv"),
    ],
    "rent_cubes": [
        make_cube(1, CUBE_PAYLOAD, "_a_b/c+"),
        make_cube(2, CUBE_PAYLOAD, "_a_b/c+", datetime(2026, 1, 5, 23, 59)),
        make_cube(3, "{", "_a_b/c+"),
    ],
    "dwelling_sheets": [
        make_sheet(1, "codigo\n01", "_AGO2020.csv"),
        make_sheet(2, "codigo\n02", "t.csv"),
    ],
}


def test_archive_copy_with_different_mtimes_restores_same_rows(spark, store, tmp_path):
    data_dir = write_tables(tmp_path / "tables", **DOWNLOADS)
    landing_dir = tmp_path / "landing"
    listings_size, _, calendar_size = (
        len(file["file_bytes"]) for file in DOWNLOADS["snapshot_files"]
    )
    assert_same_rows(
        landing_archive(spark, data_dir, target=store.root, landing=str(landing_dir)),
        [
            ("snapshot_files", "2026-06-24/listings.csv.gz", JUNE, 2, listings_size, 2),
            ("snapshot_files", "2026-06-24/../día 1*.gz", JUNE, 1, calendar_size, 1),
            (
                "neighbourhood_maps",
                "2026-06-24/neighbourhoods.geojson",
                JUNE,
                1,
                len(MAP_GEOJSON),
                2,
            ),
            (
                "registry_files",
                "2025-06-30_2025_2T_registry.csv",
                date(2025, 6, 30),
                1,
                13,
                1,
            ),
            ("registry_files", "2026-05-21_current.csv", date(2026, 5, 21), 1, 13, 1),
            ("rent_cubes", "_a_b/c+_2026-06-24.json", JUNE, 1, len(CUBE_PAYLOAD), 1),
            (
                "rent_cubes",
                "_a_b/c+_2026-01-05.json",
                date(2026, 1, 5),
                1,
                len(CUBE_PAYLOAD),
                1,
            ),
            ("dwelling_sheets", "_AGO2020.csv", date(2020, 8, 1), 1, 9, 1),
            ("dwelling_sheets", "t.csv", None, 1, 9, 0),
        ],
    )
    assert collect_sorted_rows(store.read(REJECTED_CUBES), "cube_id", "verdict") == [
        (3, "not_json")
    ]
    archived_bytes = (
        landing_dir / "snapshots/1/2026-06-24/listings.csv.gz"
    ).read_bytes()
    assert archived_bytes == DOWNLOADS["snapshot_files"][0]["file_bytes"]

    copy_dir = shutil.copytree(landing_dir, tmp_path / "a copy")
    (copy_dir / "snapshots/listings.csv.gz").write_bytes(archived_bytes)
    for file in copy_dir.rglob("*"):
        os.utime(file, (0, 0))
    restored_store = TableStore(spark, str(tmp_path / "restored"))
    restore_archive(str(copy_dir), restored_store)
    for table in LANDED_TABLE_BY_RAW_TABLE:
        original_rows = collect_sorted_rows(store.read(table).drop("loaded_at"))
        assert (
            collect_sorted_rows(restored_store.read(table).drop("loaded_at"))
            == original_rows
        )
    assert collect_sorted_rows(restored_store.read(UNDATED_FILES)) == [
        ("snapshots/listings.csv.gz",)
    ]


def test_archiving_is_idempotent_and_never_overwrites(spark, store, tmp_path):
    def archive_sheet(text: str) -> None:
        sheets_df = make_input_df(spark, "dwelling_sheets", [make_sheet(1, text)])
        archive_downloads(
            {"dwelling_sheets": sheets_df}, str(tmp_path / "landing"), store
        )

    archive_sheet("first")
    archive_sheet("first")
    with pytest.raises(PythonException, match="another download"):
        archive_sheet("second")
    files = [path for path in (tmp_path / "landing").rglob("*") if path.is_file()]
    assert [file.read_text() for file in files] == ["first"]


def test_sample_archive_restores_expected_row_counts_per_date(spark, sample_dir):
    expected_counts = Counter()
    restored_counts = Counter()
    for table, source in LANDED_TABLE_BY_RAW_TABLE.items():
        for load_unit, rows in by_hand.parse_accepted_files(
            table, read_table(sample_dir, source)
        ):
            expected_counts[source, load_unit["snapshot_date"]] += len(rows)
    for row in landing_archive(spark, sample_dir).collect():
        restored_counts[row.source, row.snapshot_date] += row.restored_rows
    assert restored_counts == expected_counts


def test_reading_downloads_does_not_launch_one_task_per_folder(spark, tmp_path):
    sc = spark.sparkContext
    num_downloads = 100 * sc.defaultParallelism
    for file_id in range(num_downloads):
        (folder := tmp_path / f"dwellings/{file_id}").mkdir(parents=True)
        (folder / "t_AGO2020.csv").write_text(str(file_id))
    sc.setLocalProperty("spark.jobGroup.id", "many-folders")
    try:
        sheets = landed_tables(spark, str(tmp_path))["dwelling_sheets"].collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(int(sheet.sheet_text) for sheet in sheets) == list(
        range(num_downloads)
    )
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many-folders"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert 0 < sum(stage.numTasks for stage in stages if stage) < num_downloads / 4


def test_distributed_file_listing_matches_spark_reader(spark, tmp_path, monkeypatch):
    visible_names = ["a.json", "1/2/día %2F+.json", "_k=v/b.json"]
    for name in (
        *visible_names,
        "_half.json",
        ".c.json",
        "_tmp/d.json",
        "ajson",
        "e.json._COPYING_",
    ):
        (file := tmp_path / "rent" / name).parent.mkdir(parents=True, exist_ok=True)
        file.write_text(name)
    (tmp_path / "rent/empty.json").touch()

    monkeypatch.setattr(folders, "_FEW_ENTRIES", 0)
    listed_files = collect_sorted_rows(
        folders.Folder(spark, str(tmp_path), "rent").files("*.json")
    )
    assert [path for path, *_ in listed_files] == sorted(
        f"rent/{name}" for name in visible_names
    )
    monkeypatch.setattr(folders, "_is_open", lambda root: False)
    assert (
        collect_sorted_rows(
            folders.Folder(spark, str(tmp_path), "rent").files("*.json")
        )
        == listed_files
    )
