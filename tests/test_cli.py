"""End-to-end CLI tests, from real files in a landing folder to query results."""

from __future__ import annotations

import gzip
import os
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyarrow import parquet
from pyspark.sql.types import StructType

from letwatch.cli import main
from letwatch.plans.run_lock import exclusive_run
from letwatch.settings import Settings
from letwatch.sources.landing import read_landed_lookups, landed_tables
from letwatch.sources.tables import SCHEMAS
from tests.made_up import (
    JUNE,
    AREA_MAPPING_ROWS,
    MARCH,
    RENT_PER_M2_STAT,
    make_csv_text,
    make_cube_payload,
    make_listing,
    zipped,
)
from tests.support import make_arrow_table, collect_sorted_rows, write_tables

PUBLISHED_AT = datetime(2026, 3, 1, 0, 30, tzinfo=UTC)


def write_landing_file(folder: Path, name: str, content: str | bytes) -> None:
    data = content.encode() if isinstance(content, str) else content
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(data) if name.endswith(".gz") else data)
    os.utime(path, (PUBLISHED_AT.timestamp(),) * 2)


def write_listing_snapshot(folder: Path, day: date, price: str) -> None:
    text = f"id,neighbourhood_cleansed,price,license\n1,Harbour,{price},HUTB-1"
    write_landing_file(folder, f"snapshots/{day}/listings.csv.gz", text)


def test_refresh_then_load_and_advance(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    columns = StructType.fromDDL(SCHEMAS["area_mapping"]).names
    quarter = {"id": "t_Trimestre_2026-01-01", "type": "Trimestre"}
    cell = {"dim0": quarter["id"], "dim1": "A2", "value": 16.5}
    registry_csv = (
        "N_EXPEDIENT;BARRI;NUMERO_REGISTRE_GENERALITAT\na;SANT PAU, L'ESPIGÓ;HUTB-01"
    )
    files = {
        "area_mapping.csv": make_csv_text(
            columns, *([area[c] for c in columns] for area in AREA_MAPPING_ROWS)
        ),
        f"snapshots/{MARCH}/neighbourhoods.geojson": '{"features": [{}]}',
        "registry/current.csv": zipped(registry_csv.encode("latin-1")),
        f"rent/{RENT_PER_M2_STAT}_1.json": make_cube_payload(
            [quarter], [{"id": "A2", "type": "Barri"}], [cell]
        ),
        "dwellings/t_NOV2025.csv": "CUDIS,MUN,Plazas\n0801901,08019,9".encode(
            "utf-8-sig"
        ),
    }
    for name, content in files.items():
        write_landing_file(landing_dir, name, content)
    write_listing_snapshot(landing_dir, MARCH, "$80.00")

    assert main(["refresh", str(landing_dir), store.root]) == 0
    mart_df = store.read("area_quarter_mart")
    checks_df = store.read("listing_licence_checks")
    assert collect_sorted_rows(mart_df, "area_id", "mean_price", "rent_per_m2") == [
        ("A2", 80.0, 16.5)
    ]
    assert collect_sorted_rows(checks_df, "edition", "same_area") == [
        (PUBLISHED_AT.date(), True)
    ]
    assert collect_sorted_rows(
        store.read("dwellings_by_district"), "district_id", "places"
    ) == [("D1", 9)]
    assert collect_sorted_rows(store.read("neighbourhoods"), "snapshot_date") == [
        (MARCH,)
    ]

    write_listing_snapshot(landing_dir, JUNE, "$90.00")
    assert main(["load", str(landing_dir), store.root, "--only", "listings"]) == 0
    assert main(["advance", store.root]) == 0
    assert collect_sorted_rows(store.read("listing_facts"), "snapshot_date") == [
        (MARCH,),
        (JUNE,),
    ]
    history_df = store.read("listing_history_replay")
    assert collect_sorted_rows(history_df, "price", "valid_to") == [
        (80, JUNE),
        (90, None),
    ]
    assert collect_sorted_rows(store.read("price_changes")) == [(1, JUNE, 80, 90)]
    assert collect_sorted_rows(
        store.read("listing_licence_checks"), "snapshot_date"
    ) == [(MARCH,), (JUNE,)]


def test_loading_listings_does_not_scan_calendar_files(spark, tmp_path):
    write_listing_snapshot(tmp_path, MARCH, "$1.00")
    write_landing_file(tmp_path, f"snapshots/{MARCH}/calendar.csv.gz", "listing_id")
    files_df = landed_tables(spark, str(tmp_path))["snapshot_files"]
    assert collect_sorted_rows(files_df, "file_kind") == [("calendar",), ("listings",)]
    (scanned_file,) = files_df.filter("file_kind = 'listings'").inputFiles()
    assert scanned_file.endswith("listings.csv.gz")


def test_stream_processes_new_files_incrementally(spark, tmp_path):
    data_dir = write_tables(tmp_path / "store")
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for run_number in (1, 2):
        parquet.write_table(
            make_arrow_table("listings", [make_listing(run_number)]),
            feed_dir / f"{run_number}.parquet",
        )
        output_dir = str(tmp_path / f"alerts-{run_number}")
        assert (
            main(
                [
                    "stream",
                    str(feed_dir),
                    data_dir,
                    "licence_alerts",
                    "--output",
                    output_dir,
                ]
            )
            == 0
        )
        assert spark.read.parquet(output_dir).count() == run_number
    alerts_df = spark.read.parquet(f"{data_dir}/live/licence_alerts.parquet")
    assert collect_sorted_rows(alerts_df, "listing_id", "batch_id") == [(1, 0), (2, 1)]


def test_query_reads_settings_file_and_writes_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", listings=[make_listing(1), make_listing(2)]
    )
    settings_path = tmp_path / "settings.toml"
    output_dir = str(tmp_path / "result")
    settings_path.write_text("[rules]\nlarge_host_listings = 2")
    options = ["--settings", str(settings_path), "--output", output_dir]
    assert main(["run", "host_concentration", data_dir, *options]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_dir), "large_host_pct") == [
        (100.0,)
    ]


def test_failed_checks_and_unsupported_options_exit_nonzero(odd_dir, store):
    assert (
        main(["run", "quality_report", odd_dir, "--strict", "--target", store.root])
        == 1
    )
    assert store.read("quality_report").count() == 31
    assert main(["run", "listing_churn", odd_dir, "--strict"]) == 1


def test_query_does_not_write_to_locked_store(odd_dir, store):
    with exclusive_run(store):
        assert main(["run", "dim_geography", odd_dir, "--target", store.root]) == 1
    assert not store.has("dim_geography")


def test_every_query_is_listed_with_a_description(capsys):
    assert main(["list"]) == 0
    assert all(len(line.split()) > 3 for line in capsys.readouterr().out.splitlines())


def test_rejects_mapping_with_swapped_columns(spark, tmp_path):
    first, second, *others = StructType.fromDDL(SCHEMAS["area_mapping"]).names
    write_landing_file(
        tmp_path, "area_mapping.csv", make_csv_text([second, first, *others])
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_landed_lookups(spark, str(tmp_path))["area_mapping"].collect()


def test_settings_override_only_specified_keys():
    settings = Settings.from_toml(
        "[city]\nlatitudes = [1, 2]\n[dates]\nrent_quarter = 2027-01-01"
    )
    assert (settings.city.latitudes, settings.dates.rent_quarter) == (
        (1, 2),
        date(2027, 1, 1),
    )
    assert settings.rules == Settings().rules
    with pytest.raises(ValueError, match="unknown"):
        Settings.from_toml("[town]")
