"""Tests for the loader's overwrite semantics and load reports."""

from __future__ import annotations

import gzip
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from letwatch.plans.ingest import LANDED_TABLE_BY_RAW_TABLE, Loader
from letwatch.queries import loading
from letwatch.settings import DEFAULTS
from letwatch.sinks.store import TableStore
from letwatch.sources import dwelling_sheets, registry_files, snapshot_files, unpack
from letwatch.sources.columns import MAX_COLUMNS, TOO_MANY_COLUMNS_ERROR
from tests import by_hand
from tests.made_up import (
    DECEMBER,
    JUNE,
    MARCH,
    SEPTEMBER,
    make_cube,
    make_cube_payload,
    make_registry_file,
    make_sheet,
    make_snapshot_file,
)
from tests.odd_tables import REGISTRY_HEADER, REGISTRY_LINES
from tests.support import make_input_df, collect_sorted_rows, inject_crash, write_tables


@pytest.fixture
def load(spark, store):
    def load_files(table: str, *files: dict):
        source = LANDED_TABLE_BY_RAW_TABLE[table]
        Loader(store).load({source: make_input_df(spark, source, files)}, only=table)
        return store.read(table)

    return load_files


def make_payload_with_values(*values: int) -> str:
    return make_cube_payload(
        [], [], [{"dim0": "p", "dim1": "t", "value": value} for value in values]
    )


def test_readable_files_overwrite_their_date_partition_even_if_empty(
    load, store, caplog
):
    days = (SEPTEMBER, DECEMBER, MARCH, JUNE)
    load(
        "listings",
        *(make_snapshot_file(n, day, "id\nold") for n, day in enumerate(days)),
    )
    new_files = [
        make_snapshot_file(5, DECEMBER, "id\na"),
        make_snapshot_file(6, DECEMBER, "has.pool,id\nyes,b"),
        make_snapshot_file(7, MARCH, "id\n"),
        make_snapshot_file(8, JUNE, b"no gzip"),
    ]
    for _ in range(2):
        assert collect_sorted_rows(
            load("listings", *new_files), "snapshot_date", "id", "`has.pool`"
        ) == [
            (SEPTEMBER, "old", None),
            (DECEMBER, "a", None),
            (DECEMBER, "b", "yes"),
            (JUNE, "old", None),
        ]
    rejected_df = store.read("listings_load_report").filter("error IS NOT NULL")
    assert collect_sorted_rows(rejected_df, "file_id") == [(8,)]
    assert "1 files were not loaded" in caplog.text


def test_ambiguous_header_names_map_to_distinct_columns(load):
    file = make_snapshot_file(1, JUNE, "id,ID,file_id,\n1,2,3,4")
    initial_columns = load("listings", file).columns
    (row,) = load("listings", file).collect()
    assert list(row.asDict()) == initial_columns
    assert (row.id, row.file_id) == ("1", 1)
    assert sorted(value for value in row if isinstance(value, str)) == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_large_file_is_split_across_partitions_and_keeps_record_numbers(spark):
    ids = [f"{n * n:x}" for n in range(120_000)]
    large_file = make_snapshot_file(1, JUNE, "id\n" + "\n".join(ids))
    small_file = make_snapshot_file(2, JUNE, "id\na")
    new_column_file = make_snapshot_file(3, JUNE, "other\n" + "\n".join(ids))
    truncated_file = make_snapshot_file(3, JUNE, new_column_file["file_bytes"][:-20])
    files_df = make_input_df(
        spark, "snapshot_files", [large_file, small_file, truncated_file]
    )
    with mock.patch.object(unpack, "CSV_BLOCK_BYTES", 50_000):
        _, records_df = snapshot_files.read_files(files_df, ["id", "beds"])
    assert collect_sorted_rows(records_df.drop("snapshot_date")) == [
        *((1, record_no, value, None) for record_no, value in enumerate(ids, 1)),
        (2, 1, "a", None),
    ]
    assert (
        records_df.filter("file_id = 1")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 3
    )


def test_schema_evolution_keeps_columns_missing_from_later_sheets(load):
    load("tourist_dwellings", make_sheet(1, "CUDIS,New Figure\n01,5"))
    later_sheet = make_sheet(2, "codigo\n02", "t_FEB2021.csv")
    undated_sheet = make_sheet(3, "codigo\n03", "t.csv")
    loaded_df = load("tourist_dwellings", later_sheet, undated_sheet)
    assert collect_sorted_rows(loaded_df, "snapshot_date", "codigo", "new_figure") == [
        (date(2020, 8, 1), "01", "5"),
        (date(2021, 2, 1), "02", None),
    ]


@pytest.mark.parametrize("records", [5, 6])
def test_sheet_split_into_blocks_preserves_records_and_numbering(spark, records):
    record_numbers = range(1, records + 1)
    files = [
        make_sheet(1, "codigo" + "".join(f"\n{n}" for n in record_numbers)),
        make_sheet(2, ""),
    ]
    sheets_df = make_input_df(spark, "dwelling_sheets", files)
    _, records_df = dwelling_sheets.read_files(sheets_df, ["codigo"], block_records=3)
    assert collect_sorted_rows(records_df, "record_no", "codigo") == [
        (n, str(n)) for n in record_numbers
    ]


def test_rent_reload_overwrites_only_statistics_with_valid_cubes(load, store):
    load(
        "rent_stats",
        *(
            make_cube(n, make_payload_with_values(n), stat)
            for n, stat in enumerate("abcd")
        ),
    )
    loaded_df = load(
        "rent_stats",
        make_cube(5, make_payload_with_values(8, 8), "a"),
        make_cube(6, make_payload_with_values(), "b"),
        make_cube(7, "{", "c"),
    )
    values = collect_sorted_rows(loaded_df, "stat_id", "cell_value")
    assert values == [("a", "8"), ("a", "8"), ("c", "2"), ("d", "3")]
    assert (7, "not_json") in collect_sorted_rows(
        store.read("rent_stats_load_report"), "cube_id", "error"
    )


def test_interrupted_rent_load_is_completed_by_next_run(load):
    load(
        "rent_stats",
        make_cube(1, make_payload_with_values(1), "a"),
        make_cube(2, make_payload_with_values(2), "b"),
    )
    with inject_crash(TableStore, "replace_partitions"):
        load("rent_stats", make_cube(3, make_payload_with_values(3), "a"))
    assert collect_sorted_rows(load("rent_stats"), "stat_id", "cell_value") == [
        ("a", "3"),
        ("b", "2"),
    ]


def test_registry_block_parsing_matches_whole_file_parsing(spark):
    file = make_registry_file(1, REGISTRY_HEADER + "\n".join(REGISTRY_LINES * 150))
    landed_df = make_input_df(spark, "registry_files", [file])
    blocks_df = registry_files.line_blocks(landed_df, block_lines=600)
    with_headers_df = registry_files.with_headers(blocks_df)
    reference = by_hand.RegistryFile(**file)
    assert blocks_df.count() == 3
    repaired_df = registry_files.repair_rows(with_headers_df, DEFAULTS.city)
    assert (
        collect_sorted_rows(repaired_df, "line_no", "outcome", "cells")
        == reference.readings()
    )
    audit_df = registry_files.repair_audit(with_headers_df, DEFAULTS.city)
    assert collect_sorted_rows(
        audit_df, "loaded_rows", "repaired_rows", "dropped_rows"
    ) == [reference.tally()]


def test_loads_zero_padded_gzip_files_and_very_large_fields(spark, tmp_path):
    lines = "".join(f"{n},{n**7:x}\n" for n in range(10_000))
    padded_gzip = gzip.compress(f"id,description\n{lines}".encode()) + bytes(512)
    large_field_csv = 'id,description\n1,a\n2,"' + "line,\n" * 7_000_000 + '"\n3,c'
    files = [
        make_snapshot_file(1, JUNE, padded_gzip),
        make_snapshot_file(2, JUNE, large_field_csv),
    ]
    loaded_df = loading.ingest_listing_files(
        spark, write_tables(tmp_path, snapshot_files=files)
    )
    sizes_df = loaded_df.groupBy("file_id").agg(
        F.count("*"), F.max(F.length("description"))
    )
    assert collect_sorted_rows(sizes_df) == [(1, 10_000, 24), (2, 3, 42_000_000)]


@pytest.mark.parametrize(
    ("table", "key", "file"),
    [
        (
            "listings",
            "id",
            lambda file_id, text: make_snapshot_file(file_id, JUNE, text),
        ),
        ("licence_registry", "n_expedient", make_registry_file),
        ("tourist_dwellings", "codigo", make_sheet),
    ],
)
def test_file_with_too_many_columns_is_rejected_without_blocking_others(
    load, store, table, key, file
):
    wide_line = ",".join(f"c{n}" for n in range(MAX_COLUMNS))
    loaded_df = load(
        table, file(1, f"{key},zed\na,b"), file(2, f"{wide_line}\n{wide_line}")
    )
    assert collect_sorted_rows(loaded_df, key, "zed") == [("a", "b")]
    assert "c1" not in loaded_df.columns
    rejected_df = store.read(f"{table}_load_report").filter(
        F.col("error").contains(TOO_MANY_COLUMNS_ERROR)
    )
    assert collect_sorted_rows(rejected_df, "file_id") == [(2,)]


@pytest.mark.parametrize("depth", [520, 30_000])
def test_loads_deeply_nested_json_with_duplicate_keys(spark, tmp_path, depth):
    nested_prefix = "".join(
        f'{{"id": "n{n}", "type": "t{n}", "values": [' for n in range(1, depth + 1)
    )
    payload = make_cube_payload(
        [], ["chain"], [{"dim0": "p", "dim1": f"n{depth}", "value": "figure"}]
    )
    payload = payload.replace('"chain"', nested_prefix + "]}" * depth)
    payload = payload.replace('"figure"', '1, "value": 12.50')
    geojson = (
        '{"features": [{"properties": {"neighbourhood": "a", "neighbourhood": "b"}}]}'
    )
    maps = [{"snapshot_date": JUNE, "geojson": geojson}]
    input_dir = write_tables(
        tmp_path, rent_cubes=[make_cube(1, payload)], neighbourhood_maps=maps
    )

    assert collect_sorted_rows(
        loading.check_cube_contract(spark, input_dir), "verdict"
    ) == [("ok",)]
    nodes_df = loading.cube_dimension_nodes(spark, input_dir)
    assert collect_sorted_rows(nodes_df, "depth") == [(n,) for n in range(1, depth + 1)]
    loaded_df = loading.ingest_rent_cubes(spark, input_dir)
    assert collect_sorted_rows(loaded_df, "territory_type", "cell_value") == [
        (f"t{depth}", "12.50")
    ]
    assert collect_sorted_rows(
        loading.ingest_neighbourhood_maps(spark, input_dir), "neighbourhood"
    ) == [("b",)]
