"""Tests that compare each landed-file reader with a plain Python reference implementation."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from letwatch.plans.ingest import LANDED_TABLE_BY_RAW_TABLE
from letwatch.queries import loading, streams, warehouse
from letwatch.sources.tables import RAW_TABLES, SOURCE_COLUMNS
from tests import by_hand
from tests.support import assert_same_rows, read_table, run_sql_query, write_tables


def expected_load_changes(data_dir: str, table: str) -> tuple[list[dict], list[dict]]:
    """Return the keys that the landed files overwrite in a raw table, and the rows they insert."""
    parsed_files = by_hand.parse_accepted_files(
        table, read_table(data_dir, LANDED_TABLE_BY_RAW_TABLE[table])
    )
    overwrite_keys = {tuple(key.items()) for key, _ in parsed_files}
    return [dict(key) for key in overwrite_keys], [
        row for _, rows in parsed_files for row in rows
    ]


def expected_rows_after_load(data_dir: str, table: str) -> list[dict]:
    overwrite_keys, new_rows = expected_load_changes(data_dir, table)
    existing_rows = read_table(data_dir, table) if table in RAW_TABLES else []
    retained_rows = [
        row
        for row in existing_rows
        if not any(key.items() <= row.items() for key in overwrite_keys)
    ]
    return retained_rows + [
        row | {"loaded_at": datetime(2030, 1, 1)} for row in new_rows
    ]


def registry_files(data_dir: str) -> list[by_hand.RegistryFile]:
    return [
        by_hand.RegistryFile(**file) for file in read_table(data_dir, "registry_files")
    ]


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (loading.ingest_listing_files, "listings"),
        (loading.ingest_calendar_files, "listing_calendar"),
        (loading.ingest_registry_files, "licence_registry"),
        (loading.ingest_rent_cubes, "rent_stats"),
        (loading.ingest_dwelling_sheets, "tourist_dwellings"),
    ],
)
def test_loaded_values_match_source_files(spark, data_dir, query, table):
    loaded_df = query(spark, data_dir)
    _, rows = expected_load_changes(data_dir, table)
    assert rows
    assert_same_rows(
        loaded_df, [[row.get(name) for name in loaded_df.columns] for row in rows]
    )


def test_loaded_geometries_round_trip_to_source_features(spark, data_dir):
    loaded_rows = loading.ingest_neighbourhood_maps(spark, data_dir).collect()
    _, features = expected_load_changes(data_dir, "neighbourhoods")
    assert len(loaded_rows) == len(features)
    assert {
        row[:2]: (*row[2:5], json.loads(row.geometry_geojson or "null"))
        for row in loaded_rows
    } == {
        (feature["snapshot_date"], feature["feature_no"]): (
            (feature.get("properties") or {}).get("neighbourhood"),
            (feature.get("properties") or {}).get("neighbourhood_group"),
            (feature.get("geometry") or {}).get("type"),
            feature.get("geometry"),
        )
        for feature in features
    }


def test_ingest_all_sources_overwrites_only_delivered_data(spark, data_dir):
    expected = []
    for table in LANDED_TABLE_BY_RAW_TABLE:
        existing_rows = read_table(data_dir, table) if table in RAW_TABLES else []
        before, loaded, after = (
            Counter(row["snapshot_date"] for row in rows)
            for rows in (
                existing_rows,
                expected_load_changes(data_dir, table)[1],
                expected_rows_after_load(data_dir, table),
            )
        )
        expected += [
            (table, day, before[day], loaded[day], after[day]) for day in after
        ]
    assert_same_rows(loading.ingest_all_sources(spark, data_dir), expected)


def test_quarterly_refresh_builds_mart_from_refreshed_raw_tables(
    spark, odd_dir, tmp_path
):
    refreshed_tables = {
        table: expected_rows_after_load(odd_dir, table)
        for table in ("listings", "rent_stats")
    }
    _, expected_mart = run_sql_query(
        "area_quarter_mart", write_tables(tmp_path, **refreshed_tables)
    )
    assert_same_rows(warehouse.quarterly_refresh(spark, odd_dir), expected_mart)


def test_schema_drift_counts_files_per_column(spark, data_dir):
    known_columns = {
        "listings": SOURCE_COLUMNS["listings"],
        "calendar": SOURCE_COLUMNS["listing_calendar"],
    }
    headers = defaultdict(list)
    for file in read_table(data_dir, "snapshot_files"):
        if file["file_kind"] in known_columns and (
            records := by_hand.parse_gzip_records(file["file_bytes"])
        ):
            headers[file["file_kind"], file["snapshot_date"]].append(records[0])
    expected = []
    for (kind, day), file_headers in headers.items():
        for name in set(known_columns[kind]).union(*file_headers):
            files_with_column = sum(name in header for header in file_headers)
            status = (
                "added"
                if name not in known_columns[kind]
                else "present" if files_with_column else "absent"
            )
            expected.append(
                (kind, day, name, len(file_headers), files_with_column, status)
            )
    assert_same_rows(loading.raw_schema_drift(spark, data_dir), expected)


def test_registry_lines(spark, data_dir):
    assert_same_rows(
        loading.registry_file_lines(spark, data_dir),
        [
            (file.file_id, line_no, line, file.zipped, file.encoding)
            for file in registry_files(data_dir)
            for line_no, line in enumerate(file.lines, 1)
        ],
    )


def test_registry_headers(spark, data_dir):
    assert_same_rows(
        loading.registry_header_recovery(spark, data_dir),
        [
            (
                file.file_id,
                file.delimiter,
                file.glued,
                file.usual_width,
                "|".join(file.header),
            )
            for file in registry_files(data_dir)
            if file.lines
        ],
    )


def test_registry_row_repairs(spark, data_dir):
    expected = [
        (file.file_id, line_no, outcome, fields and "|".join(fields))
        for file in registry_files(data_dir)
        for line_no, outcome, fields in file.readings()
    ]
    assert len({outcome for _, _, outcome, _ in expected}) == 5
    assert_same_rows(loading.registry_row_repair(spark, data_dir), expected)


def test_registry_audit_accounts_for_every_file(spark, data_dir):
    assert_same_rows(
        loading.registry_repair_audit(spark, data_dir),
        [
            (file.file_id, file.edition, *file.tally())
            for file in registry_files(data_dir)
        ],
    )


def test_streaming_registry_ingest_aggregates_counts_per_edition(spark, data_dir):
    counts_by_edition = defaultdict(list)
    for file in registry_files(data_dir):
        counts_by_edition[file.edition].append((1, *file.tally()))
    assert_same_rows(
        streams.stream_registry_ingest(spark, data_dir),
        [
            (edition, *map(sum, zip(*counts)))
            for edition, counts in counts_by_edition.items()
        ],
    )


def test_cube_contract_validation(spark, data_dir):
    expected = [
        (cube["cube_id"], cube["stat_id"], by_hand.classify_cube(cube["payload"]))
        for cube in read_table(data_dir, "rent_cubes")
    ]
    assert len({verdict for _, _, verdict in expected}) == 6
    assert_same_rows(loading.check_cube_contract(spark, data_dir), expected)


def test_cube_trees_are_flattened_to_any_depth(spark, data_dir):
    assert_same_rows(
        loading.cube_dimension_nodes(spark, data_dir),
        [
            (cube["cube_id"], dimension, node_id, *attributes)
            for cube in read_table(data_dir, "rent_cubes")
            if by_hand.classify_cube(cube["payload"]) == "ok"
            for dimension, tree in zip(
                ["period", "territory"], json.loads(cube["payload"])["dims"]
            )
            for node_id, attributes in by_hand.flatten_dimension_tree(tree).items()
        ],
    )
