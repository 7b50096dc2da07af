"""Schemas of the input tables: raw data, manually maintained lookups and landed files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from letwatch.sinks.store import TableStore

# Known columns for each source. Individual files may omit some or add others.
SOURCE_COLUMNS = {
    "listings": (
        "id listing_name description host_id host_since neighbourhood_cleansed "
        "neighbourhood_group_cleansed latitude longitude property_type room_type accommodates "
        "bedrooms beds price minimum_nights maximum_nights availability_30 availability_60 "
        "availability_90 availability_365 number_of_reviews first_review last_review "
        "review_scores_rating instant_bookable license"
    ).split(),
    "listing_calendar": (
        "listing_id calendar_date available price minimum_nights maximum_nights"
    ).split(),
    "licence_registry": (
        "n_expedient codi_districte nom_districte codi_barri nom_barri tipus_carrer carrer "
        "tipus_num num1 lletra1 num2 lletra2 bloc portal escala pis porta "
        "numero_registre_generalitat numero_places longitud_x latitud_y"
    ).split(),
    "rent_stats": (
        "stat_id period_id period_type territory_id territory_type territory_label cell_value"
    ).split(),
    "tourist_dwellings": (
        "codigo nivel vivienda_turistica plazas plazas_por_vivienda_turistica "
        "porcentaje_vivienda_turistica periodo prov prov_literal mun mun_literal"
    ).split(),
}
RAW_TABLES = tuple(SOURCE_COLUMNS)
AREA_MAPPING_TABLE = "area_mapping"
LOOKUP_TABLES = (AREA_MAPPING_TABLE, "area_boundaries")

# Columns added during ingestion to record each row's origin and load time.
LINEAGE_COLUMNS = ("batch_id", "file_id", "record_no", "line_no")
LOAD_METADATA_COLUMNS = ("snapshot_date", "loaded_at")

SCHEMAS = {
    **{
        table: "".join(f"{column} string, " for column in columns)
        + "snapshot_date date, loaded_at timestamp_ntz"
        for table, columns in SOURCE_COLUMNS.items()
    },
    "area_mapping": (
        "area_id string, neighbourhood string, area_label string, district_id string, "
        "district_label string, area_code int, official_name string, district_code int"
    ),
    "area_boundaries": (
        "boundary_id bigint, layer string, official_code string, boundary_name string, "
        "geometria_wgs84 string"
    ),
    "control_areas": (
        "control_id bigint, town string, quarter_start date, rent_per_m2 double, "
        "case_files bigint, dwellings bigint"
    ),
    "snapshot_files": (
        "file_id bigint, file_name string, file_kind string, snapshot_date date, file_bytes binary"
    ),
    "neighbourhood_maps": "snapshot_date date, geojson string",
    "registry_files": (
        "file_id bigint, file_name string, last_modified timestamp_ntz, file_bytes binary"
    ),
    "rent_cubes": "cube_id bigint, stat_id string, fetched_at timestamp_ntz, payload string",
    "dwelling_sheets": "file_id bigint, file_name string, sheet_text string",
}

# JSON document column per table. The documents are over 10x larger in memory than in Parquet.
_DOCUMENT_COLUMNS = {"rent_cubes": "payload", "neighbourhood_maps": "geojson"}
DOCUMENT_BYTES_PER_TASK = 8 << 20


def read_input(store: TableStore, name: str) -> DataFrame:
    """Read an input table with its fixed schema."""
    return store.read(name, SCHEMAS[name])


def read_landed_files(store: TableStore, name: str) -> DataFrame:
    """Read a table of landed files, repartitioning it if the scan would leave cores idle.

    Thousands of files fit into one Parquet row group, which is scanned by a single task. Shuffling
    them is cheap compared with decompressing and parsing them. A Python worker holds several copies
    of its partition in memory, so JSON tables get enough partitions to keep each one small.
    """
    files = read_input(store, name)
    num_partitions = store.spark.sparkContext.defaultParallelism
    if name in _DOCUMENT_COLUMNS:
        (total_bytes,) = files.agg(
            F.zeroifnull(F.sum(F.octet_length(_DOCUMENT_COLUMNS[name])))
        ).first()
        num_partitions = max(
            num_partitions, math.ceil(total_bytes / DOCUMENT_BYTES_PER_TASK)
        )
    if files.rdd.getNumPartitions() > num_partitions:
        return files
    # Hash-partition by key, since round-robin partitioning would first sort the full rows.
    return files.repartition(num_partitions, files.columns[0])


def get_source_columns(raw_df: DataFrame) -> list[str]:
    """Return a raw table's columns, excluding lineage and load metadata."""
    return [
        c for c in raw_df.columns if c not in LINEAGE_COLUMNS + LOAD_METADATA_COLUMNS
    ]
