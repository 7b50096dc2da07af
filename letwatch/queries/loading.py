"""Jobs that ingest landed files into raw tables, with intermediate steps exposed for debugging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.plans import archive
from letwatch.plans.ingest import (
    LANDED_TABLE_BY_RAW_TABLE,
    Loader,
    create_raw_tables,
    read_landed_tables,
)
from letwatch.settings import DEFAULTS, Settings
from letwatch.sinks.store import TableStore
from letwatch.sources import dwelling_sheets, registry_files, rent_cubes, snapshot_files
from letwatch.sources.tables import (
    SOURCE_COLUMNS,
    read_input,
    read_landed_files,
    get_source_columns,
)


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    only: str | None = None,
) -> DataFrame:
    """Load all landed sources into a copy of the raw tables. Set `only` to load a single table.

    Returns the existing, incoming and final row counts per table and date.
    """
    inputs = TableStore(spark, data_dir)
    store = TableStore.at_or_scratch(spark, target)
    create_raw_tables(store, copied_from=inputs)
    return Loader(store, settings.city).load_and_count(read_landed_tables(inputs), only)


def ingest_listing_files(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the gzipped CSV listing snapshots as strings, using each file's own header.

    Empty fields load as '' and missing columns as null. Unreadable files are skipped and reported.
    New columns are added to the table schema.
    """
    columns = [*SOURCE_COLUMNS["listings"], "estimated_revenue_l365d"]
    return _load(
        spark, data_dir, target, "listings", ["file_id", "snapshot_date", *columns]
    )


def ingest_calendar_files(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the gzipped CSV daily calendars as strings, using each file's own header."""
    columns = ["file_id", "snapshot_date", *SOURCE_COLUMNS["listing_calendar"]]
    return _load(spark, data_dir, target, "listing_calendar", columns)


def ingest_neighbourhood_maps(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load each snapshot's GeoJSON map as one row per neighbourhood boundary."""
    name_columns = ["neighbourhood", "neighbourhood_group"]
    columns = [
        "snapshot_date",
        "feature_no",
        *name_columns,
        "geometry_type",
        "geometry_geojson",
    ]
    return _load(spark, data_dir, target, "neighbourhoods", columns)


def ingest_rent_cubes(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the cube cells from the latest valid download per statistic and day.

    Only the statistics in the incoming data are overwritten. Rejected downloads are reported with
    the reason.
    """
    stat_col, *cell_cols = SOURCE_COLUMNS["rent_stats"]
    return _load(
        spark, data_dir, target, "rent_stats", [stat_col, "snapshot_date", *cell_cols]
    )


def ingest_registry_files(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract and repair the licence registry files, and load them with their edition dates.

    Rows that cannot be repaired are dropped; `registry_repair_audit` counts them per file.
    """
    columns = [
        "file_id",
        "line_no",
        "snapshot_date",
        *SOURCE_COLUMNS["licence_registry"],
    ]
    return _load(spark, data_dir, target, "licence_registry", columns, settings)


def ingest_dwelling_sheets(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Load the tourist-dwelling sheets, normalising headers and parsing dates from file names.

    Blank and footnote rows are dropped. Files with no period in their name are reported.
    """
    columns = ["file_id", "snapshot_date", *SOURCE_COLUMNS["tourist_dwellings"]]
    # Some periods use a singular column name for the ratio of bed places to dwellings.
    ratio_index = columns.index("plazas_por_vivienda_turistica")
    columns.insert(ratio_index + 1, "plaza_por_vivienda_turistica")
    return _load(spark, data_dir, target, "tourist_dwellings", columns)


def landing_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    settings: Settings = DEFAULTS,
    only: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Archive the downloads as date-stamped files, then load the raw tables from the archive only.

    Files are written to `landing`, which defaults to `<target>/landing`. Returns the date parsed
    from the name, file count, size in bytes and restored row count per source and file name.
    """
    store = TableStore.at_or_scratch(spark, target)
    landing_dir = landing or f"{store.root}/landing"
    archived = archive.archive_downloads(
        read_landed_tables(TableStore(spark, data_dir)), landing_dir, store
    )
    archive.restore_archive(landing_dir, store, settings.city, only)
    return archive.summarize_restored_files(archived, store)


def landed_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each registry file and dwelling sheet name for the snapshot date it would overwrite."""
    inputs = TableStore(spark, data_dir)

    def read_file_dates(table: str, date_col: Column) -> DataFrame:
        return read_input(inputs, LANDED_TABLE_BY_RAW_TABLE[table]).select(
            F.lit(table).alias("table_name"),
            "file_id",
            "file_name",
            date_col.alias("snapshot_date"),
        )

    editions = read_file_dates("licence_registry", registry_files.edition_date())
    return editions.union(
        read_file_dates("tourist_dwellings", dwelling_sheets.period_date())
    )


def registry_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and decode the registry files, returning their non-blank lines with line numbers."""
    return registry_files.file_lines(_read_registry_blocks(spark, data_dir))


def registry_header_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry file's delimiter and repaired header, with column names joined by '|'.

    Some editions have their first row on the header line, use legacy column names, or have fewer
    header fields than data fields. Without repair, every row in such a file would look misaligned.
    """
    headers = registry_files.file_headers(_read_registry_blocks(spark, data_dir))
    return headers.withColumn("header", F.array_join("header", "|"))


def registry_row_repair(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the parse outcome of each registry data line, with its accepted fields joined by '|'.

    The outcome is 'intact', the repair strategy that produced a plausible row ('semicolons',
    'mixed' or 'name_commas'), or 'dropped'.
    """
    blocks = registry_files.with_headers(_read_registry_blocks(spark, data_dir))
    return registry_files.repair_rows(blocks, settings.city).select(
        "file_id", "line_no", "outcome", F.array_join("cells", "|").alias("cells")
    )


def registry_repair_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each registry file's edition and its counts of loaded, repaired and dropped rows."""
    blocks = registry_files.with_headers(_read_registry_blocks(spark, data_dir))
    return registry_files.repair_audit(blocks, settings.city).drop("error")


def check_cube_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each downloaded cube against the expected schema and report any failure reason.

    `verdict` is 'not_json', 'missing_keys', 'too_few_dims', 'wrong_dim_ids', 'bad_cell' or 'ok'.
    """
    return rent_cubes.validate_cubes(_read_cubes(spark, data_dir)).select(
        "cube_id", "stat_id", "verdict"
    )


def cube_dimension_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the period and territory trees of the valid cubes into a lookup table.

    Returns one row per cube, dimension and node id, keeping the last node for duplicate ids.
    """
    return rent_cubes.dimension_nodes(
        rent_cubes.parse_valid_trees(_read_cubes(spark, data_dir))
    )


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the added and missing columns of each landed snapshot, compared with its raw table."""
    inputs = TableStore(spark, data_dir)
    expected_columns = {
        kind: get_source_columns(inputs.read(table))
        for kind, table in snapshot_files.TABLE_BY_KIND.items()
    }
    return snapshot_files.schema_drift(
        read_landed_files(inputs, "snapshot_files"), expected_columns
    )


def _load(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    table: str,
    columns: list[str],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load one raw table and select `columns`, filling any not yet in its schema with null."""
    inputs = TableStore(spark, data_dir)
    store = TableStore.at_or_scratch(spark, target)
    source = LANDED_TABLE_BY_RAW_TABLE[table]
    Loader(store, settings.city).load(
        {source: read_landed_files(inputs, source)}, only=table
    )
    raw_df = store.read(table)
    missing = {
        name: F.lit(None).cast("string")
        for name in columns
        if name not in raw_df.columns
    }
    return raw_df.withColumns(missing).select(*columns)


def _read_registry_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_files.line_blocks(
        read_landed_files(TableStore(spark, data_dir), "registry_files")
    )


def _read_cubes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_files(TableStore(spark, data_dir), "rent_cubes")
