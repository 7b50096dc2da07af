"""Archive downloads to a landing directory and restore the raw tables from that directory alone.

Publishers remove old files, so the archive is the only complete record. Each file is stored
unmodified under a name that includes its date, in a directory named after its download ID, because
file names are not unique and files must never be overwritten.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letwatch.plans.ingest import LANDED_TABLE_BY_RAW_TABLE, Loader
from letwatch.session import materialize
from letwatch.settings import DEFAULTS, City
from letwatch.sinks.files import ControlFile
from letwatch.sinks.store import TableStore
from letwatch.sources import dwelling_sheets, landing, registry_files, rent_cubes
from letwatch.sources.snapshot_files import TABLE_BY_KIND
from letwatch.sources.unpack import iter_rows, unpack_files
from letwatch.tasks import Batches, resolve_file_system

log = logging.getLogger(__name__)

REJECTED_CUBES = "rent_cubes_rejected"
UNDATED_FILES = "snapshot_files_undated"


def archive_downloads(
    landed_tables: Mapping[str, DataFrame], root: str, report_store: TableStore
) -> DataFrame:
    """Write each download under `root`, keeping only the latest valid rent cubes for each day.

    Returns one row per file with its `source`, `archive_name`, `path` relative to `root`, and
    `size_bytes`. Already archived downloads are skipped; different content under the same ID fails.
    """
    if "rent_cubes" in landed_tables:
        validated_cubes = materialize(
            rent_cubes.validate_cubes(landed_tables["rent_cubes"]), "verdicts"
        )
        _report(
            report_store,
            REJECTED_CUBES,
            validated_cubes.filter(F.col("verdict") != "ok"),
        )
        latest_cubes = landed_tables["rent_cubes"].join(
            rent_cubes.latest_valid_downloads(validated_cubes), "cube_id", "semi"
        )
        landed_tables = {**landed_tables, "rent_cubes": latest_cubes}
    files = reduce(
        DataFrame.union,
        (_to_archive_files(source, df) for source, df in landed_tables.items()),
    )
    root_uri = ControlFile(report_store.spark, root).uri()

    def write_files(batches: Batches, schema: pa.Schema) -> Batches:
        file_system, base_path = resolve_file_system(root_uri)
        manifest_rows = []
        for source, name, path, content in iter_rows(batches):
            _write_file_atomically(file_system, f"{base_path}/{path}", content)
            manifest_rows.append(
                dict(zip(schema.names, (source, name, path, len(content))))
            )
        yield pa.RecordBatch.from_pylist(manifest_rows, schema)

    return materialize(
        unpack_files(files, write_files, StructType.fromDDL("size_bytes bigint")),
        "archived",
    )


def restore_archive(
    root: str, store: TableStore, city: City = DEFAULTS.city, only: str | None = None
) -> None:
    """Load a landing directory into `store`. Set `only` to restore a single raw table."""
    _report(store, UNDATED_FILES, landing.undated_snapshots(store.spark, root))
    Loader(store, city).load(landing.landed_tables(store.spark, root), only)


def summarize_restored_files(manifest: DataFrame, store: TableStore) -> DataFrame:
    """Return the parsed date, file count, size and restored rows per source and archive name."""
    # Source -> (file date expression, join keys linking stored rows to the file).
    lineage_by_source = {
        "snapshot_files": (F.col("snapshot_date"), ["file_id"]),
        "neighbourhood_maps": (F.col("snapshot_date"), ["snapshot_date"]),
        "registry_files": (registry_files.edition_date(), ["file_id"]),
        "rent_cubes": (F.col("fetched_at").cast("date"), ["stat_id", "snapshot_date"]),
        "dwelling_sheets": (dwelling_sheets.period_date(), ["file_id"]),
    }
    undated_files = manifest.withColumn(
        "modified_at", F.lit(None).cast("timestamp_ntz")
    )

    def count_restored_rows(source: str) -> DataFrame:
        file_date, join_keys = lineage_by_source[source]
        files = landing.with_file_metadata(
            undated_files.filter(F.col("source") == source), source
        )
        files = files.withColumn("snapshot_date", file_date)
        tables = (
            table
            for table, landed_table in LANDED_TABLE_BY_RAW_TABLE.items()
            if landed_table == source
        )
        key_dfs = (
            store.read(table).select(*join_keys)
            for table in filter(store.is_complete, tables)
        )
        row_counts = (
            reduce(DataFrame.union, key_dfs, files.select(*join_keys).limit(0))
            .groupBy(*join_keys)
            .count()
        )
        return files.join(row_counts, join_keys, "left").select(
            "source", "archive_name", "snapshot_date", "size_bytes", "count"
        )

    return (
        reduce(DataFrame.union, map(count_restored_rows, lineage_by_source))
        .groupBy("source", "archive_name", "snapshot_date")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.zeroifnull(F.sum("count")).alias("restored_rows"),
        )
    )


def _write_file_atomically(
    file_system: fs.FileSystem, path: str, content: bytes
) -> None:
    if file_system.get_file_info(path).is_file:
        with file_system.open_input_stream(path, compression=None) as file:
            if file.read() != content:
                raise FileExistsError(f"another download is kept as {path}")
        return
    parent = path.rpartition("/")[0]
    # Readers skip names that begin with an underscore, so they never see a partially written file.
    temp_path = f"{parent}/_{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    with file_system.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    file_system.move(temp_path, path)


def _to_archive_files(source: str, downloads: DataFrame) -> DataFrame:
    """Return each download's source, archive name, relative path and content."""
    name = F.col("file_name")
    snapshot_date = F.col("snapshot_date")
    download_id = F.col("file_id")
    date_dir = F.lit(None)
    content_column = "file_bytes"
    match source:
        case "snapshot_files":
            date_dir = snapshot_date
        case "neighbourhood_maps":
            download_id = F.lit(None)
            date_dir = snapshot_date
            content_column = "geojson"
            name = F.lit("neighbourhoods.geojson")
        case "registry_files":
            name = F.concat_ws("_", registry_files.edition_date(), name)
        case "rent_cubes":
            download_id = F.col("cube_id")
            content_column = "payload"
            name = F.concat(
                "stat_id", F.lit("_"), F.col("fetched_at").cast("date"), F.lit(".json")
            )
        case "dwelling_sheets":
            content_column = "sheet_text"
    escaped_name = _escape_file_name(
        _name_with_file_kind(name) if source == "snapshot_files" else name
    )
    source_dir, _ = landing.LANDING_LAYOUT[source]
    return downloads.select(
        F.lit(source).alias("source"),
        F.concat_ws("/", date_dir, name).alias("archive_name"),
        F.concat_ws("/", F.lit(source_dir), download_id, date_dir, escaped_name).alias(
            "path"
        ),
        F.col(content_column).cast("binary").alias("content"),
    )


def _name_with_file_kind(name: Column) -> Column:
    """Add the file kind prefix and extension to a snapshot file name unless it already has both."""
    kind = F.when(
        F.col("file_kind").isin(*TABLE_BY_KIND), F.col("file_kind")
    ).otherwise("other")
    has_kind_and_extension = name.startswith(kind) & name.endswith(".csv.gz")
    return F.when(has_kind_and_extension, name).otherwise(
        F.concat(kind, F.lit("-"), name, F.lit(".csv.gz"))
    )


def _escape_file_name(name: Column) -> Column:
    """Percent-encode a name so it is valid on any file system and not hidden from Spark."""
    encoded_name = F.url_encode(name)
    for pattern, replacement in {
        r"\+": "%20",
        r"\*": "%2A",
        r"\A_": "%5F",
        r"\A\.": "%2E",
    }.items():
        encoded_name = F.regexp_replace(encoded_name, pattern, replacement)
    return F.when(name == "", "unnamed").otherwise(encoded_name)


def _report(store: TableStore, report_name: str, skipped_files: DataFrame) -> None:
    if count := store.replace(report_name, skipped_files).count():
        log.error("%d files were left out; see %s", count, store.path(report_name))
