"""Expose a landing folder of downloaded files as the loader's input tables.

    snapshots/<yyyy-MM-dd>/listings*.csv.gz, calendar*.csv.gz, neighbourhoods.geojson
    registry/<yyyy-MM-dd>_<published name>
    rent/<stat_id>_<yyyy-MM-dd>.json
    dwellings/<anything>_<month><year>.csv
    area_mapping.csv, area_boundaries.csv

Dates are parsed from file paths, so a copy of the folder loads identically to the original. Only
registry files and cubes with no date in their name fall back to the modification time. These paths
may be nested at any depth under a source's folder, and file names may be URL-encoded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letwatch.functions import casts
from letwatch.session import run_concurrently
from letwatch.sinks.files import ControlFile
from letwatch.sources.folders import Folder
from letwatch.sources.tables import LOOKUP_TABLES, SCHEMAS

# Maps each landing table to its subfolder and file name patterns.
LANDING_LAYOUT = {
    "snapshot_files": ("snapshots", ["listings*.csv.gz", "calendar*.csv.gz"]),
    "neighbourhood_maps": ("snapshots", ["neighbourhoods.geojson"]),
    "registry_files": ("registry", ["*"]),
    "rent_cubes": ("rent", ["*.json"]),
    "dwelling_sheets": ("dwellings", ["*"]),
}
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def landed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Return a DataFrame for each landing table whose subfolder exists under `root`.

    Files are filtered by name before being opened, so loading one source never reads another's.
    """
    names = {folder for folder, _ in LANDING_LAYOUT.values()}
    existing = [name for name in names if ControlFile(spark, f"{root}/{name}").exists()]
    folders = dict(
        zip(existing, run_concurrently(spark, partial(Folder, spark, root), existing))
    )
    tables = {}
    for table, (folder, patterns) in LANDING_LAYOUT.items():
        for pattern in patterns if folder in folders else ():
            text = _decode_utf8(F.col("file_bytes"))
            files_df = (
                with_file_metadata(folders[folder].files(pattern), table)
                .withColumn("file_kind", F.lit(pattern.partition("*")[0]))
                .withColumns(dict.fromkeys(["geojson", "payload", "sheet_text"], text))
            )
            if folder == "snapshots":
                files_df = files_df.filter(F.col("snapshot_date").isNotNull())
            files_df = files_df.select(*StructType.fromDDL(SCHEMAS[table]).names)
            tables[table] = (
                tables[table].union(files_df) if table in tables else files_df
            )
    return tables


def undated_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Return the `path` of each snapshot file skipped because its folder name is not a date."""
    if not ControlFile(spark, f"{root}/snapshots").exists():
        return spark.createDataFrame([], "path string")
    files_df = with_file_metadata(
        Folder(spark, root, "snapshots").paths(), "snapshot_files"
    )
    return files_df.filter(F.col("snapshot_date").isNull()).select("path")


def with_file_metadata(files: DataFrame, table: str) -> DataFrame:
    """Add metadata columns parsed from the relative `path`, with `modified_at` as a fallback."""
    raw_name = F.substring_index("path", "/", -1)
    name = F.coalesce(
        F.try_url_decode(F.replace(raw_name, F.lit("+"), F.lit("%2B"))), raw_name
    )

    def extract_time(pattern: str) -> Column:
        file_date = casts.parse_iso_date(F.regexp_extract(name, pattern, 1))
        return F.coalesce(file_date.cast("timestamp_ntz"), "modified_at")

    columns = {"file_id": F.xxhash64("path"), "file_name": name}
    if table == "registry_files":
        prefix = rf"\A({_DATE_PATTERN})_"
        columns.update(
            file_name=F.regexp_replace(name, prefix, ""),
            last_modified=extract_time(prefix),
        )
    elif table == "rent_cubes":
        suffix = rf"_({_DATE_PATTERN})\.json\z"
        stat_id = F.regexp_extract(name, rf"(?s)\A(?:.*(?={suffix})|[^_.]*)", 0)
        columns.update(
            cube_id=columns["file_id"], stat_id=stat_id, fetched_at=extract_time(suffix)
        )
    elif table != "dwelling_sheets":
        columns["snapshot_date"] = casts.parse_iso_date(
            F.split_part("path", F.lit("/"), F.lit(-2))
        )
    return files.withColumns(columns)


def read_landed_lookups(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read the manually maintained lookup CSVs with fixed schemas; fail on a bad header or value."""
    csv_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    paths = {table: f"{root}/{table}.csv" for table in LOOKUP_TABLES}
    return {
        table: spark.read.csv(
            path, SCHEMAS[table], multiLine=True, escape='"', **csv_options
        )
        for table, path in paths.items()
        if ControlFile(spark, path).exists()
    }


def _decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip the byte-order mark."""
    return F.ltrim(
        F.make_valid_utf8(content.cast("string")), F.lit("\N{BYTE ORDER MARK}")
    )
