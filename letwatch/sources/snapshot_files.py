"""Read gzip CSV snapshots of listings and daily calendars, using each file's own header.

Headers change between snapshots, and files may be truncated. Each file is therefore parsed once
into blocks that are materialized in scratch storage. The schema is derived from the headers of the
files that parsed successfully, and only their blocks are repartitioned and passed downstream.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letwatch.operators.lookups import join_lookup
from letwatch.session import materialize, shuffle_partitions
from letwatch.sources import unpack
from letwatch.sources.columns import build_column_mapping, excess_columns_error

# The raw table that each kind of file is loaded into.
TABLE_BY_KIND = {"listings": "listings", "calendar": "listing_calendar"}

_PARSED_SCHEMA = "outcome struct<header: array<string>, loaded_rows: bigint, error: string>, block binary"


def read_files(
    files: DataFrame, known_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the load outcome of each file and the records of the readable files.

    An outcome has the file's `header` and `loaded_rows`, or an `error` if it is unreadable. Records
    have the `known_columns` plus any new ones. Values remain raw strings: an empty field is '', and
    a column missing from the file is null.
    """
    parsed = materialize(_parse_files(files, keep_records=True), "records")
    columns = build_column_mapping(_extract_file_outcomes(parsed), known_columns)
    schema_error = excess_columns_error(F.col("header"), columns)
    outcomes = _extract_file_outcomes(parsed).withColumns(
        {
            "loaded_rows": F.when(
                schema_error.isNull(), F.col("loaded_rows")
            ).otherwise(0),
            "error": F.coalesce("error", schema_error),
        }
    )

    errors = outcomes.select("file_id", "error").dropna()
    blocks = (
        join_lookup(parsed, errors, ["file_id"], spread_by="block", usually_few=True)
        .filter(F.col("block").isNotNull() & F.col("error").isNull())
        .select("file_id", "snapshot_date", "block")
        .repartition(
            shuffle_partitions(files.sparkSession), "file_id", F.crc32("block")
        )
    )
    record_schema = StructType().add("record_no", "long")
    for column in columns.values():
        record_schema.add(column, "string")
    return outcomes, unpack.unpack_files(
        blocks, unpack.read_record_blocks, record_schema, names=list(columns)
    )


def schema_drift(
    files: DataFrame, columns_by_kind: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report each column's status (added, absent or present) and file count per file kind and date.

    `columns_by_kind` maps each file kind to the columns of its raw table.
    """
    known_columns_map = F.create_map(
        *(
            F.lit(item)
            for kind, names in columns_by_kind.items()
            for item in (kind, list(names))
        )
    )
    known_columns = known_columns_map[F.col("file_kind")]
    headers = (
        _extract_file_outcomes(
            _parse_files(
                files.filter(F.col("file_kind").isin(*columns_by_kind)),
                keep_records=False,
            )
        )
        .filter(F.col("error").isNull())
        .groupBy("file_kind", "snapshot_date", "header")
        .agg(F.count("*").alias("alike"))
        .withColumn(
            "files",
            F.sum("alike").over(Window.partitionBy("file_kind", "snapshot_date")),
        )
    )
    column_name = F.col("column_name")
    files_with_column = F.when(
        F.array_contains("header", column_name), F.col("alike")
    ).otherwise(0)
    return (
        headers.withColumn(
            "column_name", F.explode(F.array_union("header", known_columns))
        )
        .groupBy("file_kind", "snapshot_date", "column_name", "files")
        .agg(F.sum(files_with_column).alias("files_with_column"))
        .withColumn(
            "status",
            F.when(~F.array_contains(known_columns, column_name), "added")
            .when(F.col("files_with_column") == 0, "absent")
            .otherwise("present"),
        )
    )


def _parse_files(files: DataFrame, keep_records: bool) -> DataFrame:
    files_with_metadata = files.select(
        "file_id", "file_kind", "snapshot_date", "file_bytes"
    )
    reader_schema = StructType.fromDDL(_PARSED_SCHEMA)
    return unpack.unpack_files(
        files_with_metadata,
        unpack.read_gzip_csv,
        reader_schema,
        keep_records=keep_records,
    )


def _extract_file_outcomes(parsed: DataFrame) -> DataFrame:
    outcomes = parsed.filter(F.col("outcome.loaded_rows").isNotNull())
    return outcomes.select("file_id", "file_kind", "snapshot_date", "outcome.*")
