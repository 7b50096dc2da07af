"""Parse licence registry files, which vary in compression, encoding, header and row layout.

Files are split into blocks of lines and repartitioned, so a large file is repaired in parallel.
Each block includes the first lines of its file. The header is inferred from those, which avoids
joining every line back to its file. Only decompression and decoding run in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from letwatch.functions import casts, delimited, text
from letwatch.session import shuffle_partitions
from letwatch.settings import City
from letwatch.sources import unpack
from letwatch.sources.columns import (
    cells_by_name,
    build_column_mapping,
    column_positions,
    excess_columns_error,
)

# Column names as they appear in the registry's headers.
AREA_NAME = "NOM_BARRI"
LICENCE = "NUMERO_REGISTRE_GENERALITAT"
PLACES = "NUMERO_PLACES"
LONGITUDE = "LONGITUD_X"
LATITUDE = "LATITUD_Y"
MERGED_COORDINATES = "LONGITUD_X -LATITUD_Y"
LEGACY_COLUMN_NAMES = {"DISTRICTE": "NOM_DISTRICTE", "BARRI": "NOM_BARRI"}

# Number of data lines sampled to find a file's most common field count.
WIDTH_SAMPLE_LINES = 500
HEAD_LINES = 1 + WIDTH_SAMPLE_LINES
BLOCK_LINES = 10_000
_BLOCK_SCHEMA = "encoding string, error string, head array<string>, lines_before int, lines array<string>"


def edition_date() -> Column:
    """Return the quarter end from the file name prefix (`2021_3T`), else the last modified date."""
    file_name = F.col("file_name")
    year = file_name.substr(1, 4).try_cast("int")
    quarter = file_name.substr(6, 1).try_cast("int")
    quarter_end = F.last_day(F.make_date(year, quarter * 3, F.lit(1)))
    return F.when(file_name.rlike(r"\A[0-9]{4}_[1-4]T"), quarter_end).otherwise(
        F.col("last_modified").cast("date")
    )


def line_blocks(files: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Decompress and decode files into blocks of non-blank lines, at least one block per file."""
    files_with_metadata = files.select(
        "file_id",
        edition_date().alias("snapshot_date"),
        (F.substring("file_bytes", 1, 2) == F.lit(b"PK")).alias("zipped"),
        "file_bytes",
    )
    blocks = unpack.unpack_files(
        files_with_metadata,
        unpack.read_line_blocks,
        StructType.fromDDL(_BLOCK_SCHEMA),
        block_lines=block_lines,
        head_lines=HEAD_LINES,
    )
    repartitioned = blocks.repartition(
        shuffle_partitions(files.sparkSession), "file_id", "lines_before"
    )
    return repartitioned.withColumn(
        "head", F.coalesce("head", F.slice("lines", 1, HEAD_LINES))
    )


def file_lines(blocks: DataFrame) -> DataFrame:
    """Return one row per non-blank line, numbered from 1 within its file."""
    return _numbered_lines(blocks).select(
        "file_id", "line_no", "line_text", "zipped", "encoding"
    )


def with_headers(blocks: DataFrame) -> DataFrame:
    """Add each file's `delimiter`, corrected `header`, `usual_width` and `glued_line`.

    `glued_line` holds the first data line if a missing line break merged it into the header.
    """
    first_line = F.get("head", 0)
    delimiter = F.col("delimiter")
    semicolons, commas = (F.regexp_count(first_line, F.lit(char)) for char in ";,")
    raw_header = F.col("printed")
    merge_pos = F.col("glued_at")
    merge_flags = F.transform(
        raw_header, lambda name: name.startswith(LATITUDE) & (name != LATITUDE)
    )
    raw_fields = delimited.split_raw_fields(first_line, delimiter)
    recovered_line = F.reduce(
        F.slice(raw_fields, merge_pos + 1, F.size(raw_header)),
        F.regexp_replace(
            F.get(raw_fields, merge_pos - 1), rf'\A(?:"{LATITUDE}"?|{LATITUDE})', ""
        ),
        lambda acc, field: F.concat(acc, delimiter, field),
    )
    recovered_header = F.when(
        merge_pos > 0, F.array_append(F.slice(raw_header, 1, merge_pos - 1), LATITUDE)
    )
    field_counts = F.transform(
        F.slice(_lines_after_header("head"), 1, WIDTH_SAMPLE_LINES),
        lambda line: delimited.count_fields(line, delimiter),
    )
    return (
        blocks.withColumn("delimiter", F.when(semicolons > commas, ";").otherwise(","))
        .withColumn("printed", delimited.parse_fields(first_line, delimiter))
        .withColumn("glued_at", F.array_position(merge_flags, True).cast("int"))
        .withColumns(
            {
                "glued_line": F.when(merge_pos > 0, recovered_line),
                "names": F.transform(
                    F.coalesce(recovered_header, raw_header), _normalize_column_name
                ),
            }
        )
        .withColumn("widths", field_counts)
        .withColumn("usual_width", _array_mode(F.col("widths")))
        .withColumn("header", _complete_header(F.col("names"), F.col("usual_width")))
        .drop("head", "printed", "glued_at", "names", "widths")
    )


def file_headers(blocks: DataFrame) -> DataFrame:
    """Return one row per non-empty file with its delimiter and corrected header."""
    first_blocks = blocks.filter((F.col("lines_before") == 0) & (F.size("head") > 0))
    return with_headers(first_blocks).select(
        "file_id",
        "delimiter",
        F.col("glued_line").isNotNull().alias("glued"),
        "usual_width",
        "header",
    )


def repair_rows(blocks_with_headers: DataFrame, city: City) -> DataFrame:
    """Return one row per data line with its `outcome` and its `cells` (null if 'dropped').

    A line whose field count matches the header is accepted as is. Other lines are re-parsed with
    three strategies, and the first result with a plausible licence and coordinates is accepted.
    """
    line = F.col("line")
    is_header = F.col("line_no") == 1
    intact = F.array(
        _reading("intact", delimited.parse_fields(line, F.col("delimiter")))
    )
    accepted = F.when(_is_intact(line), intact).otherwise(
        F.slice(_repair_candidates(line, city), 1, 1)
    )
    return (
        _numbered_lines(blocks_with_headers)
        .filter(~is_header | F.col("glued_line").isNotNull())
        .withColumn(
            "line", F.when(is_header, F.col("glued_line")).otherwise(F.col("line_text"))
        )
        # Use a generator so the repair is evaluated once per line, regardless of later filters.
        .select("*", F.inline_outer(accepted))
        .fillna({"outcome": "dropped"})
    )


def read_files(
    blocks_with_headers: DataFrame, known_columns: Sequence[str], city: City
) -> tuple[DataFrame, DataFrame]:
    """Return the `repair_audit` and the accepted rows, with fields mapped to columns by header."""
    lower_header = F.transform("header", lambda name: F.lower(name))
    first_blocks = blocks_with_headers.filter(F.col("lines_before") == 0)
    columns = build_column_mapping(
        first_blocks.select(lower_header.alias("header")), known_columns
    )
    is_valid = F.col("error").isNull()
    blocks = blocks_with_headers.withColumn(
        "error", F.coalesce("error", excess_columns_error(lower_header, columns))
    ).withColumns(
        {
            "lines": F.when(is_valid, F.col("lines")).otherwise(F.array()),
            "glued_line": F.when(is_valid, F.col("glued_line")),
        }
    )
    rows = (
        repair_rows(
            blocks.withColumn("places", column_positions(lower_header, columns)), city
        )
        .filter(F.col("outcome") != "dropped")
        .select(
            "file_id",
            "line_no",
            "snapshot_date",
            *cells_by_name("cells", "places", columns),
        )
    )
    return repair_audit(blocks, city), rows


def repair_audit(blocks_with_headers: DataFrame, city: City) -> DataFrame:
    """Count loaded, repaired and dropped rows per file, including empty and unreadable files.

    Lines are counted within each block, and only misaligned lines are split into fields.
    """
    has_header = F.col("lines_before") == 0
    data_lines = F.when(has_header, _lines_after_header("lines")).otherwise(
        F.col("lines")
    )
    misaligned = F.filter("data_lines", lambda line: ~_is_intact(line))
    repaired = F.filter(
        "misaligned", lambda line: F.size(_repair_candidates(line, city)) > 0
    )
    dropped_count = F.sum(F.size("misaligned")) - F.sum("repaired")
    return (
        blocks_with_headers.withColumn("data_lines", data_lines)
        .withColumn("misaligned", misaligned)
        .withColumn("repaired", F.size(repaired))
        .groupBy("file_id", "snapshot_date", "error")
        .agg(
            (F.sum(F.size("data_lines")) - dropped_count).alias("loaded_rows"),
            F.sum("repaired").alias("repaired_rows"),
            dropped_count.alias("dropped_rows"),
        )
    )


def _numbered_lines(blocks: DataFrame) -> DataFrame:
    return (
        blocks.select("*", F.posexplode("lines").alias("offset", "line_text"))
        .withColumn("line_no", F.col("lines_before") + F.col("offset") + 1)
        .drop("lines", "lines_before", "offset")
    )


def _lines_after_header(lines_col: str) -> Column:
    """Return the data lines from a file's first lines, including any merged into the header."""
    remaining_lines = F.slice(lines_col, 2, F.size(lines_col))
    return F.concat(F.array_compact(F.array("glued_line")), remaining_lines)


def _normalize_column_name(name: Column) -> Column:
    return F.coalesce(
        *(F.when(name == old, new) for old, new in LEGACY_COLUMN_NAMES.items()), name
    )


def _array_mode(values: Column) -> Column:
    """Return the most frequent element of an array, breaking ties by first occurrence."""
    candidates = F.transform(
        F.array_distinct(values),
        lambda value, position: F.struct(
            F.size(F.array_remove(values, value)).alias("others"),
            position.alias("position"),
            value.alias("value"),
        ),
    )
    return F.array_min(candidates)["value"]


def _complete_header(names: Column, usual_width: Column) -> Column:
    """Repair a short header by splitting merged coordinates or adding licence and places."""
    missing_count = usual_width - F.size(names)
    coordinates = F.lit([LONGITUDE, LATITUDE])
    split_names = F.transform(
        names,
        lambda name: F.when(name == MERGED_COORDINATES, coordinates).otherwise(
            F.array(name)
        ),
    )
    omits_licence = ~F.array_contains(names, LICENCE) & (
        F.slice(names, -2, 2) == coordinates
    )
    with_licence = F.concat(
        F.slice(names, 1, F.size(names) - 2), F.lit([LICENCE, PLACES]), coordinates
    )
    return (
        F.when(missing_count == 1, F.flatten(split_names))
        .when((missing_count == 2) & omits_licence, with_licence)
        .otherwise(names)
    )


def _is_intact(line: Column) -> Column:
    return delimited.count_fields(line, F.col("delimiter")) == F.size("header")


def _repair_candidates(line: Column, city: City) -> Column:
    """Return the plausible parses of a misaligned line, in order of preference."""
    header = F.col("header")
    merged_fields = F.transform(
        F.array(delimited.parse_fields(line, F.col("delimiter"))),
        lambda fields: _merge_area_name_cells(fields, header),
    )
    attempts = F.array(
        _reading("semicolons", F.split(line, ";")),
        _reading("mixed", F.split(F.replace(line, F.lit(","), F.lit(";")), ";")),
        _reading("name_commas", merged_fields[0]),
    )
    stripped = F.transform(
        F.filter(attempts, lambda attempt: F.size(attempt["cells"]) == F.size(header)),
        lambda attempt: attempt.withField(
            "cells", F.transform(attempt["cells"], text.strip)
        ),
    )
    return F.filter(
        stripped, lambda attempt: _is_plausible(attempt["cells"], header, city)
    )


def _merge_area_name_cells(fields: Column, header: Column) -> Column:
    """Merge all extra fields into the area name, assuming they come from unquoted commas.

    Return null if there are no extra fields or the header has no area name column.
    """
    extra_count = F.size(fields) - F.size(header)
    name_pos = F.array_position(header, AREA_NAME).cast("int")
    return F.when(
        (extra_count > 0) & (name_pos > 0),
        F.concat(
            F.slice(fields, 1, name_pos - 1),
            F.array(F.array_join(F.slice(fields, name_pos, extra_count + 1), ",")),
            F.slice(fields, name_pos + extra_count + 1, F.size(fields)),
        ),
    )


def _reading(outcome: str, fields: Column) -> Column:
    return F.struct(F.lit(outcome).alias("outcome"), fields.alias("cells"))


def _is_plausible(fields: Column, header: Column, city: City) -> Column:
    """Check the licence format and the city's coordinate bounds to rule out shifted fields."""

    def is_empty_or_valid(name: str, is_valid: Callable[[Column], Column]) -> Column:
        field_array = F.array(F.get(fields, delimited.header_index(name, header)))
        return F.forall(
            field_array, lambda field: field.isNull() | (field == "") | is_valid(field)
        )

    return (
        is_empty_or_valid(
            LICENCE, lambda field: casts.is_full_match(field, city.licence_pattern)
        )
        & is_empty_or_valid(
            LONGITUDE,
            lambda field: casts.parse_comma_double(field).between(*city.longitudes),
        )
        & is_empty_or_valid(
            LATITUDE,
            lambda field: casts.parse_comma_double(field).between(*city.latitudes),
        )
    )
