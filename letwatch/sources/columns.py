"""Map source file headers to the columns of a raw table."""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.functions import delimited
from letwatch.sources.tables import LINEAGE_COLUMNS, LOAD_METADATA_COLUMNS

# Exceeding this many distinct header names means that data rows are being parsed as headers.
MAX_COLUMNS = 10_000
TOO_MANY_COLUMNS_ERROR = (
    f"with this file's header, the landed files name over {MAX_COLUMNS} columns"
)


def build_column_mapping(
    headers: DataFrame, known_names: Sequence[str]
) -> dict[str, str]:
    """Map `known_names` and any other names in the `header` array column to table columns.

    A name is used as is unless it is empty or collides with another under Spark's case-insensitive
    resolution. In that case it gets a deterministic hash suffix derived only from the name.

    If there are too many distinct names, headers containing the rarest ones are excluded. Callers
    should reject those files using `excess_columns_error`, so they do not block the other files.
    """
    names = _most_frequent_names(headers)
    if len(names) > MAX_COLUMNS:
        within_limit = excess_columns_error(
            F.col("header"), [*known_names, *names[:MAX_COLUMNS]]
        ).isNull()
        names = _most_frequent_names(headers.filter(within_limit))
    mapping = {name: name for name in known_names}
    used = {
        name.lower()
        for name in (*known_names, *LINEAGE_COLUMNS, *LOAD_METADATA_COLUMNS, "")
    }
    for name in sorted(set(names) - set(known_names)):
        column = (
            f"{name}_{zlib.crc32(name.encode()):08x}" if name.lower() in used else name
        )
        # An earlier load may have added the suffixed column already.
        mapping.pop(column, None)
        mapping[name] = column
        used.add(column.lower())
    return mapping


def excess_columns_error(header: Column, allowed_names: Iterable[str]) -> Column:
    """Return a rejection reason if `header` has a name outside `allowed_names`, otherwise null."""
    # Use a single JSON literal to avoid a JVM call for each of thousands of names.
    allowed = F.from_json(F.lit(json.dumps(list(allowed_names))), "array<string>")
    return F.when(
        F.array_size(F.array_except(header, allowed)) > 0, TOO_MANY_COLUMNS_ERROR
    )


def column_positions(header: Column, mapping: Mapping[str, str]) -> Column:
    """Return the header index of each name in `mapping`, computed once per file for all rows."""
    return F.transform(
        F.lit(list(mapping)), lambda name: delimited.header_index(name, header)
    )


def cells_by_name(
    fields_col: str, positions_col: str, mapping: Mapping[str, str]
) -> list[Column]:
    """Extract table columns from a row's fields by position; null if the file lacks the column."""
    return [
        F.get(fields_col, F.get(positions_col, index)).alias(column)
        for index, column in enumerate(mapping.values())
    ]


def _most_frequent_names(headers: DataFrame) -> list[str]:
    """Return up to `MAX_COLUMNS` + 1 names by frequency, breaking ties by narrowest header."""
    ranked_df = (
        headers.select(
            F.explode("header").alias("name"), F.size("header").alias("width")
        )
        .groupBy("name")
        .agg(F.count("*").alias("uses"), F.min("width").alias("width"))
        .orderBy(F.col("width") > MAX_COLUMNS, F.desc("uses"), "width", "name")
    )
    return [row.name for row in ranked_df.take(MAX_COLUMNS + 1)]
