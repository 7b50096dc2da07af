"""Parse CSV extracts of the national tourist-dwelling statistics, whose headers vary by period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.functions import delimited, text
from letwatch.session import shuffle_partitions
from letwatch.sources.columns import (
    cells_by_name,
    build_column_mapping,
    column_positions,
    excess_columns_error,
)

# Reporting months, keyed by the abbreviation used in file names.
MONTHS = {"FEB": 2, "MAY": 5, "AGO": 8, "NOV": 11}
# The census district column, and its alternative name in some periods.
DISTRICT_COLUMN = "codigo"
LEGACY_DISTRICT_COLUMN = "cudis"

BLOCK_RECORDS = 10_000


def period_date() -> Column:
    """The first day of the month that ends the file name (`_AGO2020.csv`); null if none does."""
    file_name = F.col("file_name")
    month = F.coalesce(
        *(
            F.when(file_name.rlike(rf"_{abbr}[0-9]{{4}}\.csv\z"), n)
            for abbr, n in MONTHS.items()
        )
    )
    return F.make_date(file_name.substr(-8, 4).try_cast("int"), month, F.lit(1))


def read_files(
    sheets: DataFrame, known_names: Sequence[str], block_records: int = BLOCK_RECORDS
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: each sheet's period or `error`, and the records of valid sheets.

    Records with an empty first field are dropped, which filters out blank and footnote rows.
    """
    comma = F.lit(",")
    header = F.transform(
        delimited.parse_fields(
            delimited.extract_first_record(F.col("sheet_text")), comma
        ),
        _normalize_column_name,
    )
    headers_df = sheets.select(
        "file_id",
        period_date().alias("snapshot_date"),
        header.alias("header"),
        "sheet_text",
    )
    has_date = F.col("snapshot_date").isNotNull()
    mapping = build_column_mapping(headers_df.filter(has_date), known_names)
    missing_period_error = F.when(~has_date, "the file name ends in no period")
    error = missing_period_error.otherwise(
        excess_columns_error(F.col("header"), mapping)
    )
    validated_df = headers_df.withColumn("error", error)

    valid_df = validated_df.filter(F.col("error").isNull())
    positions_df = valid_df.withColumn(
        "places", column_positions(F.col("header"), mapping)
    )
    is_first_field_empty = F.col("record").rlike(r'\A(?:(?:"")?(?:,|\z)|"\z)')
    records_df = (
        _numbered_records(positions_df, block_records)
        .filter((F.col("record_no") > 0) & ~is_first_field_empty)
        .withColumn("cells", delimited.parse_fields(F.col("record"), comma))
        .select(
            "file_id",
            "snapshot_date",
            "record_no",
            *cells_by_name("cells", "places", mapping),
        )
    )
    return validated_df.select("file_id", "snapshot_date", "error"), records_df


def _numbered_records(sheets: DataFrame, block_records: int) -> DataFrame:
    """Explode into numbered records (the header is 0), repartitioning large sheets by block."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.size("records"), F.lit(block_records)),
        lambda start: F.struct(
            start.alias("start"),
            F.slice("records", start + 1, block_records).alias("block"),
        ),
    )
    return (
        sheets.withColumn("records", delimited.split_records(F.col("sheet_text")))
        .select("file_id", "snapshot_date", "places", F.inline(blocks))
        .repartition(shuffle_partitions(sheets.sparkSession), "file_id", "start")
        .select("*", F.posexplode("block").alias("offset", "record"))
        .withColumn("record_no", F.col("start").cast("bigint") + F.col("offset"))
    )


def _normalize_column_name(printed: Column) -> Column:
    name = F.replace(F.lower(text.strip(printed)), F.lit(" "), F.lit("_"))
    return F.when(name == LEGACY_DISTRICT_COLUMN, DISTRICT_COLUMN).otherwise(name)
