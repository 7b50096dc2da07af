"""Map the licence registry's case files to areas and build the registry fact tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.functions.text import fold_to_ascii
from letwatch.operators.dimensions import with_area_attributes
from letwatch.operators.lookups import join_lookup
from letwatch.session import summary_frame


def area_name_matches(staged_registry: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the matching area and row count for each distinct spelling of an area name.

    Matching compares letters only, ignoring case and accents. Some editions have `?` in place of an
    accented letter, so `?` and `.` are single-letter wildcards. A match therefore has the same
    length as the official name, which allows an equi-join on length.
    """
    spellings = (
        staged_registry.filter(F.col("area_name").isNotNull())
        .groupBy("area_name")
        .agg(F.count("*").alias("registry_rows"))
        .withColumn(
            "pattern", F.translate(fold_to_ascii(F.col("area_name")), "?.", "__")
        )
    )
    official_names = mapping.select(
        "area_id",
        F.translate(fold_to_ascii(F.col("official_name")), "?.", "").alias("letters"),
    )
    join_condition = (F.length("pattern") == F.length("letters")) & F.like(
        "letters", "pattern"
    )
    return (
        spellings.join(official_names, join_condition, "left")
        .groupBy("area_name")
        .agg(
            F.min("area_id").alias("area_id"),
            F.count("area_id").alias("candidates"),
            F.max("registry_rows").alias("registry_rows"),
        )
    )


def registry_located(staged_registry: DataFrame, mapping: DataFrame) -> DataFrame:
    """Resolve each row's `area_id` by official code, then by name. Unmatched rows get null."""
    joined_by_code = with_area_attributes(
        staged_registry, mapping, "area_code", "area_id"
    )
    name_lookup = (
        area_name_matches(joined_by_code.filter(F.col("area_id").isNull()), mapping)
        .filter(F.col("candidates") > 0)
        .select("area_name", F.col("area_id").alias("named_area"))
    )
    joined = join_lookup(
        joined_by_code,
        name_lookup,
        ["area_name"],
        spread_by="case_file",
        usually_few=True,
    )
    return joined.select(
        "case_file",
        "edition",
        F.coalesce("area_id", "named_area").alias("area_id"),
        "licence_text",
        "licence_number",
        "places",
        "longitude",
        "latitude",
    )


def registry_licences(located: DataFrame) -> DataFrame:
    """Aggregate the registry to one row per edition and licence number.

    When several case files share a number, each attribute comes from the lowest case file with a
    non-null value, so the result does not depend on row order.
    """

    def first_non_null_by_case_file(name: str) -> Column:
        candidate = F.when(F.col(name).isNotNull(), F.struct("case_file", name))
        return F.min(candidate)[name].alias(name)

    attributes = ("licence_text", "area_id", "places", "longitude", "latitude")
    return (
        located.filter(F.col("licence_number").isNotNull())
        .groupBy("edition", "licence_number")
        .agg(
            *map(first_non_null_by_case_file, attributes),
            F.count("*").alias("case_file_rows"),
        )
    )


def registry_by_area(located: DataFrame) -> DataFrame:
    """Count distinct case files and licences, and sum bed places, per area and edition."""
    return (
        located.filter(F.col("area_id").isNotNull())
        .groupBy("area_id", "edition")
        .agg(
            F.count_distinct("case_file").alias("case_files"),
            F.count_distinct("licence_number").alias("licences"),
            F.sum("places").alias("places"),
        )
    )


def numbered_editions(registry: DataFrame) -> DataFrame:
    """Return each edition that contains licence numbers, with its count of `numbered_rows`."""
    numbered = registry.filter(F.col("licence_number").isNotNull())
    return numbered.groupBy("edition").agg(F.count("*").alias("numbered_rows"))


def registry_as_of(listings: DataFrame, editions: DataFrame) -> DataFrame:
    """Return the latest of the `numbered_editions` on or before each snapshot date.

    Selecting a whole edition, rather than each licence's latest row, excludes revoked licences.
    Both sides are reduced to one row per date, so only dates are collected and compared.
    """
    dates = (
        listings.select("snapshot_date")
        .distinct()
        .unionByName(editions, allowMissingColumns=True)
        .agg(
            F.collect_list("snapshot_date").alias("snapshots"),
            F.collect_list(F.struct("edition", "numbered_rows")).alias("editions"),
        )
    )
    published_editions = F.filter(
        "editions", lambda x: x["edition"] <= F.col("snapshot_date")
    )
    return (
        dates.select(F.explode("snapshots").alias("snapshot_date"), "editions")
        .withColumn("in_force", F.array_max(published_editions))
        .select("snapshot_date", "in_force.*")
    )


def collect_registry_as_of(listings: DataFrame, editions: DataFrame) -> DataFrame:
    """Evaluate `registry_as_of` eagerly so later query plans can filter on literal editions."""
    as_of = registry_as_of(listings, editions)
    return summary_frame(as_of.sparkSession, as_of.collect(), as_of.schema)
