"""Parse the licences declared by listings and verify them against the registry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from letwatch.functions import casts, text
from letwatch.functions.geo import great_circle_m
from letwatch.operators.listings import FACT_KEY
from letwatch.operators.lookups import TableSize, join_lookup
from letwatch.operators.registry import collect_registry_as_of
from letwatch.session import materialize
from letwatch.settings import City, Rules

# Formatting of the listing site's licence field, and the number prefixes that appear in it.
LINE_BREAK = "<br />"
LICENCE_CAPTION = "registration number"
NATIONAL_TOURIST_PREFIX = "ESFCTU"
NATIONAL_NON_TOURIST_PREFIX = "ESFCNT"
# Regional numbers of hotels, hostels and other lodgings that need no dwelling licence.
LODGING_NUMBER_PATTERN = (
    "Regional registration number<br />(HB|HS|H|ATB|AJ|LLB|PB)-?[0-9]"
)

# Licence type for lets registered nationally for non-tourist use.
NATIONAL_NON_TOURIST = "registro_nacional_no_turistico"
# All licence types, in order of matching precedence.
LICENCE_TYPES = (
    "hutb",
    "registro_nacional_turistico",
    NATIONAL_NON_TOURIST,
    "exempt",
    "sin_licencia",
    "otra",
)

CATEGORIES = ("valid", "nonexistent", "seasonal", "unregistered", "unlicensed")
IRREGULAR_CATEGORIES = ("nonexistent", "unregistered", "unlicensed")

MAX_LABEL_LENGTH = 90

USAGE_COLUMNS = ("sharing_listings", "sharing_hosts")
_LICENCE_KEY = ("snapshot_date", "licence_number")
_DECLARATION_COLUMNS = (
    *FACT_KEY,
    *"area_id host_id room_type accommodates minimum_nights".split(),
    *"licence licence_type licence_number".split(),
)
# Estimated size of a licence lookup row: seven fixed-width values and an area id from the mapping.
_LICENCE_ROW_BYTES = 96


def with_parsed_licence(listings: DataFrame, city: City) -> DataFrame:
    """Add `licence_number` (the first match in the free text) and `licence_type`."""
    licence = F.col("licence")
    type_conditions = (
        F.col("licence_number").isNotNull(),
        licence.contains(NATIONAL_TOURIST_PREFIX),
        licence.contains(NATIONAL_NON_TOURIST_PREFIX),
        licence.rlike("(?i)exempt"),
        licence.isNull() | (licence == ""),
        F.lit(True),
    )
    licence_type = F.coalesce(*map(F.when, type_conditions, LICENCE_TYPES))
    number = casts.extract_number(licence, city.licence_pattern)
    return listings.withColumn("licence_number", number).withColumn(
        "licence_type", licence_type
    )


def licence_usage(declarations: DataFrame) -> DataFrame:
    """Count listings and distinct hosts per snapshot and declared licence number."""
    return (
        declarations.filter(F.col("licence_number").isNotNull())
        .groupBy(*_LICENCE_KEY)
        .agg(
            F.count("*").alias("sharing_listings"),
            F.count_distinct("host_id").alias("sharing_hosts"),
        )
    )


def with_licence_usage(
    declarations: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add the `licence_usage` counts for each listing's number, or zeros if it declares none.

    Most listings do not share their number, so the lookup only holds shared numbers. `like` is a
    proxy table that has a similar distribution of licence numbers and is cheaper to read.
    """
    shared_usage = licence_usage(declarations).filter(F.col("sharing_listings") > 1)
    has_number = F.col("licence_number").isNotNull()
    defaults = {
        "sharing_listings": has_number,
        "sharing_hosts": has_number & F.col("host_id").isNotNull(),
    }
    joined = join_lookup(
        declarations,
        shared_usage,
        _LICENCE_KEY,
        spread_by="listing_id",
        keyed_like=like,
    )
    return joined.withColumns(
        {
            name: F.coalesce(name, default.cast("bigint"))
            for name, default in defaults.items()
        }
    )


def with_verification(
    declarations: DataFrame,
    registry_licences: DataFrame,
    as_of: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Verify each declared number against the registry edition in effect for the row's snapshot.

    `as_of` is the result of `registry.collect_registry_as_of` and gives the editions to read and
    their sizes. `like` is a proxy table that has a similar distribution of licence numbers and is
    cheaper to read.
    """
    edition_sizes = _edition_sizes(as_of)
    join_keys = ["edition", "licence_number"]
    attributes = ("area_id", "longitude", "latitude", "places")
    registry_lookup = registry_licences.filter(
        F.col("edition").isin(*edition_sizes)
    ).select(
        *join_keys,
        F.lit(True).alias("found"),
        *(F.col(name).alias(f"registered_{name}") for name in attributes),
    )
    joined = join_lookup(
        _with_edition(declarations, as_of),
        registry_lookup,
        join_keys,
        spread_by="listing_id",
        size=_estimate_lookup_size(edition_sizes),
        keyed_like=None if like is None else _with_edition(like, as_of),
    )

    coordinate_columns = (
        "longitude",
        "latitude",
        "registered_longitude",
        "registered_latitude",
    )
    verification_columns = {
        "in_registry": F.when(
            F.col("licence_number").isNotNull(), F.col("found").isNotNull()
        ),
        "same_area": F.col("area_id") == F.col("registered_area_id"),
        "distance_m": great_circle_m(*map(F.col, coordinate_columns)),
    }
    return joined.withColumns(verification_columns).drop("found")


def with_verification_low_shuffle(
    declarations: DataFrame,
    registry_licences: DataFrame,
    as_of: DataFrame,
    like: DataFrame,
) -> DataFrame:
    """Apply `with_verification` to declarations that are cheaper to read twice than to shuffle.

    If the registry is too large to broadcast, only listings with a licence number are shuffled.
    """
    if _estimate_lookup_size(_edition_sizes(as_of)).fits_broadcast(
        declarations.sparkSession
    ):
        return with_verification(declarations, registry_licences, as_of, like)
    has_number = F.col("licence_number").isNotNull()
    numbered = declarations.filter(has_number)
    like = like.filter(has_number)
    return with_verification(numbered, registry_licences, as_of, like).unionByName(
        _with_edition(declarations.filter(~has_number), as_of), allowMissingColumns=True
    )


def listing_licence_checks(
    declarations: DataFrame, registry_licences: DataFrame, numbered_editions: DataFrame
) -> DataFrame:
    """Return the declared licence, verification results and usage counts per listing and snapshot.

    The declarations are materialized because the snapshot dates, usage counts and output all read
    them. Rows without a licence number skip the lookups.
    """
    declared = materialize(
        declarations.select(*_DECLARATION_COLUMNS, "longitude", "latitude"),
        "declarations",
    )
    as_of = collect_registry_as_of(declared, numbered_editions)
    verification_columns = (
        "edition",
        "in_registry",
        "same_area",
        "distance_m",
        "registered_places",
    )
    has_number = F.col("licence_number").isNotNull()
    numbered = declared.filter(has_number)
    with_usage = with_licence_usage(numbered, like=numbered)
    verified = with_verification(with_usage, registry_licences, as_of, like=numbered)
    unnumbered = (
        declared.filter(~has_number)
        .join(F.broadcast(as_of), "snapshot_date", "left")
        .withColumns(dict.fromkeys(USAGE_COLUMNS, F.lit(0).cast("bigint")))
    )
    checks = verified.unionByName(unnumbered, allowMissingColumns=True)
    return checks.select(*_DECLARATION_COLUMNS, *verification_columns, *USAGE_COLUMNS)


def is_impossible_number(rules: Rules) -> Column:
    """Return whether `licence_number` is outside the range of issued numbers."""
    return ~F.col("licence_number").between(1, rules.highest_licence)


def with_category(checks: DataFrame, rules: Rules) -> DataFrame:
    """Add the compliance `category` and `irregular` flag to each verified listing."""
    numbered_category = (
        F.when(F.col("in_registry") & F.col("same_area"), "valid")
        .when(is_impossible_number(rules), "nonexistent")
        .otherwise("unregistered")
    )
    category = (
        F.when(F.col("licence_number").isNotNull(), numbered_category)
        .when(F.col("licence").rlike(LODGING_NUMBER_PATTERN), "valid")
        .when(F.col("minimum_nights") >= rules.seasonal_nights, "seasonal")
        .otherwise("unlicensed")
    )
    return checks.withColumn("category", category).withColumn(
        "irregular", F.col("category").isin(*IRREGULAR_CATEGORIES)
    )


def licence_label(licence: Column) -> Column:
    """Format the licence field as a single-line, HTML-escaped label without captions."""
    parts = F.filter(
        F.split(licence, LINE_BREAK), lambda p: (p != "") & ~p.contains(LICENCE_CAPTION)
    )
    label = text.html_escape(F.array_join(parts, " · ")).substr(1, MAX_LABEL_LENGTH)
    return F.when(licence != "", label).otherwise(text.NULL_PLACEHOLDER)


def _with_edition(rows: DataFrame, as_of: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(as_of.drop("numbered_rows")), "snapshot_date", "left")


def _edition_sizes(as_of: DataFrame) -> dict[date, int]:
    return {row.edition: row.numbered_rows for row in as_of.collect() if row.edition}


def _estimate_lookup_size(edition_sizes: dict[date, int]) -> TableSize:
    licence_count = sum(edition_sizes.values())
    return TableSize(licence_count, licence_count * _LICENCE_ROW_BYTES)
