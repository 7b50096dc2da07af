"""Strict parsers for string columns. Malformed values become null.

Spark's built-in casts are too lenient for published data. They trim spaces and accept `1d`, `NaN`
or `2024-1-5`, so each parser first validates the whole value against its expected format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UINT8_MAX = 255
UINT16_MAX = 65_535
UINT32_MAX = 4_294_967_295

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches. Unlike `$`, this rejects a trailing line break."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_signed_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as an int; null on overflow."""
    return F.when(is_full_match(text, "[+-]?[0-9]+"), text.try_cast("int"))


def parse_unsigned(
    text: Column, data_type: str = "bigint", at_most: int | None = None
) -> Column:
    """Parse unsigned ASCII digits as `data_type`; null on overflow or above `at_most`."""
    number = text.try_cast(data_type)
    is_valid = is_full_match(text, "[0-9]+")
    if at_most is not None:
        is_valid &= number <= at_most
    return F.when(is_valid, number)


def is_valid_id(text: Column) -> Column:
    """Check if `parse_unsigned` accepts the text; never null. Up to 18 digits need no cast."""
    fits_bigint = (F.octet_length(text) <= 18) | text.try_cast("bigint").isNotNull()
    return text.isNotNull() & is_full_match(text, "[0-9]+") & fits_bigint


def extract_number(text: Column, pattern: str) -> Column:
    """Extract the number captured by the first match of `pattern`; null above `UINT32_MAX`.

    Spark would re-evaluate the regex for every reference to the match. So instead of using a
    comparison, the range check offsets the number so that only valid values fit in an int.
    """
    number = F.get(F.regexp_extract_all(text, F.lit(pattern)), 0).try_cast("bigint")
    return (number - 2**31).try_cast("int") + 2**31


def parse_finite_double(text: Column) -> Column:
    """Parse a double with optional sign, decimal point and exponent; null on overflow."""
    number = text.try_cast("double")
    return F.when(
        is_full_match(text, DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number
    )


def parse_comma_double(text: Column) -> Column:
    """Like `parse_finite_double`, but also accept a comma as the decimal separator."""
    return parse_finite_double(F.replace(text, F.lit(","), F.lit(".")))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, rejecting the nonexistent year 0."""
    return F.when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"), text.try_cast("date")
    )


def parse_price(text: Column) -> Column:
    """Parse a formatted price's digits and decimal point, truncating (not rounding) to cents."""
    numeric_text = F.regexp_replace(text, "[^0-9.]+", "")
    truncated_matches = F.regexp_extract_all(
        numeric_text, F.lit(r"\A([0-9]++\.?[0-9]{0,2}|\.[0-9]{1,2})[0-9]*+\z")
    )
    # Most prices only need the currency symbol stripped, which takes half the time.
    fast_path = F.when(
        is_full_match(text, r"\$[0-9]++\.[0-9]{2}"), F.substr(text, F.lit(2))
    )
    return fast_path.otherwise(F.get(truncated_matches, 0)).try_cast("decimal(18,2)")


def parse_flag(text: Column) -> Column:
    """Return true for exactly `t`, null for null, and false for anything else."""
    return text == "t"
