"""Unit tests for the column expressions."""

from __future__ import annotations

import csv
import html
import re
import sys
import unicodedata
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from letwatch.functions import casts, delimited, geo, text
from letwatch.operators.licences import licence_label
from letwatch.session import summary_frame
from tests import by_hand


def evaluate_expression(spark, expression, values, data_type="string") -> list:
    df = summary_frame(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    lengths = range(1, max_length + 1)
    return [
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize(
    ("reading", "readable", "unreadable"),
    [
        (
            casts.parse_signed_int,
            {"7": 7, "+007": 7, "-2147483648": -(2**31)},
            ["2.0", " 2", "2\n", "1d", "-", "٣", "2147483648"],
        ),
        (
            casts.parse_unsigned,
            {"0": 0, "9223372036854775807": 2**63 - 1},
            ["+1", "-0", str(2**63)],
        ),
        (
            casts.parse_finite_double,
            {"1.": 1.0, "-.5": -0.5, "+2E-1": 0.2},
            [".", "1e", "1e999", "NaN", "inf", "1f", "0x1p3", "1,5", "1 "],
        ),
        (casts.parse_comma_double, {"2,15": 2.15, "2.15": 2.15}, ["2,1,5", "1,234.5"]),
        (
            casts.parse_iso_date,
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-1-5", "2024", "2024-01-05T00:00", "0000-01-01"],
        ),
        (
            casts.parse_price,
            {
                "$1,234.00": Decimal(1234),
                "$47.50": Decimal("47.5"),
                "-$99.999": Decimal("99.99"),
                "€ .5": Decimal("0.5"),
                "7.": Decimal(7),
            },
            ["1.2.3", ".", "$", "free", "$" + "9" * 17 + ".00"],
        ),
    ],
)
def test_casts_parse_valid_values_and_return_null_otherwise(
    spark, reading, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert (
        dict(zip(expected, evaluate_expression(spark, reading, expected))) == expected
    )


def test_extract_number_uses_first_match_even_on_overflow(spark):
    expected = {
        "a N-007 N-8": 7,
        "N4294967295": 2**32 - 1,
        "N4294967296 N1": None,
        "N-": None,
    }
    actual = evaluate_expression(
        spark, lambda col: casts.extract_number(col, "N-?([0-9]+)"), expected
    )
    assert actual == list(expected.values())


@pytest.mark.parametrize("delimiter", ",;")
def test_field_parsing_matches_csv_module(spark, delimiter):
    lines = generate_all_strings('a,;"', 6)
    expected = [next(csv.reader([line], delimiter=delimiter)) for line in lines]
    delimiter_col = F.lit(delimiter)
    assert (
        evaluate_expression(
            spark, lambda line: delimited.parse_fields(line, delimiter_col), lines
        )
        == expected
    )
    counts = evaluate_expression(
        spark, lambda line: delimited.count_fields(line, delimiter_col), lines
    )
    assert counts == [len(fields) for fields in expected]


def test_record_splitting_matches_csv_module(spark):
    def parse_records(col):
        return F.transform(
            delimited.split_records(col),
            lambda record: delimited.parse_fields(record, F.lit(",")),
        )

    texts = generate_all_strings('a,"\r\n', 5)
    assert evaluate_expression(spark, parse_records, texts) == [
        by_hand.parse_csv_records(t) for t in texts
    ]


def test_long_quoted_field_does_not_overflow_stack(spark):
    line = '"' + 'ab"",' * 200_000 + '",x'
    assert evaluate_expression(
        spark, lambda col: F.size(delimited.parse_fields(col, F.lit(","))), [line]
    ) == [2]


def test_fold_to_ascii_matches_nfkd_decomposition(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    foldable_chars = "".join(
        c for c in characters if c.isascii() or unicodedata.decomposition(c)
    )
    chunks = [
        foldable_chars[start : start + 50]
        for start in range(0, len(foldable_chars), 50)
    ]
    expected = [
        re.sub("[^A-Za-z.?]", "", unicodedata.normalize("NFKD", s)).lower()
        for s in chunks
    ]
    assert evaluate_expression(spark, text.fold_to_ascii, chunks) == expected


def test_html_escape(spark):
    markup = "<a href=\"x\">Tom's &amp; Ann's</a>"
    assert evaluate_expression(spark, text.html_escape, [markup]) == [
        html.escape(markup)
    ]


def test_displayed_numbers_are_rounded_half_to_even(spark):
    expected = {
        0.5: "0 m",
        1.5: "2 m",
        2.5: "2 m",
        1234567.51: "1,234,568 m",
        -0.2: "0 m",
        None: "—",
    }
    actual = evaluate_expression(
        spark,
        lambda number: text.format_display_number(number, " m"),
        expected,
        "double",
    )
    assert actual == list(expected.values())


def test_licence_label_drops_captions_and_truncates_after_escaping(spark):
    labels = {
        "Regional registration number<br />HUTB-1<br /><br /> Exempt": "HUTB-1 ·  Exempt",
        "Registration Number<br />": "Registration Number",
        "<br />": "",
        "🏠" * 88 + "&": "🏠" * 88 + "&a",
        "": "—",
        None: "—",
    }
    assert evaluate_expression(spark, licence_label, labels) == list(labels.values())


def test_great_circle_distance_from_identical_to_antipodal_points(spark):
    def distance_along_equator(longitude):
        return geo.great_circle_m(F.lit(0.0), F.lit(0.0), longitude, F.lit(0.0))

    actual = evaluate_expression(
        spark, distance_along_equator, [0.0, 0.001, 180.0, None], "double"
    )
    assert actual == [0, pytest.approx(111.19508), pytest.approx(20_015_114.44), None]
