"""Tests for parsing exported text. All malformed values here are synthetic."""

import csv
import io
import math
import re
from datetime import datetime

from hypothesis import given
from hypothesis import strategies as st

from patronage.functions.parsing import (
    parse_integer,
    parse_number,
    parse_timestamp,
    parse_whole,
)
from tests.support import evaluate_column_function


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        " 12.50 ": 12.5,
        "+480": 480.0,
        "1.25e3": 1250.0,
        "75.": 75.0,
        ".5": 0.5,
        "-3": -3.0,
        "1e-999": 0.0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "1-2",
        "1.2.3",
        "1,250.00",
        "10%",
        "30d",
        "1f",
        "NaN",
        "inf",
        "0x1p3",
        "1e",
        "5\n",
    ]
    too_large = ["1e999", "9" * 400]
    expected = valid | dict.fromkeys(invalid + too_large)
    assert evaluate_column_function(spark, parse_number, expected) == expected


def test_parse_number_normalizes_negative_zero(spark):
    assert [
        math.copysign(1, zero)
        for zero in evaluate_column_function(
            spark, parse_number, ["-0", " -0e1"]
        ).values()
    ] == [1, 1]


@given(st.lists(st.text("0123456789+-.eE dx", max_size=6), min_size=200, max_size=300))
def test_parse_number_matches_python(spark, texts):
    def reference_parse(text: str) -> float | None:
        is_numeric = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        return float(text) if is_numeric and math.isfinite(float(text)) else None

    assert evaluate_column_function(spark, parse_number, texts) == {
        text: reference_parse(text) for text in texts
    }


def test_parse_whole_preserves_64_bit_precision(spark):
    expected = {
        "7.0": 7,
        " 1.5e3 ": 1500,
        "1200e-2": 12,
        "-0.000": 0,
        "0e999": 0,
        "9007199254740993.0": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808.0": -(2**63),
        "9223372036854775808": None,
        "1e19": None,
        "1e999999999": None,
        "12.5": None,
        "1.00000000000000000000000000000000000000001": None,
        "C-104": None,
    }
    assert evaluate_column_function(spark, parse_whole, expected) == expected


def test_parse_integer_rejects_decimal_points_and_exponents(spark):
    expected = {
        " +7 ": 7,
        "-007": -7,
        "7.0": None,
        "1e3": None,
        "9223372036854775808": None,
    }
    assert evaluate_column_function(spark, parse_integer, expected) == expected


def test_parse_timestamp_accepts_only_valid_values_in_supported_formats(spark):
    valid = {
        "2024-02-29": datetime(2024, 2, 29),
        "2023-01-31 23:59:59": datetime(2023, 1, 31, 23, 59, 59),
    }
    malformed = ["2023", "2023-1-5", "31/12/2024", "2023-01-31T00:00:00"]
    out_of_range = ["2023-02-30", "2023-01-31 23:59:60", "0000-01-01"]
    expected = valid | dict.fromkeys(malformed + out_of_range)
    assert evaluate_column_function(spark, parse_timestamp, expected) == expected
