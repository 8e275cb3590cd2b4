"""Edge-case tests for text, period and label expressions."""

import sys
import unicodedata
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from patronage.functions.engagement import ADOPTION_EDGES, ADOPTION_LEVELS
from patronage.functions.labels import bin_labels, map_labels
from patronage.functions.names import normalize_name
from patronage.functions.periods import (
    is_quarter_label,
    label_quarter,
    label_year,
    tenure_months,
)
from patronage.functions.text import format_dollars, format_fixed, title_case, trim
from tests.support import evaluate_column_function


def test_trim_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {
        "\xa0\t a  b \u3000\r\n": "a  b",
        " ": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    assert evaluate_column_function(spark, trim, expected) == expected


def test_title_case_capitalizes_after_any_non_letter(spark):
    expected = {
        "multi-year": "Multi-Year",
        "d'av 3x": "D'Av 3X",
        "McLANE  ltd.": "Mclane  Ltd.",
        "": "",
        None: None,
    }
    assert evaluate_column_function(spark, title_case, expected) == expected


def test_title_case_uses_one_to_one_case_mapping(spark):
    expected = {
        "ßtraße": "ßtraße",
        "ΟΔΟΣ": "Οδοσ",
        "DİYAR": "Diyar",
        "ǆep": "Ǆep",
        "日本abC": "日本abc",
        "ⓐb": "ⓐB",
    }
    assert evaluate_column_function(spark, title_case, expected) == expected


def test_title_case_matches_python_on_all_case_pairs(spark):
    # Python and the JVM may use different Unicode versions. Case pairs from Unicode 3.2 are stable across all of them.
    def has_unicode_3_2_category(text: str, category: str) -> bool:
        return len(text) == 1 and unicodedata.ucd_3_2_0.category(text) == category

    characters = map(chr, range(sys.maxunicode))
    letters = [
        letter
        for letter in characters
        if has_unicode_3_2_category(letter.upper(), "Lu")
        and has_unicode_3_2_category(letter.lower(), "Ll")
    ]
    expected = {letter * 2: letter.upper() + letter.lower() for letter in letters}
    assert evaluate_column_function(spark, title_case, expected) == expected


def test_formats_dollars_and_fixed_point_numbers(spark):
    expected_dollars = {1234.5: "$1,234.50", -7.0: "$-7.00", None: None}
    expected_fixed = {12345.6: "12345.6000", None: None}
    assert (
        evaluate_column_function(spark, format_dollars, expected_dollars, "double")
        == expected_dollars
    )
    assert (
        evaluate_column_function(
            spark, lambda number: format_fixed(number, 4), expected_fixed, "double"
        )
        == expected_fixed
    )


def test_validates_and_parses_quarter_labels(spark):
    expected = {
        "Q1-2023": (True, 2023, 1),
        "q4-2022": (False, 2022, 4),
        "FY2023": (False, 2023, None),
        "2024-Q1": (False, None, None),
        "Q1-2023\n": (False, None, 1),
        "Q": (False, None, None),
    }
    label_functions = (is_quarter_label, label_year, label_quarter)
    assert (
        evaluate_column_function(
            spark,
            lambda label: F.struct(*(func(label) for func in label_functions)),
            expected,
        )
        == expected
    )


def test_tenure_floors_days_and_truncates_months_toward_zero(spark):
    months_by_days = {0: 0, 59: 1, 59.99: 1, 60: 2, -29: 0, -29.5: -1, -31: -1}
    expected = {
        datetime(2023, 6, 1) + timedelta(days=days): months
        for days, months in months_by_days.items()
    }
    start = F.expr("TIMESTAMP_NTZ '2023-06-01'")
    assert (
        evaluate_column_function(
            spark,
            lambda timestamp: tenure_months(timestamp, start),
            expected,
            "timestamp_ntz",
        )
        == expected
    )


def test_bins_include_upper_bound(spark):
    expected = {
        0.0: None,
        0.1: "Low",
        25.0: "Low",
        25.1: "Medium",
        75.0: "High",
        100.0: "Very High",
        100.1: None,
    }
    assert (
        evaluate_column_function(
            spark,
            lambda pct: bin_labels(pct, ADOPTION_EDGES, ADOPTION_LEVELS),
            expected,
            "double",
        )
        == expected
    )


def test_null_and_unmapped_codes_get_default_label(spark):
    expected = {0: "zero", 5: "other", None: "other"}
    assert (
        evaluate_column_function(
            spark, lambda code: map_labels(code, {0: "zero"}, "other"), expected, "int"
        )
        == expected
    )


def test_normalize_name_applies_case_option():
    normalized_names = [
        normalize_name("\ufeff Customer ID ", case)
        for case in ("lower", "title", "keep")
    ]
    assert normalized_names == ["customer_id", "Customer_Id", "Customer_ID"]
