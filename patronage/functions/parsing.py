"""Lenient parsers for exported text that return null for malformed values.

Spark's built-in casts are too permissive for billing data (``30d`` and ``NaN`` cast to doubles, ``2023`` to a date), so
each parser validates the format first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a decimal number, capturing the integer part, the fractional part and the exponent.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?+[0-9]++))?+ *+\z"
)
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
# Fast path for nearly all exported numbers: the cast alone validates them, and short ones cannot overflow.
_PLAIN_DIGITS_PATTERN = r"\A[0-9.-]+\z"
_MAX_PLAIN_LENGTH = 300
_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, an exponent and surrounding spaces."""
    number = text.try_cast("double")
    is_plain = text.rlike(_PLAIN_DIGITS_PATTERN) & (
        F.octet_length(text) <= _MAX_PLAIN_LENGTH
    )
    # Adding zero normalizes -0.0 to 0.0, so equal numbers map to the same streaming state key.
    return (
        F.when(is_plain, number).when(
            text.rlike(_NUMBER_PATTERN), finite_or_null(number)
        )
        + 0.0
    )


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a bigint, returning null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole(text: Column) -> Column:
    """Parse any number with a 64-bit integer value, such as ``7.0`` or ``1.5e3``, as an exact bigint."""
    integer_part, fractional_part, exponent = (
        F.regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = F.length(
        F.rtrim(F.concat(integer_part, fractional_part), F.lit("0"))
    )
    integer_digits = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0)
    )
    return (
        F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(significant_digits == 0, 0)
        .when(
            significant_digits <= integer_digits,
            text.try_cast("decimal(38,0)").try_cast("bigint"),
        )
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without time zone."""
    return F.when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the given Spark type, returning null for invalid values."""
    parsers = {"double": parse_number, "bigint": parse_whole, "int": parse_whole}
    return (parsers[data_type](text) if data_type in parsers else text).try_cast(
        data_type
    )
