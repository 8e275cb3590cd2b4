"""Text normalization and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with Unicode's White_Space property.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_TITLE_CASE_PATTERN = r"\A\P{L}*+(?:\p{Lu}\p{Ll}*+(?:\P{L}++|\z))*+\z"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` only strips ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def title_case(text: Column) -> Column:
    """Capitalize each run of letters: ``multi-year`` becomes ``Multi-Year``, where ``initcap`` gives ``Multi-year``."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}++|\P{L}++"), 0)
    capitalized = F.transform(
        tokens,
        lambda token: F.when(token.rlike(r"\A\p{L}"), _capitalize(token)).otherwise(
            token
        ),
    )
    return F.when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        F.array_join(capitalized, "")
    )


def _capitalize(word: Column) -> Column:
    """Capitalize with one-to-one case mapping: no Unicode expansions (``ß`` to ``SS``) or final-sigma rule."""
    first_char = F.left(word, F.lit(1))
    capital = (
        F.when(F.length(F.upper(first_char)) == 1, F.upper(first_char))
        .when(F.length(F.initcap(first_char)) == 1, F.initcap(first_char))
        .otherwise(first_char)
    )
    return F.concat(capital, F.lower(F.translate(F.substr(word, F.lit(2)), "İΣ", "iσ")))


def format_fixed(number: Column, decimals: int) -> Column:
    """Format a number with fixed decimal places and no thousands separators, preserving nulls."""
    return F.when(number.isNotNull(), F.format_string(f"%.{decimals}f", number))


def format_dollars(amount: Column) -> Column:
    """Format an amount as dollars, e.g. ``$1,234.50`` or ``$-7.00``, preserving nulls."""
    return F.when(amount.isNotNull(), F.format_string("$%,.2f", amount))
