"""Fiscal quarter labels and elapsed time."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
DAYS_PER_MONTH = 30


def is_quarter_label(label: Column) -> Column:
    """Check whether the label exactly matches the quarter format, e.g. ``Q1-2023``."""
    return label.rlike(r"\AQ[1-4]-[0-9]{4}\z")


def label_year(label: Column) -> Column:
    """Extract the year from the label's last four characters, or null if they are not digits."""
    return F.when(label.rlike(r"[0-9]{4}\z"), F.substring(label, -4, 4).try_cast("int"))


def label_quarter(label: Column) -> Column:
    """Extract the quarter from the label's second character, or null if it is not 1 to 4."""
    quarter_char = F.substring(label, 2, 1)
    return F.when(quarter_char.isin("1", "2", "3", "4"), quarter_char.try_cast("int"))


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's calendar month."""
    return F.trunc(timestamp.cast("date"), "month")


def tenure_months(end: Column, start: Column) -> Column:
    """Count 30-day months from ``start`` to ``end``, truncating toward zero: 59, 60 and -31 days give 1, 2 and -1."""
    days = F.floor((end - start).cast("bigint") / SECONDS_PER_DAY)
    return (days / DAYS_PER_MONTH).cast("int")
