"""Sums and means with explicit null handling."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_zero(value: Column | str) -> Column:
    """Return the value as a double, replacing null with 0."""
    return F.coalesce(value, F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return or_zero(F.sum(value))


def row_sum(*values: Column) -> Column:
    """Return the row-wise sum, or null if any value is null."""
    return reduce(add, values)


def row_mean(*values: Column) -> Column:
    """Return the row-wise mean of the non-null values, or null if all are null."""
    non_null_count = row_sum(*(value.isNotNull().cast("int") for value in values))
    return F.try_divide(row_sum(*map(or_zero, values)), non_null_count)
