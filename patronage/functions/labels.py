"""Column expressions for binary flags, label mapping and binning."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def map_labels(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up the value in a small mapping, returning ``default`` for null or unmapped values."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(lookup_map[value], F.lit(default))


def bin_labels(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the ``(low, high]`` bin containing the value, or null if it is out of range."""
    intervals = zip(pairwise(edges), labels, strict=True)
    return F.coalesce(
        *(
            F.when((value > low) & (value <= high), label)
            for (low, high), label in intervals
        )
    )
