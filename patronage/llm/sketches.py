"""Mergeable quantile sketches stored as DataFrames of bucket counts, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts non-negative values in equal-width buckets on a logarithmic scale. Sketches merge by summing counts, so
Spark's partial aggregation builds one per task, and the result is independent of row order and partitioning.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Build one sketch per group, as rows of ``keys``, ``bucket`` and ``count``. Zeros go in the null bucket."""
    return df.groupBy(
        *keys, F.ceil(F.log(value) / log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    ).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, either to roll up finer groups or to combine separate batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's value ``count`` and one approximate quantile column per entry in ``probabilities``.

    A quantile is the smallest value whose cumulative fraction is at least the given probability.
    """
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    estimate = F.coalesce(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1),
        F.lit(0.0),
    )
    quantile_exprs = [
        F.min(F.when(F.col("reached") >= p, estimate)).alias(name)
        for name, p in probabilities.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantile_exprs)
    )
