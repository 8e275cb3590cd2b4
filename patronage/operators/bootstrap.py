"""Bootstrap intervals for group sums, at little more than the cost of the sums themselves.

Resampling rows would multiply the work by the number of resamples. Instead each group's rows are dealt at random into
a fixed number of buckets, and the buckets are resampled (Chamandy, Muralidharan, Najmi and Naidu, 2012). Every row
takes part, the variance of the sum is preserved, and in a small group nearly every row is a bucket of its own.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.draws import SEED, random_bits
from patronage.operators.keys import drop_rows_with_nulls

# With this many buckets an interval's width is within about 1% of what resampling the rows would give.
NUM_BUCKETS = 4_096


def _bootstrap_mean_interval(
    buckets: Column, confidence: float, resamples: int, seed: int
) -> Column:
    """The lower and upper percentile of the mean value, over resamples of a list of buckets."""

    def bounds(rows: np.ndarray, totals: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(seed)
        draws = (random.integers(len(rows), size=len(rows)) for _ in range(resamples))
        means = [totals.take(drawn).sum() / rows.take(drawn).sum() for drawn in draws]
        return np.quantile(means, [(1 - confidence) / 2, (1 + confidence) / 2])

    @F.arrow_udf("array<double>")
    def resample(groups: pa.Array) -> pa.Array:
        fields = (
            (group.values.field(name).to_numpy() for name in ("rows", "total"))
            for group in groups
        )
        return pa.array([bounds(*group) for group in fields], pa.list_(pa.float64()))

    return resample(buckets)


def bootstrap_sum_intervals(
    df: DataFrame,
    key: str,
    value: str,
    by: Sequence[str],
    confidence: float = 0.95,
    resamples: int = 1_000,
    seed: int = SEED,
) -> DataFrame:
    """Per group: the ``row_count`` and ``total`` of its non-null values, and the interval from ``lower`` to ``upper``.

    ``key`` identifies a row within its group and decides its bucket, so partitioning has no say in the result.
    """
    buckets = (
        drop_rows_with_nulls(df, [value])
        .groupBy(
            *by,
            F.pmod(random_bits(key, "bootstrap", seed), NUM_BUCKETS).alias("bucket"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.sum(F.col(value).cast("double")).alias("total"),
            F.min(value).alias("smallest"),
            F.max(value).alias("largest"),
        )
    )
    # Left to their few bytes, all groups would be resampled in one task.
    spread = buckets.repartition(df.sparkSession.sparkContext.defaultParallelism, *by)
    groups = spread.groupBy(*by).agg(
        F.sum("rows").alias("row_count"),
        F.sum("total").alias("total"),
        F.min("smallest").alias("smallest"),
        F.max("largest").alias("largest"),
        F.sort_array(F.collect_list(F.struct("bucket", "rows", "total"))).alias(
            "buckets"
        ),
    )

    def bound(end: int) -> Column:
        # Rounding can put the mean of equal values a hair outside them.
        return F.col("row_count") * F.least(
            F.greatest(F.get("means", end), "smallest"), "largest"
        )

    resampled = groups.withColumn(
        "means", _bootstrap_mean_interval(F.col("buckets"), confidence, resamples, seed)
    )
    return resampled.select(
        *by, "row_count", "total", bound(0).alias("lower"), bound(1).alias("upper")
    )
