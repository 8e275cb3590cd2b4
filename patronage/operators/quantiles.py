"""Exact quantiles for datasets of any size.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory, and ``percentile_approx`` is not
exact. Quantiles here are interpolated linearly at position ``p * (n - 1)`` of the sorted non-null values.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.columns import unpivot_columns
from patronage.operators.joins import small_lookup_join
from patronage.operators.ordering import with_running_total_and_lags
from patronage.sources.workspace import create_small_table

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Buckets per power of e in the initial histogram. Gives a few hundred in total for real data, 47,000 for all doubles.
_BUCKETS_PER_MAGNITUDE = 16
# Each refinement scan splits a bucket into this many sub-buckets.
_FAN_OUT = 8192


@dataclass(frozen=True)
class Summary:
    """Summary statistics for a numeric column. All but the two counts are ``None`` if it has no non-null values."""

    count: int
    nulls: int
    mean: float | None = None
    squared_deviations: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    quantiles: Mapping[float, float | None] = field(default_factory=dict)

    @property
    def sample_deviation(self) -> float | None:
        """The sample standard deviation (``n - 1`` denominator), or ``None`` for fewer than two values."""
        return (
            math.sqrt(self.squared_deviations / (self.count - 1))
            if self.count > 1
            else None
        )


class _HistogramBucket(NamedTuple):
    """A bucket of ``rows`` values in ``[low, high]``. ``below`` is the zero-based rank of its smallest value."""

    column_no: int
    low: float
    high: float
    rows: int
    below: int

    def holds(self, rank: int) -> bool:
        return self.below <= rank < self.below + self.rows


def summarize(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = ()
) -> dict[str, Summary]:
    """Compute counts, moments, min, max and exact quantiles of finite numeric columns without shuffling their values.

    The first scan builds a log-scale histogram for every column. Later scans subdivide only the buckets containing a
    target rank, until each has one distinct value. This takes two scans for millions of rows and four for trillions.
    """
    if not columns:
        return {}
    values = unpivot_columns(df, columns, "double")
    histograms, null_counts = _build_initial_histograms(
        values, detailed=bool(probabilities)
    )
    counts = {
        column_no: sum(stats["rows"] for stats in histogram)
        for column_no, histogram in histograms.items()
    }
    ranks = {
        column_no: {
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }
        for column_no, count in counts.items()
    }
    values_by_rank = _values_at_ranks(values, histograms, ranks)

    summaries = {}
    for column_no, name in enumerate(columns):
        if column_no in histograms:
            quantiles = {
                p: _interpolate(values_by_rank[column_no], p * (counts[column_no] - 1))
                for p in probabilities
            }
            summaries[name] = _merge_bucket_stats(
                histograms[column_no], null_counts[column_no], quantiles
            )
        else:
            summaries[name] = Summary(
                0, null_counts[column_no], quantiles=dict.fromkeys(probabilities)
            )
    return summaries


def _count_min_max_aggs() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _build_initial_histograms(
    values: DataFrame, detailed: bool
) -> tuple[dict[int, list[dict]], dict[int, int]]:
    bucket_keys = [F.isnull("value").alias("missing")]
    if detailed:
        bucket_keys += [
            F.signum("value"),
            F.floor(F.log(F.abs("value")) * _BUCKETS_PER_MAGNITUDE),
        ]
    moments = [F.avg("value").alias("mean"), F.var_pop("value").alias("variance")]
    histograms = defaultdict(list)
    null_counts = defaultdict(int)
    for stats in (
        values.groupBy("column_no", *bucket_keys)
        .agg(*_count_min_max_aggs(), *moments)
        .toArrow()
        .to_pylist()
    ):
        if stats["missing"]:
            null_counts[stats["column_no"]] = stats["rows"]
        else:
            histograms[stats["column_no"]].append(stats)
    return histograms, null_counts


def _values_at_ranks(
    values: DataFrame,
    histograms: Mapping[int, list[dict]],
    ranks: Mapping[int, set[int]],
) -> dict[int, dict[int, float]]:
    def find_target_buckets(
        column_no: int, histogram: list[dict], start_rank: int
    ) -> Iterator[_HistogramBucket]:
        for stats in sorted(histogram, key=lambda stats: stats["low"]):
            bucket = _HistogramBucket(
                column_no, stats["low"], stats["high"], stats["rows"], start_rank
            )
            if any(map(bucket.holds, ranks[column_no])):
                yield bucket
            start_rank += bucket.rows

    buckets = [
        bucket
        for column_no, histogram in histograms.items()
        for bucket in find_target_buckets(column_no, histogram, 0)
    ]
    while unresolved := [bucket for bucket in buckets if bucket.low < bucket.high]:
        buckets = [bucket for bucket in buckets if bucket not in unresolved]
        for bucket, histogram in zip(
            unresolved, _subdivide_buckets(values, unresolved)
        ):
            buckets.extend(
                find_target_buckets(bucket.column_no, histogram, bucket.below)
            )

    values_by_rank = defaultdict(dict)
    for bucket in buckets:
        values_by_rank[bucket.column_no] |= dict.fromkeys(
            filter(bucket.holds, ranks[bucket.column_no]), bucket.low
        )
    return values_by_rank


def _subdivide_buckets(
    values: DataFrame, buckets: Sequence[_HistogramBucket]
) -> list[list[dict]]:
    """Split each bucket into at most ``_FAN_OUT + 1`` sub-buckets: one per value if small, otherwise equal-width."""
    bounds = create_small_table(
        values.sparkSession,
        [
            (
                bucket_no,
                bucket.column_no,
                bucket.low,
                bucket.high,
                bucket.rows <= _FAN_OUT,
            )
            for bucket_no, bucket in enumerate(buckets)
        ],
        "bucket_no int, column_no int, start double, stop double, few boolean",
    )
    bucket_values = values.join(F.broadcast(bounds), "column_no").filter(
        "value BETWEEN start AND stop"
    )
    sub_bucket_key = F.expr(
        f"IF(few, value, floor((value - start) / (stop - start) * {_FAN_OUT}))"
    )
    histograms = [[] for _ in buckets]
    for stats in (
        bucket_values.groupBy("bucket_no", sub_bucket_key)
        .agg(*_count_min_max_aggs())
        .toArrow()
        .to_pylist()
    ):
        histograms[stats["bucket_no"]].append(stats)
    return histograms


def _interpolate(values_by_rank: Mapping[int, float], position: float) -> float:
    lower = values_by_rank[math.floor(position)]
    upper = values_by_rank[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


def _merge_bucket_stats(
    histogram: list[dict], null_count: int, quantiles: Mapping[float, float]
) -> Summary:
    count = sum(stats["rows"] for stats in histogram)
    minimum = min(stats["low"] for stats in histogram)
    maximum = max(stats["high"] for stats in histogram)
    if minimum == maximum:
        return Summary(count, null_count, minimum, 0.0, minimum, maximum, quantiles)
    mean = math.fsum(stats["rows"] * stats["mean"] for stats in histogram) / count
    squared_deviations = math.fsum(
        stats["rows"] * (stats["variance"] + (stats["mean"] - mean) ** 2)
        for stats in histogram
    )
    return Summary(
        count, null_count, mean, squared_deviations, minimum, maximum, quantiles
    )


def grouped_quantiles(
    frequencies: DataFrame, group_col: str, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and the named exact quantiles per group, for any number of groups of any size.

    ``frequencies`` must have one row per non-null group and ``value``, with the number of occurrences in ``count``.
    """
    group_sizes = frequencies.groupBy(group_col).agg(
        F.sum("count").alias("value_count")
    )
    cumulative = with_running_total_and_lags(
        small_lookup_join(frequencies, group_sizes, group_col),
        group_col,
        ["value"],
        "count",
        "through",
    )

    def build_quantile_expr(probability: float) -> Column:
        position = (F.col("value_count") - 1) * probability
        lower, upper = (
            F.min(F.when(F.col("through") > round_fn(position), F.col("value")))
            for round_fn in (F.floor, F.ceil)
        )
        return lower + (upper - lower) * (position - F.floor(position))

    return cumulative.groupBy(group_col, "value_count").agg(
        *(build_quantile_expr(p).alias(name) for name, p in probabilities.items())
    )
