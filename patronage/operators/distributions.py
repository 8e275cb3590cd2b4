"""Aggregations for histograms, density curves, box plots and scatter plots."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.functions.vectors import split_by_first_column
from patronage.operators.cleaning import tukey_fences
from patronage.operators.columns import (
    restore_column_names,
    unpivot_columns,
    union_by_name,
)
from patronage.operators.joins import small_lookup_join
from patronage.operators.keys import drop_rows_with_nulls
from patronage.operators.quantiles import (
    QUARTILES,
    Summary,
    grouped_quantiles,
    summarize,
)
from patronage.sources.workspace import materialize

# Number of bandwidths a density curve extends beyond the minimum and maximum values.
_TAIL_BANDWIDTHS = 3


class _BinGrid(NamedTuple):
    low: float
    high: float
    bins: int


def _bin_index(value: Column, low: Column, high: Column, bins: Column) -> Column:
    """Return the value's equal-width bin index, or 0 if ``low == high``. The last bin includes its upper edge."""
    normalized = F.coalesce(F.try_divide(value - low, high - low), F.lit(0.0))
    return F.least(F.floor(normalized * bins), bins - 1).cast("int")


def _build_bin_grid(summary: Summary, bins: int | None) -> _BinGrid:
    if not summary.count:
        return _BinGrid(0.0, 1.0, 0)
    low, high = summary.minimum, summary.maximum
    if low == high:
        return _BinGrid(low - 0.5, high + 0.5, bins or 1)
    if bins is None:
        sturges = (high - low) / (math.log2(summary.count) + 1)
        freedman_diaconis = (
            2
            * (summary.quantiles[0.75] - summary.quantiles[0.25])
            / summary.count ** (1 / 3)
        )
        bins = math.ceil((high - low) / min(sturges, freedman_diaconis or sturges))
    return _BinGrid(low, high, bins)


def histograms(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    If ``bins`` is omitted, use the smaller of the Sturges and Freedman-Diaconis bin widths.
    """
    grids = [
        _build_bin_grid(summary, bins)
        for summary in summarize(df, columns, [] if bins else [0.25, 0.75]).values()
    ]
    low, high, num_bins = (
        F.lit(list(field_values))[F.col("column_no")] for field_values in zip(*grids)
    )
    binned = (
        unpivot_columns(df, columns, "double")
        .filter("value IS NOT NULL")
        .select(
            "column_no",
            _bin_index(F.col("value"), low, high, num_bins).alias("bin"),
            F.lit(1).alias("rows"),
        )
    )
    empty_bins = [
        df.sparkSession.range(grid.bins).selectExpr(
            f"{column_no} AS column_no", "int(id) AS bin", "0 AS rows"
        )
        for column_no, grid in enumerate(grids)
    ]
    bin_counts = (
        union_by_name([binned, *empty_bins])
        .groupBy("column_no", "bin")
        .agg(F.sum("rows").alias("row_count"))
    )
    lower, upper = (
        low + (F.col("bin") + offset) * (high - low) / num_bins for offset in (0, 1)
    )
    with_edges = bin_counts.select(
        "column_no",
        "bin",
        lower.alias("lower_edge"),
        upper.alias("upper_edge"),
        "row_count",
    )
    return restore_column_names(with_edges, columns)


def compute_grouped_histograms(
    df: DataFrame, column: str, by: str, bins: int
) -> DataFrame:
    """Compute a histogram of ``column`` over each group's own range. Scales to any number of groups."""
    frequencies = _count_values(df, column, by)
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    grids = frequencies.groupBy(by).agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low, high = F.col("low"), F.col("high")
    bin_index = _bin_index(F.col("value"), low, high, F.lit(bins))
    binned = small_lookup_join(frequencies, grids, by).withColumn("bin", bin_index)
    empty_bins = grids.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin", "0L AS count"
    )
    bin_counts = (
        union_by_name([binned, empty_bins])
        .groupBy(*grids.columns, "bin")
        .agg(F.sum("count").alias("row_count"))
    )
    lower, upper = (
        low + (F.col("bin") + offset) * (high - low) / bins for offset in (0, 1)
    )
    return bin_counts.select(
        by, "bin", lower.alias("lower_edge"), upper.alias("upper_edge"), "row_count"
    )


def compute_joint_histogram(
    df: DataFrame, axes: Mapping[str, str], by: str, bins: int
) -> DataFrame:
    """Count rows per group and non-empty cell of a shared grid. ``axes`` maps bin columns to source columns."""
    source_cols = list(axes.values())
    points = materialize(
        drop_rows_with_nulls(df, [by, *source_cols]).groupBy(by, *source_cols).count()
    )
    summaries = summarize(points, source_cols)
    bin_indices = [
        _bin_index(
            F.col(source),
            F.lit(summary.minimum or 0.0),
            F.lit(summary.maximum or 0.0),
            F.lit(bins),
        ).alias(name)
        for name, (source, summary) in zip(axes, summaries.items())
    ]
    return points.groupBy(by, *bin_indices).agg(F.sum("count").alias("row_count"))


def _count_values(df: DataFrame, column: str, by: str) -> DataFrame:
    """Count occurrences of each value per group, so that later steps process each distinct value only once."""
    value = F.col(column).cast("double").alias("value")
    return materialize(
        drop_rows_with_nulls(df, [by, column]).groupBy(by, value).count()
    )


def compute_kde_curves(
    df: DataFrame, column: str, by: str, points: int = 200
) -> DataFrame:
    """Evaluate each group's exact Gaussian KDE at evenly spaced points, using Scott's rule for the bandwidth.

    Groups with fewer than two distinct values are omitted.
    """
    frequencies = _count_values(df, column, by)
    value, count, group_size, bandwidth = map(
        F.col, ("value", "count", "rows", "bandwidth")
    )
    group_stats = frequencies.groupBy(by).agg(
        F.sum(count).alias("rows"),
        (F.sum(count * value) / F.sum(count)).alias("mean"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    stddev = F.sqrt(F.sum(count * (value - F.col("mean")) ** 2) / (group_size - 1))
    bandwidths = (
        small_lookup_join(frequencies, group_stats.filter("low < high"), by)
        .groupBy(by, "rows", "low", "high")
        .agg((stddev * group_size**-0.2).alias("bandwidth"))
    )

    start = F.col("low") - _TAIL_BANDWIDTHS * bandwidth
    stop = F.col("high") + _TAIL_BANDWIDTHS * bandwidth
    grids = bandwidths.select(
        by,
        "rows",
        "bandwidth",
        start.alias("start"),
        ((stop - start) / (points - 1)).alias("step"),
    )
    # Each value is evaluated at every grid point, so even a small input benefits from using all cores.
    repartitioned = frequencies.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "value"
    )
    schema = StructType(
        [*grids.schema, *StructType.fromDDL("point_no int, height double")]
    ).toNullable()
    kernel_sums = (
        small_lookup_join(repartitioned, grids, by)
        .select(*grids.columns, "value", "count")
        .mapInArrow(partial(_sum_kernels, points=points), schema)
        .groupBy(*grids.columns, "point_no")
        .agg(F.sum("height").alias("height"))
    )
    density = F.col("height") / (group_size * bandwidth * math.sqrt(math.tau))
    return kernel_sums.select(
        by,
        "point_no",
        F.expr("start + step * point_no AS x"),
        density.alias("density"),
        "bandwidth",
    )


def _sum_kernels(
    batches: Iterator[pa.RecordBatch], points: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's partial Gaussian kernel sums per group and grid point."""
    for group in (group for batch in batches for group in split_by_first_column(batch)):
        start, step, bandwidth = (
            group[name][0].as_py() for name in ("start", "step", "bandwidth")
        )
        values, counts = group["value"].to_numpy(), group["count"].to_numpy()
        grid = start + step * np.arange(points)
        kernel_sums = [
            (counts * np.exp(-0.5 * ((x - values) / bandwidth) ** 2)).sum()
            for x in grid
        ]
        keys = group.drop_columns(["value", "count"]).take([0] * points)
        yield keys.append_column(
            "point_no", pa.array(range(points), pa.int32())
        ).append_column("height", kernel_sums)


def box_plots(df: DataFrame, column: str, by: str) -> DataFrame:
    """Compute each group's exact quartiles, whiskers (min and max within the Tukey fences) and outlier count."""
    frequencies = _count_values(df, column, by)
    quartiles = grouped_quantiles(frequencies, by, QUARTILES)
    is_inlier = F.col("value").between(*tukey_fences(F.col("q1"), F.col("q3")))
    return (
        small_lookup_join(frequencies, quartiles, by)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("lower_whisker"),
            F.max(F.when(is_inlier, F.col("value"))).alias("upper_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias(
                "outlier_count"
            ),
        )
    )
