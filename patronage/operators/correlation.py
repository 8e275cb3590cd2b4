"""Pearson correlations over pairwise-complete rows.

In SQL this needs one aggregate per column pair, and hundreds of aggregates far exceed what codegen can handle. Instead,
each batch is reduced to per-pair moments using matrix multiplication, and Spark merges the partial results.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.names import named
from patronage.functions.vectors import split_by_first_column, to_matrix

# Below this ratio of centered to raw sum of squares, catastrophic cancellation makes the result unreliable.
_MIN_VARIANCE_RATIO = 1e-4

_PAIR_MOMENTS_SCHEMA = "a int, b int, rows bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double"


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry ``[a, b]`` describes column ``a`` over the rows where both are non-null.

    ``squares`` and ``products`` are the sums of squares and cross products, centered on the pair's means.
    """

    rows: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_moments(values: np.ndarray) -> _Moments:
    """Compute pairwise moments from an array of shape ``(num_columns, num_rows)``, with NaN for null."""
    not_null = ~np.isnan(values)
    weights = not_null.astype(float)
    column_means = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        weights.sum(axis=1, keepdims=True), 1
    )
    centered = np.where(not_null, values - column_means, 0.0)

    counts = weights @ weights.T
    sums = centered @ weights.T
    raw_squares = (centered * centered) @ weights.T
    offset = sums / np.maximum(counts, 1)
    moments = _Moments(
        counts,
        column_means + offset,
        raw_squares - offset * sums,
        centered @ centered.T - offset * sums.T,
    )

    # Recompute pairs where a column is constant or nearly constant. Shifting by an observed value is exact there.
    for a, b in np.argwhere(
        (counts > 0) & (moments.squares <= _MIN_VARIANCE_RATIO * raw_squares)
    ):
        pair_values = values[[a, b]].compress(not_null[a] & not_null[b], axis=1)
        shifted = pair_values - pair_values[:, :1]
        centered_a, centered_b = shifted - shifted.mean(axis=1, keepdims=True)
        moments.mean[a, b] = pair_values[0, 0] + shifted[0].mean()
        moments.squares[a, b] = centered_a @ centered_a
        moments.products[a, b] = moments.products[b, a] = centered_a @ centered_b
    return moments


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    counts = left.rows + right.rows
    delta = right.mean - left.mean
    right_weight = right.rows / np.maximum(counts, 1)
    return _Moments(
        counts,
        np.where(left.rows > 0, left.mean + delta * right_weight, right.mean),
        left.squares + right.squares + delta * delta * left.rows * right_weight,
        left.products + right.products + delta * delta.T * left.rows * right_weight,
    )


def _moments_to_batch(moments: _Moments) -> pa.RecordBatch:
    """Convert moments to a record batch with one row per column pair that has observations."""
    counts, mean, squares, products = moments
    a, b = np.nonzero(counts)
    return pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "rows": counts[a, b].astype(np.int64),
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "squares_a": squares[a, b],
            "squares_b": squares[b, a],
            "products": products[a, b],
        }
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partials = (
        _compute_moments(np.array([column.to_numpy(False) for column in batch.columns]))
        for batch in batches
    )
    if (first := next(partials, None)) is not None:
        yield _moments_to_batch(reduce(_merge_moments, partials, first))


def _compute_group_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for group in (group for batch in batches for group in split_by_first_column(batch)):
        pair_moments = _moments_to_batch(_compute_moments(to_matrix(group[1]).T))
        yield pair_moments.append_column(
            group.schema[0].name, pa.repeat(group[0][0], len(pair_moments))
        )


def _correlations_from_moments(moments: DataFrame, *by: str) -> DataFrame:
    """Merge partial moments into a ``pair_count`` and ``correlation`` for each group and pair ``(a, b)``."""
    pair_keys = [*by, "a", "b"]

    def delta_from_pooled_mean(mean_col: str) -> Column:
        window = Window.partitionBy(*pair_keys)
        return F.col(mean_col) - F.try_divide(
            F.sum(F.col("rows") * F.col(mean_col)).over(window),
            F.sum("rows").over(window),
        )

    merged = (
        moments.withColumns(
            {
                "step_a": delta_from_pooled_mean("mean_a"),
                "step_b": delta_from_pooled_mean("mean_b"),
            }
        )
        .groupBy(*pair_keys)
        .agg(
            F.sum("rows").alias("pair_count"),
            F.expr("max(squares_a) > 0 OR min(mean_a) < max(mean_a) AS a_varies"),
            F.expr("max(squares_b) > 0 OR min(mean_b) < max(mean_b) AS b_varies"),
            F.expr("sqrt(sum(squares_a + rows * step_a * step_a)) AS scale_a"),
            F.expr("sqrt(sum(squares_b + rows * step_b * step_b)) AS scale_b"),
            F.expr("sum(products + rows * (step_a * step_b)) AS products"),
        )
    )
    is_defined = F.expr("a_varies AND b_varies AND scale_a * scale_b > 0")
    coefficient = F.expr(
        "IF(a = b, 1D, greatest(-1D, least(1D, products / (scale_a * scale_b))))"
    )
    return merged.select(
        *pair_keys, "pair_count", F.when(is_defined, coefficient).alias("correlation")
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``pair_count`` and ``correlation`` (null if either column is constant) for every ordered column pair."""
    partition_moments = df.select(
        *(named(name).cast("double") for name in columns)
    ).mapInArrow(_compute_partition_moments, _PAIR_MOMENTS_SCHEMA)
    # Add a zero-count row per pair so that every pair appears in the result, even for empty input.
    num_columns = len(columns)
    names = F.lit(list(columns))
    all_pairs = df.sparkSession.range(
        num_columns * num_columns, numPartitions=1
    ).selectExpr(
        f"int(id DIV {num_columns}) AS a", f"int(id % {num_columns}) AS b", "0L AS rows"
    )
    return _correlations_from_moments(
        partition_moments.unionByName(all_pairs, allowMissingColumns=True)
    ).select(
        F.get(names, "a").alias("column_a"),
        F.get(names, "b").alias("column_b"),
        "pair_count",
        "correlation",
    )


def compute_grouped_correlations(df: DataFrame, array_col: str, by: str) -> DataFrame:
    """Correlate the array elements at zero-based indices ``a`` and ``b``, grouped by the string column ``by``.

    Arrays within a group must have the same length. Index pairs that are never both non-null are omitted.
    """
    return _correlations_from_moments(
        df.select(by, array_col).mapInArrow(
            _compute_group_moments, f"{_PAIR_MOMENTS_SCHEMA}, {by} string"
        ),
        by,
    )
