"""Standard scaling with the population stddev. MLlib's scaler uses the sample stddev and cannot impute nulls."""

import json
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.arithmetic import or_zero
from patronage.functions.names import named
from patronage.operators.quantiles import Summary, summarize
from patronage.sources.files import read_text, write_text


class ScalerParams(NamedTuple):
    """How to standardize one column. ``mean`` is ``None`` if there was nothing to learn from."""

    fill: float | None
    mean: float | None
    deviation: float

    def apply(self, value: Column) -> Column:
        """Return the z-score of ``value``, first imputing nulls with ``fill`` if it is set."""
        imputed = value if self.fill is None else F.coalesce(value, F.lit(self.fill))
        return (imputed - self.mean) / self.deviation


def fit_scaler_params(
    df: DataFrame, columns: Sequence[str], fill_with_median: bool = False
) -> dict[str, ScalerParams]:
    """Compute each column's mean and standard deviation, optionally after median imputation.

    A constant column gets a standard deviation of 1, so that it scales to 0.
    """
    summaries = summarize(df, columns, [0.5] if fill_with_median else [])
    return {
        name: _scaler_params_from_summary(summary, summary.quantiles.get(0.5))
        for name, summary in summaries.items()
    }


def _scaler_params_from_summary(
    summary: Summary, fill_value: float | None
) -> ScalerParams:
    if not summary.count:
        return ScalerParams(None, None, 1.0)
    row_count = summary.count
    mean = summary.mean
    sum_of_squares = summary.squared_deviations
    if fill_value is not None:
        # Imputed rows all have the same value, so the statistics can be updated without another scan.
        row_count += summary.nulls
        sum_of_squares += (
            (fill_value - mean) ** 2 * summary.count * summary.nulls / row_count
        )
        mean += (fill_value - mean) * summary.nulls / row_count
    return ScalerParams(fill_value, mean, math.sqrt(sum_of_squares / row_count) or 1.0)


def standardize(df: DataFrame, scaler_params: Mapping[str, ScalerParams]) -> DataFrame:
    """Replace the columns with their standardized values."""
    return df.withColumns(
        {name: params.apply(named(name)) for name, params in scaler_params.items()}
    )


def standardized_feature_vector(scaler_params: Mapping[str, ScalerParams]) -> Column:
    """The standardized columns as one vector, with 0 for a column that there was nothing to learn from."""
    return F.array(
        *(or_zero(params.apply(named(name))) for name, params in scaler_params.items())
    )


def with_standardized_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace the columns with a median-imputed, standardized ``features`` vector, fitting the scaler on ``df``.

    ``df`` is scanned several times, so materialize it first if it is expensive to compute.
    """
    scaler_params = fit_scaler_params(df, columns, fill_with_median=True)
    return df.withColumn("features", standardized_feature_vector(scaler_params)).drop(
        *columns
    )


def save_scaler_params(
    spark: SparkSession, scaler_params: Mapping[str, ScalerParams], path: str
) -> None:
    """Write fitted scaler parameters to a single JSON file."""
    write_text(
        spark,
        path,
        json.dumps(
            {name: params._asdict() for name, params in scaler_params.items()}, indent=2
        ),
    )


def load_scaler_params(spark: SparkSession, path: str) -> dict[str, ScalerParams]:
    """Read the scaler parameters written by ``save_scaler_params``."""
    return {
        name: ScalerParams(**params)
        for name, params in json.loads(read_text(spark, path)).items()
    }
