"""Data cleaning steps based on fitted statistics.

Each step has a ``fit_`` function that returns plain Python values for all its columns at once, and a projection that
applies them. Statistics fitted on training data can therefore be stored and applied to other data.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.names import named
from patronage.functions.text import title_case, trim
from patronage.operators.columns import numeric_columns, unpivot_columns
from patronage.operators.profiling import describe_text_columns, null_counts
from patronage.operators.quantiles import summarize
from patronage.session import run_concurrently
from patronage.sources.workspace import collect_at_most

FillValues = dict[str, float | str | None]
SkewCorrections = dict[str, Literal["log", "sqrt"]]
OutlierBounds = dict[str, tuple[float, float]]

# The fill value for all-null text columns, the skewness thresholds for log and square root transforms, and the
# interquartile range (IQR) multiplier for outlier bounds.
UNKNOWN = "Unknown"
LOG_SKEWNESS_THRESHOLD = 1.0
SQRT_SKEWNESS_THRESHOLD = 0.5
IQR_MULTIPLIER = 1.5


def find_low_null_columns(
    df: DataFrame, columns: Sequence[str], null_rate_threshold: float
) -> list[str]:
    """Return the columns whose null rate is strictly below the threshold, or none if the DataFrame is empty."""
    null_stats = collect_at_most(null_counts(df, columns), len(columns), "columns")
    null_rates = {row.column_name: row.null_share for row in null_stats}
    return [
        name
        for name in columns
        if null_rates[name] is not None and null_rates[name] < null_rate_threshold
    ]


def fit_medians(
    df: DataFrame, columns: Sequence[str], default: float | None = None
) -> FillValues:
    """Return each column's exact median, or ``default`` if it has no values."""
    summaries = summarize(df, columns, [0.5])
    return {
        name: summary.quantiles[0.5] if summary.count else default
        for name, summary in summaries.items()
    }


def fit_modes(
    df: DataFrame, columns: Sequence[str], default: str = UNKNOWN
) -> FillValues:
    """Return each text column's mode, or ``default`` if it has no values. Ties resolve to the smallest value."""
    summaries = describe_text_columns(df, columns).collect() if columns else []
    return {
        row.column_name: row.top_value if row.value_count else default
        for row in summaries
    }


def fit_fill_values(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Return the median of each numeric column and the mode of each remaining column, in ``columns`` order."""
    numeric_cols = [name for name in numeric_columns(df) if name in columns]
    text_cols = [name for name in columns if name not in numeric_cols]
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: fit_medians(df, numeric_cols),
        lambda: fit_modes(df, text_cols),
    )
    return dict.fromkeys(columns) | medians | modes


def fill_nulls(
    df: DataFrame, fill_values: Mapping[str, float | str | None]
) -> DataFrame:
    """Fill nulls in each column. Numeric columns become doubles so that a median of 1.5 is not truncated to 1."""
    return df.withColumns(
        {
            name: F.coalesce(
                named(name),
                F.lit(value) if isinstance(value, str) else F.lit(value).cast("double"),
            )
            for name, value in fill_values.items()
        }
    )


def normalize_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim and title-case the columns so that whitespace and case variants of a value match."""
    return df.withColumns({name: title_case(trim(named(name))) for name in columns})


def fit_skew_corrections(df: DataFrame, columns: Sequence[str]) -> SkewCorrections:
    """Choose a log or square root transform for each right-skewed column based on its adjusted sample skewness."""
    column_stats = (
        unpivot_columns(df, columns, "double")
        .groupBy("column_no")
        .agg(F.count("value"), F.skewness("value"), F.min("value") < F.max("value"))
    )
    corrections = {}
    for column_no, count, skewness, has_variance in sorted(column_stats.collect()):
        # Rounding error can give a constant column a tiny variance and therefore an arbitrary skewness.
        if count > 2 and has_variance and skewness is not None:
            adjusted_skewness = skewness * math.sqrt(count * (count - 1)) / (count - 2)
            if adjusted_skewness > SQRT_SKEWNESS_THRESHOLD:
                corrections[columns[column_no]] = (
                    "log" if adjusted_skewness > LOG_SKEWNESS_THRESHOLD else "sqrt"
                )
    return corrections


def reduce_skew(df: DataFrame, corrections: SkewCorrections) -> DataFrame:
    """Apply ``ln(1 + x)`` or a square root to the given columns. Values outside the function's domain become null."""
    transforms = {
        "log": F.log1p,
        "sqrt": lambda value: F.when(value >= 0, F.sqrt(value)),
    }
    return df.withColumns(
        {name: transforms[method](named(name)) for name, method in corrections.items()}
    )


def tukey_fences[Number](q1: Number, q3: Number) -> tuple[Number, Number]:
    """Compute Tukey's fences from the first and third quartiles, which may be numbers or columns."""
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


def fit_outlier_bounds(df: DataFrame, columns: Sequence[str]) -> OutlierBounds:
    """Compute outlier bounds from each column's exact quartiles, skipping columns with no values."""
    summaries = summarize(df, columns, [0.25, 0.75])
    return {
        name: tukey_fences(*summary.quantiles.values())
        for name, summary in summaries.items()
        if summary.count
    }


def clip_outliers(df: DataFrame, bounds: OutlierBounds) -> DataFrame:
    """Clip each column to its outlier bounds, preserving nulls."""
    return df.withColumns(
        {
            name: F.when(
                named(name).isNotNull(),
                F.least(F.greatest(named(name), F.lit(low)), F.lit(high)),
            )
            for name, (low, high) in bounds.items()
        }
    )
