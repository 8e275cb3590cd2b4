"""Key-based filtering and deduplication for tables with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.names import named, quoted


def drop_rows_with_nulls(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any required column. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in required_cols)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "_place",
) -> DataFrame:
    """Return the first ``n`` rows per key, with their one-based rank in ``rank_col``.

    For ``n`` up to 1,000, Spark applies the limit in each task before the shuffle, so no single task receives all the
    rows of a hot key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the smallest ``order`` for each non-null key. ``order`` must be unique within a key."""
    return top_n_per_key(drop_rows_with_nulls(df, keys), keys, [order], 1).drop(
        "_place"
    )


def first_and_count_per_key(
    df: DataFrame, keys: Sequence[str], order: str, count_col: str
) -> DataFrame:
    """Like ``first_per_key``, but add each key's row count. Partial aggregation reduces the data before the shuffle."""
    first_values = [
        F.min_by(named(name), named(order)).alias(name)
        for name in df.columns
        if name not in keys
    ]
    return (
        drop_rows_with_nulls(df, keys)
        .groupBy(*keys)
        .agg(*first_values, F.count("*").alias(count_col))
    )


def restrict_to_keys(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key exists in ``other``."""
    # Use an inner join: the optimizer would push a semi join below the step that reduces a hot key's rows.
    return df.join(other.select(key).distinct(), key).select(*map(named, df.columns))
