"""Ordinal, label and one-hot encoding of categorical columns."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.labels import map_labels
from patronage.functions.names import named
from patronage.operators.columns import (
    existing_columns,
    restore_column_names,
    unpivot_columns,
)
from patronage.operators.joins import lookup_join
from patronage.operators.keys import drop_rows_with_nulls, top_n_per_key
from patronage.operators.ordering import with_row_number
from patronage.sources.workspace import (
    collect_at_most,
    materialize_if_small,
    materialize,
)

# Codes are inlined in the query plan up to this cardinality. Above it, they are joined from a lookup table.
MAX_INLINE_LEVELS = 100
# Each level adds a column to the query plan, so high-cardinality columns (names, IDs) fail unless this is raised.
MAX_INDICATORS_SETTING = "spark.patronage.maxIndicatorColumns"
DEFAULT_MAX_INDICATORS = 20_000
NULL_LEVEL = "nan"


class Indicator(NamedTuple):
    """A one-hot column ``name`` that is 1 where ``source`` equals ``level`` and 0 otherwise.

    ``name`` is the label made unique, because levels are case-sensitive but Spark column names are not.
    """

    source: str
    level: str | float | None
    name: str

    @property
    def label(self) -> str:
        """The source column name followed by the level, e.g. ``account_tier_Gold``."""
        return _label(self.source, self.level)


def _label(source: str, level: str | float | None) -> str:
    if isinstance(level, float) and level.is_integer():
        level = int(level)
    return f"{source}_{NULL_LEVEL if level is None else level}"


def _collect_distinct_levels(
    df: DataFrame, columns: Sequence[str], data_type: str, limit: int
) -> dict[str, list]:
    """Collect each column's sorted distinct values, nulls last. Lists longer than ``limit`` may be truncated."""
    if not columns:
        return {}
    distinct_values = unpivot_columns(df, columns, data_type).distinct()
    ranked_values = top_n_per_key(
        distinct_values, ["column_no"], [F.asc_nulls_last("value")], limit + 1, "place"
    )
    levels = {name: [] for name in columns}
    for row in sorted(ranked_values.collect(), key=lambda row: row.place):
        levels[columns[row.column_no]].append(row.value)
    return levels


def ordinal_encode(
    df: DataFrame, ordered_levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Encode values as their zero-based index in the column's ordered levels. Null and unknown values map to 0."""
    return df.withColumns(
        {
            name: map_labels(
                named(name),
                {level: code for code, level in enumerate(ordered_levels[name])},
                0,
            )
            for name in existing_columns(df, ordered_levels)
        }
    )


def position_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Label-encode strings as their zero-based index in the column's sorted distinct values, preserving nulls.

    Supports any cardinality: codes for high-cardinality columns are assigned and joined in parallel.
    """
    inline_codes = _fit_low_cardinality_codes(df, columns)
    high_cardinality_cols = [name for name in columns if name not in inline_codes]
    encoded = df.withColumns(
        {
            name: map_labels(named(name), codes).cast("bigint")
            for name, codes in inline_codes.items()
        }
    )
    for name in high_cardinality_cols:
        codes = with_row_number(
            drop_rows_with_nulls(df.select(name), [name]).distinct(),
            [name],
            "_position",
        )
        joined = lookup_join(
            encoded if name == high_cardinality_cols[0] else materialize(encoded),
            codes,
            name,
            "left",
        )
        encoded = joined.withColumn(name, F.col("_position") - 1).select(
            *map(named, df.columns)
        )
    return encoded


def _fit_low_cardinality_codes(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str, int]]:
    """Return a value-to-code mapping for each column with at most ``MAX_INLINE_LEVELS`` distinct values."""
    # Check the first rows to rule out high-cardinality columns, such as names, and avoid shuffling their values twice.
    sample_rows = (
        df.select(*map(named, columns)).take(10 * MAX_INLINE_LEVELS) if columns else []
    )
    candidate_cols = [
        name
        for name in columns
        if len({row[name] for row in sample_rows}) <= MAX_INLINE_LEVELS
    ]
    return {
        name: {level: code for code, level in enumerate(levels) if level is not None}
        for name, levels in _collect_distinct_levels(
            df, candidate_cols, "string", MAX_INLINE_LEVELS
        ).items()
        if len(levels) <= MAX_INLINE_LEVELS
    }


def fit_indicators(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str = "string",
    null_is_level: bool = False,
) -> list[Indicator]:
    """Return one indicator per level of each column, dropping the first as the reference level.

    The session's ``maxIndicatorColumns`` setting limits the output width. ``one_hot_encode_long`` has no such limit.
    """
    limit = int(
        df.sparkSession.conf.get(MAX_INDICATORS_SETTING, str(DEFAULT_MAX_INDICATORS))
    )
    distinct_values = unpivot_columns(df, columns, data_type).distinct()
    level_rows = collect_at_most(
        distinct_values,
        limit,
        f"levels; raise {MAX_INDICATORS_SETTING} or encode by position",
    )
    level_rows.sort(key=lambda row: (row.value is None, row.value))
    indicators = []
    used_names = {name.lower() for name in df.columns}
    for column_no, source in enumerate(columns):
        levels = [row.value for row in level_rows if row.column_no == column_no]
        for level in levels[1:]:
            if level is not None or null_is_level:
                name = _label(source, level)
                while name.lower() in used_names:
                    name += "_"
                used_names.add(name.lower())
                indicators.append(Indicator(source, level, name))
    return indicators


def with_indicators(df: DataFrame, indicators: Sequence[Indicator]) -> DataFrame:
    """Add the indicator columns. Levels not seen during fitting are encoded as all zeros."""
    return df.withColumns(
        {
            name: named(source).eqNullSafe(level).cast("int")
            for source, level, name in indicators
        }
    )


def one_hot_encode_long(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """One-hot encode string columns of any cardinality in long format: ``(key, column_name, level, value)``."""
    unpivoted = unpivot_columns(df, columns, "string", keep=[key])
    levels = materialize(
        unpivoted.select("column_no", F.col("value").alias("level")).dropna().distinct()
    )
    indicator_levels = levels.subtract(levels.groupBy("column_no").agg(F.min("level")))
    broadcast_levels = materialize_if_small(indicator_levels)
    indicator = F.col("value").eqNullSafe(F.col("level")).cast("int").alias("value")
    joined = unpivoted.join(
        indicator_levels if broadcast_levels is None else F.broadcast(broadcast_levels),
        "column_no",
    )
    return restore_column_names(
        joined.select(key, "column_no", "level", indicator), columns
    )
