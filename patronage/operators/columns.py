"""Operators for validating, renaming, casting and reshaping columns. None of them triggers a shuffle."""

from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from patronage.functions.names import NameCase, named, normalize_name, quoted
from patronage.functions.parsing import parse_as


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise ``MissingColumnsError``, naming ``source``, if any of the columns is missing."""
    if missing := [name for name in columns if name not in df.columns]:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the columns that exist in the DataFrame, in the requested order."""
    return [name for name in columns if name in df.columns]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns. Booleans are not considered numeric."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in exclude
    ]


def normalize_names(df: DataFrame, case: NameCase = "lower") -> DataFrame:
    """Trim column names and join their words with underscores. Raise ``ValueError`` if the resulting names collide."""
    names = [normalize_name(name, case) for name in df.columns]
    if collisions := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(
            f"column names collide once normalized: {', '.join(collisions)}"
        )
    return df if names == df.columns else df.toDF(*names)


def rename_aliases(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each missing column, rename the first alias present to the canonical name."""
    for name, candidates in aliases.items():
        if name not in df.columns and (matches := existing_columns(df, candidates)):
            df = df.withColumnRenamed(matches[0], name)
    return df


def coerce_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the listed columns, skipping missing ones. Invalid values, NaN and infinity become null."""
    casts = {}
    for name, source_type in df.dtypes:
        target_type = types.get(name, source_type)
        quoted_name = quoted(name)
        if target_type == source_type == "double":
            casts[name] = F.expr(
                f"CASE WHEN abs({quoted_name}) < double('inf') THEN {quoted_name} END"
            )
        elif target_type != source_type and source_type in (
            "tinyint",
            "smallint",
            "int",
            "bigint",
        ):
            casts[name] = F.expr(f"try_cast({quoted_name} AS {target_type})")
        elif target_type != source_type:
            casts[name] = parse_as(named(name).cast("string"), target_type)
    return df.withColumns(casts) if casts else df


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns strictly, failing the query on any invalid value regardless of the session's ANSI mode."""
    casts = {}
    for name, data_type in types.items():
        text = named(name).cast("string")
        parsed = parse_as(text, data_type)
        cast_error = F.raise_error(
            F.concat(F.lit(f"{name} is not a {data_type}: "), text)
        )
        casts[name] = F.when(text.isNotNull(), F.coalesce(parsed, cast_error))
    return df.withColumns(casts)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns into rows of ``column_no`` (zero-based) and ``value``, so one aggregation can cover them all."""
    cast_exprs = ", ".join(f"CAST({quoted(name)} AS {data_type})" for name in columns)
    unpivot_expr = f"posexplode(CAST(array({cast_exprs}) AS array<{data_type}>)) AS (column_no, value)"
    return df.selectExpr(*map(quoted, keep), unpivot_expr)


def restore_column_names(
    unpivoted: DataFrame, names: Sequence[str], output_col: str = "column_name"
) -> DataFrame:
    """Replace the ``column_no`` produced by ``unpivot_columns`` with the original column name."""
    name = F.lit(list(names)).cast("array<string>")[F.col("column_no")]
    return unpivoted.withColumn("column_no", name).withColumnRenamed(
        "column_no", output_col
    )
