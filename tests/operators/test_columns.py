"""Tests for column selection, renaming, casting and unions."""

import math

import pytest
from pyspark.errors import SparkRuntimeException

from patronage.operators.columns import (
    MissingColumnsError,
    cast_columns,
    coerce_columns,
    existing_columns,
    normalize_names,
    numeric_columns,
    rename_aliases,
    require_columns,
    text_columns,
    union_by_name,
)
from patronage.sources.schemas import ALIASES
from patronage.sources.workspace import create_small_table
from tests.support import rows


def test_finds_columns_by_name_and_type(spark):
    df = create_small_table(
        spark, [], "id bigint, price double, active boolean, name string"
    )
    assert existing_columns(df, ["name", "absent", "id"]) == ["name", "id"]
    assert numeric_columns(df, exclude=["id"]) == ["price"]
    assert text_columns(df) == ["name"]
    with pytest.raises(
        MissingColumnsError, match="orders lacks required columns: a, b"
    ):
        require_columns(df, ["id", "a", "b"], "orders")


def test_normalize_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match="customer_id"):
        normalize_names(
            create_small_table(spark, [], "a int, b int").toDF(
                "Customer ID", "customer_id "
            )
        )


def test_renames_alias_only_if_canonical_column_is_missing(spark):
    assert rename_aliases(
        create_small_table(spark, [], "customerid int"), ALIASES
    ).columns == ["customer_id"]
    both_names_df = create_small_table(spark, [], "customerid int, customer_id int")
    assert rename_aliases(both_names_df, ALIASES).columns == both_names_df.columns


def test_coerces_invalid_values_to_null(spark):
    records = [(1, "7.0", math.nan, 2.0), (2**40, "x", 1.5, 2.5)]
    df = create_small_table(spark, records, "a bigint, b string, c double, d double")
    assert rows(coerce_columns(df, {"a": "int", "b": "bigint", "d": "bigint"})) == [
        (None, None, 1.5, None),
        (1, 7, None, 2),
    ]


def test_strict_cast_reports_invalid_value(spark):
    assert rows(
        cast_columns(
            create_small_table(spark, [("7.0",), (None,)], "id string"),
            {"id": "bigint"},
        )
    ) == [(None,), (7,)]
    with pytest.raises(SparkRuntimeException, match="id is not a bigint: 12.5"):
        cast_columns(
            create_small_table(spark, [("12.5",)], "id string"), {"id": "bigint"}
        ).collect()


def test_union_by_name_fills_missing_columns_with_nulls(spark):
    dfs = [
        create_small_table(spark, [(1, "x")], "a int, b string"),
        create_small_table(spark, [(2.5, 2)], "c double, a int"),
    ]
    assert rows(union_by_name(dfs)) == [(1, "x", None), (2, None, 2.5)]
