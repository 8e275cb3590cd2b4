"""Tests for joins, row numbers and running totals on skewed data, where one key holds a third of the rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.joins import (
    build_hot_key_filter,
    lookup_join,
    small_lookup_join,
)
from patronage.operators.keys import (
    first_and_count_per_key,
    first_per_key,
    restrict_to_keys,
)
from patronage.operators.ordering import (
    top_k,
    with_running_total_and_lags,
    with_row_number,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows,
    settings,
    create_dataframe,
)

NUM_ROWS = 1_200


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return skewed data: about a third of the rows have key 17, a fifth a null key and a tenth a null value."""
    rng = np.random.default_rng(0)
    keys = rng.choice(
        [17, -1, *range(100, 300)], NUM_ROWS, p=[1 / 3, 1 / 5, *[7 / 15 / 200] * 200]
    )
    values = np.where(
        rng.random(NUM_ROWS) < 0.1, np.nan, rng.integers(-50, 50, NUM_ROWS)
    )
    return create_dataframe(
        spark,
        id=rng.permutation(NUM_ROWS),
        key=pd.Series(keys, dtype="Int64").mask(keys < 0),
        value=values,
    )


def get_max_partition_size(df: DataFrame) -> int:
    return (
        df.checkpoint()
        .groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_small_table_has_no_hot_keys(skewed):
    assert build_hot_key_filter(skewed, "key") is None


@pytest.mark.usefixtures("large_table_plans")
def test_hot_key_filter_matches_only_skewed_keys(skewed):
    assert rows(
        skewed.where(build_hot_key_filter(skewed, "key")).select("key").distinct()
    ) == [(None,), (17,)]


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("join", [lookup_join, small_lookup_join])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_joins_match_plain_join_without_partition_skew(spark, skewed, join, how):
    lookup_df = spark.range(0, 250).selectExpr("id AS key", "id * 2 AS twice")
    joined_df = join(skewed, lookup_df, "key", how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_size(joined_df) < NUM_ROWS / 6


@pytest.mark.usefixtures("large_table_plans")
def test_lookup_join_supports_hot_array_key_against_union(spark, skewed):
    vectors_df = skewed.select(
        "id", F.array(F.col("key").cast("double")).alias("key")
    ).checkpoint()
    counts_df = vectors_df.groupBy("key").count().checkpoint()
    lookup_df = counts_df.where("count > 3").unionByName(counts_df.where("count <= 3"))
    assert rows(lookup_join(vectors_df, lookup_df, "key")) == rows(
        vectors_df.join(counts_df, "key")
    )


def test_lookup_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="bigint and int"):
        lookup_join(skewed, spark.range(5).selectExpr("int(id) AS key"), "key")


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize(
    ("limit", "slices"),
    [(NUM_ROWS, 8), (60, 40)],
    ids=["long slices", "shorter than the lags"],
)
def test_running_total_and_lags_match_window_without_partition_skew(
    spark, skewed, limit, slices
):
    df = skewed.where(F.col("id") < limit)
    window = Window.partitionBy("key").orderBy("id")
    lags = {f"lag{offset}": F.lag("value", offset).over(window) for offset in (1, 2, 3)}
    with settings(spark, {"spark.sql.shuffle.partitions": slices}):
        result_df = with_running_total_and_lags(
            df, "key", ["id"], "value", "total", list(lags)
        )
        assert_same_rows(
            result_df,
            df.withColumns(
                {"total": F.sum(F.coalesce("value", F.lit(0))).over(window)} | lags
            ),
        )
        assert get_max_partition_size(result_df) < limit / 3


@pytest.mark.usefixtures("large_table_plans")
def test_with_row_number_matches_window_function(skewed):
    order_by = [F.desc_nulls_last("value"), "id"]
    key_window = Window.partitionBy("key")
    numbered_df = with_row_number(skewed, order_by, "position")
    global_row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    assert_same_rows(numbered_df, skewed.withColumn("position", global_row_number))
    assert get_max_partition_size(numbered_df) < NUM_ROWS / 4

    per_key_columns = {
        "position": F.row_number().over(key_window.orderBy(*order_by)).cast("bigint"),
        "size": F.count("*").over(key_window),
    }
    assert_same_rows(
        with_row_number(skewed, order_by, "position", "key", "size"),
        skewed.withColumns(per_key_columns),
    )


def test_first_per_key_preserves_null_values(spark):
    df = create_dataframe(
        spark, key=[0, 0, None, 1], row_no=[9, 2, 1, 5], value=[1.0, None, 3.0, 4.0]
    )
    assert rows(first_per_key(df, ["key"], "row_no")) == [(0, 2, None), (1, 5, 4.0)]
    assert rows(first_and_count_per_key(df, ["key"], "row_no", "count")) == [
        (0, 2, None, 2),
        (1, 5, 4.0, 1),
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_first_per_key_applies_group_limit_before_shuffle(spark, skewed):
    keys_df = create_dataframe(spark, key=[17, 17, None, 5])
    filtered_df = restrict_to_keys(first_per_key(skewed, ["key"], "id"), keys_df, "key")
    plan_details = get_physical_plan(filtered_df).partition("\n(1) ")[2]
    assert plan_details.index("WindowGroupLimit") < plan_details.index("Exchange")
    assert [row.key for row in filtered_df.collect()] == [17]


def test_top_k_avoids_global_sort(spark):
    top_df = top_k(
        spark.range(1_000).selectExpr("id", "id % 7 AS score"),
        [F.desc("score"), "id"],
        2,
        "rank",
    )
    assert rows(top_df) == [(1, 6, 6), (2, 13, 6)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)
