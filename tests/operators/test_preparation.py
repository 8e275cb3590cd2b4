"""Tests for fitting and applying the cleaning, encoding and scaling transforms."""

import math

import pytest

from patronage.operators.cleaning import (
    clip_outliers,
    find_low_null_columns,
    fill_nulls,
    fit_outlier_bounds,
    fit_fill_values,
    fit_skew_corrections,
    reduce_skew,
)
from patronage.operators.encoding import (
    MAX_INDICATORS_SETTING,
    MAX_INLINE_LEVELS,
    fit_indicators,
    ordinal_encode,
    position_encode,
    with_indicators,
)
from patronage.operators.scaling import (
    fit_scaler_params,
    load_scaler_params,
    save_scaler_params,
    standardize,
)
from tests.support import collect_columns, rows, settings, create_dataframe


def test_column_at_null_threshold_is_excluded(spark):
    df = create_dataframe(
        spark, three=[None, None, None, 1, 1], two=[None, None, 1, 1, 1], blank=[""] * 5
    )
    assert find_low_null_columns(df, ["three", "two", "blank"], 0.6) == ["two", "blank"]
    assert find_low_null_columns(df, ["three", "two", "blank"], 0.4) == ["blank"]


def test_imputes_nulls_with_interpolated_median_or_smallest_mode(spark):
    df = create_dataframe(
        spark, count=[1, 2, None, None, None], tier=["b", "a", "b", "a", None]
    )
    df = df.selectExpr("*", "string(NULL) AS no_text", "double(NULL) AS no_number")
    fill_values = fit_fill_values(df, df.columns)
    assert fill_values == {
        "count": 1.5,
        "tier": "a",
        "no_text": "Unknown",
        "no_number": None,
    }
    assert fill_nulls(df, fill_values).tail(1) == [(1.5, "a", "Unknown", None)]


def test_skew_correction_depends_on_right_skewness(spark):
    df = create_dataframe(
        spark,
        long=[-1.0, 0.0, 1.0, 2.0, 3.0, 500.0],
        mild=[-1.0, 0.0, 1.0, 2.0, 4.0, 7.0],
        left=[-500.0, 0.0, 1.0, 2.0, 3.0, 4.0],
        constant=[0.1] * 6,
        short=[1.0, 900.0, None, None, None, None],
    )
    corrections = fit_skew_corrections(df, df.columns)
    assert corrections == {"long": "log", "mild": "sqrt"}
    corrected = collect_columns(reduce_skew(df, corrections))
    assert corrected["long"][:3] == [None, 0.0, pytest.approx(math.log(2))]
    assert corrected["mild"][::2] == [None, 1.0, 2.0]


def test_clips_outliers_to_bounds_and_preserves_nulls(spark):
    df = create_dataframe(
        spark,
        spread=[1.0, 2.0, 3.0, 4.0, 100.0, None],
        narrow=[5.0, 5.0, 5.0, 5.0, 9.0, -9.0],
    )
    clipped = collect_columns(clip_outliers(df, fit_outlier_bounds(df, df.columns)))
    assert clipped == {"spread": [1.0, 2.0, 3.0, 4.0, 7.0, None], "narrow": [5.0] * 6}


def test_ordinal_encode_maps_unknown_values_to_lowest_level(spark):
    df = create_dataframe(spark, grade=["High", "Medium", "high", None])
    encoded_df = ordinal_encode(
        df, {"grade": ["Low", "Medium", "High"], "absent": ["x"]}
    )
    assert collect_columns(encoded_df) == {"grade": [2, 1, 0, 0]}


@pytest.mark.usefixtures("large_table_plans")
def test_position_encode_handles_low_and_high_cardinality(spark):
    values = [
        None,
        "",
        "😀",
        "Ａ",
        *["hot"] * 90,
        *(f"name {i}" for i in range(2 * MAX_INLINE_LEVELS)),
    ]
    source = {
        "many": values,
        "reversed": values[::-1],
        "few": [(None, "b", "B")[i % 3] for i in range(len(values))],
    }
    encoded_df = position_encode(
        create_dataframe(spark, id=range(len(values)), **source), list(source)
    )
    for name, codes in collect_columns(encoded_df.orderBy("id").drop("id")).items():
        levels = sorted(set(source[name]) - {None})
        assert codes == [
            None if value is None else levels.index(value) for value in source[name]
        ]


def test_indicators_drop_first_level_and_are_case_sensitive(spark):
    indicators = fit_indicators(
        create_dataframe(spark, tier=["A", "Gold", "gold", "x.`y", None]),
        ["tier"],
        null_is_level=True,
    )
    assert [indicator.label for indicator in indicators] == [
        "tier_Gold",
        "tier_gold",
        "tier_x.`y",
        "tier_nan",
    ]
    assert rows(
        with_indicators(
            create_dataframe(spark, tier=[None, "gold", "unseen"]), indicators
        )
    ) == [
        (None, 0, 0, 0, 1),
        ("gold", 0, 1, 0, 0),
        ("unseen", 0, 0, 0, 0),
    ]


def test_indicator_column_limit_is_configurable(spark):
    assert len(fit_indicators(spark.range(1_500), ["id"])) == 1_499
    with settings(spark, {MAX_INDICATORS_SETTING: 10}), pytest.raises(
        ValueError, match=MAX_INDICATORS_SETTING
    ):
        fit_indicators(spark.range(11), ["id"])


def test_saved_scaler_params_apply_to_unseen_rows(spark, tmp_path):
    train_df = create_dataframe(
        spark, varied=[0.0, 2.0, 10.0, None], constant=[0.1, 0.1, 0.1, None]
    )
    save_scaler_params(
        spark,
        fit_scaler_params(train_df, train_df.columns, fill_with_median=True),
        f"{tmp_path}/scales.json",
    )
    unseen_df = create_dataframe(spark, varied=[None, 3.5], constant=[None, 2.1])
    scaled = collect_columns(
        standardize(unseen_df, load_scaler_params(spark, f"{tmp_path}/scales.json"))
    )
    assert scaled == {
        "varied": pytest.approx([-1.5 / math.sqrt(14.75), 0]),
        "constant": [0.0, pytest.approx(2)],
    }
