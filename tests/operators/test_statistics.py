"""Tests comparing quantiles, histograms, correlations and bootstrap intervals against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronage.operators.bootstrap import bootstrap_sum_intervals
from patronage.operators.correlation import correlations
from patronage.operators.distributions import histograms
from patronage.operators.quantiles import QUARTILES, grouped_quantiles, summarize
from tests.support import to_sorted_pandas, rows, settings, create_dataframe

PROBABILITIES = [0, 0.25, 0.5, 0.75, 0.999, 1]


@given(st.lists(st.floats(-1e100, 1e100), min_size=1, max_size=60))
def test_quantiles_match_numpy_for_finite_values(spark, values):
    summary = summarize(create_dataframe(spark, x=values), ["x"], PROBABILITIES)["x"]
    assert list(summary.quantiles.values()) == pytest.approx(
        np.quantile(values, PROBABILITIES), rel=1e-9
    )


def test_multi_pass_quantiles_match_numpy(spark):
    rng, num_rows = np.random.default_rng(0), 60_000
    columns = {
        "crowded": np.append(1e9 + rng.random(num_rows - 1) * 1e-3, 1.01e9),
        "hot": np.where(rng.random(num_rows) < 1 / 3, 0.5, rng.normal(size=num_rows)),
        "long_tail": rng.lognormal(0, 3, num_rows),
    }
    for name, summary in summarize(
        create_dataframe(spark, **columns), list(columns), PROBABILITIES
    ).items():
        values = columns[name]
        assert list(summary.quantiles.values()) == pytest.approx(
            np.quantile(values, PROBABILITIES), rel=1e-15
        )
        assert (summary.mean, summary.sample_deviation) == pytest.approx(
            (values.mean(), values.std(ddof=1))
        )


@pytest.mark.usefixtures("large_table_plans")
def test_grouped_quantiles_match_pandas_for_skewed_groups(spark):
    rng = np.random.default_rng(1)
    source = pd.DataFrame(
        {
            "group": rng.integers(-40, 80, 900).clip(0),
            "value": rng.integers(0, 200, 900) / 4,
        }
    )
    frequencies_df = create_dataframe(spark, **source).groupBy("group", "value").count()
    actual = to_sorted_pandas(
        grouped_quantiles(frequencies_df, "group", QUARTILES), "group"
    )
    expected = (
        source.groupby("group").value.quantile(list(QUARTILES.values())).unstack()
    )
    np.testing.assert_allclose(actual[list(QUARTILES)], expected)


def test_automatic_histogram_bins_match_numpy(spark):
    values = np.random.default_rng(2).gamma(4, 1, 5_000)
    counts, edges = np.histogram(values, "fd")
    actual = to_sorted_pandas(
        histograms(create_dataframe(spark, x=values), ["x"]), "bin"
    )
    assert actual.row_count.tolist() == counts.tolist()
    np.testing.assert_allclose(actual.upper_edge, edges[1:])


@pytest.mark.parametrize("partitions", [1, 7])
def test_correlations_handle_nulls_large_offsets_and_constants(spark, partitions):
    rng, num_rows = np.random.default_rng(3), 600
    x = rng.normal(size=num_rows)
    first_half = np.arange(num_rows) < num_rows // 2
    source = pd.DataFrame(
        {
            "x": x,
            "far_from_zero": 1e8 + x + rng.normal(size=num_rows),
            "half": np.where(first_half, -x + rng.normal(size=num_rows), np.nan),
            "constant_in_half": np.where(first_half, 0.1, x),
            "tiny_in_half": np.where(first_half, x * 1e-6, 1e9),
            "constant": 0.1,
            "single": np.where(np.arange(num_rows) == 5, 1.0, np.nan),
        }
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 70}):
        actual = to_sorted_pandas(
            correlations(
                create_dataframe(spark, **source).repartition(partitions), list(source)
            ),
            "column_a",
        )
    assert len(actual) == len(source.columns) ** 2
    for a, b, pair_count, correlation in actual.itertuples(index=False):
        complete_pairs = source[[a, b]].dropna().to_numpy()
        expected = (
            np.corrcoef(complete_pairs.T)[0, 1]
            if np.ptp(complete_pairs, axis=0).all()
            else np.nan
        )
        assert (pair_count, correlation) == pytest.approx(
            (len(complete_pairs), expected), abs=1e-7, nan_ok=True
        ), (a, b)


def test_bootstrap_intervals_match_row_level_resampling(spark):
    rng = np.random.default_rng(4)
    groups = {
        "small": rng.normal(50, 10, 30),
        "one outlier": np.append(rng.random(499), 1e4),
        "larger than the buckets": rng.lognormal(3, 1.2, 20_000),
    }
    names = np.repeat(list(groups), list(map(len, groups.values())))
    values = np.concatenate(list(groups.values()))
    df = create_dataframe(spark, id=range(len(values)), name=names, value=values)
    for name, count, total, lower, upper in rows(
        bootstrap_sum_intervals(df, "id", "value", ["name"])
    ):
        resampled_sums = [rng.choice(groups[name], count).sum() for _ in range(4_000)]
        bounds = np.percentile(resampled_sums, [0.5, 6, 94, 99.5])
        assert total == pytest.approx(groups[name].sum())
        assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3], name


def test_bootstrap_intervals_handle_constant_groups_and_repartitioning(spark):
    df = create_dataframe(
        spark,
        id=range(9),
        name=list("aaabccccd"),
        value=[0.1, 0.1, 0.1, 5.0, 1.0, 2.0, 4.0, None, None],
    )
    intervals = rows(bootstrap_sum_intervals(df, "id", "value", ["name"]).drop("total"))
    assert intervals[:2] == [("a", 3, 3 * 0.1, 3 * 0.1), ("b", 1, 5.0, 5.0)]
    assert len(intervals) == 3
    assert (
        rows(
            bootstrap_sum_intervals(df.repartition(3), "id", "value", ["name"]).drop(
                "total"
            )
        )
        == intervals
    )
