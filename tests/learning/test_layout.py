"""Tests for the partition counts used in iterative model fitting and scoring."""

import numpy as np
import pytest

from patronage.learning import kmeans
from patronage.learning.layout import (
    MAX_ROWS_PER_FIT_TASK,
    ROWS_PER_TASK_SETTING,
    get_fit_task_count,
    repartition_for_fit,
    spread,
)
from patronage.sources.workspace import cached
from tests.support import create_points_table, rows, settings, write_tables


@pytest.fixture
def points(spark):
    """A points DataFrame, with rows per task lowered so that its size corresponds to 100 tasks."""
    with settings(spark, {ROWS_PER_TASK_SETTING: 2}):
        yield create_points_table(spark, np.random.default_rng(0).normal(size=(200, 2)))


@pytest.fixture
def customers(spark, tmp_path):
    """A data directory with two balanced customer classes, whose size corresponds to 20 tasks."""
    records = [
        {"row_no": i, "customer_id": i, "churn": i % 2, "tenure_months": i % 10}
        for i in range(100)
    ]
    with settings(spark, {ROWS_PER_TASK_SETTING: 5}):
        yield write_tables(tmp_path, fact_customers=records)


def test_fit_partition_count_scales_with_square_root_of_row_count(points):
    repartitioned_df = repartition_for_fit(points, "id")
    assert repartitioned_df.rdd.getNumPartitions() == 10
    assert rows(repartitioned_df.select("id")) == rows(points.select("id"))


def test_rows_per_fit_task_are_capped(spark):
    assert [
        get_fit_task_count(spark, row_count) for row_count in (0, 10**4, 10**6, 10**8)
    ] == [1, 1, 10, 100]
    assert get_fit_task_count(spark, 10**10) == 10**10 // MAX_ROWS_PER_FIT_TASK


@pytest.mark.parametrize(("k", "tasks"), [(3, 10), (24, 20)])
def test_kmeans_uses_more_partitions_only_for_large_k(points, monkeypatch, k, tasks):
    partition_counts = []
    monkeypatch.setattr(
        kmeans,
        "cached",
        lambda df: partition_counts.append(df.rdd.getNumPartitions()) or cached(df),
    )
    assert len(kmeans.fit_centres(points, "id", k, iterations=2)) == k
    assert partition_counts[0] == tasks


@pytest.mark.parametrize(
    ("rows_per_core", "waves"), [(2_000, 1), (200_000, 1), (600_000, 3)]
)
def test_scoring_partition_count_is_multiple_of_core_count(spark, rows_per_core, waves):
    cores = spark.sparkContext.defaultParallelism
    assert (
        spread(spark.range(cores * rows_per_core), "id").rdd.getNumPartitions()
        == waves * cores
    )
