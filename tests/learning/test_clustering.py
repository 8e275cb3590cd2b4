"""Tests for k-means, cluster validity metrics and Ward linkage against synthetic clusters and brute-force results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from patronage.learning import kmeans
from patronage.learning.hierarchy import build_ward_tree
from patronage.learning.kmeans import (
    compute_cluster_stats,
    fit_centres,
    nearest_cluster,
    refine_centres,
    with_clusters,
)
from patronage.learning.layout import ROWS_PER_TASK_SETTING, get_task_count
from patronage.learning.selection import (
    Candidate,
    select_best_candidate,
    evaluate_cluster_counts,
)
from patronage.learning.validity import (
    SILHOUETTE_SAMPLE_SIZE,
    compute_cluster_silhouettes,
    compute_validity_indices,
)
from tests.support import (
    brute_force_silhouettes,
    to_sorted_pandas,
    create_points_table,
    rows,
    settings,
    create_dataframe,
)


def make_blobs(sizes: list[int], spread: float) -> tuple[np.ndarray, np.ndarray]:
    labels = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.random.default_rng(0).normal(10 * np.eye(len(sizes))[labels], spread),
        labels,
    )


def make_labelled_points(spark, matrix: np.ndarray, labels):
    points = create_points_table(spark, matrix).join(
        create_dataframe(spark, id=range(len(matrix)), cluster=labels), "id"
    )
    return points, compute_cluster_stats(points, F.col("cluster"))


def test_recovers_synthetic_clusters_and_cluster_count(spark):
    matrix, labels = make_blobs([200, 100, 50], spread=1)
    points = create_points_table(spark, matrix)
    best = select_best_candidate(evaluate_cluster_counts(points, "id"))
    assert best.k == 3
    assert best.silhouette == pytest.approx(
        brute_force_silhouettes(matrix, labels).mean()
    )
    assert (
        len(
            set(
                zip(
                    to_sorted_pandas(with_clusters(points, best.centres), "id").cluster,
                    labels,
                )
            )
        )
        == 3
    )


def test_evaluates_only_k_below_distinct_point_count(spark):
    points = create_points_table(
        spark, np.repeat([[0.0], [1.0], [5.0], [9.0]], [3_000, 1, 1, 1], axis=0)
    )
    assert [
        (candidate.k, len(candidate.centres))
        for candidate in evaluate_cluster_counts(points, "id")
    ] == [(2, 2), (3, 3)]
    assert fit_centres(points, "id", 6).tolist() == [[0.0], [1.0], [5.0], [9.0]]


def test_large_fits_run_sequentially_and_deserialize_points_once(spark, monkeypatch):
    points = create_points_table(spark, make_blobs([40, 30, 20], spread=3)[0])
    original_fit = kmeans.KMeans.fit
    events = []
    concurrent_centres = kmeans.fit_centres_for_each_k(points, "id", [2, 3])

    def spy_fit(estimator, vectors_df):
        # MLlib caches the deserialized points only if the input DataFrame is not already cached.
        assert not (
            vectors_df.storageLevel.useMemory or vectors_df.storageLevel.useDisk
        )
        events.append(("start", estimator.getK()))
        model = original_fit(estimator, vectors_df)
        events.append(("end", estimator.getK()))
        return model

    monkeypatch.setattr(kmeans.KMeans, "fit", spy_fit)
    monkeypatch.setattr(kmeans, "_MAX_ROWS_SIDE_BY_SIDE", 100, raising=False)
    np.testing.assert_array_equal(
        np.vstack(kmeans.fit_centres_for_each_k(points, "id", [2, 3])),
        np.vstack(concurrent_centres),
    )
    assert events == [("start", 2), ("end", 2), ("start", 3), ("end", 3)]


def test_select_best_candidate_breaks_ties_by_smallest_k():
    assert (
        select_best_candidate([Candidate(k, None, 0.0, 0.5) for k in (3, 2, 4)]).k == 2
    )


@pytest.mark.parametrize("inline_limit", [0, 64], ids=["numpy", "generated code"])
def test_nearest_cluster_breaks_ties_by_lowest_index(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(kmeans, "_MAX_INLINE_COORDINATES", inline_limit)
    points = create_points_table(spark, np.array([[0.0], [-3.0], [3.0]]))
    centres = np.array([[1.0], [-1.0], [1.0]])
    assert rows(points.select("id", nearest_cluster(centres)), "id") == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_empty_cluster_is_reseeded_only_with_keep_all_used(spark):
    points = create_points_table(spark, np.array([[0.0], [2.0], [10.0]]))
    initial_centres = np.array([[1.0], [99.0]])
    assert refine_centres(points, initial_centres, 5).tolist() == [[4.0], [99.0]]
    assert refine_centres(points, initial_centres, 5, keep_all_used=True).tolist() == [
        [1.0],
        [10.0],
    ]


def test_silhouettes_are_exact_for_small_clusters_and_approximate_for_large_ones(spark):
    matrix, labels = make_blobs([2 * SILHOUETTE_SAMPLE_SIZE, 300, 1], spread=6)
    points, cluster_stats = make_labelled_points(spark, matrix, labels)
    expected = brute_force_silhouettes(matrix, labels)
    assert compute_cluster_silhouettes(points, "id", cluster_stats) == {
        0: pytest.approx(expected[labels == 0].mean(), abs=0.02),
        1: pytest.approx(expected[labels == 1].mean()),
        2: 0.0,
    }


def test_metrics_handle_identical_points_in_different_clusters(spark):
    points, cluster_stats = make_labelled_points(
        spark, np.full((6, 2), 0.1), [0, 0, 0, 5, 5, 5]
    )
    assert compute_cluster_silhouettes(points, "id", cluster_stats) == {0: 0.0, 5: 0.0}
    assert compute_validity_indices(points, cluster_stats) == (6, 2, 0.0, 1.0)


def test_validity_indices_match_hand_computed_values(spark):
    matrix = np.array([[0.0], [2.0], [9.0], [13.0]])
    assert compute_validity_indices(
        *make_labelled_points(spark, matrix, [0, 0, 1, 1])
    ) == pytest.approx((4, 2, 0.3, 20.0))
    assert compute_validity_indices(
        *make_labelled_points(spark, matrix, [0, 1, 2, 3])
    ) == (4, 4, None, None)


def test_ward_merges_match_hand_computed_values(spark):
    tree = rows(
        build_ward_tree(
            create_points_table(spark, np.array([[0.0], [0.0], [3.0], [10.0]])), "id"
        ),
        "node_id",
    )
    assert tree[3:] == [
        (3, 0, 1, pytest.approx(3 * (4 / 3) ** 0.5), 3, [1.0]),
        (4, 2, 3, pytest.approx(9 * 1.5**0.5), 4, [3.25]),
    ]


def test_task_count_scales_linearly_with_row_count(spark):
    assert [
        get_task_count(spark, row_count)
        for row_count in (0, 10**3, 10**5, 2 * 10**6, 10**8)
    ] == [1, 1, 10, 200, 10_000]
    with settings(spark, {ROWS_PER_TASK_SETTING: 500}):
        assert get_task_count(spark, 10**3) == 2


def test_silhouettes_are_exact_when_all_points_are_sampled(spark):
    matrix, labels = make_blobs([SILHOUETTE_SAMPLE_SIZE + 500, 50], spread=6)
    points = create_points_table(spark, matrix).withColumn(
        "cluster", (F.col("id") >= SILHOUETTE_SAMPLE_SIZE + 500).cast("int")
    )
    actual = compute_cluster_silhouettes(
        points,
        "id",
        compute_cluster_stats(points, F.col("cluster")),
        probes=len(matrix),
    )
    assert actual[0] == pytest.approx(
        brute_force_silhouettes(matrix, labels)[labels == 0].mean(), abs=1e-6
    )
