"""Tests for customer clustering jobs against brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from patronage.plans.segments import sql
from patronage.plans.segments.clustering_table import (
    population_paths,
    run_segment_cleaning,
    run_segment_features,
)
from patronage.plans.segments.clusters import (
    CORE_MEASURES,
    choose_k,
    dbscan,
    kmeans_from_named_segments,
    kmeans_segments,
    silhouette,
    ward_hierarchy,
)
from patronage.plans.segments.segmentation import (
    INTERPRETATION_FEATURES,
    align_centres_to_segments,
    run_segmentation,
    segmentation_job,
)
from tests.support import (
    compute_pairwise_distances,
    brute_force_dbscan,
    brute_force_silhouettes,
    read_first_customer_records,
    to_sorted_pandas,
    rows,
    run_sql,
    impute_and_standardize,
    write_tables,
)


@pytest.fixture
def customers(any_data) -> pd.DataFrame:
    return read_first_customer_records(any_data).to_pandas()


@pytest.fixture
def points(any_data) -> np.ndarray:
    return impute_and_standardize(read_first_customer_records(any_data), CORE_MEASURES)


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def assert_converged(points: np.ndarray, clustered: pd.DataFrame) -> None:
    """Assert that distances are to the assigned centroid, and that it is the nearest for at least 98% of points."""
    distances = compute_pairwise_distances(
        points, compute_centroids(points, clustered.cluster)
    )
    np.testing.assert_allclose(
        clustered.distance, distances[clustered.index, clustered.cluster], atol=1e-9
    )
    assert (clustered.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.98


def test_kmeans_converges_to_four_clusters(spark, any_data, points):
    clustered = to_sorted_pandas(kmeans_segments(spark, any_data), "customer_id")
    np.testing.assert_allclose(np.stack(clustered.features), points, atol=1e-9)
    assert set(clustered.cluster) == {0, 1, 2, 3}
    assert_converged(points, clustered)


def test_kmeans_meets_explained_variance_threshold_and_is_deterministic(
    spark, small_data
):
    first, second = (
        to_sorted_pandas(kmeans_segments(spark, small_data), "customer_id")
        for _ in range(2)
    )
    assert (first.distance**2).sum() <= 0.55 * (np.stack(first.features) ** 2).sum()
    assert first.cluster.equals(second.cluster)


def test_kmeans_from_named_segments_matches_twenty_lloyd_iterations(
    spark, any_data, customers, points
):
    centroids = np.array(
        [points[customers.segment_code == code].mean(axis=0) for code in range(4)]
    )
    for _ in range(20):
        labels = compute_pairwise_distances(points, centroids).argmin(axis=1)
        for label in np.unique(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    refined = to_sorted_pandas(
        kmeans_from_named_segments(spark, any_data), "customer_id"
    )
    assert refined.cluster.tolist() == labels.tolist()
    np.testing.assert_allclose(
        refined.distance, np.linalg.norm(points - centroids[labels], axis=1), atol=1e-9
    )


def test_choose_k_reports_inertia_and_silhouette_for_each_k(spark, any_data, points):
    candidates = to_sorted_pandas(choose_k(spark, any_data), "k")
    assert candidates.k.tolist() == [2, 3, 4, 5, 6]
    assert np.flatnonzero(candidates.chosen).tolist() == [
        candidates.silhouette.argmax()
    ]
    for row in candidates.itertuples():
        distances = compute_pairwise_distances(points, np.stack(row.centres))
        labels = distances.argmin(axis=1)
        assert len(set(labels)) == row.k
        assert row.inertia == pytest.approx((distances.min(axis=1) ** 2).sum())
        assert (
            (points - compute_centroids(points, labels)[labels]) ** 2
        ).sum() >= 0.95 * row.inertia
        assert row.silhouette == pytest.approx(
            brute_force_silhouettes(points, labels).mean()
        )


def test_predefined_segment_silhouettes_match_brute_force(
    spark, any_data, customers, points
):
    labels = customers.segment_code.dropna().to_numpy(int)
    scores = brute_force_silhouettes(points[customers.segment_code.notna()], labels)
    groups = {None: scores} | {
        label: scores[labels == label] for label in np.unique(labels)
    }
    expected = [
        (label, len(group), pytest.approx(group.mean()))
        for label, group in groups.items()
    ]
    assert rows(silhouette(spark, any_data)) == expected


def test_ward_merges_closest_pair_at_each_step(spark, any_data, points):
    tree = to_sorted_pandas(ward_hierarchy(spark, any_data), "node_id")
    sizes = tree["size"].to_numpy()
    centroids = np.stack(tree.centre)
    num_leaves = min(200, len(np.unique(points, axis=0)))
    assert len(tree) == 2 * num_leaves - 1 and sizes[-1] == len(points)
    assert (
        sizes[:num_leaves] @ (centroids[:num_leaves] ** 2).sum(axis=1)
        >= 0.9 * (points**2).sum()
    )

    costs = compute_pairwise_distances(centroids) * np.sqrt(
        2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
    )
    np.fill_diagonal(costs, np.inf)
    unmerged = list(range(num_leaves))
    for node in tree[num_leaves:].itertuples():
        pair = [int(node.left_node), int(node.right_node)]
        assert [costs[*pair], costs[np.ix_(unmerged, unmerged)].min()] == pytest.approx(
            [node.distance] * 2
        )
        np.testing.assert_allclose(
            node.centre,
            np.average(centroids[pair], axis=0, weights=sizes[pair]),
            atol=1e-9,
        )
        unmerged = [node_id for node_id in unmerged if node_id not in pair] + [
            node.node_id
        ]


def test_dbscan_matches_brute_force(spark, any_data, customers, points):
    assert rows(dbscan(spark, any_data)) == brute_force_dbscan(
        points, customers.customer_id.to_numpy(), 0.5, 10
    )


def test_segmentation_selects_best_silhouette_and_profiles_clusters(
    spark, any_data, tmp_path
):
    result = run_segmentation(spark, *population_paths(any_data), str(tmp_path))
    long_form = run_sql(sql.SEGMENT_FEATURES_JOB, any_data).to_pandas()
    features = long_form.pivot(index="customer_id", columns="feature", values="value")
    clustered = to_sorted_pandas(
        spark.read.parquet(str(tmp_path / "clustered")), "customer_id"
    )
    report = result.report
    np.testing.assert_allclose(clustered[list(features)], features, atol=1e-9)
    assert_converged(features.to_numpy(), clustered)

    assert report["silhouette"] == max(
        candidate["silhouette"] for candidate in report["tried"]
    )
    assert report["silhouette"] == pytest.approx(
        brute_force_silhouettes(features.values, clustered.cluster.values).mean()
    )
    assert report["davies_bouldin"] > 0 and report["calinski_harabasz"] > 0
    assert list(report["profiles"]) == list(range(report["k"]))
    for cluster, members in clustered.groupby("cluster"):
        profile = {
            "customer_count": len(members),
            **members[list(INTERPRETATION_FEATURES)].mean(),
        }
        assert report["profiles"][cluster] == pytest.approx(profile)


def test_centroids_are_reordered_to_match_segment_names():
    loyal = [5.0, 3.0]
    at_risk = [0.0, 2.0]
    other = [1.0, 1.0]
    ordered = align_centres_to_segments(
        np.array([other, at_risk, loyal]),
        ["lifetime_revenue_usd", "renewal_risk_score"],
    )
    assert ordered.tolist() == [loyal, at_risk, other]


@pytest.mark.parametrize(
    ("query", "without_customers", "with_three_equal_customers"),
    [
        (kmeans_segments, 0, 3),
        (kmeans_from_named_segments, 0, 0),
        (choose_k, 0, 0),
        (silhouette, 1, 1),
        (ward_hierarchy, 0, 1),
        (dbscan, 0, 3),
        (segmentation_job, 0, 0),
    ],
)
def test_handles_degenerate_input(
    spark, empty_data, tmp_path, query, without_customers, with_three_equal_customers
):
    id_only_records = [{"row_no": i, "customer_id": i} for i in range(3)]
    identical_data = write_tables(
        tmp_path, fact_customers=id_only_records, fact_usage_monthly=id_only_records
    )
    assert len(query(spark, empty_data).collect()) == without_customers
    assert len(query(spark, identical_data).collect()) == with_three_equal_customers


def test_join_key_name_is_normalized_in_both_inputs(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(
        "CustomerID,Contract_Type,CSAT_Score\n0,b,2\n1,a,4\n2,c,9\n"
    )
    (tmp_path / "scored.csv").write_text("customerid\n0\n0\n1\n")
    paths = (
        str(tmp_path / "customers.csv"),
        str(tmp_path / "scored.csv"),
        str(tmp_path / "output"),
    )
    assert run_segment_cleaning(spark, *paths).report == {
        "cleaned": {"rows": 2, "columns": 3}
    }
    result = run_segment_features(spark, *paths)
    assert list(result.report) == ["engineered", "encoded", "scaled"]
    assert result.table.columns == [
        "customer_id",
        "csat_score",
        "support_dependency",
        "contract_type_1",
    ]
    assert rows(result.table) == [(0, -1.0, -1.0, 1), (1, 1.0, 1.0, 0)]
