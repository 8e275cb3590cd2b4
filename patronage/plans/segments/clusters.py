"""Cluster all customers on five usage, value and risk measures, and evaluate the manually assigned segments."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.learning.density import run_dbscan
from patronage.learning.hierarchy import build_ward_tree
from patronage.learning.kmeans import (
    compute_cluster_stats,
    fit_centres,
    refine_centres,
    with_clusters,
)
from patronage.learning.selection import select_best_candidate, evaluate_cluster_counts
from patronage.learning.validity import (
    SILHOUETTE_SAMPLE_SIZE,
    compute_cluster_silhouettes,
    compute_overall_silhouette,
    compute_validity_indices,
)
from patronage.operators.keys import drop_rows_with_nulls
from patronage.operators.scaling import with_standardized_features
from patronage.plans.customers import KEY, SEGMENT_NAMES, load_customers
from patronage.sources.workspace import materialize, create_small_table

CORE_MEASURES = (
    "daily_active_users",
    "feature_adoption_pct",
    "lifetime_revenue_usd",
    "renewal_probability",
    "support_tickets",
)
REFINING_ITERATIONS = 20


def load_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each customer's ID, manually assigned ``segment_code`` and core measures as standardized ``features``."""
    customers = materialize(
        load_customers(spark, data_dir, "segment_code", *CORE_MEASURES)
    )
    return with_standardized_features(customers, CORE_MEASURES)


def _manual_segments_as_clusters(points: DataFrame) -> DataFrame:
    return drop_rows_with_nulls(
        points.withColumnRenamed("segment_code", "cluster"), ["cluster"]
    )


def kmeans_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Assign each customer to one of ``k`` k-means clusters and compute its distance to the centroid."""
    points = load_points(spark, data_dir).drop("segment_code")
    return with_clusters(points, fit_centres(points, KEY, k))


def refine_named_segments(
    points: DataFrame, iterations: int
) -> tuple[list[int], np.ndarray]:
    """Run k-means initialized from the means of the named segments present, and return their codes and centres."""
    stats = compute_cluster_stats(
        points.filter(F.col("segment_code").isin(*SEGMENT_NAMES)), F.col("segment_code")
    )
    return stats.labels, (
        refine_centres(points, stats.means, iterations) if stats.labels else stats.means
    )


def kmeans_from_named_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the manual segments with k-means initialized from their means, so clusters keep their business names."""
    points = load_points(spark, data_dir)
    # with_clusters assigns the points and computes distances to the updated means, which counts as the last iteration.
    codes, centres = refine_named_segments(points, REFINING_ITERATIONS - 1)
    code = F.get(F.lit(codes).cast("array<int>"), "cluster")
    return with_clusters(points, centres).select(
        KEY, "segment_code", code.alias("cluster"), "distance"
    )


def choose_k(
    spark: SparkSession, data_dir: str, probes: int = SILHOUETTE_SAMPLE_SIZE
) -> DataFrame:
    """Compute the k-means elbow and silhouette curves for k from 2 to 6, and flag the best k by silhouette score.

    Each score is averaged over a sample of about ``probes`` customers, or all customers if there are at most that many.
    """
    candidates = evaluate_cluster_counts(
        load_points(spark, data_dir), KEY, probes=probes
    )
    best = select_best_candidate(candidates)
    rows = [
        (
            candidate.k,
            candidate.centres.tolist(),
            candidate.inertia,
            candidate.silhouette,
            candidate is best,
        )
        for candidate in candidates
    ]
    schema = "k int, centres array<array<double>>, inertia double, silhouette double, chosen boolean"
    return create_small_table(spark, rows, schema)


def silhouette(
    spark: SparkSession, data_dir: str, probes: int = SILHOUETTE_SAMPLE_SIZE
) -> DataFrame:
    """Compute the mean silhouette score of each manual segment, plus an overall row with a null ``cluster``.

    Each segment is scored on a sample of about ``probes`` customers, or all of them if it has at most that many.
    """
    points = _manual_segments_as_clusters(load_points(spark, data_dir))
    stats = compute_cluster_stats(points, F.col("cluster"))
    scores = compute_cluster_silhouettes(points, KEY, stats, probes=probes)
    rows = [
        (label, size, scores[label])
        for label, size in zip(stats.labels, stats.sizes.tolist())
    ]
    rows.append(
        (None, int(stats.sizes.sum()), compute_overall_silhouette(scores, stats))
    )
    return create_small_table(
        spark, rows, "cluster int, point_count bigint, silhouette double"
    )


def cluster_validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Davies-Bouldin and Calinski-Harabasz indices of the manual segments."""
    points = _manual_segments_as_clusters(load_points(spark, data_dir))
    indices = compute_validity_indices(
        points, compute_cluster_stats(points, F.col("cluster"))
    )
    schema = "point_count bigint, cluster_count int, davies_bouldin double, calinski_harabasz double"
    return create_small_table(spark, [indices], schema)


def ward_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Ward linkage tree over 200 micro-clusters that cover all customers."""
    return build_ward_tree(load_points(spark, data_dir), KEY)


def dbscan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all customers with DBSCAN. Customers in low-density regions are labelled as noise."""
    return run_dbscan(load_points(spark, data_dir), KEY)
