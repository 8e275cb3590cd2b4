"""Segment customers on the full feature table and profile the resulting segments."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.names import quoted
from patronage.learning.kmeans import (
    compute_cluster_stats,
    distance_to_centre,
    nearest_cluster,
)
from patronage.learning.selection import select_best_candidate, evaluate_cluster_counts
from patronage.learning.validity import SILHOUETTE_SAMPLE_SIZE, compute_validity_indices
from patronage.operators.columns import (
    existing_columns,
    restore_column_names,
    unpivot_columns,
)
from patronage.operators.keys import drop_rows_with_nulls
from patronage.plans.customers import KEY, load_customers
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.segments.clustering_table import (
    build_feature_stages,
    population_paths,
    read_population,
)
from patronage.plans.segments.scores import SCORE_INPUTS
from patronage.session import run_concurrently
from patronage.sources.tables import write_table
from patronage.sources.workspace import materialize, new_scratch_path

# Features used to profile and interpret clusters.
INTERPRETATION_FEATURES = (
    "engagement_score",
    "revenue_level",
    "churn_risk",
    "support_dependency",
    "daily_active_users",
    "feature_adoption_pct",
    "lifetime_revenue_usd",
    "renewal_probability",
    "support_tickets",
)

# Defining feature of each named segment, in segment order: loyal, at-risk, price-sensitive and growing.
SEGMENT_DEFINING_FEATURES = (
    "lifetime_revenue_usd",
    "renewal_risk_score",
    "price_sensitivity",
    "feature_adoption_pct",
)


def profile_clusters(clustered: DataFrame) -> DataFrame:
    """Return the customer count and feature mean for each ``cluster`` and available interpretation feature."""
    features = existing_columns(clustered, INTERPRETATION_FEATURES)
    means = (
        unpivot_columns(clustered, features, "double", keep=["cluster"])
        .groupBy("cluster", "column_no")
        .agg(F.count("*").alias("customer_count"), F.avg("value").alias("mean_value"))
    )
    return restore_column_names(means, features, "feature")


def align_centres_to_segments(
    centres: np.ndarray, features: Sequence[str]
) -> np.ndarray:
    """Reorder centres by greedily matching each segment to the unassigned centre highest in its defining feature.

    K-means cluster indices are arbitrary, but reports look up segment names by index.
    """
    unassigned, aligned = centres.tolist(), []
    for feature in SEGMENT_DEFINING_FEATURES[: len(centres)]:
        feature_values = [
            centre[features.index(feature)] if feature in features else 0
            for centre in unassigned
        ]
        aligned.append(unassigned.pop(int(np.argmax(feature_values))))
    return np.array(aligned + unassigned)


def _assemble_features(scaled: DataFrame, features: Sequence[str]) -> DataFrame:
    return scaled.selectExpr(
        KEY,
        f"CAST(array({', '.join(map(quoted, features))}) AS array<double>) AS features",
    )


def _write_clustered(
    points: DataFrame, features: Sequence[str], output: str
) -> DataFrame:
    columns = [
        f"get(features, {index}) AS {quoted(name)}"
        for index, name in enumerate(features)
    ]
    return write_table(
        points.selectExpr(KEY, *columns, "cluster", "distance"), f"{output}/clustered"
    ).table


def _collect_cluster_profiles(clustered: DataFrame) -> dict[int, dict]:
    profiles = {}
    for row in sorted(profile_clusters(clustered).collect()):
        profiles.setdefault(row.cluster, {"customer_count": row.customer_count})[
            row.feature
        ] = row.mean_value
    return profiles


def run_segmentation(
    spark: SparkSession,
    customers: str,
    scored: str,
    output: str,
    probes: int = SILHOUETTE_SAMPLE_SIZE,
) -> JobResult:
    """Select k by silhouette score and write each scored customer's k-means cluster to ``clustered``.

    The table includes the scaled features and the distance to the centroid. It is empty if the customers are too few
    or too similar to form two clusters. Silhouette scores are averaged over a sample of about ``probes`` customers.
    """
    scaled = build_feature_stages(read_population(spark, customers, scored))["scaled"]
    features = [name for name in scaled.columns if name != KEY]
    points = materialize(_assemble_features(scaled, features))
    candidates = evaluate_cluster_counts(points, KEY, probes=probes)
    best = select_best_candidate(candidates)
    if best is None:
        empty_points = points.limit(0).selectExpr("*", "0 AS cluster", "0D AS distance")
        return finalize_job(
            _write_clustered(empty_points, features, output),
            output,
            k=None,
            silhouette=None,
            tried=[],
        )

    assigned = points.withColumn(
        "cluster", nearest_cluster(align_centres_to_segments(best.centres, features))
    )
    stats = compute_cluster_stats(assigned, F.col("cluster"))
    with_distances = assigned.withColumn(
        "distance", distance_to_centre(F.col("cluster"), stats.means)
    )
    clustered, indices = run_concurrently(
        spark,
        lambda: _write_clustered(with_distances, features, output),
        lambda: compute_validity_indices(assigned, stats),
    )
    return finalize_job(
        clustered,
        output,
        k=best.k,
        silhouette=best.silhouette,
        davies_bouldin=indices.davies_bouldin,
        calinski_harabasz=indices.calinski_harabasz,
        tried=[
            {
                "k": candidate.k,
                "inertia": candidate.inertia,
                "silhouette": candidate.silhouette,
            }
            for candidate in candidates
        ],
        profiles=_collect_cluster_profiles(clustered),
    )


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster from ``run_segmentation``, with the selected ``k`` and its silhouette score."""
    result = run_segmentation(
        spark, *population_paths(data_dir), new_scratch_path(spark, "segmentation")
    )
    return result.table.select(
        KEY,
        "cluster",
        "distance",
        F.lit(result.report["k"]).cast("int").alias("k"),
        F.lit(result.report["silhouette"]).cast("double").alias("silhouette"),
    )


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the manually assigned segments by the means of their scaled interpretation features."""
    # Columns are cleaned and scaled independently, so it is safe to prune those no interpretation feature depends on.
    scaled = build_feature_stages(
        read_population(spark, *population_paths(data_dir)).select(KEY, *SCORE_INPUTS)
    )["scaled"]
    segments = drop_rows_with_nulls(
        load_customers(spark, data_dir, "segment_code").toDF(KEY, "cluster"),
        ["cluster"],
    )
    return profile_clusters(scaled.join(segments, KEY))
