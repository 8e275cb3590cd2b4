"""Cluster validity metrics: silhouette scores and the Davies-Bouldin and Calinski-Harabasz indices.

Distances are Euclidean rather than squared Euclidean, which rules out MLlib's evaluator. The exact mean silhouette
requires all pairwise distances, so a random sample of points (*probes*) is scored exactly against the full table.
Runtime grows with the sample size and the error falls with its square root; sampling every point is exact.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.draws import SEED, random_fraction
from patronage.functions.labels import map_labels
from patronage.functions.vectors import to_matrix
from patronage.learning.distances import lengths, rough_squared_distances_to
from patronage.learning.kmeans import ClusterStats, distance_to_centre

# Scores lie in [-1, 1], so at this sample size the standard error of the mean is below 0.023, and typically near 0.005.
SILHOUETTE_SAMPLE_SIZE = 2_000
_CLUSTERS_PER_SCAN = 10
_DISTANCES_PER_BLOCK = 130_000


class ValidityIndices(NamedTuple):
    """Cluster validity indices. Both are ``None`` unless ``2 <= cluster_count < point_count``."""

    point_count: int
    cluster_count: int
    davies_bouldin: float | None = None
    calinski_harabasz: float | None = None


def compute_validity_indices(points: DataFrame, stats: ClusterStats) -> ValidityIndices:
    """Compute the exact Davies-Bouldin index (lower is better) and Calinski-Harabasz index (higher is better).

    ``points`` must have ``features`` and a non-null ``cluster``; ``stats`` describes those clusters.
    """
    n, k = int(stats.sizes.sum()), len(stats.labels)
    if not 1 < k < n:
        return ValidityIndices(n, k)
    centroid_distance = distance_to_centre(F.col("cluster"), stats.means, stats.labels)
    scatters = np.array(
        [
            scatter
            for _, scatter in sorted(
                points.groupBy("cluster").agg(F.avg(centroid_distance)).collect()
            )
        ]
    )
    max_similarities = []
    for scatter, centroid in zip(scatters, stats.means):
        separations = lengths(stats.means - centroid)
        max_similarities.append(
            np.max(
                (scatter + scatters) / np.where(separations > 0, separations, np.inf)
            )
        )

    between_ss = stats.sizes @ lengths(stats.means - stats.sizes @ stats.means / n) ** 2
    within_ss = stats.squares.sum()
    variance_ratio = (
        (between_ss / (k - 1)) / (within_ss / (n - k)) if within_ss else 1.0
    )
    return ValidityIndices(
        n, k, float(np.mean(max_similarities)), float(variance_ratio)
    )


def compute_cluster_silhouettes(
    points: DataFrame,
    key: str,
    stats: ClusterStats,
    seed: int = SEED,
    probes: int = SILHOUETTE_SAMPLE_SIZE,
) -> dict[int, float | None]:
    """Estimate each cluster's mean silhouette from about ``probes`` of its points, or all of them if it has fewer.

    ``points`` must have a unique key, ``features`` and a non-null ``cluster``; ``stats`` describes those clusters.
    The score is ``None`` if there is only one cluster.
    """
    sizes = dict(zip(stats.labels, stats.sizes.tolist()))
    if len(sizes) < 2:
        return dict.fromkeys(sizes)
    assignments = points.withColumn("clusters", F.array("cluster"))
    silhouettes = {}
    for labels in batched(sizes, _CLUSTERS_PER_SCAN):
        sample_fraction = map_labels(
            F.col("cluster"), {label: probes / sizes[label] for label in labels}, 0.0
        )
        scores = _compute_sample_silhouettes(
            assignments, random_fraction(key, "silhouette", seed) < sample_fraction
        )
        silhouettes.update(scores.groupBy("own").agg(F.avg("score")).collect())
    return silhouettes


def compute_overall_silhouette(
    silhouettes: Mapping[int, float | None], stats: ClusterStats
) -> float | None:
    """Compute the overall mean silhouette as the size-weighted average of the per-cluster means."""
    if len(stats.labels) < 2:
        return None
    return float(
        np.average([silhouettes[label] for label in stats.labels], weights=stats.sizes)
    )


def compute_mean_silhouettes(
    points: DataFrame, key: str, seed: int = SEED, probes: int = SILHOUETTE_SAMPLE_SIZE
) -> list[float]:
    """Estimate the mean silhouette of each clustering from about ``probes`` points, or all of them if there are fewer.

    ``points`` must have a unique key, ``features``, and a ``clusters`` array with one label per clustering.
    """
    scores = _compute_sample_silhouettes(
        points, random_fraction(key, "silhouette", seed) * points.count() < probes
    )
    return [
        mean
        for _, mean in sorted(
            scores.groupBy("clustering").agg(F.avg("score")).collect()
        )
    ]


def _compute_sample_silhouettes(points: DataFrame, is_sampled: Column) -> DataFrame:
    """Return each sampled point's cluster label (``own``) and exact silhouette ``score`` per ``clustering``."""
    sample = points.filter(is_sampled).select("features", "clusters").toArrow()
    partial_sums = points.select("features", "clusters").mapInArrow(
        partial(
            _sum_distances,
            probes=to_matrix(sample["features"]),
            own=to_matrix(sample["clusters"]),
        ),
        "clustering bigint, probe bigint, own bigint, cluster bigint, points bigint, distances double",
    )
    # The mean intra-cluster distance is undefined for a singleton cluster, so its point scores 0.
    return (
        partial_sums.groupBy("clustering", "probe", "own", "cluster")
        .agg(
            F.expr(
                "try_divide(sum(distances), sum(points) - int(cluster = own)) AS mean"
            )
        )
        .groupBy("clustering", "probe", "own")
        .agg(
            F.expr("min(mean) FILTER (WHERE cluster = own) AS a"),
            F.expr("min(mean) FILTER (WHERE cluster != own) AS b"),
        )
        .selectExpr(
            "clustering",
            "own",
            "coalesce(try_divide(b - a, greatest(a, b)), 0) AS score",
        )
    )


def _sum_distances(
    batches: Iterator[pa.RecordBatch], probes: np.ndarray, own: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's point count (``points``) and distance sum (``distances``) per probe and cluster."""
    squared_distances = rough_squared_distances_to(probes)
    block_size = max(16, _DISTANCES_PER_BLOCK // len(probes))

    def sum_probe_distances(members: np.ndarray) -> np.ndarray:
        blocks = (
            squared_distances(members[start : start + block_size])
            for start in range(0, len(members), block_size)
        )
        return sum(
            np.sqrt(block.clip(0, np.inf, out=block), out=block).sum(axis=0)
            for block in blocks
        )

    sizes = Counter()
    distance_sums = defaultdict(float)
    for batch in batches:
        features = to_matrix(batch["features"])
        # Group points by their combination of labels, so distances are computed once and reused across clusterings.
        label_combos, combo_indices = np.unique(
            to_matrix(batch["clusters"]), axis=0, return_inverse=True
        )
        for combo_idx, labels in enumerate(label_combos.tolist()):
            members = features[combo_indices == combo_idx]
            distances = sum_probe_distances(members)
            for group_key in enumerate(labels):
                sizes[group_key] += len(members)
                distance_sums[group_key] += distances

    for (clustering, cluster), distances in distance_sums.items():
        yield pa.record_batch(
            {
                "clustering": np.full(len(probes), clustering),
                "probe": np.arange(len(probes)),
                "own": own[:, clustering].astype(np.int64),
                "cluster": np.full(len(probes), cluster),
                "points": np.full(len(probes), sizes[clustering, cluster]),
                "distances": distances,
            }
        )
